"""Test that fingerprints behave like the paragraph multisets they represent."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import lit

from panelcast.llm import jobs
from panelcast.llm.fingerprints import (
    LANES,
    add_fingerprints,
    delete,
    fingerprint,
    insert,
    estimate_jaccard,
    sum_fingerprints,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import read_rows, get_test_data_dir


def reference_fingerprint(text):
    lanes = [0] * LANES
    for paragraph in filter(None, (text or "").encode().splitlines()):
        digest = hashlib.shake_128(paragraph).digest(272)
        signs = [2 * int(bit) - 1 for byte in digest[256:] for bit in f"{byte:08b}"]
        lanes = [
            (lane + delta) % 2**16
            for lane, delta in zip(
                lanes, [*struct.unpack("<128H", digest[:256]), *signs]
            )
        ]
    return lanes


def of(*paragraphs):
    return fingerprint(lit("\n".join(paragraphs)))


def test_edge_case_rows_match_reference_implementation(spark):
    rows = [*make_edge_case_rows(), (20, random_text(9000, 8).replace(" ", "\n"))]
    actual = add_fingerprints(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert [row["fingerprint"] for row in actual] == [
        reference_fingerprint(text) for _, text in rows
    ]


def test_fingerprints_have_multiset_semantics_and_update_incrementally(spark):
    invariants = [
        of("a", "b", "c") == of("c", "", "a", "b"),
        of("a", "b") != of("a", "b", "b"),
        insert(of("a", "b"), of("c")) == of("a", "c", "b"),
        delete(of("a", "b", "b"), of("b")) == of("a", "b"),
        delete(of("a"), of("a")) == of(),
    ]
    assert all(spark.range(1).select(*invariants).first())


def test_estimate_jaccard_approximates_paragraph_overlap(spark):
    words = random_text(120, 9).split()
    pairs = [
        (words, words[::-1]),
        (words[:90], words[30:]),
        (words[:60], words[60:]),
        (words, []),
        ([], []),
    ]
    estimates = (
        spark.range(1)
        .select(*(estimate_jaccard(of(*left), of(*right)) for left, right in pairs))
        .first()
    )
    assert estimates == (
        1,
        pytest.approx(0.5, abs=0.15),
        pytest.approx(0, abs=0.15),
        0,
        1,
    )


def test_corpus_fingerprint_is_independent_of_document_boundaries(spark):
    for texts, combined_text in [(["a\nb", None, "c\nb"], "b\nb\nc\na"), ([], "")]:
        assert sum_fingerprints(
            add_fingerprints(make_documents_df(spark, texts))
        ).collect() == [(reference_fingerprint(combined_text),)]


def test_sample_document_checksums_match_iff_paragraphs_match(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(get_test_data_dir("sf0.01"), "documents")
    }
    rows = (
        jobs.fingerprint_documents(spark, get_test_data_dir("sf0.01"))
        .select("doc_id", "checksum")
        .collect()
    )
    pairs = {
        (tuple(sorted(filter(None, texts[doc_id].split("\n")))), checksum)
        for doc_id, checksum in rows
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({checksum for _, checksum in rows})
        < len(rows)
    )
