"""Test BPE encoding and decoding against the ``tokenizers`` library. The edge-case strings are synthetic."""

import hashlib
import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import jobs
from panelcast.llm.bpe import WordTokenizer
from panelcast.llm.inputs import TOKENIZER_FILE
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import read_rows, get_test_data_dir

PIECES = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "'s",
    "'LL",
    "'",
    "Σ",
    "İ",
    "́",
    "\x1c",
    "\x85",
    " ",
]


def read_tokenizer_file(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def ours():
    return WordTokenizer.from_json(json.loads(read_tokenizer_file()))


@pytest.fixture(scope="module")
def round_trip():
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_file())

    def encode_and_decode(text):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)

    return encode_and_decode


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES) | st.text() | st.text("aeh!.")).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(ours, round_trip, texts):
    ids = ours.encode_block(pa.array(texts))
    assert list(zip(ids.to_pylist(), ours.decode_block(ids).to_pylist())) == list(
        map(round_trip, texts)
    )


def test_encodes_first_two_unicode_planes_excluding_most_cjk_and_hangul(
    ours, round_trip
):
    characters = map(
        chr, [*range(0x3400), *range(0x9F00, 0xAD00), *range(0xE000, 0x20000)]
    )
    text = " ".join(f"a{character}̣b!{character}" for character in characters)
    assert ours.encode_block(pa.array([text])).to_pylist() == [round_trip(text)[0]]


def test_edge_case_rows_and_long_words_match_reference_tokenizer(
    spark, ours, round_trip
):
    rows = [
        *make_edge_case_rows(),
        (20, random_text(3000, 8).replace(" ", "")),
        (21, "ha" * 20_001),
    ]
    actual = (
        ours.decode(
            ours.encode(add_conflicting_columns(make_documents_df(spark, rows)))
        )
        .select("ids", "decoded")
        .collect()
    )
    assert actual == [round_trip(text) for _, text in rows]
    assert ours.round_trip(make_documents_df(spark, [])).collect() == []


def test_decode_skips_invalid_token_ids(spark, ours):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 256, 10**6],)], "ids array<int>"
    )
    assert [row["decoded"] for row in ours.decode(df).collect()] == ["", "", "!</w>"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer.from_json(json.loads(read_tokenizer_file("byte_bpe_50k.json")))


def test_sample_document_digests_match_reference_tokenizer(spark, round_trip):
    def compute_digests(text):
        ids, decoded = round_trip(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_rows(get_test_data_dir("sf0.001"), "documents")
    ]
    assert sorted(
        jobs.tokenize_documents(spark, get_test_data_dir("sf0.001")).collect()
    ) == sorted(expected)
