"""Homomorphic multiset fingerprints of a text's paragraphs (based on Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector with SHAKE-128, and the fingerprint is the sum of these vectors modulo 2^16.
It ignores paragraph order but counts duplicates. It can be updated incrementally by adding or subtracting a
paragraph's fingerprint, without reading the rest of the text.

The first half of each vector is uniformly distributed and distinguishes multisets. The second half contains only +1
and -1, so the inner product of two sums estimates the number of shared paragraphs.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from panelcast.llm.frames import temp_column_name, make_text_udf

MODULUS = 2**16
UNIFORM_LANES = 128
SIGN_LANES = 128
LANES = UNIFORM_LANES + SIGN_LANES

_DIGEST_BYTES = 2 * UNIFORM_LANES + SIGN_LANES // 8
_PARAGRAPHS_PER_BATCH = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint as an array of ``LANES`` integers.

    A paragraph is a non-empty line, compared byte for byte. Null and empty texts produce all zeros.
    """
    return make_text_udf(_sum_paragraph_vectors, "array<int>")(text)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column; see :func:`fingerprint`."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def insert(whole: Column, part: Column) -> Column:
    """Return the updated fingerprint after inserting paragraphs with fingerprint ``part`` at any position."""
    return zip_with(whole, part, lambda x, y: (x + y) % MODULUS)


def delete(whole: Column, part: Column) -> Column:
    """Return the updated fingerprint after deleting paragraphs with fingerprint ``part``."""
    return zip_with(whole, part, lambda x, y: (x - y + MODULUS) % MODULUS)


def checksum(vector: Column) -> Column:
    """Hash a fingerprint to 64 hex digits for comparison and grouping. The digest cannot be updated incrementally."""
    return sha2(vector.cast("string"), 256)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate paragraph-level Jaccard similarity from two fingerprints. Only identical fingerprints score 1."""

    def sign_lanes(vector: Column) -> Column:
        return F.slice(vector, UNIFORM_LANES + 1, SIGN_LANES)

    def squared_norm(vector: Column) -> Column:
        return aggregate(
            vector,
            lit(0.0),
            lambda acc, lane: acc + F.pow(least(lane, MODULUS - lane), 2),
        )

    # With r = |a - b|^2 / |a + b|^2, the Tanimoto coefficient a.b / (|a|^2 + |b|^2 - a.b) is (4 / (1 + 3r) - 1) / 3.
    ratio = try_divide(
        *(
            squared_norm(combine(sign_lanes(left), sign_lanes(right)))
            for combine in (delete, insert)
        )
    )
    estimate = greatest((4 / (1 + 3 * ratio) - 1) / 3, lit(0.0))
    return when(left == right, 1.0).otherwise(least(estimate, lit(1 - 1 / MODULUS)))


def sum_fingerprints(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum the ``fingerprint`` column per group, such as a shard or the whole corpus.

    Two tables have equal sums exactly when they contain the same paragraphs, regardless of order or document
    boundaries. Without grouping keys, an empty table sums to all zeros.
    """
    lane_col = temp_column_name()
    value_col = temp_column_name()
    exploded_df = df.select(*keys, posexplode("fingerprint").alias(lane_col, value_col))
    lane_sums_df = exploded_df.groupBy(*keys, lane_col).agg(
        (F.sum(value_col) % MODULUS).cast("int").alias(value_col)
    )
    sum_vector = sort_array(collect_list(struct(lane_col, value_col)))[value_col]
    zeros = array_repeat(lit(0), LANES)
    return lane_sums_df.groupBy(*keys).agg(
        when(count(lane_col) > 0, sum_vector).otherwise(zeros).alias("fingerprint")
    )


def _sum_paragraph_vectors(texts: pa.Array) -> pa.ListArray:
    lines_by_text = [
        list(filter(None, text.splitlines()))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    paragraphs = [paragraph for lines in lines_by_text for paragraph in lines]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(lines) for lines in lines_by_text]
    )
    sums = np.zeros((len(texts), LANES), np.uint16)
    for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        batch_slice = slice(start, start + _PARAGRAPHS_PER_BATCH)
        rows, offsets = np.unique(text_indices[batch_slice], return_index=True)
        sums[rows] += np.add.reduceat(
            _hash_paragraphs(paragraphs[batch_slice]), offsets, dtype=np.uint16
        )
    return pa.FixedSizeListArray.from_arrays(sums.ravel().astype(np.int32), LANES).cast(
        pa.list_(pa.int32())
    )


def _hash_paragraphs(paragraphs: Sequence[bytes]) -> np.ndarray:
    digest_bytes = b"".join(
        [hashlib.shake_128(paragraph).digest(_DIGEST_BYTES) for paragraph in paragraphs]
    )
    digests = np.frombuffer(digest_bytes, np.uint8).reshape(-1, _DIGEST_BYTES)
    signs = 2 * np.unpackbits(digests[:, 2 * UNIFORM_LANES :], axis=1).astype(
        np.uint16
    ) - np.uint16(1)
    return np.hstack([digests[:, : 2 * UNIFORM_LANES].view("<u2"), signs])
