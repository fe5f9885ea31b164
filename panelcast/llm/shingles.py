"""Vectorised word shingling, MinHash signatures and pairwise intersection sizes for small groups of sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    RaggedArray,
    argsort_hashes,
    mix64,
    ngram_hashes,
    run_offsets,
    word_hashes,
)

SIGNATURE_LENGTH = 64
SKETCH_SCHEMA = "digest binary, size long, signature array<int>"

_MULTIPLIERS = mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)) | np.uint64(1)
_MATRIX_CELLS = 2**21


def shingle_sets(texts: pa.Array, words: int) -> RaggedArray:
    """Return the distinct 64-bit hashes of each text's shingles of ``words`` lowercased words.

    A shorter text is padded to a single shingle. A text with no words has no shingles.
    """
    tokens = word_hashes(pc.utf8_lower(texts))
    pad_lengths = np.where(tokens.lengths > 0, np.maximum(words - tokens.lengths, 0), 0)
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], pad_lengths), 0)
    shingles = ngram_hashes(
        RaggedArray.of_lengths(padded, tokens.lengths + pad_lengths), words
    )
    for row in shingles:
        row.sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return RaggedArray.of_lengths(
        mix64(shingles.values[is_first]), shingles.sums(is_first)
    )


def sketch(texts: pa.Array, words: int) -> pa.StructArray:
    """Return the 128-bit digest, size and MinHash signature of each text's shingle set."""
    sets = shingle_sets(texts, words)
    non_empty = np.flatnonzero(sets.lengths)
    starts = sets.offsets[non_empty]
    digests = np.zeros((len(sets), 2), np.uint64)
    signatures = np.zeros((len(sets), SIGNATURE_LENGTH), np.int32)
    digests[non_empty] = np.column_stack(
        [np.add.reduceat(part, starts) for part in (sets.values, mix64(sets.values))]
    )
    min_hashes = np.column_stack(
        [np.minimum.reduceat(sets.values * factor, starts) for factor in _MULTIPLIERS]
    )
    signatures[non_empty] = mix64(min_hashes).astype(np.int32)
    columns = {
        "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
        "size": sets.lengths,
        "signature": RaggedArray(
            signatures.ravel(), SIGNATURE_LENGTH * np.arange(len(sets) + 1)
        ).to_arrow(),
    }
    return pa.record_batch(columns).to_struct_array()


def jaccard_similarities(
    texts: pa.Array, other_texts: pa.Array, words: int
) -> np.ndarray:
    """Return the element-wise Jaccard similarity of two text arrays. Every text must contain at least one word."""
    left = shingle_sets(texts, words)
    right = shingle_sets(other_texts, words)
    overlaps = np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(left, right)]
    )
    return overlaps / (left.lengths + right.lengths - overlaps)


def intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes for sets of 64-bit values, using incidence matrix products.

    Only the off-diagonal entries are valid.
    """
    order = argsort_hashes(sets.values.view(np.uint64))
    postings = RaggedArray(sets.owners()[order], run_offsets(sets.values[order]))
    overlaps = np.full(
        (len(sets), len(sets)),
        np.count_nonzero(postings.lengths == len(sets)),
        np.float64,
    )
    postings = postings.take(
        np.flatnonzero((postings.lengths > 1) & (postings.lengths < len(sets)))
    )
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, len(postings), chunk_size):
        chunk = postings.slice(start, start + chunk_size)
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[chunk.owners(), chunk.values] = 1
        overlaps += incidence.T @ incidence
    return overlaps
