"""Flat NumPy representations of text batches, with vectorized word and sliding-window hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This block size keeps a kernel's temporary arrays in the CPU cache.
BLOCK_BYTES = 2**18
# Per-row overhead added to the text length when sizing blocks.
_ROW_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Create a view of a numeric Arrow list array. Null lists become empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, aligned_values: np.ndarray) -> np.ndarray:
        """Compute per-row sums of an array aligned with ``values``."""
        totals = np.zeros(
            (len(self), *aligned_values.shape[1:]),
            np.result_type(aligned_values, np.int64),
        )
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            aligned_values, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def slice(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[row_indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[row_indices], lengths)], lengths
        )

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive row offsets into a single row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all pairs."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def block_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total size, excluding the last item, is at most ``target_size``."""
    return pairwise(
        run_offsets((np.cumsum(sizes, dtype=np.int64) - sizes) // target_size).tolist()
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def blocks(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slice a column into blocks of about ``target_bytes`` without splitting individual texts."""
    return (
        texts[start:stop]
        for start, stop in block_bounds(byte_lengths(texts) + _ROW_BYTES, target_bytes)
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice record batches into blocks of about ``target_bytes``, sized by the ``text`` column."""
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in block_bounds(
                byte_lengths(batch["text"]) + _ROW_BYTES, target_bytes
            )
        )


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a byte view of a string or binary column. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> RaggedArray:
    utf32_bytes = str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    return RaggedArray.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def classify_code_points(
    points: np.ndarray, classify_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a vectorized character function, such as ``np.strings.isalpha``, to code points."""
    alphabet = np.arange(int(points.max(initial=0)) + 1, dtype=np.uint32)
    return classify_fn(alphabet.view("U1")).take(points)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


class SpanHasher:
    """Compute polynomial hashes of arbitrary spans of an array. Equal spans have equal hashes, even across arrays."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values) + 1, _GOLDEN, np.uint64))
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * powers[:-1], out=self._prefixes[1:])
        self._rebase = powers[::-1] * np.uint64(pow(_GOLDEN, -len(values), 2**64))

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[stops] - self._prefixes[starts]) * self._rebase[starts]
        )

    def rolling(self, width: int) -> np.ndarray:
        """Return the rolling hash of each window of ``width`` values. Only the high bits are well mixed."""
        return (self._prefixes[width:] - self._prefixes[:-width]) * self._rebase[
            :-width
        ]


def token_spans(
    char_classes: np.ndarray, offsets: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Find runs of the same non-zero character class in each row. Return starts grouped by row, and flat stops."""
    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    in_token = char_classes.astype(bool, copy=False)
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    return (
        RaggedArray(starts, np.searchsorted(starts, offsets)),
        np.flatnonzero(is_boundary[1:] & in_token) + 1,
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    text_bytes = utf8_bytes(texts)
    is_whitespace = (text_bytes.values == 0x20) | (
        (text_bytes.values >= 0x09) & (text_bytes.values <= 0x0D)
    )
    starts, stops = token_spans(~is_whitespace, text_bytes.offsets)
    return RaggedArray(
        SpanHasher(text_bytes.values).between(starts.values, stops), starts.offsets
    )


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned values, preserving the input dtype."""
    num_windows = max(0, len(values) - width + 1)
    multiplier = np.uint64(_MIX_FIRST).astype(values.dtype)
    hashes = np.full(num_windows, width, values.dtype)
    for shift in range(width):
        hashes += values[shift : shift + num_windows]
        hashes *= multiplier
    return hashes


def valid_window_mask(rows: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` values does not cross a row boundary."""
    is_valid = np.ones(len(rows.values), bool)
    tail_lengths = np.minimum(rows.lengths, width - 1)
    is_valid[concat_ranges(rows.offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid


def ngram_hashes(rows: RaggedArray, width: int) -> RaggedArray:
    """Return the hashes of all n-grams of length ``width`` within each row."""
    hashes = sliding_hashes(rows.values, width)
    return RaggedArray.of_lengths(
        hashes[valid_window_mask(rows, width)[: len(hashes)]],
        np.maximum(rows.lengths - width + 1, 0),
    )


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable argsort of 64-bit hashes, several times faster than ``np.argsort``.

    NumPy sorts values much faster than it sorts indices, so each index is packed into the low bits of its hash.
    The result is nearly sorted, which makes the final exact sort cheap.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]
