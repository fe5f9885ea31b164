"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), it skips resolved blocks and derives longest
common prefix (LCP) lengths from the iteration in which two rows first differ. This implementation uses prefix doubling
instead of advancing one symbol per iteration.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import RaggedArray, block_bounds

# With up to 2^16 suffixes, three ranks and a position fit in one 64-bit sort key.
SHARD_SYMBOLS = 60_000

_END_OF_SHARD, _END_OF_STRING, _FIRST_BYTE = range(3)
_SYMBOL_BITS = 9
_ROW_BITS = (63 - _SYMBOL_BITS) // 2


class MergedSuffixOrder(NamedTuple):
    """BWT row indices in merged order, with rows numbered consecutively across shards.

    ``common_prefix[i]`` is the last compared depth at which entries ``i`` and ``i - 1`` matched. It is a lower bound on
    their LCP length, and equals the full depth if and only if they match to that depth.
    """

    rows: np.ndarray
    common_prefix: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by sorting on increasingly long prefixes. The shard must end with its only 0."""
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    rank_bits = _SYMBOL_BITS
    prefix_len = 1
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[: max(0, size - shift)] |= ranks[shift:]
        keys = np.sort(keys << position_bits | positions)
        order = (keys & (2**position_bits - 1)).view(np.int64)
        prefixes = keys >> position_bits
        is_new_prefix = prefixes[1:] != prefixes[:-1]
        if is_new_prefix.all():
            return order
        ranks[order[1:]] = np.cumsum(is_new_prefix, dtype=np.uint64)
        rank_bits = position_bits
        prefix_len = ranks_per_key * prefix_len


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixOrder:
    """Merge the rows of several BWTs, ordering by their first ``depth`` (at least 2) symbols.

    Only the BWTs are read. Row order within a shard is preserved: each iteration merges the shards' sorted runs within
    each block of rows that are still tied.
    """
    offsets = np.cumsum([0, *map(len, transforms)])
    # Psi, the inverse of the last-to-first (LF) mapping, maps a row to the row of the suffix one symbol later.
    psi = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    first_column = np.concatenate(transforms)[psi]
    block_ids = first_column.astype(np.int64)
    jump = psi
    prefix_len = 1
    interleave = np.arange(len(psi))
    unresolved = np.arange(len(psi))
    common_prefix = np.zeros(len(psi), np.int32)
    for bit in f"{depth:b}"[1:]:
        rows = interleave[unresolved]
        keys = block_ids[rows] << _ROW_BITS | block_ids[jump[rows]]
        jump, prefix_len = jump[jump], 2 * prefix_len
        if bit == "1":
            keys = keys << _SYMBOL_BITS | first_column[jump[rows]]
            jump, prefix_len = psi[jump], prefix_len + 1
        order = np.argsort(keys, kind="stable")
        rows, keys = rows[order], keys[order]
        matches_prev = np.zeros(len(keys) + 1, bool)
        matches_prev[1:-1] = keys[1:] == keys[:-1]
        interleave[unresolved] = rows
        block_ids[rows] = np.maximum.accumulate(unresolved * ~matches_prev[:-1])
        common_prefix[unresolved.compress(matches_prev[:-1])] = prefix_len
        unresolved = unresolved.compress(matches_prev[:-1] | matches_prev[1:])
    return MergedSuffixOrder(interleave, common_prefix)


def count_window_occurrences(
    strings: RaggedArray,
    weights: np.ndarray,
    width: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> np.ndarray:
    """Count occurrences of the ``width``-byte window at each byte offset where the window fits within its string.

    String ``i`` is counted ``weights[i]`` times. Rows of the merged BWT that match to the full depth form an interval,
    and each row's count is the total weight of its interval.
    """
    symbols = np.insert(
        strings.values.astype(np.uint16) + _FIRST_BYTE,
        strings.offsets[1:],
        _END_OF_STRING,
    )
    offsets = strings.offsets + np.arange(len(strings) + 1)
    transforms, positions = [], []
    for start, stop in block_bounds(strings.lengths + 1, shard_symbols):
        shard = symbols[offsets[start] : offsets[stop]]
        shard[-1] = _END_OF_SHARD
        suffix_array = build_suffix_array(shard)
        transforms.append(shard[suffix_array - 1])
        positions.append(suffix_array + offsets[start])

    merged = merge_transforms(transforms, width)
    suffix_starts = np.concatenate(positions)[merged.rows]
    intervals = np.cumsum(merged.common_prefix < width)
    counts = np.empty(len(symbols), np.int64)
    counts[suffix_starts] = np.bincount(
        intervals, np.repeat(weights, strings.lengths + 1)[suffix_starts]
    )[intervals]
    return counts[symbols >= _FIRST_BYTE]
