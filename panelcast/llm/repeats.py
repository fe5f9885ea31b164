"""Exact substring deduplication across a corpus, using merged Burrows-Wheeler transforms (BWTs).

Building a single BWT of the whole corpus would shuffle every suffix in each merge round. Instead, windows of
``min_bytes`` bytes are partitioned by content, so that identical windows end up in the same bounded-size merge:

1. A window's *anchor* is its minimizer: the lowest-hashing substring of one third of its length. Consecutive windows
   with the same anchor form a *passage*. If an anchor occurs once in the corpus, its windows are unique and its passage
   is never shuffled.
2. The remaining passages are shuffled by anchor. Oversized groups are split using longer anchors.
3. Each task builds BWTs for small shards of its passages and merges them (see ``bwt``). A window is repeated unless
   its interval in the merged BWT has weight 1.

Only unique windows are returned. Each has exactly one location, so duplicate passages can be shuffled as a single row
with a count, even if they occur in a third of the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
)

from panelcast.llm.arrays import (
    RaggedArray,
    SpanHasher,
    block_bounds,
    run_offsets,
    iter_text_blocks,
    token_spans,
    utf8_bytes,
    valid_window_mask,
)
from panelcast.llm.bwt import SHARD_SYMBOLS, count_window_occurrences
from panelcast.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_on_row_key,
    select_keyed_texts,
    map_groups,
    temp_column_name,
    stored,
    text_or_empty,
)
from panelcast.operators.frames import union_by_name, with_columns
from panelcast.operators.lookup import LookupTable

MAX_MIN_BYTES = 10_000

_MERGE_BYTES = 2 * SHARD_SYMBOLS
_CUTS_PER_ROUND = 6

# A run of consecutive windows, stored as the range [start, stop) of their starting byte offsets in the document.
_RUN_COLUMNS = (*ROW_KEY, "start", "stop")
_RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, stop long"


class _Passages(NamedTuple):
    """Runs of windows that share an anchor, as block offsets. ``leads`` holds each anchor's offset in its passage."""

    starts: np.ndarray
    stops: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, group_limit: int = 4096
) -> DataFrame:
    """Add ``removed``, the maximal byte ranges ``[start, stop)`` covered by repeated windows, and the ``kept`` bytes.

    A window of ``min_bytes`` UTF-8 bytes is repeated if it also occurs at another position in any row, including an
    overlapping position. Windows never span rows. All occurrences are removed, so duplicate rows lose their entire
    text. Null, empty and short texts are unaffected, and empty input gives empty output. ``group_limit`` caps the
    number of passages per anchor in a merge and does not affect the result.
    """

    def extract_repeats(texts: pa.Array, unique_edges: pa.Array) -> pa.Array:
        removed, kept = [], []
        for spans, segments in _split_at_repeats(texts, unique_edges, min_bytes):
            removed.append(spans)
            kept.append(b"".join(segments))
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        return pa.StructArray.from_arrays(
            [pa.array(removed, spans_type), pa.array(kept)], ["removed", "kept"]
        )

    extract_udf = arrow_udf(
        extract_repeats, "removed array<struct<start: long, stop: long>>, kept binary"
    )
    unique_runs = find_unique_windows(docs, min_bytes, group_limit)
    return join_on_row_key(
        docs,
        unique_runs,
        lambda matched: extract_udf(text_or_empty(), matched["edges"]),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, group_limit: int = 4096
) -> DataFrame:
    """Remove the ranges found by :func:`find_repeats` from ``text``, including partially covered characters.

    Rows left with only whitespace are dropped. Rows without repeats, including those with null text, are unchanged.
    """

    def strip_repeats(texts: pa.Array, unique_edges: pa.Array) -> pa.Array:
        splits = _split_at_repeats(texts, unique_edges, min_bytes)
        cleaned = [
            "".join(str(part, "utf-8", "ignore") for part in kept) if spans else None
            for spans, kept in splits
        ]
        return pa.array(cleaned, pa.string())

    strip_udf = arrow_udf(strip_repeats, "string").asNondeterministic()
    cleaned_col = temp_column_name()
    unique_runs = find_unique_windows(docs, min_bytes, group_limit)
    docs = join_on_row_key(
        docs,
        unique_runs,
        lambda matched: struct(
            strip_udf(text_or_empty(), matched["edges"]).alias(cleaned_col)
        ),
    )
    filtered_docs = docs.filter(
        col(cleaned_col).isNull() | col(cleaned_col).rlike(r"\S")
    )
    return filtered_docs.withColumn("text", coalesce(cleaned_col, "text")).drop(
        cleaned_col
    )


def find_unique_windows(docs: DataFrame, min_bytes: int, group_limit: int) -> DataFrame:
    """Return the sorted start and stop offsets (``edges``) of the runs of unique windows for each row key."""
    if not 2 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be between 2 and {MAX_MIN_BYTES}")
    texts = select_keyed_texts(docs).filter(octet_length("text") >= min_bytes)
    known_unique = stored(_runs_with_unique_anchors(texts, min_bytes))
    is_fully_unique = col("edges").eqNullSafe(
        array(lit(0), octet_length("text").cast("long") - min_bytes + 1)
    )
    candidates = texts.join(known_unique, list(ROW_KEY), "left").filter(
        ~is_fully_unique
    )
    passage_schema = (
        f"{_RUN_SCHEMA}, anchor long, copies long, lead long, passage binary"
    )
    passages = stored(
        candidates.mapInArrow(
            partial(_shared_passages, width=min_bytes), passage_schema
        )
    )
    bounded_groups = _split_oversized_groups(passages, min_bytes, group_limit)
    verified_unique = map_groups(
        bounded_groups, "anchor", partial(_unique_runs, width=min_bytes), _RUN_SCHEMA
    )
    edges = union_by_name(
        [
            known_unique,
            verified_unique.select(*ROW_KEY, array("start", "stop").alias("edges")),
        ]
    )
    return stored(
        edges.groupBy(*ROW_KEY).agg(
            sort_array(flatten(collect_list("edges"))).alias("edges")
        )
    )


def _runs_with_unique_anchors(texts: DataFrame, width: int) -> DataFrame:
    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            text = utf8_bytes(block["text"])
            passages = _find_passages(text, width)
            _, indices, counts = np.unique(
                passages.anchors, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                _build_passage_columns(block, text, passages, indices, counts)
            )

    partial_counts = texts.mapInArrow(
        count_anchors, f"{_RUN_SCHEMA}, anchor long, copies long"
    )
    unique = (
        _merge_duplicates(partial_counts, "anchor")
        .filter("copies = 1")
        .repartition(*ROW_KEY)
    )
    runs = unique.groupBy(*ROW_KEY).agg(
        collect_list("start").alias("starts"), collect_list("stop").alias("stops")
    )
    # Merge adjacent runs by dropping offsets that are both a stop and a start.
    edges = concat(array_except("starts", "stops"), array_except("stops", "starts"))
    return runs.select(*ROW_KEY, sort_array(edges).alias("edges"))


def _shared_passages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the passages with non-unique anchors, including their bytes, deduplicated and counted within each block."""
    for block in iter_text_blocks(batches):
        text = utf8_bytes(block["text"])
        edges = RaggedArray.of_lists(block["edges"])
        passages = _find_passages(text, width)
        edges_before = np.searchsorted(
            edges.values + text.offsets[edges.owners()], passages.starts, "right"
        )
        shared_indices = np.flatnonzero(edges_before % 2 == 0)
        _, first_indices, counts = np.unique(
            passages.contents[shared_indices], return_index=True, return_counts=True
        )
        # Preserve text order so that overlapping passages stay adjacent and compress well.
        indices = shared_indices[np.sort(first_indices)]
        counts = counts[np.argsort(first_indices)]
        data, bounds = text.values.tobytes(), zip(
            passages.starts[indices].tolist(), passages.stops[indices].tolist()
        )
        passage_bytes = pa.array(
            [data[start : stop + width - 1] for start, stop in bounds], pa.binary()
        )
        columns = _build_passage_columns(block, text, passages, indices, counts)
        yield pa.record_batch(
            {**columns, "lead": passages.leads[indices], "passage": passage_bytes}
        )


def _split_oversized_groups(
    passages: DataFrame, width: int, group_limit: int
) -> DataFrame:
    """Lengthen the anchors of oversized groups until each fits ``group_limit`` or its anchor spans the whole window."""
    bounded_groups = []
    band_size = _count_anchor_positions(width)
    while band_size > 1:
        hot_anchors = LookupTable.of(
            passages.groupBy("anchor").count().filter(col("count") > group_limit),
            ["anchor"],
        )
        if hot_anchors.table.isEmpty():
            return union_by_name([*bounded_groups, passages])
        with_counts = hot_anchors.attach_to(passages)
        bounded_groups.append(with_counts.filter("count IS NULL").drop("count"))
        deduplicated = _merge_duplicates(
            with_counts.filter("count IS NOT NULL"), "anchor", "lead", "passage"
        )
        band_size = math.ceil(band_size / _CUTS_PER_ROUND)
        passages = stored(_lengthen_anchors(deduplicated, width, band_size))
    return union_by_name(
        [*bounded_groups, _merge_duplicates(passages, "anchor", "lead", "passage")]
    )


def _lengthen_anchors(passages: DataFrame, width: int, band_size: int) -> DataFrame:
    """Split passages into anchor-aligned bands of ``band_size`` windows, each re-anchored on the bytes they share."""
    band_expr = f"explode(sequence((lead - (stop - start) + 1) div {band_size}, lead div {band_size}))"
    banded = with_columns(
        with_columns(passages, {"band": band_expr}),
        {"core": f"lead - band * {band_size}"},
    )
    bound_exprs = {
        "first": f"greatest(0, core - {band_size} + 1)",
        "last": "least(stop - start - 1, core)",
    }
    passage_exprs = {
        "anchor": f"xxhash64(anchor, band, substring(passage, int(core + 1), {width - band_size + 1}))",
        "passage": f"substring(passage, int(first + 1), int(last - first + {width}))",
        "lead": "core - first",
        "start": "start + first",
        "stop": "start + last + 1",
    }
    return with_columns(with_columns(banded, bound_exprs), passage_exprs).select(
        passages.columns
    )


def _merge_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys``, summing ``copies``. The resulting location is only valid when ``copies`` is 1."""
    return df.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in _RUN_COLUMNS),
    )


def _unique_runs(groups: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that occur exactly once, merging the BWTs of a few anchor groups at a time."""
    codes = groups["passage"].dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes, groups["copies"].to_numpy())
    groups = groups.take(np.unique(codes, return_index=True)[1])
    passages = utf8_bytes(groups["passage"])
    group_offsets = run_offsets(groups["anchor"].to_numpy())
    for group_start, group_stop in block_bounds(
        np.diff(passages.offsets[group_offsets]), _MERGE_BYTES
    ):
        start = group_offsets[group_start]
        stop = group_offsets[group_stop]
        chunk = passages.slice(start, stop)
        is_unique = (
            count_window_occurrences(chunk, counts[start:stop], width) == 1
        ) & valid_window_mask(chunk, width)
        starts, stops = token_spans(is_unique, chunk.offsets)
        locations = groups.select(_RUN_COLUMNS).take(start + starts.owners())
        shift = locations["start"].to_numpy() - chunk.offsets[starts.owners()]
        yield pa.record_batch(
            [*locations.select(ROW_KEY).columns, starts.values + shift, stops + shift],
            _RUN_COLUMNS,
        )


def _count_anchor_positions(width: int) -> int:
    return width - math.ceil(width / 3) + 1


def _find_passages(text: RaggedArray, width: int) -> _Passages:
    n_positions = _count_anchor_positions(width)
    hasher = SpanHasher(text.values)
    hashes = hasher.rolling(width - n_positions + 1)
    # Pack the position into the low bits so that the sliding minimum breaks ties by leftmost position.
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < n_positions:
        shift = min(span, n_positions - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span = span + shift
    anchor_positions = np.zeros(len(text.values), np.uint32)
    anchor_positions[: len(minima)] = minima
    run_starts, stops = token_spans(
        (anchor_positions + 1) * valid_window_mask(text, width), text.offsets
    )
    starts = run_starts.values
    pos = anchor_positions[run_starts.values]
    return _Passages(
        starts,
        stops,
        pos - starts,
        hashes[pos].view(np.int64),
        hasher.between(starts, stops + width - 1),
    )


def _build_passage_columns(
    block: pa.RecordBatch,
    text: RaggedArray,
    passages: _Passages,
    indices: np.ndarray,
    counts: np.ndarray,
) -> dict:
    row_indices = np.searchsorted(text.offsets, passages.starts[indices], "right") - 1
    return {
        **{name: block[name].take(row_indices) for name in ROW_KEY},
        "start": passages.starts[indices] - text.offsets[row_indices],
        "stop": passages.stops[indices] - text.offsets[row_indices],
        "anchor": passages.anchors[indices],
        "copies": counts,
    }


def _split_at_repeats(
    texts: pa.Array, unique_edges: pa.Array, width: int
) -> Iterator[tuple[list[tuple[int, int]], list[np.ndarray]]]:
    """For each text, yield the byte ranges covered by windows outside its unique runs, and the remaining segments."""
    for text, edges in zip(utf8_bytes(texts), RaggedArray.of_lists(unique_edges)):
        gaps, bounds = [0, *edges.tolist(), len(text) - width + 1], []
        for start, stop in zip(gaps[::2], gaps[1::2]):
            if start < stop and bounds and start <= bounds[-1]:
                bounds[-1] = stop + width - 1
            elif start < stop:
                bounds += [start, stop + width - 1]
        segments = [
            text[start:stop]
            for start, stop in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        ]
        yield list(zip(bounds[::2], bounds[1::2])), segments
