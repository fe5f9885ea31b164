"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Documents and items are converted to templates (see ``templates``) and joined on their window hashes. Windows that match
at the same relative offset form an alignment. An alignment is accepted only if it fills the item's slots consistently:
values repeated in the item must also repeat in the document, and distinct values must remain distinct.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    expr,
    flatten,
    least,
    lit,
    nullif,
    size,
    sort_array,
    struct,
)

from panelcast.llm.arrays import (
    RaggedArray,
    concat_ranges,
    iter_text_blocks,
    valid_window_mask,
)
from panelcast.llm.frames import (
    NULL_ID,
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_on_row_key,
    select_keyed_texts,
    stored,
    with_temp_row_key,
)
from panelcast.llm.salting import salted_join
from panelcast.llm.templates import WORD, Canonicaliser, HashFilter, Template

_WINDOW_SCHEMA = f"{ROW_KEY_SCHEMA}, hash long, position int, width int, n_tokens int, slots array<long>"
_ITEM_COLUMNS = ("item_id", "item_hash", "item_tokens")


@dataclass(frozen=True)
class TemplateMatcher:
    """Matches documents against benchmark item templates.

    An item matches if consistent alignments cover at least ``min_tokens``, or a ``min_share`` fraction, of its tokens.

    Windows span ``window`` tokens and use placeholders only if at least ``min_words`` literal words remain. Items
    shorter than a window are matched in full. Null items never match, nor do items with fewer than ``min_words``
    tokens, which could match by chance. ``min_consistency`` is the minimum ratio of distinct slot values (on the side
    that has fewer) to distinct (item value, document value) pairs; a one-to-one substitution scores 1.

    The benchmark must have ``item_id`` and ``text`` columns and can be any size, since only fixed-size bitmaps are sent
    to every task. The window join is salted to handle skew from items that appear in a large fraction of documents.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_share: float = 0.6
    min_consistency: float = 0.75

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document row key and matched item, with ``coverage`` and a ``reparameterised`` flag."""
        items = select_keyed_texts(benchmark, "item_id").distinct()
        options = {
            "canonicaliser": Canonicaliser.of(items),
            "min_words": self.min_words,
        }
        item_windows = stored(
            items.mapInArrow(
                partial(_item_windows, **options, window=self.window), _WINDOW_SCHEMA
            )
        )
        widths = [
            width for (width,) in item_windows.select("width").distinct().collect()
        ]
        search = partial(
            _document_windows,
            **options,
            widths=widths,
            sought=HashFilter.of(item_windows.select("hash")),
        )
        doc_windows = stored(
            select_keyed_texts(docs).mapInArrow(search, _WINDOW_SCHEMA).distinct()
        )

        item_window_cols = (
            "item_id",
            "item_hash",
            "hash",
            "item_position",
            "item_width",
            "item_tokens",
            "item_slots",
        )
        alignments = (
            salted_join(
                doc_windows,
                item_windows.toDF(*item_window_cols),
                "hash",
                struct(*ROW_KEY),
            )
            .filter("width = item_width")
            .groupBy(*ROW_KEY, *_ITEM_COLUMNS, col("position") - col("item_position"))
            .agg(
                _collect_array_union(
                    expr("sequence(item_position, item_position + width - 1)")
                ).alias("covered"),
                _collect_array_union(arrays_zip("item_slots", "slots")).alias("fills"),
            )
        )
        n_distinct_values = least(
            *(
                size(array_distinct(side))
                for side in ("fills.item_slots", "fills.slots")
            )
        )
        is_changed = exists("fills", lambda pair: pair["item_slots"] != pair["slots"])
        return (
            alignments.filter(n_distinct_values >= self.min_consistency * size("fills"))
            .groupBy(*ROW_KEY, *_ITEM_COLUMNS)
            .agg(
                size(_collect_array_union(col("covered"))).alias("n_covered"),
                bool_or(is_changed).alias("reparameterised"),
            )
            .withColumn("coverage", col("n_covered") / col("item_tokens"))
            .filter(
                (col("n_covered") >= self.min_tokens)
                | (col("coverage") >= self.min_share)
            )
            .select(
                *ROW_KEY,
                nullif("item_id", lit(NULL_ID)).alias("item_id"),
                "coverage",
                "reparameterised",
            )
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, the sorted matching ``item_ids``, the maximum ``coverage`` and ``reparameterised``.

        Null and empty texts are never flagged, and an empty benchmark flags nothing. An item with a null id flags a
        document but is omitted from ``item_ids``. Duplicate rows get the same result, and duplicate items count once.
        """
        by_document = self.matches(docs, benchmark).groupBy(*ROW_KEY)
        match_summary = by_document.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )

        def build_result(summary: Column) -> Column:
            defaults = {
                "item_ids": array(),
                "coverage": lit(0.0),
                "reparameterised": lit(False),
            }
            details = (
                coalesce(summary[name], value).alias(name)
                for name, value in defaults.items()
            )
            return struct(summary.isNotNull().alias("contaminated"), *details)

        return join_on_row_key(docs, stored(match_summary), build_result)

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows that :meth:`flag` marks as contaminated and return the rest unchanged."""
        keyed_docs, key_cols = with_temp_row_key(docs)
        contaminated_keys = stored(
            self.matches(docs, benchmark).select(*ROW_KEY).distinct()
        )
        return keyed_docs.join(
            contaminated_keys.toDF(*key_cols), key_cols, "left_anti"
        ).drop(*key_cols)


def _item_windows(
    batches: Iterator[pa.RecordBatch],
    canonicaliser: Canonicaliser,
    min_words: int,
    window: int,
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        template = canonicaliser.apply(block["text"])
        widths = np.minimum(template.hashes.lengths, window)[template.hashes.owners()]
        for width in range(min_words, window + 1):
            hashes = template.window_hashes(width, min_words)
            yield _build_window_batch(
                block, template, hashes, widths[: len(hashes)] == width, width
            )


def _document_windows(
    batches: Iterator[pa.RecordBatch],
    canonicaliser: Canonicaliser,
    min_words: int,
    widths: Sequence[int],
    sought: HashFilter,
) -> Iterator[pa.RecordBatch]:
    """Yield only the document windows that pass the benchmark's hash filter, to keep the join small."""
    for block in iter_text_blocks(batches):
        template = canonicaliser.apply(block["text"])
        for width in widths:
            hashes = template.window_hashes(width, min_words)
            yield _build_window_batch(
                block, template, hashes, sought.admits(hashes), width
            )


def _build_window_batch(
    block: pa.RecordBatch,
    template: Template,
    hashes: np.ndarray,
    mask: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build a ``_WINDOW_SCHEMA`` batch from the windows selected by ``mask`` that do not cross a text boundary."""
    tokens = template.hashes
    starts = np.flatnonzero(mask & valid_window_mask(tokens, width)[: len(hashes)])
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    widths = np.full(len(starts), width)
    token_idx = RaggedArray.of_lengths(concat_ranges(starts, widths), widths)
    is_slot = template.types[token_idx.values] != WORD
    columns = {
        **{name: block[name].take(rows) for name in ROW_KEY},
        "hash": hashes[starts].view(np.int64),
        "position": (starts - tokens.offsets[rows]).astype(np.int32),
        "width": widths.astype(np.int32),
        "n_tokens": tokens.lengths[rows].astype(np.int32),
        "slots": RaggedArray.of_lengths(
            tokens.values[token_idx.values[is_slot]].view("i8"), token_idx.sums(is_slot)
        ).to_arrow(),
    }
    return pa.record_batch(columns)


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
