"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Counting takes one shuffle per order. Tasks pre-aggregate the highest-order counts in blocks and emit one packed row
per hash range, so a hot n-gram costs one record per block. The task that aggregates a range writes it as a sorted array
and emits the inputs for the next lower order: continuation counts for suffixes and successor statistics for contexts.
Scoring needs no shuffle; tasks memory-map the arrays and use binary search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from panelcast.folders import Location
from panelcast.llm.arrays import (
    RaggedArray,
    blocks,
    argsort_hashes,
    mix64,
    concat_ranges,
    run_offsets,
    iter_text_blocks,
    word_hashes,
)
from panelcast.llm.frames import make_text_udf, text_or_empty, with_struct_fields
from panelcast.llm.hash_tables import HashTable
from panelcast.workspace import get_scratch_dir

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BEGIN, _END = np.uint64(1), np.uint64(2)
_COUNT_BLOCK_BYTES = 2**23
_SCORE_BLOCK_BYTES = 2**22
_MAX_TASK_COUNT = 2**16

# Counter layout per n-gram: Kneser-Ney count, raw count and, as a context, the sum of its successors' counts and
# the number of successors with counts of 1, 2 and 3+. The highest order needs only the first counter.
_COUNT = 0
_OCCURRENCES = 1
_TOTAL = 2
_SUCCESSORS = slice(3, 6)
_COUNTERS = 6

_PACKET_SCHEMA = "shard int, size long, packed binary"
_PACKET_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "size": pa.int64(), "packed": pa.binary()}
)
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. ``tables[k]`` and ``discounts[k]`` apply to n-grams of order ``k + 1``."""

    tables: Sequence[HashTable]
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]

    @property
    def train_tokens(self) -> int:
        return self.empty_context[_OCCURRENCES]

    @property
    def vocabulary_size(self) -> int:
        return sum(self.empty_context[_SUCCESSORS])

    @classmethod
    def load(cls, folder: Location) -> KneserNeyModel:
        metadata = (folder / "model.json").read_json()
        tables = _make_ngram_tables(
            folder, len(metadata["discounts"]), metadata["shards"]
        )
        return cls(tables, metadata["discounts"], metadata["empty_context"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each text's log10 probability (``score``), ``perplexity``, token counts and a baseline score.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text has only
        the end token. ``n_known`` of the ``n_tokens`` were seen in training; the rest map to a single unknown word.
        ``base_score`` uses unigrams with add-one smoothing. A model trained on an empty corpus scores every text as 0.
        """
        return with_struct_fields(
            docs,
            make_text_udf(self._score_block, _SCORE_SCHEMA, _SCORE_BLOCK_BYTES)("text"),
        )

    def _score_block(self, texts: pa.Array) -> pa.StructArray:
        tokens, targets = _padded_tokens(texts, len(self.tables))
        positions = targets.values
        probability, context = (
            1 / (self.vocabulary_size + 1),
            np.array(self.empty_context)[:, None],
        )
        for order, (table, discounts) in enumerate(
            zip(self.tables, self.discounts), start=1
        ):
            counters = table.lookup(
                _ngram_keys([np.roll(tokens, lag) for lag in reversed(range(order))])
            )
            if order == 1:
                occurrences = counters[_OCCURRENCES, positions]
            counts = counters[_COUNT, positions]
            total = context[_TOTAL]
            backoff_mass = sum(
                discount * successors
                for discount, successors in zip(discounts, context[_SUCCESSORS])
            )
            mass = (
                counts
                - np.array([0, *discounts])[np.minimum(counts, 3)]
                + backoff_mass * probability
            )
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
            context = counters.take(positions - 1, axis=1)

        score = targets.sums(np.log10(probability))
        columns = {
            "n_tokens": targets.lengths,
            "n_known": targets.sums(occurrences > 0),
            "base_score": targets.sums(
                np.log10(
                    (occurrences + 1) / (self.train_tokens + self.vocabulary_size + 1)
                )
            ),
            "score": score,
            "perplexity": 10 ** (-score / targets.lengths),
        }
        return pa.record_batch(columns).to_struct_array()


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 2,
    folder: Location | None = None,
    shard_bytes: int = 2**23,
) -> KneserNeyModel:
    """Fit a model on all n-grams, including those in duplicate rows, and save it to a new ``folder``.

    The folder must be accessible to all executors and defaults to one in the application's scratch space. Each order
    gets one file per ``shard_bytes`` of text, which limits how much data a task aggregates.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    spark = docs.sparkSession
    texts_df = docs.select(text_or_empty().alias("text"))
    folder = folder or get_scratch_dir(spark).unique("kneser-ney")
    if folder.children():
        raise FileExistsError(f"{folder.path} is not empty")
    (n_bytes,) = texts_df.agg(F.sum(octet_length("text") + 1)).first()
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    tables = _make_ngram_tables(folder, order, n_shards)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _COUNT_BLOCK_BYTES):
            tokens, targets = _padded_tokens(block["text"], order)
            words = np.stack(
                [tokens[targets.values - lag] for lag in reversed(range(order))]
            )
            yield _NgramCounts.summed(
                words, np.ones((1, words.shape[1]), np.uint64)
            ).packets(tables[-1])

    packets_df = texts_df.mapInArrow(count_ngrams, _PACKET_SCHEMA)
    for table, lower_table in pairwise([*reversed(tables), None]):
        packets_df = _aggregate_and_write_counts(
            packets_df, table, lower_table, tables.index(table) + 1
        )
    packets_df.write.format("noop").mode("append").save()

    statistics = _count_statistics(spark, tables)
    *count_of_counts, total, occurrences = statistics[0]
    metadata = {
        "shards": n_shards,
        "discounts": [
            estimate_discounts(*order_stats[:4]) for order_stats in statistics
        ],
        "empty_context": [
            0,
            occurrences,
            total,
            count_of_counts[0],
            count_of_counts[1],
            sum(count_of_counts[2:]),
        ],
    }
    (folder / "model.json").commit_json(metadata)
    return KneserNeyModel.load(folder)


def estimate_discounts(*count_of_counts: int) -> Sequence[float]:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    y = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        k - (k + 1) * y * count_of_counts[k] / count_of_counts[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _NgramCounts(NamedTuple):
    """Distinct n-grams sorted by key, with one row of hashes per token position and one row per counter."""

    keys: np.ndarray
    words: np.ndarray
    counters: np.ndarray

    @classmethod
    def summed(cls, words: np.ndarray, counters: np.ndarray) -> _NgramCounts:
        keys = _ngram_keys(words)
        sort_indices = argsort_hashes(keys)
        starts = run_offsets(keys[sort_indices])[:-1]
        sums = np.stack(
            [
                np.add.reduceat(counter[sort_indices], starts, dtype=np.uint64)
                for counter in counters
            ]
        )
        return cls(
            keys[sort_indices[starts]], words.take(sort_indices[starts], axis=1), sums
        )

    @classmethod
    def of_packets(cls, packets: pa.Table, order: int, width: int) -> _NgramCounts:
        sizes = packets["size"].to_numpy()
        words = np.empty((order, sizes.sum()), np.uint64)
        counters = np.empty((width, sizes.sum(), 8), np.uint8)
        for stop, size, payload in zip(np.cumsum(sizes), sizes, packets["packed"]):
            if size:
                raw_bytes = np.frombuffer(
                    pa.decompress(
                        payload.as_buffer(), 8 * (order + width) * size, "zstd"
                    ),
                    "u1",
                )
                words[:, stop - size : stop] = (
                    raw_bytes[: 8 * order * size].view(np.uint64).reshape(order, size)
                )
                counters[:, stop - size : stop] = (
                    raw_bytes[8 * order * size :].reshape(width, 8, size).swapaxes(1, 2)
                )
        return cls.summed(words, counters.view(np.uint64)[:, :, 0])

    def packets(self, table: HashTable) -> pa.RecordBatch:
        """Serialize the counts into one compressed row per destination shard.

        To improve compression, n-grams are sorted by first word and counters are split into byte planes.
        """
        shards = table.shard_of(self.keys)
        codec = pa.Codec("zstd", 3)
        offsets, payloads = run_offsets(shards), []
        for start, stop in pairwise(offsets.tolist()):
            sort_indices = start + np.argsort(self.words[0, start:stop])
            byte_planes = (
                self.counters.take(sort_indices, axis=1)[:, :, None]
                .view(np.uint8)
                .swapaxes(1, 2)
            )
            payloads.append(
                codec.compress(
                    self.words.take(sort_indices, axis=1).tobytes()
                    + byte_planes.tobytes(),
                    asbytes=True,
                )
            )
        return pa.record_batch(
            [shards[offsets[:-1]], np.diff(offsets), payloads], _PACKET_ARROW_SCHEMA
        )

    def shortened(self) -> _NgramCounts:
        """Compute these n-grams' contributions to the suffix and context counters of the next lower order."""
        counts = self.counters[_COUNT]
        occurrences = self.counters[min(_OCCURRENCES, len(self.counters) - 1)]
        # N-grams at the start of a text have no preceding token, so they keep their raw counts.
        continuations = np.where(self.words[1] == _BEGIN, occurrences, 1)
        suffixes = _NgramCounts.summed(self.words[1:], [continuations, occurrences])
        contexts = _NgramCounts.summed(
            self.words[:-1], [counts, counts == 1, counts == 2, counts > 2]
        )
        counters = np.zeros(
            (_COUNTERS, len(suffixes.keys) + len(contexts.keys)), np.uint64
        )
        counters[:_TOTAL, : len(suffixes.keys)] = suffixes.counters
        counters[_TOTAL:, len(suffixes.keys) :] = contexts.counters
        return _NgramCounts.summed(
            np.hstack([suffixes.words, contexts.words]), counters
        )


def _aggregate_and_write_counts(
    packets_df: DataFrame, table: HashTable, lower_table: HashTable | None, order: int
) -> DataFrame:
    """Aggregate and write the n-gram counts for ``order``, and return the packets for ``lower_table``."""

    def reduce_shard(shard_packets: pa.Table) -> pa.Table:
        counts = _NgramCounts.of_packets(shard_packets, order, table.width)
        table.write(shard_packets["shard"][0].as_py(), counts.keys, counts.counters)
        return (
            pa.table(counts.shortened().packets(lower_table))
            if lower_table
            else shard_packets[:0]
        )

    # Add an empty packet per shard so that shards with no n-grams still get a file.
    empty_packets_df = packets_df.sparkSession.range(table.shards).selectExpr(
        "int(id)", "0L", "CAST(NULL AS binary)"
    )
    partitioned_df = packets_df.union(empty_packets_df).repartitionById(
        min(table.shards, _MAX_TASK_COUNT), "shard"
    )
    return partitioned_df.groupBy("shard").applyInArrow(reduce_shard, _PACKET_SCHEMA)


def _count_statistics(
    spark: SparkSession, tables: Sequence[HashTable]
) -> list[list[int]]:
    """Return each order's count-of-counts (1, 2, 3, 4 and 5+), followed by its total counts and occurrences."""
    columns = ["level", "n1", "n2", "n3", "n4", "more", "total", "occurrences"]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level, table in enumerate(tables):
                _, *counters = table.read(shard)
                count_of_counts = np.bincount(
                    np.minimum(counters[_COUNT], 5).astype(np.intp), minlength=6
                )[1:]
                sums = (
                    counters[_COUNT].sum(),
                    counters[min(_OCCURRENCES, table.width - 1)].sum(),
                )
                yield pa.record_batch(
                    [[int(value)] for value in (level, *count_of_counts, *sums)],
                    columns,
                )

    shard_stats_df = spark.range(tables[0].shards).mapInArrow(
        summarize_shards, ", ".join(f"{name} long" for name in columns)
    )
    return [
        order_stats
        for _, *order_stats in sorted(
            shard_stats_df.groupBy("level").sum(*columns[1:]).collect()
        )
    ]


def _make_ngram_tables(folder: Location, order: int, n_shards: int) -> list[HashTable]:
    orders = range(1, order + 1)
    return [
        HashTable(
            (folder / f"{n}-grams").uri(), n_shards, 1 if n == order else _COUNTERS
        )
        for n in orders
    ]


def _ngram_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    keys = np.uint64(0)
    for word in words:
        keys = mix64(keys + word)
    return keys


def _padded_tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, RaggedArray]:
    """Return token hashes and per-text target positions. Each text gets ``order - 1`` start tokens and an end token."""
    hashed_blocks = [word_hashes(pc.ascii_lower(block)) for block in blocks(texts)]
    n_words = np.concatenate([hashes.lengths for hashes in hashed_blocks])
    starts = np.cumsum(n_words + order) - n_words - 1
    tokens = np.full((n_words + order).sum(), _BEGIN)
    tokens[concat_ranges(starts, n_words)] = np.concatenate(
        [hashes.values for hashes in hashed_blocks]
    )
    tokens[starts + n_words] = _END
    return tokens, RaggedArray.of_lengths(
        concat_ranges(starts, n_words + 1), n_words + 1
    )
