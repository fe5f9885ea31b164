"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has its own Bloom filter, and all filters share the same hash functions. Each slot stores one bit per
language, so the bitwise AND of an n-gram's slots is a bitmask of the languages that contain it. The predicted language
is the one with the highest hit rate after correcting for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from panelcast.llm.arrays import (
    RaggedArray,
    blocks,
    classify_code_points,
    code_points,
    ngram_hashes,
)
from panelcast.llm.frames import (
    stored,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# One odd multiplier per Bloom filter hash function.
_PROBE_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """A fitted language identification model. Bit ``b`` of ``planes[p, slot]`` belongs to language ``8 * p + b``."""

    languages: Sequence[str]
    orders: Sequence[int]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the predicted language, and ``score``, its n-gram hit rate corrected for false positives.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties are
        broken in favour of the language with the most training text.
        """
        return with_struct_fields(
            docs, make_text_udf(self._decide, "lang_pred string, score double")("text")
        )

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the corrected hit rate per text and language, and the n-gram count per text."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        for ngrams in hash_letter_ngrams(texts, self.orders):
            totals += ngrams.lengths
            probes, bin_offsets = (
                _probe_slots(ngrams.values, self.planes.shape[1]),
                ngrams.owners() * 256,
            )
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        ), totals

    def _decide(self, texts: pa.Array) -> pa.StructArray:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            hit_rates, totals = self.shares(texts)
            hit_rates = hit_rates.clip(0, 1)
            lang_ids = np.where(totals > 0, hit_rates.argmax(axis=1), lang_ids)
            scores = hit_rates.max(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 5),
    slot_bits: int = 22,
    min_rate: float = 1e-6,
    min_rate_ratio: float = 0.2,
) -> LanguageFilters:
    """Fit on ``text`` and ``lang``, ignoring rows with a null ``lang``. Empty input gives a model with no languages.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_rate`` and
    at least ``min_rate_ratio`` times its highest relative frequency in any language. The first threshold bounds the
    filter's fill ratio regardless of corpus size; the second excludes quotations from other languages. The model uses
    ``2 ** slot_bits`` bytes per eight languages. More than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    if min(orders) not in (2, 3):
        raise ValueError(
            "The lowest order must be 2 or 3, so that exactly the texts with a letter have n-grams"
        )
    counts = stored(_count_ngrams(docs, orders))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    top_languages = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(top_languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row["lang"] for row in top_languages]

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        is_set = np.zeros(2**slot_bits, bool)
        is_set[
            np.concatenate(
                _probe_slots(ngrams["gram"].to_numpy().view(np.uint32), len(is_set))
            )
        ] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(is_set).tobytes()]}
        )

    filters = (
        counts.join(broadcast(totals), "lang")
        .withColumn("rate", col("n") / col("total"))
        .filter(col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_rate_ratio * col("top_rate"))
        .select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, bits binary")
    )
    planes = np.zeros(((len(languages) + 7) // 8, 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language, packed in filters.collect():
        lang_id = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        planes[lang_id // 8] |= bits << (lang_id % 8)
        fill_ratios[lang_id] = bits.mean()
    return LanguageFilters(
        languages, orders, planes, fill_ratios ** len(_PROBE_MULTIPLIERS)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the rows whose predicted language scores above ``min_score``, without adding columns."""
    score_udf = make_text_udf(
        lambda texts: model._decide(texts).field("score"), "double"
    )
    return docs.filter(score_udf("text") > min_score)


def hash_letter_ngrams(texts: pa.Array, orders: Sequence[int]) -> list[RaggedArray]:
    """Return 32-bit n-gram hashes of the lowercased letters, with a single separator around each word."""
    chars = code_points(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    is_letter = classify_code_points(chars.values, np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[chars.offsets[:-1]] = True
    letters = RaggedArray.of_lengths(
        (chars.values * is_letter)[keep_mask], chars.sums(keep_mask)
    )
    return [ngram_hashes(letters, order) for order in orders]


def _probe_slots(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    hashes = hashes ^ (hashes >> 15)
    return [
        (hashes * np.uint32(multiplier)) >> (33 - n_slots.bit_length())
        for multiplier in _PROBE_MULTIPLIERS
    ]


def _count_ngrams(docs: DataFrame, orders: Sequence[int]) -> DataFrame:
    def count_block(texts: pa.Array) -> pa.Table:
        hashes = np.concatenate(
            [ngrams.values for ngrams in hash_letter_ngrams(texts, orders)]
        )
        hashes, counts = np.unique(hashes, return_counts=True)
        return pa.table({"gram": hashes.view(np.int32), "n": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                block_counts = pa.concat_tables(map(count_block, blocks(texts)))
                counts = block_counts.group_by("gram", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                columns = {
                    "lang": pa.repeat(language, len(counts)),
                    "gram": counts["gram"],
                    "n": counts["n_sum"],
                }
                yield from pa.table(columns).to_batches()

    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram int, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
