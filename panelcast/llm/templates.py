"""Canonicalise texts into templates by replacing numbers, names and units with typed placeholders.

A token's type depends only on the token, not on its position, so a question keeps the same template when it is
embedded in a sentence or its case changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

from panelcast.llm.arrays import (
    RaggedArray,
    SpanHasher,
    classify_code_points,
    code_points,
    sliding_hashes,
    iter_text_blocks,
    token_spans,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Numbers commonly spelled out in questions.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"""

# Units of length, mass, volume, time, speed, currency and proportion.
UNIT_WORDS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
kilometre kilometres inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce
ounces oz pound pounds lb lbs ml liter liters litre litres gallon gallons cup cups second seconds minute minutes hour
hours day days week weeks month months year years mph kph cent cents dollar dollars euro euros yen rupee rupees percent
degree degrees"""

# Words that are never treated as names, even if a benchmark only uses them at the start of sentences.
SENTENCE_OPENERS = """a after all an and as at before but by calculate compute each every find for from given he her his
how i if in is it let of on she so solve suppose that the their then there these they this to we what when where which
while who why with you"""

_LETTER, _DIGIT = 1, 2
_LISTED_BITS = 20


@dataclass(frozen=True)
class HashFilter:
    """A fixed-size bitmap for membership tests on 64-bit hashes. It allows false positives but no false negatives."""

    words: np.ndarray
    bits: int

    @classmethod
    def of(cls, hashes: DataFrame, bits: int = 26) -> HashFilter:
        """Build a filter from a DataFrame of any size with a single column of type long."""
        bit_indices = hashes.select(
            shiftrightunsigned(hashes.columns[0], 64 - bits).alias("bit")
        )
        masks = (
            bit_indices.groupBy(expr("bit div 64"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        bitmap = np.zeros(2**bits // 64, np.int64)
        bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
        return cls(bitmap, bits)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> (64 - self.bits)).view(np.int64)
        return (self.words.take(bit_indices >> 6) >> (bit_indices & 63)) & 1 == 1


class Tokens(NamedTuple):
    """Words and numbers without punctuation. ``hashes`` ignore case."""

    hashes: RaggedArray
    is_numeral: np.ndarray
    is_capitalised: np.ndarray


class Template(NamedTuple):
    """Token hashes and token types for a batch of texts."""

    hashes: RaggedArray
    types: np.ndarray

    def window_hashes(self, width: int, min_words: int) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens, replacing numbers, names and units with placeholders.

        A window with fewer than ``min_words`` literal words would match almost anything, so its original tokens are
        hashed instead.
        """
        tokens = self.hashes.values
        is_word = self.types == WORD
        cumulative_words = np.concatenate([[0], np.cumsum(is_word)])
        is_specific = cumulative_words[width:] - cumulative_words[:-width] >= min_words
        canonical = sliding_hashes(np.where(is_word, tokens, self.types), width)
        return np.where(is_specific, canonical, sliding_hashes(tokens, width))


@dataclass(frozen=True)
class Canonicaliser:
    """Converts texts to templates, using a benchmark's capitalisation to distinguish names from ordinary words.

    A word is a name if it never appears in lowercase in the benchmark and is capitalised in either the benchmark or
    the input text.
    """

    lower_case: HashFilter
    capitalised: HashFilter

    @classmethod
    def of(cls, benchmark: DataFrame) -> Canonicaliser:
        def extract_word_casing(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                tokens = tokenise(block["text"])
                yield pa.record_batch(
                    {
                        "word": tokens.hashes.values.view(np.int64),
                        "capital": tokens.is_capitalised,
                    }
                )

        words = benchmark.select("text").mapInArrow(
            extract_word_casing, "word long, capital boolean"
        )
        return cls(
            *(
                HashFilter.of(words.filter(case).select("word"), 24)
                for case in ("NOT capital", "capital")
            )
        )

    def apply(self, texts: pa.Array) -> Template:
        tokens, (vocab, vocab_types, prefix_filter) = tokenise(texts), self._word_lists
        hashes = tokens.hashes.values
        is_name = (
            tokens.is_capitalised | self.capitalised.admits(hashes)
        ) & ~self.lower_case.admits(hashes)
        types = np.where(tokens.is_numeral, np.uint8(NUMBER), is_name * np.uint8(NAME))
        candidates = np.flatnonzero(
            prefix_filter.take((hashes >> (64 - _LISTED_BITS)).view(np.int64))
        )
        vocab_ids = np.searchsorted(vocab, hashes[candidates]) % len(vocab)
        types[candidates] = np.where(
            vocab[vocab_ids] == hashes[candidates],
            vocab_types[vocab_ids],
            types[candidates],
        )
        return Template(tokens.hashes, types)

    @cached_property
    def _word_lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the built-in vocabulary's sorted hashes, their types, and a prefix filter that avoids most lookups."""
        vocab = tokenise(pa.array([SENTENCE_OPENERS, NUMBER_WORDS, UNIT_WORDS])).hashes
        order = np.argsort(vocab.values)
        prefix_filter = np.zeros(2**_LISTED_BITS, bool)
        prefix_filter[vocab.values >> (64 - _LISTED_BITS)] = True
        return (
            vocab.values[order],
            np.repeat([WORD, NUMBER, UNIT], vocab.lengths)[order],
            prefix_filter,
        )


def tokenise(texts: pa.Array) -> Tokens:
    """Split texts into runs of letters and runs of digits. A period or comma between digits is part of the number."""
    texts = pc.replace_substring(texts, "ß", "ss")
    original = code_points(texts)
    lowered = code_points(pc.utf8_lower(texts)).values
    char_types = classify_code_points(
        lowered,
        lambda c: (
            _LETTER * np.strings.isalpha(c) + _DIGIT * np.strings.isdigit(c)
        ).astype("u1"),
    )
    is_separator = (lowered[1:-1] == ord(".")) | (lowered[1:-1] == ord(","))
    digit_separators = (
        np.flatnonzero(
            is_separator & (char_types[:-2] == _DIGIT) & (char_types[2:] == _DIGIT)
        )
        + 1
    )
    char_types[
        np.setdiff1d(digit_separators, [original.offsets, original.offsets - 1])
    ] = _DIGIT
    starts, stops = token_spans(char_types, original.offsets)
    return Tokens(
        RaggedArray(SpanHasher(lowered).between(starts.values, stops), starts.offsets),
        char_types[starts.values] == _DIGIT,
        original.values[starts.values] != lowered[starts.values],
    )
