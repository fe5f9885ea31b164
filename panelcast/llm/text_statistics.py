"""Language-agnostic character, word and line statistics that distinguish prose from low-quality text."""

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import (
    RaggedArray,
    SpanHasher,
    classify_code_points,
    code_points,
    token_spans,
)

# Punctuation expected in prose. Any other character that is not a letter, digit or whitespace counts as a symbol.
PROSE_MARKS = ".,;:'\"()-?‘’“”–—。，、"

_BLANK, _LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL = range(6)
_SHORT_WORD = 3


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name. All statistics are 0 for null or empty texts."""
    chars = code_points(texts)
    char_types = classify_code_points(chars.values, _classify_characters)
    hasher = SpanHasher(chars.values)
    word_starts, word_stops = token_spans(char_types != _BLANK, chars.offsets)
    line_starts, line_stops = token_spans(chars.values != ord("\n"), chars.offsets)
    words = RaggedArray(
        hasher.between(word_starts.values, word_stops), word_starts.offsets
    )
    lines = RaggedArray(
        hasher.between(line_starts.values, line_stops), line_starts.offsets
    )
    word_lengths = word_stops - word_starts.values
    return {
        "log_characters": np.log1p(chars.lengths),
        "upper_case_share": _row_means(chars, char_types == _UPPER),
        "digit_share": _row_means(chars, char_types == _DIGIT),
        "punctuation_share": _row_means(chars, char_types == _MARK),
        "symbol_share": _row_means(chars, char_types == _SYMBOL),
        "log_word_length": np.log1p(_row_means(words, word_lengths)),
        "short_word_share": _row_means(words, word_lengths <= _SHORT_WORD),
        "symbol_word_share": _row_means(
            words, char_types[word_starts.values] == _SYMBOL
        ),
        "stutter_share": _row_means(words, _equals_previous(words)),
        "repeated_word_share": _row_means(
            words, _equals_previous(_sort_within_rows(words))
        ),
        "repeated_line_share": _row_means(
            lines, _equals_previous(_sort_within_rows(lines))
        ),
    }


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    type_masks = {
        _BLANK: np.strings.isspace(characters),
        _UPPER: np.strings.isupper(characters),
        _LOWER: np.strings.isalpha(characters),
        _DIGIT: np.strings.isdigit(characters),
        _MARK: np.isin(characters.view(np.uint32), list(map(ord, PROSE_MARKS))),
    }
    return np.select(list(type_masks.values()), list(type_masks), _SYMBOL).astype(
        np.uint8
    )


def _row_means(rows: RaggedArray, values: np.ndarray) -> np.ndarray:
    return rows.sums(values) / np.maximum(rows.lengths, 1)


def _equals_previous(rows: RaggedArray) -> np.ndarray:
    is_repeat = rows.values == np.roll(rows.values, 1)
    is_repeat[rows.offsets[:-1][rows.lengths > 0]] = False
    return is_repeat


def _sort_within_rows(rows: RaggedArray) -> RaggedArray:
    return RaggedArray(np.concatenate([np.sort(row) for row in rows]), rows.offsets)
