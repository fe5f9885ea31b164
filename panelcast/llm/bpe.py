"""Byte-pair encoding (BPE), vectorised with NumPy.

The distinct words in a batch of texts are stored in one flat symbol array. Each iteration merges the lowest-ranked pair
of every word at once. Ranks are looked up by binary search over the sorted keys of the merge table.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Regex, normalizers, pre_tokenizers

from panelcast.llm.arrays import RaggedArray, block_bounds, blocks, utf8_bytes
from panelcast.llm.frames import make_text_udf, with_struct_fields

# Words are deduplicated per block, so larger blocks avoid more repeated merge work.
_BLOCK_BYTES = 2**22
_IDS_PER_BATCH = 2**18
_NO_RANK = np.iinfo(np.int32).max
_CHUNK_END = "\n"

# The normalisers and pre-tokenizer pattern that a supported tokenizer config must specify.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merges: sorted pair keys, their ranks, and the merged token id for each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: np.ndarray) -> MergeTable:
        """Build the table from rows of (left, right, merged) token ids in rank order."""
        left, right, merged_ids = merges.T
        last_producer_rank = np.full(merges.max() + 1, -1)
        np.maximum.at(last_producer_rank, merged_ids, np.arange(len(merges)))
        # Merging all occurrences of a pair at once is equivalent to merging them sequentially only under this ordering.
        if (
            np.maximum(last_producer_rank[left], last_producer_rank[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "Every merge must rank after the merges that make its parts"
            )
        keys = left << 32 | right
        order = np.argsort(keys)
        return cls(keys[order], order.astype(np.int32), merged_ids.astype(np.int32))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.minimum(np.searchsorted(self.keys, pair_keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == pair_keys, self.ranks[indices], _NO_RANK)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Apply merges to non-empty words until none match. Finished words are dropped from the working arrays."""
        symbols = words.values.copy()
        lengths = words.lengths
        positions = np.arange(len(words.values))
        output = np.full(len(symbols), -1, np.int32)
        is_last = np.zeros(len(symbols), bool)
        is_last[words.offsets[1:] - 1] = True
        ranks = np.where(is_last, _NO_RANK, self.rank(symbols, np.roll(symbols, -1)))
        while len(symbols):
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths), lengths
            )
            is_active = min_ranks != _NO_RANK
            done = np.flatnonzero(~is_active)
            output[positions[done]] = symbols[done]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_idx], is_last[merge_idx] = (
                self.products[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            ranks[merge_idx], is_active[merge_idx + 1] = -1, False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            is_last = is_last[active]

            is_new = ranks < 0
            stale = np.flatnonzero((is_new | np.roll(is_new, -1)) & ~is_last)
            word_ends = np.flatnonzero(is_last)
            ranks[stale], ranks[word_ends] = (
                self.rank(symbols[stale], symbols[stale + 1]),
                _NO_RANK,
            )
            lengths = np.diff(word_ends, prepend=-1)
        return RaggedArray.of_lengths(output[output >= 0], words.sums(output >= 0))


@dataclass(frozen=True)
class WordTokenizer:
    """Byte-level BPE tokenizer that lowercases text, adds an end-of-word suffix and drops whitespace.

    Token ids and decoded text match the ``tokenizers`` library when special tokens are neither added nor skipped.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: Mapping[str, int]
    merges: MergeTable

    @classmethod
    def from_json(cls, spec: Mapping[str, Any]) -> WordTokenizer:
        """Build a tokenizer from a parsed ``tokenizers`` JSON file. Raise ``ValueError`` if it is unsupported."""
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_ids).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            byte_ids=np.array(
                [vocabulary[char] for char in _byte_alphabet()], np.int32
            ),
            last_byte_ids=np.array(
                [vocabulary[char + suffix] for char in _byte_alphabet()], np.int32
            ),
            special_ids=special_ids,
            merges=MergeTable.of(np.array(merges, np.int64)),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column. Null, empty or blank text has no tokens; special token strings map to their ids."""
        return docs.withColumn(
            "ids", make_text_udf(self.encode_block, "array<int>", _BLOCK_BYTES)("text")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded``, the space-separated tokens of ``ids``. Null arrays and null or unknown ids are skipped."""

        def decode_in_blocks(ids: pa.Array) -> pa.Array:
            bounds = block_bounds(ids.value_lengths().to_numpy() + 1, _IDS_PER_BATCH)
            return pa.concat_arrays(
                [self.decode_block(ids[start:stop]) for start, stop in bounds]
            )

        valid_ids = F.filter(
            "ids", lambda token_id: token_id.between(0, len(self.tokens) - 1)
        )
        return df.withColumn(
            "decoded",
            arrow_udf(decode_in_blocks, "string")(coalesce(valid_ids, array())),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, adding ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``.

        The checksums cover the ids as little-endian 32-bit integers and the decoded text as UTF-8. Consumers can use
        them to verify their own tokenizer against this one.
        """

        def round_trip_block(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_block(texts)
            rows = RaggedArray.of_lists(ids)
            columns = [
                rows.lengths,
                _sha256(rows),
                _sha256(utf8_bytes(self.decode_block(ids))),
                ids,
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_tokens", "ids_sha256", "decoded_sha256", "ids"]
            )

        schema = (
            "n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
        )
        return with_struct_fields(
            docs, make_text_udf(round_trip_block, schema, _BLOCK_BYTES)("text")
        )

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of texts. Tokens never span whitespace, so each distinct chunk is encoded only once."""
        chunks = pc.ascii_split_whitespace(texts)
        distinct = chunks.flatten().dictionary_encode()
        words = pa.array(self._split(distinct.dictionary.to_pylist()), pa.string())
        chunk_ends = np.flatnonzero(
            pc.equal(words, _CHUNK_END).to_numpy(zero_copy_only=False)
        )
        encoded_chunks = self._encode_words(words).joined(
            np.concatenate([[0], chunk_ends + 1])
        )
        return (
            encoded_chunks.take(distinct.indices.to_numpy())
            .joined(chunks.offsets.to_numpy())
            .to_arrow()
        )

    def decode_block(self, ids: pa.ListArray) -> pa.Array:
        rows = RaggedArray.of_lists(ids)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(rows.offsets, self.tokens.take(rows.values)),
            " ",
        )

    def _split(self, chunks: list[str]) -> list[str]:
        """Split chunks into special tokens and normalised words, with ``_CHUNK_END`` after each chunk."""
        special_pattern = (
            "|".join(map(regex.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        words = []
        for index, part in enumerate(
            regex.split(f"({special_pattern})", _CHUNK_END.join([*chunks, ""]))
        ):
            words += [part] if index % 2 else _normalised_words(part)
        return words

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        # Put the chunk delimiter and special tokens first in the dictionary so they can be excluded from merging.
        reserved = pa.array([_CHUNK_END, *self.special_ids])
        distinct = pa.concat_arrays([reserved, words]).dictionary_encode()
        parts = [
            RaggedArray(
                np.array(list(self.special_ids.values()), np.int32),
                np.array([0, *range(len(reserved))]),
            )
        ]
        for block in blocks(distinct.dictionary[len(reserved) :]):
            word_bytes = utf8_bytes(block)
            symbols = self.byte_ids[word_bytes.values]
            last_idx = word_bytes.offsets[1:] - 1
            symbols[last_idx] = self.last_byte_ids[word_bytes.values[last_idx]]
            parts.append(self.merges.apply(RaggedArray(symbols, word_bytes.offsets)))
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        encoded = RaggedArray.of_lengths(
            np.concatenate(values), np.concatenate(lengths)
        )
        return encoded.take(distinct.indices.to_numpy()[len(reserved) :])


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs (e.g. ``aaaa``), starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _normalised_words(text: str) -> list[str]:
    """NFC-normalise, lowercase and split text into words, preserving every ``_CHUNK_END``.

    Python and ``tokenizers`` use different Unicode versions, so the rare chunks containing a character that they may
    handle differently fall back to ``tokenizers``.
    """
    recent = set(
        filter(_is_recent_unicode, set(regex.findall(r"[^\x00-\u02ff]", text)))
    )
    segments = (
        groupby(regex.split(f"(?<={_CHUNK_END})", text), recent.isdisjoint)
        if recent
        else [(True, [text])]
    )
    pattern = f"{_CHUNK_END}|{_WORD_PATTERN}"
    words = []
    for is_compatible, segment in segments:
        part = "".join(segment)
        if not is_compatible:
            part = normalizers.Sequence(
                [normalizers.NFC(), normalizers.Lowercase()]
            ).normalize_str(part)
            splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            words += [word for word, _ in splitter.pre_tokenize_str(part)]
        else:
            # Match the library's per-character lowercasing, which never maps a capital sigma to its word-final form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words += regex.findall(pattern, part)
    return words


def _is_recent_unicode(character: str) -> bool:
    """Return whether the character is unassigned in Python's Unicode database or is a mark added after Unicode 3.2."""
    category = unicodedata.category(character)
    return (
        category == "Cn"
        or category[0] == "M"
        and unicodedata.ucd_3_2_0.category(character) == "Cn"
    )


def _sha256(rows: RaggedArray) -> pa.Array:
    return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Visible Latin-1 characters map to themselves, the rest to U+0100 onwards."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: Mapping[str, Any]) -> None:
    model, added = spec["model"], spec["added_tokens"]
    match (spec["pre_tokenizer"] or {}).get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            splits_words = pattern == _WORD_PATTERN
        case _:
            splits_words = False
    requirements = {
        "a BPE model with word ends": model["type"] == "BPE"
        and model.get("end_of_word_suffix"),
        "plain merging": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "NFC and lower case": (spec["normalizer"] or {}).get("normalizers")
        == _NORMALIZERS,
        "a split into byte-level words": splits_words,
        "no decoder": spec["decoder"] is None,
        "literal special tokens": not any(
            token["normalized"]
            or token["single_word"]
            or regex.search(r"\s", token["content"])
            for token in added
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"The tokenizer is not supported; it must have {', '.join(unmet)}"
        )
