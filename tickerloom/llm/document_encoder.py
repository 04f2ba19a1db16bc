"""Encode documents to token ids that match the output of the tokenizers library.

The library takes about ten microseconds per word. With the common lowercasing BPE that uses an
end-of-word suffix, words are independent, so each distinct word is encoded once and ordinary words
take a vectorised fast path. Unusual words and all other tokenizers fall back to the library.
"""

import json
import unicodedata
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickerloom.llm import batches
from tickerloom.llm.vocabulary import encode_strings, load_tokenizer

# The normalizers and split pattern that a tokenizer's JSON must declare to use the fast path.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

LETTER, DIGIT, OTHER, UNUSUAL = range(4)
LONG_WORD_THRESHOLD = 64


def _has_independent_words(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    signature = [
        (step["type"], step.get("pattern"), step.get("add_prefix_space"))
        for step in steps
    ]
    return (
        signature
        == [("Split", {"Regex": SPLIT_PATTERN}, None), ("ByteLevel", None, False)]
        and (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and bool(config["model"].get("end_of_word_suffix"))
        and all(len(token["content"].split()) == 1 for token in config["added_tokens"])
    )


class BytePairMerger:
    """Vectorised byte-level BPE. Each pass applies the highest-priority merge in every pre-token."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        # Printable bytes map to themselves; the rest map to characters starting at U+0100.
        alphabet = sorted(ByteLevel.alphabet())
        placeholders = (symbol for symbol in alphabet if ord(symbol) > 255)
        symbols = [
            chr(byte) if chr(byte) in alphabet else next(placeholders)
            for byte in range(256)
        ]
        self._inner = np.array([vocabulary[symbol] for symbol in symbols])
        self._final = np.array(
            [vocabulary[s + model["end_of_word_suffix"]] for s in symbols]
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._size = max(vocabulary.values()) + 1
        self._ranks = pd.Index(
            [vocabulary[a] * self._size + vocabulary[b] for a, b in pairs]
        )
        self._merged = np.array([vocabulary[a + b] for a, b in pairs])

    def __call__(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = batches.get_byte_buffers(pre_tokens)
        symbols, ends = self._inner[data], offsets[1:] - 1
        symbols[ends] = self._final[data[ends]]
        positions = np.arange(len(data))
        sizes = np.diff(offsets)
        while len(sizes):
            active = symbols[positions]
            active_offsets = batches.sizes_to_offsets(sizes)
            ranks = self._ranks.get_indexer(active * self._size + np.roll(active, -1))
            ranks[active_offsets[1:] - 1] = -1
            ranks[ranks < 0] = len(self._merged)
            best = np.minimum.reduceat(
                ranks * len(active) + np.arange(len(active)), active_offsets[:-1]
            )
            has_merge = best < len(self._merged) * len(active)
            rank, merge_idx = np.divmod(best[has_merge], len(active))
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self._merged[rank],
                -1,
            )
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            sizes = sizes[has_merge] - 1
        return symbols[symbols >= 0], batches.sizes_to_offsets(symbols >= 0)[offsets]


class DocumentEncoder:
    """Encode texts using a tokenizer definition. Each worker builds its lookup tables lazily."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._by_word = _has_independent_words(config)
        self._openers = {
            "'",
            *(token["content"][0].lower() for token in config["added_tokens"]),
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    @cached_property
    def _merge(self) -> BytePairMerger:
        return BytePairMerger(json.loads(self._definition)["model"])

    @cached_property
    def _kinds(self) -> batches.CharacterClassifier:
        return batches.CharacterClassifier(self._kind)

    def _kind(self, character: str) -> int:
        """Classify a character. It is UNUSUAL if it may compose under normalisation, start a
        contraction or special token, or be treated differently across Unicode versions.
        """
        category = unicodedata.category(character)[0]
        lowered = pc.utf8_lower(character).as_py()
        if (
            category not in "LNPS"
            or unicodedata.name(character, "").startswith(
                ("HANGUL JUNG", "HANGUL JONG")
            )
            or lowered in self._openers
            or category != unicodedata.ucd_3_2_0.category(character)[0]
            or lowered != self._tokenizer.normalizer.normalize_str(character)
        ):
            return UNUSUAL
        return {"L": LETTER, "N": DIGIT}.get(category, OTHER)

    def _by_library(self, strings: pa.Array) -> pa.Array:
        token_ids = encode_strings(self._tokenizer, strings.tolist())
        return pa.array(
            [np.array(ids, "<u4").tobytes() for ids in token_ids], pa.large_binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, offsets = batches.to_code_points(words)
        char_classes = self._kinds(code_points)
        sizes = np.diff(offsets)
        unusual_counts = np.diff(
            batches.sizes_to_offsets(char_classes == UNUSUAL)[offsets]
        )
        needs_fallback = (unusual_counts > 0) | (sizes > LONG_WORD_THRESHOLD)
        char_classes = char_classes[np.repeat(~needs_fallback, sizes)]
        pre_tokens, word_offsets = batches.split_into_segments(
            pc.utf8_lower(words.filter(pa.array(~needs_fallback))),
            batches.sizes_to_offsets(sizes[~needs_fallback]),
            (char_classes[:-1] != char_classes[1:]) | (char_classes[1:] == DIGIT),
        )
        ids, offsets = self._merge(pre_tokens)
        fast_path_ids = batches.pack_token_ids(ids, offsets[word_offsets])
        all_ids = pa.concat_arrays(
            [fast_path_ids, self._by_library(words.filter(pa.array(needs_fallback)))]
        )
        positions = np.where(
            needs_fallback,
            len(fast_path_ids) + needs_fallback.cumsum(),
            (~needs_fallback).cumsum(),
        )
        return all_ids.take(positions - 1)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets, without adding special tokens."""
        if self._by_word:
            return batches.encode_segments(
                *batches.split_words(texts), self._encode_words
            )
        return batches.encode_segments(
            texts, np.arange(len(texts) + 1), self._by_library
        )
