"""Text features for the quality classifier: length, repetition, character classes and vocabulary."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm import batches

LOWER, UPPER, DIGIT, BLANK, PROSE_MARK, SYMBOL = CHARACTER_KINDS = range(6)
PROSE_PUNCTUATION = ".,;:?'\"()-"
WORD_HASH_BUCKETS = 256


def _kind(character: str) -> int:
    if character.isspace():
        return BLANK
    if character in PROSE_PUNCTUATION:
        return PROSE_MARK
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    return DIGIT if category[0] == "N" else SYMBOL


_CHAR_CLASSES = batches.CharacterClassifier(_kind)


def _bucket_frequencies(
    buckets: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.bincount(
        batches.offsets_to_row_indices(offsets) * width + buckets,
        minlength=len(sizes) * width,
    )
    return counts.reshape(-1, width) / np.maximum(sizes, 1)[:, None]


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    return (sizes - batches.count_distinct(hashes, offsets)) / np.maximum(sizes, 1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: statistics, then `WORD_HASH_BUCKETS` square-rooted word frequencies."""
    code_points, char_offsets = batches.to_code_points(texts)
    words, word_offsets = batches.split_words(texts)
    lines, line_offsets = batches.flatten_non_empty(pc.split_pattern(texts, "\n"))
    word_hashes = batches.hash_strings(words)
    n_chars, n_words, n_lines = map(np.diff, (char_offsets, word_offsets, line_offsets))
    columns = [
        np.log1p(n_words),
        np.log1p(n_chars / np.maximum(n_words, 1)),
        np.log1p(n_words / np.maximum(n_lines, 1)),
        _duplicate_ratio(word_hashes, word_offsets),
        _duplicate_ratio(*batches.hash_shingles(word_hashes, word_offsets, 3)),
        _duplicate_ratio(batches.hash_strings(lines), line_offsets),
        _bucket_frequencies(
            _CHAR_CLASSES(code_points), char_offsets, len(CHARACTER_KINDS)
        ),
        np.sqrt(
            _bucket_frequencies(
                (word_hashes % WORD_HASH_BUCKETS).astype(np.int64),
                word_offsets,
                WORD_HASH_BUCKETS,
            )
        ),
    ]
    return np.column_stack(columns).astype(np.float32)
