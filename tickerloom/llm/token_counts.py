"""Exact token counts for a byte-level BPE tokenizer, using a two-tier map-side lookup.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Frequent
pre-tokens are looked up in a fixed-size broadcast table; the rest are encoded and cached per
worker. The only data shuffled is one fixed-size summary per task, used to select the table entries.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tickerloom.llm import batches
from tickerloom.llm.merging import tree_reduce, with_partition_id
from tickerloom.llm.vocabulary import encode_strings, load_tokenizer
from tickerloom.scratch import materialise_with_metrics

MAX_TABLE_ENTRIES = 1 << 16
MAX_ENTRY_BYTES = 32
MAX_CACHE_ENTRIES = 400_000

LETTER, NUMBER, OTHER, SPACE = range(4)

SUMMARY_SCHEMA = "pre_tokens array<string>, counts array<bigint>"


def _kind(character: str) -> int:
    """Classify a character with the tokenizer's regex, whose Unicode version may not be Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
    return next(
        (
            kind
            for kind, example in examples.items()
            if len(pre_tokenize(example + character)) == 1
        ),
        SPACE,
    )


_CHAR_CLASSES = batches.CharacterClassifier(_kind)


class PreTokenizer:
    """Vectorised pre-tokenizer that splits a batch of texts like the byte-level regex.

    An apostrophe stays attached to the following letters; the tokenizer splits them when encoding.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        split_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain = split_config.get("use_regex") and not split_config.get(
            "add_prefix_space"
        )
        has_match_flags = any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        if not is_plain or has_match_flags or config["normalizer"]:
            raise ValueError(
                "token counts need a plain byte-level tokenizer without a normalizer"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = "|".join(map(re.escape, special_tokens))

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the pre-tokens, their per-text offsets, and each text's special token count."""
        part_offsets = np.arange(len(texts) + 1)
        if self._specials:
            parts = pc.split_pattern_regex(texts, self._specials)
            texts = parts.values
            part_offsets = parts.offsets.to_numpy()
        code_points, offsets = batches.to_code_points(texts)
        char_classes = _CHAR_CLASSES(code_points)
        is_whitespace = char_classes == SPACE
        is_word_prefix = np.zeros(len(code_points), bool)
        is_word_prefix[:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
        is_word_prefix[offsets[offsets > 0] - 1] = False
        # Split off the last whitespace character before a word; a space is attached to the word.
        split_mask = (char_classes[:-1] != char_classes[1:]) | is_word_prefix[1:]
        split_mask &= ~(is_word_prefix[:-1] & (code_points[:-1] == ord(" ")))
        split_mask &= ~((code_points[:-1] == ord("'")) & (char_classes[1:] == LETTER))
        pre_tokens, offsets = batches.split_into_segments(texts, offsets, split_mask)
        return pre_tokens, offsets[part_offsets], np.diff(part_offsets) - 1


def _merge_top_counts(
    partial_counts: Iterable[list[pa.Array]], entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge (pre-tokens, counts) pairs into one row of the most frequent, in bounded memory."""
    schema = pa.schema({"pre_token": pa.string(), "count": pa.int64()})

    def aggregate_top_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("pre_token", use_threads=False)
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.select(schema.names).sort_by([("count", "descending")])[:entries]

    buffered = [schema.empty_table()]
    for counts in partial_counts:
        buffered.append(pa.table(counts, schema.names).cast(schema))
        if sum(map(len, buffered)) > 8 * entries:
            buffered = [aggregate_top_counts(buffered)]
    top_counts = aggregate_top_counts(buffered)
    row = [
        pa.ListArray.from_arrays([0, len(top_counts)], c.combine_chunks())
        for c in top_counts.columns
    ]
    yield pa.record_batch(row, ["pre_tokens", "counts"])


def find_frequent_pre_tokens(
    docs: DataFrame, tokenizer_path: str | Path, entries: int = MAX_TABLE_ENTRIES
) -> list[str]:
    """Approximate the `entries` most frequent short pre-tokens by tree-reducing task summaries."""
    pre_tokenizer = PreTokenizer(Path(tokenizer_path).read_text("utf-8"))

    def count_pre_tokens(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.Array]]:
        for batch in batch_iter:
            for _, texts in batches.iter_text_slices(batch["text"]):
                counts = pre_tokenizer(texts)[0].value_counts()
                byte_lengths = pc.binary_length(counts.field("values"))
                yield counts.filter(
                    pc.less_equal(byte_lengths, MAX_ENTRY_BYTES)
                ).flatten()

    def merge_summaries(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_top_counts(
            ([c.flatten() for c in batch.columns] for batch in batch_iter), entries
        )

    summaries_df = docs.select("text").mapInArrow(
        lambda batch_iter: _merge_top_counts(count_pre_tokens(batch_iter), entries),
        SUMMARY_SCHEMA,
    )
    materialised_df, (max_partition_id,) = materialise_with_metrics(
        with_partition_id(summaries_df), F.max("task")
    )
    merged_df = tree_reduce(
        materialised_df, (max_partition_id or 0) + 1, merge_summaries
    )
    return (
        merged_df.select("pre_tokens").toArrow()[0].combine_chunks().flatten().tolist()
    )


class TokenCountCache:
    """Per-worker cache of token counts for short pre-tokens.

    When full, it evicts the newest half, since frequent pre-tokens tend to be seen early.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._known: dict[str, int] = {}

    def __call__(self, pre_tokens: pa.Array) -> np.ndarray:
        dict_array = pre_tokens.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(
            map(self._known.get, distinct, repeat(0)), np.int32, len(distinct)
        )
        is_new = lengths == 0
        lengths[is_new] = [
            len(ids)
            for ids in encode_strings(self._tokenizer, distinct[is_new].tolist())
        ]
        is_new &= pc.binary_length(dict_array.dictionary).to_numpy() <= MAX_ENTRY_BYTES
        self._known.update(zip(distinct[is_new], lengths[is_new].tolist()))
        if len(self._known) > MAX_CACHE_ENTRIES:
            self._known = dict(islice(self._known.items(), MAX_CACHE_ENTRIES // 2))
        return lengths[dict_array.indices.to_numpy()]


class TokenCounter:
    """Counts tokens with a broadcast table of frequent pre-tokens and a per-worker fallback cache."""

    def __init__(self, tokenizer_json: str, frequent_pre_tokens: list[str]):
        self._definition = tokenizer_json
        self._split = PreTokenizer(tokenizer_json)
        self._frequent = pa.array(frequent_pre_tokens, pa.large_string())
        lengths = map(
            len, encode_strings(load_tokenizer(tokenizer_json), frequent_pre_tokens)
        )
        self._lengths = np.array([*lengths, 0], np.int32)

    @cached_property
    def _rare(self) -> TokenCountCache:
        return TokenCountCache(self._definition)

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, offsets, special_counts = self._split(texts)
        indices = pc.index_in(pre_tokens, self._frequent).fill_null(-1).to_numpy()
        lengths = self._lengths[indices]
        misses = np.flatnonzero(indices < 0)
        lengths[misses] = self._rare(pre_tokens.take(misses))
        return pa.array(
            np.diff(batches.sizes_to_offsets(lengths)[offsets]) + special_counts
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    frequent_pre_tokens: list[str] | None = None,
) -> DataFrame:
    """Add or replace the `n_bytes` and `n_tokens` columns, computed over the full `text`.

    A special token in the text counts as one token, and none are added. Null and empty texts count
    as 0, duplicate rows are each counted, and empty input gives empty output. `frequent_pre_tokens`
    only affects performance: pass an earlier result of `find_frequent_pre_tokens` to skip a scan.
    """
    if frequent_pre_tokens is None:
        frequent_pre_tokens = find_frequent_pre_tokens(docs, tokenizer_path)
    counter = TokenCounter(Path(tokenizer_path).read_text("utf-8"), frequent_pre_tokens)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    count_udf = batches.make_text_udf(
        lambda texts: broadcast_counter.value.count(texts), "bigint"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_udf("text")})
