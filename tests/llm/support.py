"""Synthetic corpora and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ta ren mi os ul ke dor an vi su"

# Tokenizer edge cases, concatenated at random to build test texts.
EDGE_CASE_FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        " " * 19,
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\u2003",
        "\x85",
        "\x1c",
        "\0",
    ],
    *[
        "a",
        "the",
        "The",
        "aaaa",
        "ing",
        "É",
        "é",
        "e\u0301",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "\ufb01",
        "\ufeff",
    ],
    *[
        "'",
        "'s",
        "'ll",
        "1",
        "23",
        "½",
        "!",
        "...",
        "_",
        "-----",
        ";\r",
        "\u2581",
        "\U0010ffff",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</s>",
        "日本語",
        "😀",
        "\u1100\u1161",
        "한",
    ],
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


def generate_bmp_texts() -> list[str]:
    """Generate texts with each Unicode BMP character next to a letter, punctuation and a digit."""
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = [characters[i : i + 64] for i in range(0, len(characters), 64)]
    return ["".join(f"a{c}b {c}! 1{c} " for c in chunk) for chunk in chunks]


def generate_prose(
    seed: object, num_words: int = 120, syllables: str = SYLLABLES
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a three-partition DataFrame with one row per text; ids count from 0 by default."""
    id_text_pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by doc_id."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]
