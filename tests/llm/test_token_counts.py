import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    generate_edge_case_texts,
    collect_by_doc_id,
    create_documents_df,
    generate_bmp_texts,
    generate_prose,
)
from tests.support import to_multiset, create_df, get_executed_plan
from tickerloom.llm.token_counts import count_tokens, find_frequent_pre_tokens
from tickerloom.llm.vocabulary import resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")


def reference_token_counts(texts):
    encodings = Tokenizer.from_file(str(TOKENIZER_PATH)).encode_batch(
        texts, add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@pytest.mark.parametrize("frequent", [None, [], [" the", "\n", "'s"]])
def test_counts_match_reference_tokenizer_for_any_lookup_table(spark, frequent):
    texts = [*generate_edge_case_texts(3000), generate_prose(1, 500)]
    counts_df = count_tokens(
        create_documents_df(spark, texts), TOKENIZER_PATH, frequent
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(texts)


def test_counts_match_reference_tokenizer_for_bmp_characters_and_long_texts(spark):
    texts = [
        *generate_bmp_texts(),
        generate_prose(2, 400_000),
        "a" * 100_000,
        " " * 100_000,
    ]
    counts_df = count_tokens(create_documents_df(spark, texts), TOKENIZER_PATH)
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(texts)


def test_handles_nulls_duplicates_and_column_name_conflicts(spark):
    docs = create_documents_df(
        spark, [None, "", "é", "é", "<|endoftext|>"], [1, None, 2, 2, 3]
    )
    counts_df = count_tokens(docs.withColumn("n_tokens", F.lit("old")), TOKENIZER_PATH)
    assert to_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == to_multiset(
        [(1, 0, 0), (None, 0, 0), (2, 2, 1), (2, 2, 1), (3, 13, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, []), TOKENIZER_PATH).collect() == []


def test_finds_most_frequent_pre_tokens_across_partitions(spark):
    docs = create_documents_df(
        spark, [f"x often often often sometimes sometimes {n}" for n in range(30)]
    )
    assert find_frequent_pre_tokens(docs, TOKENIZER_PATH, entries=2) == [
        " often",
        " sometimes",
    ]


def test_count_tokens_does_not_shuffle(spark):
    docs = create_df(spark, "text string", [("a b",)])
    assert "Exchange" not in get_executed_plan(count_tokens(docs, TOKENIZER_PATH))


def test_rejects_tokenizer_with_normaliser(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, ["a"]),
            resolve_tokenizer_path("word_bpe_49k.json"),
        )
