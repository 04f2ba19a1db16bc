import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    generate_edge_case_texts,
    create_documents_df,
    generate_bmp_texts,
    generate_prose,
)
from tests.support import to_multiset
from tickerloom.llm.packing import pack_sequences, write_buckets
from tickerloom.llm.vocabulary import resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
END_TOKEN_ID = 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_concatenated_sequences_match_reference_tokenizer(spark, name):
    texts = [
        *generate_edge_case_texts(1500),
        *generate_bmp_texts(),
        generate_prose(1, 100_000),
        "ab" * 5000,
    ]
    sequences = pack_sequences(
        create_documents_df(spark, texts), resolve_tokenizer_path(name), END_TOKEN_ID
    ).collect()
    token_ids_by_doc = defaultdict(list)
    for sequence in sorted(sequences):
        assert sequence.start == len(token_ids_by_doc[sequence.doc_id])
        assert sequence.length == 2**sequence.bucket == len(sequence.ids) // 4 <= 2048
        assert sequence.ids_crc32 == zlib.crc32(sequence.ids)
        token_ids_by_doc[sequence.doc_id] += memoryview(sequence.ids).cast("I")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    expected = [
        [*e.ids, END_TOKEN_ID]
        for e in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert list(token_ids_by_doc.values()) == expected
    assert all(
        sequence.doc_tokens == len(expected[sequence.doc_id]) for sequence in sequences
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_splits_document_into_max_length_sequences_then_powers_of_two(spark):
    sequences_df = pack_sequences(
        create_documents_df(spark, ["a " * 20]),
        TOKENIZER_PATH,
        END_TOKEN_ID,
        max_length=8,
    )
    assert to_multiset(sequences_df, "start", "length") == to_multiset(
        [(0, 8), (8, 8), (16, 4), (20, 1)]
    )


def test_skewed_bucket_is_split_into_full_batches_regardless_of_partitioning(spark):
    docs = create_documents_df(spark, ["a b c"] * 200 + ["a"] * 20)
    results = [
        pack_sequences(
            docs.repartition(num_partitions),
            TOKENIZER_PATH,
            END_TOKEN_ID,
            max_length=4,
            batch_tokens=16,
            lanes=3,
        )
        for num_partitions in (1, 5)
    ]
    assert to_multiset(results[0]) == to_multiset(results[1])
    batches = to_multiset(results[0], "batch_id", "length")
    assert len(batches) == len({batch_id for batch_id, _ in batches})
    batch_size_counts = Counter(
        length * count for (_, length), count in batches.items()
    )
    assert (
        max(batch_size_counts) == 16
        and batch_size_counts.total() - batch_size_counts[16] <= 2 * 3
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    docs = create_documents_df(spark, [None, "", "a", "a"], [1, None, 2, 2])
    docs = docs.withColumns(
        dict.fromkeys(["start", "length", "cell", "ids"], F.lit("x"))
    )
    sequences_df = pack_sequences(docs, TOKENIZER_PATH, END_TOKEN_ID)
    assert to_multiset(sequences_df, "doc_id", "length") == to_multiset(
        [(1, 1), (None, 1), (2, 2), (2, 2)]
    )
    assert len(to_multiset(sequences_df, "sequence_id")) == 4


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_sequences(
            create_documents_df(spark, []), TOKENIZER_PATH, END_TOKEN_ID
        ).collect()
        == []
    )


def test_write_buckets_partitions_output_by_length(spark, tmp_path):
    write_buckets(
        pack_sequences(
            create_documents_df(spark, ["a b c d"]), TOKENIZER_PATH, END_TOKEN_ID
        ),
        str(tmp_path / "buckets"),
    )
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        "length=4",
        "length=1",
    }


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(
            create_documents_df(spark, []),
            TOKENIZER_PATH,
            END_TOKEN_ID,
            max_length=6,
            batch_tokens=12,
        )
