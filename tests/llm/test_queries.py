"""Test the operators on the sample tables using their production parameters."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.test_quality_rules import COUNT_COLUMNS, reference_counts
from tests.llm.test_sanitisation import identifiers_by_hand
from tests.llm.test_simhash import reference_groups
from tests.llm.test_token_counts import reference_token_counts
from tests.support import to_multiset, get_sample_data_dir
from tickerloom.definitions import get_sql_definition
from tickerloom.llm import queries


@pytest.fixture(scope="module")
def data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data):
    return dict(
        spark.read.parquet(f"{data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.document_duplicate_groups]
)
def test_results_match_sql_definition(spark, data, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data}/{table}.parquet").create_view(table)
        expected = connection.sql(get_sql_definition(query.__name__))
        result_df = query(spark, data)
        assert result_df.columns == expected.columns and to_multiset(
            result_df
        ) == to_multiset(expected.fetchall())


def test_pii_digests_match_brute_force(spark, data, texts):
    rows = queries.sanitised_documents(spark, data).collect()
    assert len(rows) == len(texts) and any("generalised" in row.spans for row in rows)
    for row in rows:
        base_spans = [
            f"{kind}:{start}:{end}"
            for start, _, end, kind in identifiers_by_hand(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        assert identifiers_by_hand(row.text) == [] and (
            base_spans or row.text == texts[row.doc_id]
        )


def test_language_detection_accuracy_on_held_out_documents(spark, data):
    predictions_df = queries.document_languages(spark, data).filter("held_out")
    docs = queries.read_corpus_table(spark, data, "documents")
    assert (
        fraction_matching(predictions_df.join(docs, "doc_id"), "lang_pred = lang")
        >= 0.98
    )


def test_quality_classifier_recall_on_held_out_documents(spark, data):
    labels = queries.read_corpus_table(spark, data, "labels")
    scored_df = (
        queries.document_quality_scores(spark, data)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert fraction_matching(scored_df.filter("quality = 1"), "predicted = 1") >= 0.97
    assert fraction_matching(scored_df.filter("quality = 0"), "predicted = 0") >= 0.85


def test_sources_with_few_labels_use_only_base_rules(spark, data, texts):
    result_df = queries.document_quality_rules(spark, data)
    assert to_multiset(result_df, "doc_id", *COUNT_COLUMNS) == to_multiset(
        (n, *reference_counts(t)) for n, t in texts.items()
    )
    assert fraction_matching(result_df, "kept != base_failed") == 1


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    result_df = queries.document_quality_rules(spark, data_dir).filter(
        "not base_failed"
    )
    assert (
        fraction_matching(result_df.join(labels, "doc_id"), "int(kept) = quality")
        > 0.98
    )


def test_token_counts_match_reference_tokenizer(spark, data, texts):
    counts = zip(texts.items(), reference_token_counts(list(texts.values())))
    assert to_multiset(queries.document_token_counts(spark, data)) == to_multiset(
        (n, len(text.encode()), count, count > 512) for (n, text), count in counts
    )


def test_document_pieces_round_trip(spark, data, texts):
    assert to_multiset(queries.document_pieces(spark, data), "round_trip") == {
        (True,): len(texts)
    }


def test_every_token_is_packed(spark, data, texts):
    pieces_by_doc = queries.packed_documents(spark, data).groupBy(
        "doc_id", "doc_tokens"
    )
    fully_packed_df = pieces_by_doc.agg(F.sum("length").alias("packed")).selectExpr(
        "packed = doc_tokens"
    )
    assert to_multiset(fully_packed_df) == {(True,): len(texts)}


def test_fingerprint_groups_match_brute_force(spark, data, texts):
    expected = [
        (n, f"{fingerprint:016x}", min_id, n == min_id)
        for n, fingerprint, min_id in reference_groups(texts)
    ]
    assert to_multiset(queries.document_fingerprint_groups(spark, data)) == to_multiset(
        expected
    )
