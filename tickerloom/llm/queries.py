"""Queries that run the corpus operators with production parameters on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.gray_index import GrayIndex
from tickerloom.llm.language_id import fit_language_model, identify_languages
from tickerloom.llm.minhash import MinHashSimilarity
from tickerloom.llm.near_duplicates import find_near_duplicate_groups
from tickerloom.llm.packing import pack_sequences
from tickerloom.llm.personal_data import PII_TYPES
from tickerloom.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tickerloom.llm.quality_rules import apply_quality_rules
from tickerloom.llm.sanitisation import Sanitiser
from tickerloom.llm.sentence_pieces import encode_verified
from tickerloom.llm.simhash import group_by_simhash
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.top_k import is_finite, top_k
from tickerloom.llm.vocabulary import resolve_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

QUANTISATION_STEPS = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of the documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the training split with documents labelled 1 as positives; other labels are ignored."""
    return fit_quality_model(
        docs.filter(~held_out()), labels.filter(F.col("quality") == 1)
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents for training. Each chunk fills a whole sequence, so its offset is always 0."""
    chunks = pack_sequences(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    chunk_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
    ]
    return chunks.select(
        *chunk_columns, F.expr("0L as offset"), "bucket", "batch_id", "ids"
    )


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, spans and sanitised text."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    report = Sanitiser().report(read_corpus_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_TYPES
        ],
        F.sha2(format_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce("sanitised", F.lit("")).alias("text"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and flag whether it round-trips through decoding."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_verified(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) as n_pieces", "round_trip"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents above the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} as over_limit"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth id, find the quantised embeddings with the highest inner product."""
    quantised = F.transform(
        "embedding", lambda x: F.floor(QUANTISATION_STEPS * x.cast("double"))
    )
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .filter(is_finite(F.col("embedding")))
        .select("vec_id", quantised.alias("embedding"))
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List the chunks that packing splits each document into, with checksums of their tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_training_sequences(docs, tokenizer_dir).drop("ids")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the rules calibrated for its source."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(docs, labels)
    return results.select(
        "doc_id", *signal_columns, "base_failed", "kept", "broken_rules"
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", held_out(), "score", "predicted")


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose word bigram sets have Jaccard similarity >= 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, MinHashSimilarity(shingle_words=2, threshold=0.8)
    )


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word trigram SimHash fingerprints are within Hamming distance 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_by_simhash(docs, shingle_words=3, index=GrayIndex(radius=2))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
