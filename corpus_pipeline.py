"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir contains the quality labels. All stages but
the last preserve the input schema, including extra columns. Every stage handles empty input and
null or duplicate ids, and processes very long texts without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.minhash import MinHashSimilarity
from tickerloom.llm.near_duplicates import drop_near_duplicates
from tickerloom.llm.quality_classifier import filter_by_quality_score
from tickerloom.llm.quality_rules import filter_by_quality_rules
from tickerloom.llm.queries import (
    read_corpus_table,
    train_quality_model,
    build_training_sequences,
)
from tickerloom.llm.sanitisation import Sanitiser
from tickerloom.scratch import new_scratch_path, scratch_scope


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier; keep all if no document is trusted.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return filter_by_quality_score(docs, train_quality_model(docs, labels))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Keep duplicates."""
    return filter_by_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and one copy of any duplicate rows.

    Null and empty texts never match other documents, so they are kept.
    """
    return drop_near_duplicates(docs, MinHashSimilarity(shingle_words=5, threshold=0.8))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) and any text that reveals it.

    No rows are dropped. Rows without PII, including null and empty texts, are unchanged.
    """
    return Sanitiser().rewrite(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence; null text yields only the end token."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("personal_data", sanitise),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materialising each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
