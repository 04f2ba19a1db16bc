"""A naive Bayes classifier that predicts a listing's sector from its name and SIC code.

Words are hashed into a fixed number of features, so the model does not grow with the data and
scoring needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import (
    normalise_non_empty,
    normalise_columns,
    normalise_name,
)
from tickerloom.sinks.output import Release

NUM_FEATURES = 2**14
SMOOTHING = 0.5


def build_sector_examples(market_df: DataFrame) -> DataFrame:
    """Return one row per listing with its model inputs, `known_sector` and `split_name`.

    The train/test split is by company, to prevent label leakage between a company's listings.
    """
    columns = ("company_id", "company_name", "eqy_sic_code", "gics_sector_name")
    split = (
        F.when(F.isnull("known_sector"), "unlabelled")
        .when(F.right("company_id", F.lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    return (
        market_df.filter("global_id is not null")
        .groupBy(*normalise_columns("global_id"))
        .agg(*[F.min(normalise_non_empty(name)).alias(name) for name in columns])
        .withColumnRenamed("gics_sector_name", "known_sector")
        .withColumn("split_name", split)
    )


def _with_features(listings_df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(normalise_name("company_name"), F.lit(r"\S+"), 0)
    sic_token = F.array_compact(F.array(F.concat(F.lit("sic:"), "eqy_sic_code")))
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hasher.transform(
        listings_df.withColumn("tokens", F.concat(words, sic_token))
    )


@dataclass(frozen=True)
class SectorModel:
    """The sector labels and the fitted classifier, which is None if the training set was empty."""

    sectors: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "SectorModel":
        sectors = sorted(
            name for (name,) in train_df.select("known_sector").distinct().collect()
        )
        if not sectors:
            return cls([], None)
        label = F.array_position(F.lit(sectors), F.col("known_sector")) - 1
        labelled_df = _with_features(train_df).withColumn("label", label.cast("double"))
        return cls(sectors, NaiveBayes(smoothing=SMOOTHING).fit(labelled_df))

    def save(self, release: Release) -> None:
        release.facts["sectors"] = self.sectors
        if self.classifier:
            self.classifier.save(release.path("classifier"))

    @classmethod
    def load(cls, release: Release) -> "SectorModel":
        sectors = release.facts["sectors"]
        return cls(
            sectors,
            NaiveBayesModel.load(release.path("classifier")) if sectors else None,
        )

    def predict(self, listings_df: DataFrame) -> DataFrame:
        """Add `predicted_sector` and `confidence`, the predicted probability of that sector."""
        scored_df = listings_df
        sector = F.lit(None)
        confidence = F.lit(None)
        if self.classifier:
            scored_df = self.classifier.transform(_with_features(listings_df))
            sector = F.get(F.lit(self.sectors), F.col("prediction").cast("int"))
            confidence = F.array_max(vector_to_array(F.col("probability")))
        return scored_df.select(
            *listings_df.columns,
            sector.cast("string").alias("predicted_sector"),
            confidence.cast("double").alias("confidence"),
        )


def held_out_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if the split is empty."""
    is_correct = (F.col("predicted_sector") == F.col("known_sector")).cast("int")
    return (
        predictions_df.filter("split_name = 'test'").agg(F.avg(is_correct)).first()[0]
    )
