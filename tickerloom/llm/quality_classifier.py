"""Positive-unlabelled (PU) quality classifier, trained without negative examples.

The class prior (the fraction of good documents in the unlabelled data) is estimated by best bin
estimation on a positive-vs-unlabelled classifier (Garg et al., 2021). Given that prior, a linear
model minimises the non-negative PU risk (Kiryo et al., 2017).

Only the trusted documents are sampled. Features for all unlabelled documents are materialised once,
and each Newton iteration aggregates their loss and its derivatives on the executors.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import batches
from tickerloom.llm.merging import FAN_IN, Batches, tree_reduce, with_partition_id
from tickerloom.llm.newton import (
    QuadraticApproximation,
    logistic_loss,
    minimise,
    sigmoid,
    weighted_sum,
)
from tickerloom.llm.quality_features import WORD_HASH_BUCKETS, extract_text_features
from tickerloom.operators.joins import semi_join
from tickerloom.scratch import materialise_with_metrics

ACCEPT_THRESHOLD = 0.5
# Prevents a feature with near-zero variance in the trusted sample from dominating the others.
MIN_STD_DEV = 0.02
STORAGE_DTYPE = np.float16
FOLDS = (0, 1)

Arrays = Sequence[np.ndarray]


@dataclass(frozen=True)
class Basis:
    """Standardises text statistics against the trusted sample and adds a hinge term for each tail."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, trusted_features: np.ndarray) -> "Basis":
        return cls(
            trusted_features.mean(axis=0),
            trusted_features[:, :-WORD_HASH_BUCKETS].std(axis=0) + MIN_STD_DEV,
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        statistics, word_features = np.split(
            features - self.centre, [-WORD_HASH_BUCKETS], axis=1
        )
        scaled = np.arcsinh(statistics / self.spread)
        tails = np.maximum(scaled - 1, 0), np.maximum(-scaled - 1, 0)
        return np.column_stack(
            [np.ones(len(features), np.float32), scaled, *tails, word_features]
        )


class UnlabelledDataset(Protocol):
    """Unlabelled rows in two folds of the given `sizes`, accessed only through mean aggregates."""

    sizes: Sequence[int]

    def mean(
        self, mean_fn: Callable[[np.ndarray], Arrays], folds: Sequence[int]
    ) -> Arrays:
        """Average over all rows in `folds`; `mean_fn` computes the means for one feature matrix."""


def _serialise_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in extract_text_features(texts).astype(STORAGE_DTYPE)]
    )


def _deserialise_features(serialised: pa.Array) -> np.ndarray:
    values = batches.get_byte_buffers(serialised.cast(pa.large_binary()))[0].view(
        STORAGE_DTYPE
    )
    return values.reshape(len(serialised), -1).astype(np.float32)


def _sum_and_serialise(partials: Iterable[Arrays]) -> Batches:
    """Sum lists of arrays element-wise and yield one serialised row, or nothing for empty input."""
    partials, buffer = iter(partials), io.BytesIO()
    if first := next(partials, None):
        np.savez(
            buffer,
            *reduce(lambda acc, arrays: [*map(np.add, acc, arrays)], partials, first),
        )
        yield pa.record_batch({"sums": [buffer.getvalue()]})


def _deserialise_arrays(stream: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    rows = (row for batch in stream for row in batch["sums"].to_pylist())
    return (list(np.load(io.BytesIO(row)).values()) for row in rows)


@dataclass(frozen=True)
class SparkUnlabelledDataset:
    """An `UnlabelledDataset` backed by a materialised DataFrame of (fold, features)."""

    table: DataFrame
    sizes: Sequence[int]
    basis: Basis

    def mean(
        self, mean_fn: Callable[[np.ndarray], Arrays], folds: Sequence[int]
    ) -> Arrays:
        basis = self.basis
        total_rows = sum(self.sizes[fold] for fold in folds)

        def weighted_means(batch: pa.RecordBatch) -> Arrays:
            means = mean_fn(basis(_deserialise_features(batch["features"])))
            return [mean * (len(batch) / total_rows) for mean in means]

        features_df = self.table.filter(F.col("fold").isin(*folds)).select("features")
        partial_sums = features_df.mapInArrow(
            lambda stream: _sum_and_serialise(map(weighted_means, stream)),
            "sums binary",
        )
        reduced = tree_reduce(
            with_partition_id(partial_sums),
            features_df.rdd.getNumPartitions(),
            lambda stream: _sum_and_serialise(_deserialise_arrays(stream)),
            down_to=FAN_IN,
        )
        return [
            sum(parts)
            for parts in zip(*_deserialise_arrays(reduced.toArrow().to_batches()))
        ]


def _negative_label_loss(
    dataset: UnlabelledDataset, weights: np.ndarray, folds: Sequence[int]
) -> QuadraticApproximation:
    return QuadraticApproximation(
        *dataset.mean(partial(logistic_loss, weights=weights, label=0), folds)
    )


def estimate_prior(positive: np.ndarray, unlabelled: UnlabelledDataset) -> float:
    """Estimate the fraction of positives among the unlabelled rows from cross-fitted scores.

    Only positives score above a high enough threshold, so the ratio of the two samples' tail
    fractions equals the prior. The threshold is chosen to minimise that ratio's upper confidence
    bound. One standard error is then subtracted: overestimating the prior lets negatives pass as
    positives with no penalty, while a slight underestimate only makes the model less confident.
    """
    if len(positive) < len(FOLDS) or not all(unlabelled.sizes):
        return 1.0
    confidence_margin = sum(
        np.sqrt(np.log(40) / size) for size in (len(positive), sum(unlabelled.sizes))
    )

    def estimate_for_fold(fold: int) -> float:
        def discriminator_loss(weights: np.ndarray) -> list[QuadraticApproximation]:
            positive_loss = logistic_loss(positive[fold::2], weights, 1)
            return [
                weighted_sum(
                    (1, positive_loss),
                    (1, _negative_label_loss(unlabelled, weights, [fold])),
                )
            ]

        weights = minimise(discriminator_loss, positive.shape[1])
        thresholds = np.sort(positive[1 - fold :: 2] @ weights)

        def tail_fractions(features: np.ndarray) -> Arrays:
            return [
                1
                - np.searchsorted(np.sort(features @ weights), thresholds - 1e-9)
                / len(features)
            ]

        (positive_tail,) = tail_fractions(positive[1 - fold :: 2])
        (unlabelled_tail,) = unlabelled.mean(tail_fractions, [1 - fold])
        best = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
        std_error = np.sqrt(
            abs(unlabelled_tail[best] * (1 - unlabelled_tail[best]))
            / unlabelled.sizes[1 - fold]
        )
        return np.clip((unlabelled_tail[best] - std_error) / positive_tail[best], 0, 1)

    return float(np.mean([estimate_for_fold(fold) for fold in FOLDS]))


def minimise_pu_risk(
    positive: np.ndarray, unlabelled: UnlabelledDataset, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss.

    The negative-class risk is the unlabelled loss minus the positives' contribution. A value below
    zero indicates overfitting, so it is clamped to zero. The objective is therefore the maximum of
    two convex functions: the positive-class risk and the unbiased risk.
    """

    def risks(weights: np.ndarray) -> list[QuadraticApproximation]:
        positive_risk = weighted_sum((prior, logistic_loss(positive, weights, 1)))
        unlabelled_loss = _negative_label_loss(unlabelled, weights, FOLDS)
        negative_risk = weighted_sum(
            (1, unlabelled_loss), (-prior, logistic_loss(positive, weights, 0))
        )
        return [positive_risk, weighted_sum((1, positive_risk), (1, negative_risk))]

    return minimise(risks, positive.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Linear quality model. With no basis (no trusted data), every text scores 0.5 and is accepted."""

    basis: Basis | None = None
    weights: np.ndarray | None = None
    prior: float | None = None

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        logits = self.basis(extract_text_features(texts)) @ self.weights
        return pa.array(sigmoid(logits).round(9))

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null is scored as an empty string."""
        if self.basis is None:
            return F.lit(ACCEPT_THRESHOLD)
        return batches.make_text_udf(self._score_texts, "double")(text)


def _sample_trusted_features(
    features_df: DataFrame, trusted: DataFrame, max_rows: int
) -> pa.Array:
    """Collect the features of up to `max_rows` trusted documents, sampled by doc_id hash."""
    trusted_ids = semi_join(features_df.select("doc_id"), trusted, "doc_id").distinct()
    sampled_ids = trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    grouped = features_df.join(F.broadcast(sampled_ids), "doc_id").groupBy("doc_id")
    sample = (
        grouped.agg(F.min("features").alias("features")).toArrow().sort_by("doc_id")
    )
    return sample["features"].combine_chunks()


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    sample_rows: int = 10_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on documents (doc_id, text), using those with a doc_id in `trusted` as positives.

    At most `sample_rows` trusted documents are used, deduplicated by id and excluding null ids.
    Every row is used as unlabelled data, without truncation; null text is treated as empty.
    `prior` overrides the estimated fraction of good documents. If there are no trusted documents,
    for example with empty input, the model accepts everything.
    """
    features = batches.make_text_udf(_serialise_features, "binary")("text").alias(
        "features"
    )
    fold = F.pmod(F.hash("doc_id", "text"), F.lit(len(FOLDS))).alias("fold")
    features_df, fold_sizes = materialise_with_metrics(
        docs.select("doc_id", fold, features),
        *[F.count_if(F.col("fold") == n) for n in FOLDS],
    )
    sample = _sample_trusted_features(features_df, trusted, sample_rows)
    if not len(sample):
        return QualityModel()
    basis = Basis.of(_deserialise_features(sample))
    positive = basis(_deserialise_features(sample))
    unlabelled = SparkUnlabelledDataset(features_df, fold_sizes, basis)
    if prior is None:
        prior = estimate_prior(positive, unlabelled)
    return QualityModel(basis, minimise_pu_risk(positive, unlabelled, prior), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` and `predicted` (1 if score >= 0.5), overwriting existing columns of those names.

    Null text is scored as empty, long texts are not truncated, duplicate rows are each scored,
    and empty input returns no rows.
    """
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def filter_by_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_quality` predicts to be good, preserving the input schema."""
    return docs.filter(model.score(F.col("text")) >= ACCEPT_THRESHOLD)
