import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, create_documents_df, generate_prose
from tests.support import to_multiset, create_df
from tickerloom.llm import merging
from tickerloom.llm.newton import WEIGHT_DECAY
from tickerloom.llm.quality_classifier import (
    estimate_prior,
    fit_quality_model,
    filter_by_quality_score,
    minimise_pu_risk,
    score_quality,
)
from tickerloom.llm.quality_features import extract_text_features


class InMemoryUnlabelledData:
    """In-memory unlabelled feature matrix, split into two folds of alternating rows."""

    def __init__(self, features):
        self.folds = features[::2], features[1::2]
        self.sizes = [len(fold) for fold in self.folds]

    def mean(self, metric_fn, folds):
        return metric_fn(np.vstack([self.folds[fold] for fold in folds]))


def is_good(n):
    return n % 10 >= 3


def web_text(n):
    """Generate a synthetic text; three in ten are deliberately corrupted, in one of three ways."""
    words = generate_prose(n, 60 + n % 200).split()
    corrupted_variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:4] * 30),
    ]
    return " ".join(words) if is_good(n) else corrupted_variants[n % 10]


def create_trusted_ids_df(spark, ids):
    return create_df(spark, "doc_id bigint", [(n,) for n in ids])


@pytest.fixture(scope="module")
def model(spark):
    trusted_df = create_trusted_ids_df(
        spark, [*filter(is_good, range(400)), 5, 5, None, 10**6]
    )
    return fit_quality_model(
        create_documents_df(spark, map(web_text, range(1500))),
        trusted_df,
        sample_rows=900,
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    holdout_ids = range(2000, 2400)
    predicted = collect_by_doc_id(
        score_quality(create_documents_df(spark, map(web_text, holdout_ids)), model),
        "predicted",
    )
    assert np.mean(np.array(predicted) == [is_good(n) for n in holdout_ids]) >= 0.98
    assert model.prior == pytest.approx(0.7, abs=0.06)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_prior_from_overlapping_classes(prior):
    rng = np.random.default_rng(0)
    positive, unlabelled = rng.normal(size=(2, 6000, 3)).astype(np.float32)
    unlabelled[rng.random(6000) > prior] += 2.5
    positive[:, 0] = unlabelled[:, 0] = 1
    assert estimate_prior(
        positive, InMemoryUnlabelledData(unlabelled)
    ) == pytest.approx(prior, abs=0.04)


@pytest.mark.parametrize(("prior", "clipped"), [(0.4, False), (0.8, True)])
def test_non_negative_pu_risk_is_no_worse_than_grid_search(prior, clipped):
    rng = np.random.default_rng(0)
    positive, unlabelled = np.ones((2, 300, 2))
    positive[:, 1] = rng.normal(1, 1, 300)
    unlabelled[:, 1] = rng.normal([1, 1, 1, -1, -1] * 60, 1)

    def compute_risks(weights):
        def logistic_loss(margins):
            return np.logaddexp(0, margins).mean(axis=0)

        negative_risk = logistic_loss(unlabelled @ weights) - prior * logistic_loss(
            positive @ weights
        )
        regularised_positive_risk = (
            prior * logistic_loss(-positive @ weights)
            + WEIGHT_DECAY * (weights**2).sum(axis=0) / 2
        )
        return regularised_positive_risk + np.maximum(negative_risk, 0), negative_risk

    grid = np.mgrid[-8:8:0.1, -8:8:0.1].reshape(2, -1)
    risk, negative_risk = compute_risks(
        minimise_pu_risk(positive, InMemoryUnlabelledData(unlabelled), prior)
    )
    assert (
        risk <= compute_risks(grid)[0].min() + 2e-4
        and (abs(negative_risk) < 1e-3) == clipped
    )


def test_fit_uses_all_unlabelled_rows_with_small_trusted_sample(spark, monkeypatch):
    monkeypatch.setattr(merging, "FAN_IN", 2)
    monkeypatch.setattr("tickerloom.llm.quality_classifier.FAN_IN", 2)
    texts = [web_text(n) for n in range(1200)]
    trusted_ids = [*filter(is_good, range(100))]
    docs = create_documents_df(spark, texts).repartition(7)
    model = fit_quality_model(
        docs, create_trusted_ids_df(spark, trusted_ids), len(trusted_ids), prior=0.7
    )
    features = model.basis(extract_text_features(pa.array(texts, pa.large_string())))
    expected_weights = minimise_pu_risk(
        features[trusted_ids], InMemoryUnlabelledData(features), 0.7
    )
    assert model.weights == pytest.approx(expected_weights, abs=0.02)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = create_documents_df(spark, [web_text(n) for n in range(600) if is_good(n)])
    assert (
        filter_by_quality_score(
            docs, fit_quality_model(docs, create_trusted_ids_df(spark, range(150)))
        ).count()
        == 420
    )


def test_long_text_is_scored_without_truncation(spark, model):
    text = web_text(3) + " " + " | ".join(generate_prose(1, 300_000).split())
    assert collect_by_doc_id(
        score_quality(create_documents_df(spark, [text]), model), "predicted"
    ) == [0]


def test_handles_nulls_duplicates_and_column_name_collisions(spark, model):
    docs = create_documents_df(
        spark, [None, "", web_text(3), web_text(3), web_text(0)], [0, 1, 2, 2, 3]
    )
    docs = docs.withColumn("score", F.lit("mine"))
    null_score, empty_score, good_score, duplicate_score, bad_score = collect_by_doc_id(
        score_quality(docs, model), "score"
    )
    assert (
        0 <= null_score == empty_score <= 1
        and bad_score < 0.5 <= good_score == duplicate_score
    )
    filtered_df = filter_by_quality_score(docs.filter("doc_id >= 2"), model)
    assert to_multiset(filtered_df, "doc_id", "score") == to_multiset([(2, "mine")] * 2)


@pytest.mark.parametrize("texts", [[], ["only"]])
@pytest.mark.parametrize("trusted", [[], [0]])
def test_keeps_all_documents_when_training_data_is_insufficient(spark, texts, trusted):
    docs = create_documents_df(spark, texts)
    assert to_multiset(
        filter_by_quality_score(
            docs, fit_quality_model(docs, create_trusted_ids_df(spark, trusted))
        )
    ) == to_multiset(docs)
