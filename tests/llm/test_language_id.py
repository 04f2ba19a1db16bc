from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, create_documents_df, generate_prose
from tests.support import to_multiset, create_df
from tickerloom.llm.language_id import (
    FEATURE_BITS,
    fit_language_model,
    fit_svm,
    identify_languages,
)

# Synthetic languages using real language codes; languages in a family share most syllables.
SYLLABLES = {
    "da": "sk en er de og til af hed",
    "no": "sk en er de og til av het",
    "sv": "sk en er de och till av het",
    "es": "la de que os ar ción ñ ll",
    "pt": "la de que os ar ção nh lh",
    "made-up": "zu xi qo wy",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    edge_cases = [
        (None, "da"),
        ("123", "digits"),
        (generate_prose(0), None),
        *[rows[0]] * 200,
    ]
    return fit_language_model(
        create_df(spark, LABELLED_SCHEMA, rows + edge_cases).repartition(3),
        per_language=30,
    )


def test_model_has_family_svms_followed_by_within_family_svms(model):
    assert model.families == [["da", "no", "sv"], ["es", "pt"], ["made-up"]]
    assert [len(svms) for svms in model.machines] == [3, 3, 1, 0]


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [
        generate_prose(1000 + n, 30, SYLLABLES[lang]) for n, lang in enumerate(labels)
    ]
    predictions_df = identify_languages(create_documents_df(spark, texts), model)
    assert (
        np.mean(np.array(collect_by_doc_id(predictions_df, "lang_pred")) == labels)
        >= 0.98
    )
    assert all(0 < score <= 1 for score in collect_by_doc_id(predictions_df, "score"))


def reference_prediction(model, text):
    counts = np.zeros(1 << FEATURE_BITS)
    padded = f" {text.lower()} "
    for start in range(len(padded)):
        ngram_hash = 0
        for character in padded[start : start + 3]:
            ngram_hash = (ngram_hash + ord(character)) * 2654435761 % 2**32
            counts[ngram_hash >> 32 - FEATURE_BITS] += 1

    def predict_one_vs_one(svms, num_classes):
        class_margins = [[] for _ in range(num_classes)]
        for (i, j), weights in zip(
            combinations(range(num_classes), 2), svms, strict=True
        ):
            margin = weights @ np.sqrt(counts / counts.sum())
            class_margins[i].append(margin)
            class_margins[j].append(-margin)
        scores = [
            (sum(m > 0 for m in margins), min(margins, default=np.inf))
            for margins in class_margins
        ]
        return scores.index(max(scores)), 0.5 + 0.5 * np.tanh(2 * max(scores)[1])

    family_idx, family_confidence = predict_one_vs_one(
        model.machines[0], len(model.families)
    )
    lang_idx, lang_confidence = predict_one_vs_one(
        model.machines[1 + family_idx], len(model.families[family_idx])
    )
    return model.families[family_idx][lang_idx], pytest.approx(
        family_confidence * lang_confidence, abs=1e-4
    )


def test_mixed_language_predictions_match_one_vs_one_reference(spark, model):
    mixed_syllables = [" ".join(pair) for pair in combinations(SYLLABLES.values(), 2)]
    texts = [
        generate_prose(n, 1 + n % 9, mixed_syllables[n % len(mixed_syllables)]).title()
        for n in range(120)
    ]
    actual = (
        identify_languages(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [reference_prediction(model, text) for text in texts]
    assert [(row.lang_pred, row.score) for row in actual] == expected


def test_long_text_is_classified_without_truncation(spark, model):
    text = generate_prose(1, 5000, SYLLABLES["es"]) + generate_prose(
        2, 500_000, SYLLABLES["sv"]
    )
    assert collect_by_doc_id(
        identify_languages(create_documents_df(spark, [text]), model), "lang_pred"
    ) == ["sv"]


def test_scores_are_independent_of_partitioning(spark, model):
    docs = create_documents_df(spark, ["og", "que", "", "zu"])
    results = [identify_languages(docs.repartition(n), model) for n in (1, 8)]
    assert collect_by_doc_id(results[0], "score") == pytest.approx(
        collect_by_doc_id(results[1], "score"), abs=1e-6
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark, model):
    docs = create_documents_df(
        spark, [None, "", "12 + 3", "zuxi qowy", "zuxi qowy"], [1, None, 3, 4, 4]
    )
    predictions_df = identify_languages(docs.withColumn("score", F.lit("x")), model)
    assert to_multiset(
        predictions_df.select("doc_id", "lang_pred", F.col("score") > 0)
    ) == to_multiset(
        [
            (1, "und", False),
            (None, "und", False),
            (3, "und", False),
            *[(4, "made-up", True)] * 2,
        ]
    )


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([("hej", "da")], "da")])
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    fitted_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, rows))
    assert collect_by_doc_id(
        identify_languages(create_documents_df(spark, ["hola"]), fitted_model),
        "lang_pred",
    ) == [expected]
    assert (
        identify_languages(create_documents_df(spark, []), fitted_model).collect() == []
    )


def test_svm_solver_converges_to_squared_hinge_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((40, 5), np.float32)
    labels = np.tile([1, -1], 20)
    weights = fit_svm(features, labels, tolerance=1e-4)
    hinge_losses = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * (hinge_losses * labels) @ features, abs=0.01)


def test_duplicate_and_letterless_rows_do_not_skew_training_sample(spark):
    rows = [
        ("en", "the house"),
        ("en", "with them"),
        ("de", "das haus"),
        ("de", "mit ihnen"),
    ]
    clean_df = spark.createDataFrame(rows, "lang string, text string")
    noise_df = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, 'de', 'en') as lang",
        "if(id % 2 = 0, 'das haus', string(id)) as text",
    )
    clean_model, noisy_model = (
        fit_language_model(df, per_language=5)
        for df in (clean_df, clean_df.union(noise_df))
    )
    assert noisy_model.families == [["de", "en"]]
    assert noisy_model.machines[1].tolist() == clean_model.machines[1].tolist()
