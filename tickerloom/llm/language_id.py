"""Language identification by hierarchical classification.

Linear support vector machines (SVMs) over hashed character n-grams first predict the language
family. One-vs-one SVMs then vote on the language within that family. Each is trained on just its
two languages, so it learns only the features that distinguish closely related languages.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import batches
from tickerloom.operators.joins import lookup, spread
from tickerloom.scratch import materialise

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
FEATURE_BITS = 12
MAX_NGRAM_LENGTH = 3

# ISO 639-1 codes by language family. Any other label is a family of its own.
LANGUAGES_BY_FAMILY = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in LANGUAGES_BY_FAMILY.items()
    for code in codes.split()
}


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies, as a unit vector."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    code_points, offsets = batches.to_code_points(padded)
    row_bases = batches.offsets_to_row_indices(offsets) << FEATURE_BITS
    discard_bin = len(texts) << FEATURE_BITS
    counts = np.zeros(discard_bin + 1, np.float32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for lookahead in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[lookahead:]) * np.uint32(2654435761)
        bins = row_bases[: len(hashes)] + (hashes >> np.uint32(32 - FEATURE_BITS))
        for lag in range(1, lookahead + 1):
            bins[offsets[1:-1] - lag] = (
                discard_bin  # Discard n-grams that cross a text boundary.
            )
        counts += np.bincount(bins, minlength=discard_bin + 1)
    counts = counts[:discard_bin].reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 1.0, tolerance: float = 0.01
) -> np.ndarray:
    """Fit a class-balanced squared-hinge SVM by dual coordinate descent and return its weights.

    See Hsieh et al. (2008). `labels` are +1 or -1. The features are never negative, so they need
    no bias term.
    """
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge_terms = class_sizes / (cost * len(labels))
    hessian_diag = np.einsum("ij,ij->i", features, features) + ridge_terms
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    max_violation = math.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for i in rng.permutation(len(labels)):
            gradient = (
                labels[i] * (features[i] @ weights) - 1 + ridge_terms[i] * duals[i]
            )
            step = max(-gradient / hessian_diag[i], -duals[i])
            if step:
                duals[i] += step
                weights += np.float32(step * labels[i]) * features[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
    return weights


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, ...]:
    """Return each row's class with the most votes, and a confidence from its smallest margin.

    `weights` has one SVM per pair of classes, in lexicographic order.
    """
    margins = np.full((len(features), num_classes, num_classes), np.inf)
    first, second = np.triu_indices(num_classes, 1)
    margins[:, first, second] = features @ weights.T
    margins[:, second, first] = -margins[:, first, second]
    confidence = 0.5 + 0.5 * np.tanh(2 * margins.min(axis=2))
    predictions = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
    return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A two-level language classifier.

    `machines[0]` holds the SVM weights that separate the families, and `machines[1 + n]` those
    that separate the languages of family n.
    """

    families: list[list[str]]
    machines: list[np.ndarray]

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            family_ids, scores = _predict_one_vs_one(
                features, self.machines[0], len(self.families)
            )
            for family in np.unique(family_ids):
                mask = family_ids == family
                langs = np.array(self.families[family], object)
                lang_ids, confidence = _predict_one_vs_one(
                    features[mask], self.machines[1 + family], len(langs)
                )
                labels[mask], scores[mask] = langs[lang_ids], scores[mask] * confidence
        fields = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def _sample_training_data(labelled: DataFrame, per_language: int) -> DataFrame:
    """Sample up to `per_language` distinct texts of each language by hash, as (lang, text, place).

    Rows are downsampled before the shuffle, so a dominant language does not become a hot key. The
    sampling rate uses the distinct count, or heavy duplication could leave a language no samples.
    """
    is_valid = F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN)
    valid_rows = labelled.select("lang", "text").filter(is_valid)
    counts = materialise(
        valid_rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    )
    is_sampled = F.pmod(F.xxhash64("text"), F.col("texts")) < 2 * per_language
    distinct = (
        lookup(valid_rows, counts, "lang", "inner")
        .filter(is_sampled)
        .select("lang", "text")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.hash("text"), "text")
    )
    return materialise(
        distinct.withColumn("place", row_number).filter(F.col("place") <= per_language)
    )


def _fit_pairwise_svm(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("lang", "ascending"), ("place", "ascending")])
    slices = batches.iter_text_slices(
        rows["text"].cast(pa.large_string()).combine_chunks()
    )
    weights = fit_svm(
        np.vstack([_extract_features(texts) for _, texts in slices]),
        rows["sign"].to_numpy(),
    )
    return pa.table({"contest": rows["contest"][:1], "weights": [weights]})


def fit_language_model(
    labelled: DataFrame,
    per_language: int = 2000,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageModel:
    """Train a model on (text, lang), using at most `per_language` whole texts of each language.

    Rows with a null label or without a letter are skipped, and duplicates count once. Each SVM is
    trained in a task, on about `per_language` texts per class; only its weights are collected.
    """
    sample = _sample_training_data(labelled, per_language)
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(sample.select("lang").distinct().collect()):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    families = list(languages_by_family.values())
    class_sets = [
        families,
        *([[language] for language in family] for family in families),
    ]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    assignment_rows = [
        {
            "contest": pair_id,
            "sign": sign,
            "lang": lang,
            "quota": math.ceil(per_language / len(class_langs)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for sign, class_langs in zip((1, -1), pair)
        for lang in class_langs
    ]
    weights = np.zeros((len(class_pairs), 1 << FEATURE_BITS), np.float32)
    if assignment_rows:
        assignments = labelled.sparkSession.createDataFrame(
            pa.Table.from_pylist(assignment_rows)
        )
        examples = spread(
            sample.join(assignments, "lang").filter("place <= quota"), "contest"
        )
        schema = "contest bigint, weights array<float>"
        for row in (
            examples.groupBy("contest")
            .applyInArrow(_fit_pairwise_svm, schema)
            .collect()
        ):
            weights[row.contest] = row.weights
    end_offsets = np.cumsum([math.comb(len(classes), 2) for classes in class_sets])
    return LanguageModel(families, np.split(weights, end_offsets[:-1]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 for each whole `text`, without a shuffle.

    Existing columns with those names are replaced. A text that is null or has no letter is `und`
    with score 0, as is every text if the model has no languages. Ties are broken by margin, then by
    label order. Duplicate rows are each scored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "struct<lang_pred string, score double>"
    prediction = batches.make_text_udf(
        lambda texts: broadcast_model.value.predict(texts), return_type
    )("text")
    has_letter = F.col("text").rlike(LETTER_PATTERN)
    return docs.withColumns(
        {
            "lang_pred": F.when(has_letter, prediction["lang_pred"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )
