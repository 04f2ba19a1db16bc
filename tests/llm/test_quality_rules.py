import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
    split_on_whitespace,
)
from tests.support import to_multiset, create_df, get_executed_plan
from tickerloom.llm.quality_rules import (
    CANDIDATE_CUTOFFS,
    RULES,
    Calibration,
    apply_quality_rules,
    filter_by_quality_rules,
    max_allowed_rejections,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(seed, symbols_per_word):
    return " ".join(
        word + "#" * symbols_per_word for word in generate_prose(seed, 60).split()
    )


def get_keep_rates(spark, groups, calibration):
    """Return the fraction of documents kept for each (source, symbols per word, label, size) group."""
    doc_specs = [
        (i, *group) for i, (*group, size) in enumerate(groups) for _ in range(size)
    ]
    rows = [
        (n, make_text_with_symbols(n, spec[2]), spec[1])
        for n, spec in enumerate(doc_specs)
    ]
    docs = create_df(spark, "doc_id bigint, text string, source string", rows)
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, spec[3]) for n, spec in enumerate(doc_specs)]
    )
    kept_flags = collect_by_doc_id(
        apply_quality_rules(docs, labels, calibration=calibration), "kept"
    )
    kept_counts = Counter(
        spec[0] for spec, is_kept in zip(doc_specs, kept_flags, strict=True) if is_kept
    )
    return [kept_counts[i] / group[-1] for i, group in enumerate(groups)]


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "c",
        "é😀",
        "<#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(500)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 100_000) * 2,
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, texts), create_df(spark, LABELS_SCHEMA, [])
    )
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    failed_flags = [row[1] < 50 or 100 * row[5] > 50 * row[1] for row in expected]
    assert to_multiset(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    ) == to_multiset(
        (*row, failed, not failed) for row, failed in zip(expected, failed_flags)
    )


def test_binomial_bound_is_exact(spark):
    def reference_bound(n, p=Fraction(1, 50)):
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n // 50 + 1))
        return sum(cdf <= Fraction(1, 100) for cdf in accumulate(pmf)) - 1

    sample_sizes = [0, 1, 227, 228, 500, 3000]
    trials_df = create_df(
        spark, "doc_id bigint", [(n,) for n in [*sample_sizes, 10**6]]
    )
    bounds_df = trials_df.withColumn(
        "k", max_allowed_rejections(F.col("doc_id"), 0.02, 0.01)
    )
    *small_bounds, large_bound = collect_by_doc_id(bounds_df, "k")
    assert small_bounds == [reference_bound(n) for n in sample_sizes] and small_bounds[
        2:4
    ] == [-1, 0]
    assert abs(large_bound - (20_000 - 2.326 * 140)) < 3


def test_cutoffs_are_calibrated_on_each_stratums_own_labels(shuffling_spark):
    groups = [
        *[("prose", 0, 1, 200), ("prose", 2, 0, 20)],
        *[("code", 2, 1, 200), ("code", 12, 0, 20)],
        *[("", 1, 1, 30), (None, 1, 1, 30), (None, 4, 0, 20)],
        *[
            ("few labels", 5, 1, 30),
            ("few labels", 12, 0, 20),
            ("unlabelled", 12, None, 5),
        ],
    ]
    calibration = Calibration(false_rejection=0.25)
    assert get_keep_rates(shuffling_spark, groups, calibration) == [
        1,
        0,
        1,
        0,
        1,
        1,
        0,
        1,
        1,
        1,
    ]


def test_significance_level_is_corrected_for_number_of_strata(spark):
    calibration = Calibration(false_rejection=0.25)
    single_stratum = [("a", 0, 1, 34), ("a", 3, 0, 10)]
    assert get_keep_rates(spark, single_stratum, calibration) == [1, 0]
    assert get_keep_rates(spark, [*single_stratum, ("b", 0, 1, 34)], calibration) == [
        1,
        1,
        1,
    ]


def test_duplicate_rows_do_not_inflate_sample_size(spark):
    docs = create_documents_df(
        spark,
        [*[generate_prose(0)] * 200, make_text_with_symbols(1, 3)],
        [*[0] * 200, 1],
    )
    assert to_multiset(
        apply_quality_rules(docs, create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0)])),
        "kept",
    ) == {(True,): 201}


def reference_cutoff(good_ratios, bad_ratios, rate, alpha, loss_weight):
    """Return the best-scoring cutoff for one rule among the candidates that pass the joint test."""
    candidates, n = [(0, math.inf)], len(good_ratios)
    for cutoff in CANDIDATE_CUTOFFS:
        good_rejected, bad_rejected = (
            sum(ratio > cutoff for ratio in ratios)
            for ratios in (good_ratios, bad_ratios)
        )
        lower_tail = range(min(len(RULES) * (good_rejected + 1), n + 1))
        if (
            sum(math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in lower_tail)
            <= alpha
        ):
            candidates.append((bad_rejected - loss_weight * good_rejected, cutoff))
    return max(candidates)[1]


def test_cutoffs_match_brute_force_and_bound_false_rejections_on_held_out_documents(
    spark,
):
    rng, rows, good_ids = random.Random(0), [], set()
    for n in range(6000):
        is_good = rng.random() < 0.5
        noise_level = 1 + n % 4
        mean_length = noise_level * (3 if is_good else 10)
        noise = [char * int(rng.expovariate(1 / mean_length)) for char in "#A1"]
        rows.append(
            (n, " ".join([generate_prose(n, 55), *noise]), f"source {noise_level}")
        )
        good_ids |= {n} if is_good else set()
    docs = create_df(
        spark, "doc_id bigint, text string, source string", rows
    ).repartition(4)
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, int(n in good_ids)) for n in range(2400)]
    )
    results = apply_quality_rules(
        docs, labels, "source", Calibration(0.2, loss_weight=1)
    ).collect()
    for source in range(4):
        stratum = {
            row.doc_id: (
                row.kept,
                [
                    row[numerator] / row[denominator]
                    for numerator, denominator in RULES.values()
                ],
            )
            for row in results
            if row.doc_id % 4 == source
        }
        ratios_by_label = [
            [stratum[n][1] for n in stratum if n < 2400 and (n in good_ids) == label]
            for label in (1, 0)
        ]
        ratios_by_rule = zip(*(zip(*label_ratios) for label_ratios in ratios_by_label))
        cutoffs = [
            reference_cutoff(*ratios, 0.2, 0.05 / 4, 1) for ratios in ratios_by_rule
        ]
        assert all(
            kept == all(map(float.__le__, ratios, cutoffs))
            for kept, ratios in stratum.values()
        )
        held_out_flags = [stratum[n][0] for n in stratum if n >= 2400 and n in good_ids]
        assert 0.8 <= sum(held_out_flags) / len(held_out_flags) < 1


def test_cutoff_with_positive_gain_is_skipped_if_false_rejection_rate_is_too_high(
    spark,
):
    groups = [("a", 0, 1, 270), ("a", 3, 1, 30), ("a", 2, 0, 300)]
    assert get_keep_rates(spark, groups, Calibration(0.25, loss_weight=1)) == [1, 1, 1]
    assert get_keep_rates(spark, groups, Calibration(0.95, loss_weight=1)) == [1, 0, 0]


def test_filter_preserves_rows_and_uses_no_python_udfs(spark):
    docs = create_documents_df(
        spark,
        [None, "", generate_prose(1), generate_prose(1), generate_prose(2)],
        [0, 1, 2, 2, None],
    )
    conflicting_columns = dict.fromkeys(
        ["kept", "doc", "stratum", "n_words", "cutoffs"], F.lit("mine")
    )
    docs = docs.withColumns(conflicting_columns)
    filtered_df = filter_by_quality_rules(
        docs, create_df(spark, LABELS_SCHEMA, [(2, 1), (2, 0), (None, 1), (1, None)])
    )
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df
    ) == to_multiset(docs.where("n_chars > 0"))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(filtered_df))


def test_filter_applies_calibrated_cutoffs_to_unlabelled_documents(spark):
    docs = create_documents_df(
        spark, [make_text_with_symbols(n, 3 * (n % 10 == 0)) for n in range(240)]
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n % 10 > 0)) for n in range(120)])
    filtered_df = filter_by_quality_rules(
        docs, labels, calibration=Calibration(false_rejection=0.25)
    )
    assert collect_by_doc_id(filtered_df, "doc_id") == [n for n in range(240) if n % 10]


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(
            create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
        ).collect()
        == []
    )
