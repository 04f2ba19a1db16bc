"""Quality rules with a bounded false rejection rate, using only built-in Spark functions.

Cutoffs are set by learn-then-test calibration (Angelopoulos et al., 2021) on each stratum's labels.
The rules are certified jointly: if each of r cutoffs rejects at most k good holdout documents, they
exclude at most r (k + 1) statistically equivalent blocks (Tukey, 1947), however they were chosen.
An exact binomial test bounds the fraction of all good documents in those blocks. It is run for
k = 0, 1, ... until it fails (fixed-sequence testing), which needs no multiple-testing correction;
a Bonferroni correction is applied across strata.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.llm.expressions import wrap_in_struct
from tickerloom.operators.joins import lookup
from tickerloom.scratch import materialise, materialise_counted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule caps a ratio of two signal columns: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CANDIDATE_CUTOFFS = [round(0.9 * 0.85**step, 4) for step in range(32)]


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return evaluate_once(F.sort_array(items), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once, in O(n log n) time.

    N-grams are first sorted as bigints, with the hash in the high bits and the position in the low
    bits. The few that share a hash are then compared as text, so hash collisions are not counted.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(NGRAM_SIZE)]

    def decode_ngram(code: Column) -> Column:
        position = code.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(position)).alias("text"), position.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, ngram_size)
        )

    ngram_size = F.lit(NGRAM_SIZE)
    positions = F.sequence(F.lit(0), F.size(words) - ngram_size)
    codes = F.transform(
        positions,
        lambda pos: F.shiftleft(F.hash(*ngram_at(pos)).cast("bigint"), 32) + pos,
    )
    candidates = F.transform(
        _filter_adjacent_duplicates(codes, lambda c: F.shiftright(c, 32)), decode_ngram
    )
    duplicates = _filter_adjacent_duplicates(
        candidates, lambda candidate: candidate["text"]
    )
    count = evaluate_once(F.sort_array(duplicates["at"]), count_covered_words)
    return F.when(F.size(words) > ngram_size, count).otherwise(0)


def quality_signals(text: Column) -> Column:
    """Return a struct of the counts the rules use, computed over the full text; all 0 for null."""
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in fields.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        F.array(all_words, all_lines), lambda arrays: build_counts(arrays[0], arrays[1])
    )


def _compute_signals(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Return (doc, doc_id, stratum, signals..., base_failed); `inline_outer` avoids re-evaluation."""
    signals_df = wrap_in_struct(docs).select(
        "doc",
        "doc.doc_id",
        F.coalesce(F.col("doc")[stratum_col].cast("string"), F.lit("")).alias(
            "stratum"
        ),
        F.inline_outer(F.array(quality_signals(F.col("doc.text")))),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return signals_df.withColumn("base_failed", F.expr(base_failed_sql))


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def max_allowed_rejections(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P[Binomial(trials, rate) <= k] <= alpha, or -1 if there is none.

    `alpha` must be below 0.5. The CDF is accumulated in log space because its first terms underflow.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_diff = F.abs(acc["total"] - acc["term"])
        log_cdf = F.greatest(acc["total"], acc["term"]) + F.log1p(F.exp(-log_diff))
        next_log_pmf = acc["term"] + F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        max_k = F.when(log_cdf <= math.log(alpha), k).otherwise(acc["found"])
        return F.struct(
            next_log_pmf.alias("term"), log_cdf.alias("total"), max_k.alias("found")
        )

    initial = F.struct(
        (trials * math.log1p(-rate)).alias("term"),
        F.lit(-math.inf).alias("total"),
        F.lit(-1).cast("bigint").alias("found"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.floor(trials * rate)), initial, add_term)[
        "found"
    ]


def _count_holdout_rejections(signals_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled documents by first rejecting cutoff, as (stratum, rule, step, good, bad)."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("is_good")
    )
    holdout = (
        lookup(
            signals_df.filter("not base_failed"), doc_labels.dropna(), "doc_id", "inner"
        )
        .groupBy("doc_id", "stratum", "is_good")
        .agg(*[F.max(_rule_ratio(rule)).alias(rule) for rule in RULES])
    )

    def first_rejecting_step(rule: str) -> Column:
        passed = F.filter(
            F.lit(CANDIDATE_CUTOFFS), lambda cutoff: F.col(rule) <= cutoff
        )
        return F.struct(F.lit(rule).alias("rule"), F.size(passed).alias("step"))

    return (
        holdout.select(
            "stratum", "is_good", F.inline(F.array(*map(first_rejecting_step, RULES)))
        )
        .groupBy("stratum", "rule", "step")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )


@dataclass(frozen=True)
class Calibration:
    """With probability `confidence`, the selected cutoffs reject at most a `false_rejection` fraction
    of the good documents that pass the base rules, in all strata simultaneously.

    This assumes the labelled documents are a random sample. A stratum whose own labels certify no
    cutoff gets none; with the defaults and 20 strata, each needs 132 good documents. Each rule uses
    the certified cutoff with the highest net gain on the holdout, where one rejected good document
    offsets `loss_weight` rejected bad ones; ties go to the more lenient cutoff. A rule with no
    positive gain is disabled.
    """

    false_rejection: float = 0.1
    confidence: float = 0.95
    loss_weight: float = 20.0

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
            )

    def cutoffs(self, signals_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Return (stratum, cutoffs) for each labelled stratum, with one struct field per rule."""
        rule_window = Window.partitionBy("stratum", "rule")
        steps = _count_holdout_rejections(signals_df, labels).withColumns(
            {
                "trials": F.sum("good").over(rule_window),
                "lost": F.sum("good").over(rule_window.orderBy("step")),
                "caught": F.sum("bad").over(rule_window.orderBy("step")),
                "opens": F.col("step") == F.min("step").over(rule_window),
            }
        )
        steps, n_stratum_rules = materialise_counted(steps, F.col("opens"))
        alpha = (1 - self.confidence) / max(n_stratum_rules // len(RULES), 1)
        max_blocks = (
            max_allowed_rejections(F.col("trials"), self.false_rejection, alpha) + 1
        )
        max_false_rejections = F.floor(max_blocks / len(RULES)) - 1
        cutoff = F.get(F.lit(CANDIDATE_CUTOFFS), F.col("step"))
        gain = F.col("caught") - self.loss_weight * F.col("lost")
        is_eligible = (
            cutoff.isNotNull() & (gain > 0) & (F.col("lost") <= max_false_rejections)
        )
        candidates = steps.withColumn(
            "offer", F.when(is_eligible, F.struct(gain, cutoff.alias("cutoff")))
        )
        best_cutoffs = [
            F.max(F.when(F.col("rule") == rule, F.col("offer")))["cutoff"].alias(rule)
            for rule in RULES
        ]
        return materialise(
            candidates.groupBy("stratum").agg(F.struct(*best_cutoffs).alias("cutoffs"))
        )


def _apply_cutoffs(signals_df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    def exceeds_cutoff(rule: str) -> Column:
        return F.coalesce(_rule_ratio(rule) > F.col("cutoffs")[rule], F.lit(False))

    result_columns = {
        "kept": ~reduce(
            lambda acc, rule: acc | exceeds_cutoff(rule), RULES, F.col("base_failed")
        ),
        "broken_rules": F.concat_ws(
            ",", *[F.when(exceeds_cutoff(rule), rule) for rule in RULES]
        ),
    }
    return (
        lookup(signals_df, cutoffs, "stratum")
        .withColumns(result_columns)
        .drop("stratum", "cutoffs")
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "source",
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Return doc_id, the `quality_signals` counts, base_failed, kept and broken_rules for each row.

    `docs` needs doc_id, text and `stratum_col`. The base rules fail a text with fewer than 50 words,
    or with more than half of its words in repeated n-grams, so null and empty texts fail. Long
    texts are not truncated. The other rules are calibrated on all `labels` (doc_id, quality): a
    document is good if any of its labels is 1, and null labels and null ids are ignored. A ratio
    equal to its cutoff passes. A null stratum is treated as an empty string, and strata with too few
    labels use only the base rules. Duplicate rows are preserved in the output, but calibration
    counts each id once per stratum, using its highest ratios. Extra columns are ignored, and empty
    input returns no rows.
    """
    signals_df = materialise(_compute_signals(docs, stratum_col).drop("doc"))
    return _apply_cutoffs(signals_df, calibration.cutoffs(signals_df, labels))


def filter_by_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "source",
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Return the rows that `apply_quality_rules` keeps, preserving the input schema.

    Signals are computed once and materialised with each text; calibration reads only the signals.
    """
    signals_df = materialise(_compute_signals(docs, stratum_col))
    return (
        _apply_cutoffs(signals_df, calibration.cutoffs(signals_df, labels))
        .filter("kept")
        .select("doc.*")
    )
