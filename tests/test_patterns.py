import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, get_executed_plan
from tickerloom.operators.patterns import MAX_MAP_SIDE_RULES, with_rule_matches


def rules(spark, patterns):
    return create_df(
        spark,
        "entry_name string, kind string, short_name string, symbol_pattern string",
        [(str(n), "override", pattern, pattern) for n, pattern in enumerate(patterns)],
    )


def get_pattern_matches(spark, patterns, symbols, map_side_rules=MAX_MAP_SIDE_RULES):
    symbols_df = create_df(spark, "symbol string", [(symbol,) for symbol in symbols])
    matched_df = with_rule_matches(
        symbols_df, "symbol", rules(spark, patterns), map_side_rules
    )
    assert to_multiset(matched_df, "symbol") == to_multiset(symbols_df)
    return to_multiset(matched_df.select(F.explode("hits.short_name"), "symbol"))


def reference_prefix_match(tokens, text):
    """Check by brute force whether the pattern tokens match a prefix of the text."""
    if not tokens:
        return True
    head, rest = tokens[0], tokens[1:]
    if head == "%":
        return any(reference_prefix_match(rest, text[n:]) for n in range(len(text) + 1))
    allowed_chars = {
        "_": text[:1],
        "[A-B]": "AB",
        "[^A]": text[:1].replace("A", ""),
        "[%_]": "%_",
    }
    return (
        bool(text)
        and text[0] in allowed_chars.get(head, head)
        and reference_prefix_match(rest, text[1:])
    )


@pytest.mark.parametrize("map_side_rules", [0, 40, MAX_MAP_SIDE_RULES])
def test_random_patterns_agree_with_brute_force(spark, map_side_rules):
    rng = random.Random(1)
    tokens = [*"abc%_.\\' ", "[a-b]", "[^a]", "[%_]"]
    patterns = {"".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(120)}
    symbols = {
        "".join(rng.choices("AAABBC%_.\\' \n", k=rng.randint(0, 9))) for _ in range(200)
    }
    expected = [
        (pattern, symbol)
        for pattern in patterns
        for symbol in symbols
        if reference_prefix_match(
            ["%", *re.findall(r"\[.*?\]|.", pattern.upper())], symbol
        )
    ]
    assert get_pattern_matches(spark, patterns, symbols, map_side_rules) == to_multiset(
        expected
    )


@pytest.mark.parametrize("map_side_rules", [0, MAX_MAP_SIDE_RULES])
def test_null_and_malformed_patterns_match_nothing(spark, map_side_rules):
    patterns = [None, "[a", "a[]", "[^]", "[c-a]", "]", "é", ""]
    matches = get_pattern_matches(spark, patterns, ["[A]BCÉ", None], map_side_rules)
    assert matches == to_multiset([("]", "[A]BCÉ"), ("é", "[A]BCÉ"), ("", "[A]BCÉ")])


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    assert not get_pattern_matches(spark, ["a%" * 30 + "[x]"], ["A" * 500])


def test_large_rule_set_can_be_joined(shuffling_spark):
    patterns = [f"x{n}y" for n in range(20_000)]
    assert get_pattern_matches(shuffling_spark, patterns, ["X7Y", "X7"]) == to_multiset(
        [("x7y", "X7Y")]
    )


def test_small_rule_set_needs_no_join_or_shuffle(shuffling_spark):
    symbols_df = shuffling_spark.range(9).selectExpr("string(id) as symbol")
    matched_df = with_rule_matches(
        symbols_df, "symbol", rules(shuffling_spark, ["%", "[0-4]_", "7"])
    )
    assert not re.search("Join|Exchange", get_executed_plan(matched_df))


def test_pattern_too_long_for_map_side_matching_falls_back_to_join(spark):
    long_pattern = "a" * 600
    assert get_pattern_matches(
        spark, [long_pattern, "_"], [long_pattern.upper()]
    ) == to_multiset((p, long_pattern.upper()) for p in (long_pattern, "_"))
