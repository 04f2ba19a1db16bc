import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, get_executed_plan
from tickerloom.llm.top_k import top_k

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("side_components", [1 << 22, 60])
def test_matches_brute_force_with_ties_and_skew(shuffling_spark, side_components):
    rng = random.Random(0)
    rows = [
        (n, rng.choices(range(-2, 3), k=3) if n % 3 else [2, 2, 2]) for n in range(300)
    ]
    queries, candidates = (
        create_df(shuffling_spark, INTEGER_VECTOR_SCHEMA, subset)
        for subset in (rows[::5], rows)
    )
    result_df = top_k(queries, candidates, 5, side_components, fan_in=3)
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::5], rows, 5))
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Cartesian", "Broadcast")
    )


@pytest.mark.parametrize("scale", [2**29, 2**31])
def test_scores_beyond_double_precision_are_exact(spark, scale):
    rows = [(n, [scale, n]) for n in range(6)]
    vectors = create_df(spark, INTEGER_VECTOR_SCHEMA, rows)
    assert to_multiset(top_k(vectors, vectors, 2)) == to_multiset(
        brute_force_top_k(rows, rows, 2)
    )


def test_drops_invalid_rows_and_pads_short_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, [])]
    vectors = create_df(
        spark, DOUBLE_VECTOR_SCHEMA, valid_rows + invalid_rows
    ).withColumn("id", F.lit("clashes"))
    assert to_multiset(top_k(vectors, vectors, 5)) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_deduplicates_queries_but_not_candidates(spark):
    queries = create_df(spark, INTEGER_VECTOR_SCHEMA, [(0, [1]), (0, [1]), (0, [7])])
    candidates = create_df(spark, INTEGER_VECTOR_SCHEMA, [(1, [3]), (1, [3]), (2, [2])])
    assert to_multiset(top_k(queries, candidates, 2)) == to_multiset(
        [(0, 1, 1, 3), (0, 2, 1, 3)]
    )


def test_empty_input_or_self_match_only_returns_no_rows(spark):
    empty_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [])
    single_row_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [(1, [1])])
    for queries, candidates in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries, candidates, 3).collect() == []


def test_scores_saturate_and_tie_on_bigint_overflow(spark):
    rows = [(0, [2**40]), (1, [2**30]), (2, [2**40]), (3, [-(2**40)]), (4, [1])]
    result_df = top_k(
        create_df(spark, INTEGER_VECTOR_SCHEMA, rows[:1]),
        create_df(spark, INTEGER_VECTOR_SCHEMA, rows),
        5,
    )
    assert to_multiset(result_df, "rank", "vec_id", "score") == to_multiset(
        [(1, 1, 2**63 - 1), (2, 2, 2**63 - 1), (3, 4, 2**40), (4, 3, 1 - 2**63)]
    )
