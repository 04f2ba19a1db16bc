import random

import pytest

from tests.support import to_multiset, create_df, get_executed_plan
from tickerloom.operators import skipping
from tickerloom.operators.skipping import MAX_RANGES, Selection, apply_bloom_filter


def ids(spark, values):
    return create_df(spark, "id bigint", zip(values))


def test_outlier_id_gets_separate_range(spark):
    selection = Selection.of(ids(spark, [7, None, *range(10**9, 10**9 + 500)]), "id")
    assert selection.ranges == [(7, 7), (10**9, 10**9 + 499)]


def test_sparse_ids_are_covered_by_bounded_number_of_ranges(spark):
    rng = random.Random(0)
    values = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(3000)),
    ]
    selection = Selection.of(ids(spark, values), "id")
    assert len(selection.ranges) == MAX_RANGES
    assert to_multiset(selection.narrow(ids(spark, values))) == to_multiset(zip(values))


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
@pytest.mark.parametrize("values", [[], [None], [None, 3, 3, *range(0, 900, 7)]])
def test_fetch_matches_left_join(request, session, values):
    spark = request.getfixturevalue(session)
    keys_df = ids(spark, values)
    lookup_df = spark.range(1000).selectExpr("id", "string(id) as bulk")
    assert to_multiset(Selection.of(keys_df, "id").fetch(lookup_df)) == to_multiset(
        keys_df.join(lookup_df, "id", "left")
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(shuffling_spark):
    df = shuffling_spark.range(100_000).selectExpr("id", "string(id) as key")
    filtered_df = apply_bloom_filter(df, df.filter("id < 2000"), "key", 2000)
    assert (
        filtered_df.filter("id < 2000").count() == 2000 and filtered_df.count() < 3000
    )
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(skipping, "MOST_WORDS", 3)
    df = spark.range(5000)
    assert apply_bloom_filter(df, df, "id", 5000).count() == 5000
