"""Data skew tests: a hot key holding a third of the rows must not be processed by a single task."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    AS_OF_DATE,
    to_multiset,
    get_executed_plan,
    collect_shuffle_stats,
)
from tests.test_patterns import rules
from tickerloom.operators.audit import enrich_audit, select_batch
from tickerloom.operators.joins import (
    anti_join,
    left_join_many,
    lookup,
    salted_inner_join,
    materialise_and_detect_skew,
)
from tickerloom.operators.ordering import with_row_numbers, percent_rank_within
from tickerloom.operators.patterns import with_rule_matches
from tickerloom.operators.picks import first_per_key
from tickerloom.plans.desk import Desk
from tickerloom.plans.ratings.audit import rating_upload_failures
from tickerloom.plans.reconciliation.breaks import name_reconciliation
from tickerloom.plans.reconciliation.repairs import unknown_ticker_candidates
from tickerloom.session import enable_skew_splitting

NUM_ROWS = 30_000
# Number of rows sharing the hot key on each side of a job's join.
ROWS_PER_SIDE = 1600


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key, in a session with size thresholds scaled down to match."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    enable_skew_splitting(session)
    return session.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) as key"
    )


def get_partition_sizes(df):
    """Return the row count of each non-empty partition in the final stage."""
    arrow_table = df.select("*", F.spark_partition_id().alias("task")).toArrow()
    return (
        arrow_table.group_by("task")
        .aggregate([([], "count_all")])["count_all"]
        .to_pylist()
    )


def assert_not_skewed(df, expected_rows):
    sizes = get_partition_sizes(df)
    assert sum(sizes) == expected_rows
    assert max(sizes) < expected_rows / 5


def test_lookup_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert (
        max(get_partition_sizes(skewed.join(counts_df, "key", "left"))) >= NUM_ROWS / 3
    )
    assert_not_skewed(lookup(skewed, counts_df, "key"), NUM_ROWS)


def test_anti_join_splits_hot_key(skewed):
    assert_not_skewed(anti_join(skewed, skewed.filter("id = 1"), "key"), NUM_ROWS - 1)


def test_left_join_splits_right_side_hot_key_and_keeps_unmatched_rows(skewed):
    keys_df = skewed.selectExpr("string(id) as key")
    assert_not_skewed(
        left_join_many(keys_df, skewed, "key"), NUM_ROWS + NUM_ROWS // 3 - 1
    )


def test_skew_detected_during_materialisation_is_split_in_join(skewed):
    right_df, is_skewed = materialise_and_detect_skew(skewed, "key")
    keys_df = skewed.selectExpr("string(id) as key")
    assert_not_skewed(
        left_join_many(keys_df, right_df, "key", is_skewed),
        NUM_ROWS + NUM_ROWS // 3 - 1,
    )
    for unskewed_df in (keys_df, skewed.replace("0", None), skewed.filter("id < 0")):
        assert not materialise_and_detect_skew(unskewed_df, "key")[1]


def test_salted_join_distributes_key_skewed_on_both_sides(skewed):
    left_df = skewed.filter("id < 900")
    right_df = skewed.filter("id < 1800").toDF("other", "key")
    joined_df = salted_inner_join(left_df, right_df, "key", block_rows=10)
    assert_not_skewed(joined_df, 300 * 600 + 600)
    assert joined_df.exceptAll(left_df.join(right_df, "key")).isEmpty()


def test_salted_join_distributes_key_skewed_on_left_side_only(skewed):
    unique_keys_df = skewed.selectExpr("string(id) as key", "id as other")
    assert_not_skewed(salted_inner_join(skewed, unique_keys_df, "key"), NUM_ROWS)


def test_salted_join_distributes_duplicate_rows(skewed):
    unique_keys_df = skewed.selectExpr("string(id) as key")
    duplicates_df = skewed.select("key")
    assert_not_skewed(salted_inner_join(unique_keys_df, duplicates_df, "key"), NUM_ROWS)


def test_rule_matching_join_does_not_create_hot_key(skewed):
    spark = skewed.sparkSession.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    symbols_df = spark.range(0x4E00, 0x6E00).selectExpr(
        "decode(unhex(hex(id)), 'UTF-16BE') as symbol"
    )
    matched_df = with_rule_matches(
        symbols_df, "symbol", rules(spark, ["_", "%"]), map_side_rules=0
    )
    for partition_sizes in (
        sizes
        for row_count, sizes in collect_shuffle_stats(matched_df)
        if row_count > 1000
    ):
        assert max(partition_sizes) < sum(partition_sizes) / 5


def test_first_per_key_reduces_rows_before_shuffle(skewed):
    deduplicated_df = first_per_key(skewed, ["key"], [F.desc("id")])
    assert "Partial" in get_executed_plan(deduplicated_df).split("Exchange")[1]
    assert to_multiset(deduplicated_df.filter("key = '0'")) == to_multiset(
        [(NUM_ROWS - 3, "0")]
    )


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    numbered_df = with_row_numbers(skewed, ["key", "id"], "n", start=5)
    rows = sorted(numbered_df.collect(), key=lambda row: (row.key, row.id))
    assert [row.n for row in rows] == list(range(5, NUM_ROWS + 5))
    assert len(numbered_df.inputFiles()) == 16
    assert with_row_numbers(skewed.filter("id < 0"), ["id"], "n").isEmpty()


def test_percent_rank_matches_window_function(skewed):
    df = skewed.filter("id < 3000").selectExpr(
        "id", "left(key, 2) as group", "id * id % 37 as value"
    )
    expected = F.percent_rank().over(Window.partitionBy("group").orderBy("value"))
    ranked_df = percent_rank_within(df, ["group"], "value", "id", "rank")
    assert to_multiset(ranked_df, "id", "rank") == to_multiset(
        df.select("id", expected)
    )


def test_name_reconciliation_distributes_ticker_skewed_in_feed_and_store(
    skewed, tables
):
    base_row = {"ticker": "A", "exch_code": "US", "px_last": Decimal(1)}
    data_dir = tables(
        market_daily=[
            base_row | {"company_name": str(n)} for n in range(ROWS_PER_SIDE)
        ],
        entities=[{"short_name": "A", "entity_type": "Corporate"}] * ROWS_PER_SIDE,
    )
    files = name_reconciliation(skewed.sparkSession, data_dir).inputFiles()
    sizes = [pq.read_metadata(path.removeprefix("file://")).num_rows for path in files]
    assert sum(sizes) == ROWS_PER_SIDE**2 and max(sizes) < ROWS_PER_SIDE**2 / 3


def test_audit_reports_distribute_listing_skewed_in_audit_trail_and_feed(
    skewed, tables
):
    failed_row = {
        "security_identifier": "G",
        "asof_dt": AS_OF_DATE,
        "is_processed": 0,
        "error_in": "Store",
    }
    data_dir = tables(
        rating_audit=[failed_row] * ROWS_PER_SIDE,
        market_history=[{"global_id": "G"}] * ROWS_PER_SIDE,
        market_daily=[{"feed_code": "request"}],
    )
    desk = Desk(skewed.sparkSession, data_dir)
    attempts_df = select_batch(desk["rating_audit"], None, None)
    for report_df in (
        enrich_audit(attempts_df, desk["rating_master"], desk["market_history"]),
        rating_upload_failures(desk.spark, data_dir),
    ):
        sizes = get_partition_sizes(report_df.select("audit_id"))
        assert sum(sizes) == ROWS_PER_SIDE**2 and max(sizes) < ROWS_PER_SIDE**2 / 3


def test_fuzzy_matching_distributes_pairs_of_similar_short_names(skewed, tables):
    names = [chr(0x4E00 + n) for n in range(600)]
    base_row = {"exch_code": "US", "px_last": Decimal(1)}
    data_dir = tables(
        market_daily=[
            base_row | {"ticker": name, "company_name": name} for name in names
        ],
        entities=[
            {"short_name": 2 * n, "long_name": n, "entity_type": "Corporate"}
            for n in names
        ],
    )
    assert_not_skewed(
        unknown_ticker_candidates(skewed.sparkSession, data_dir), len(names) ** 2
    )
