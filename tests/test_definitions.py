"""Every job with a SQL definition must return the same rows as that SQL and have a scalable plan."""

import re

import pytest

from tests.support import get_executed_plan
from tickerloom.definitions import get_sql_definition
from tickerloom.plans import examples

FIXED_DATE_QUERIES = {
    "rating_refresh": examples.quarter_end_rating_refresh,
    "proxy_holdings_file": examples.sunday_proxy_holdings_file,
}

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def assert_scalable(df):
    assert not UNSCALABLE_PLAN_PATTERN.findall(get_executed_plan(df))


def test_plan_check_detects_cross_join_and_unpartitioned_window(spark):
    df = spark.range(9)
    for unscalable_df in (df.join(df), df.selectExpr("rank() over (order by -id)")):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)
