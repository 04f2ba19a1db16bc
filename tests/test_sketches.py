import random
from datetime import date
from decimal import Decimal

from tests.support import position, run_sql
from tickerloom.plans.positions.analytics import (
    approx_holding_breadth,
    approx_position_quantiles,
)

EXACT_BREADTH_SQL = """
select left(upper(rtrim(security_symbol)), 2), period, count(*),
       count(distinct upper(rtrim(security_symbol))), count(distinct upper(rtrim(portcode)))
from (select *, unnest([asof_dt::text, strftime(asof_dt, '%Y-%m'), 'all']) as period from holdings)
where security_symbol is not null
group by 1, 2
"""


def assert_breadth_is_close(estimates_df, data_dir):
    exact = {row[:3]: row[3:] for row in run_sql(EXACT_BREADTH_SQL, data_dir)[1]}
    estimated = {row[:3]: row[3:] for row in estimates_df.collect()}
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(
            abs(e - n) <= max(2, 0.05 * n) for e, n in zip(estimated[key], counts)
        )


def test_breadth_is_close_to_exact_counts(spark, rough_data):
    assert_breadth_is_close(approx_holding_breadth(spark, rough_data), rough_data)


def test_period_rollups_use_only_stored_sketches(spark, tables, out):
    february = [position(f"cs{n}", asof_dt=date(2024, 2, 29)) for n in range(20_000)]
    march = [
        position(f"CS{n} ", portcode=f"p{n % 3000}") for n in range(10_000, 30_000)
    ]
    approx_holding_breadth(spark, tables(holdings=february), out)
    estimates_df = approx_holding_breadth(spark, tables(holdings=march), out)
    assert_breadth_is_close(estimates_df, tables(holdings=february + march))


def assert_quantiles_are_close(row, sizes):
    assert (row.positions, row.max_size) == (len(sizes), sizes[-1])
    for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        rank_errors = [
            abs(rank - quantile * len(sizes))
            for rank, size in enumerate(sizes, 1)
            if size == value
        ]
        assert min(rank_errors) <= 0.002 * len(sizes) + 1


def test_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    rng = random.Random(8)
    sizes = sorted(Decimal(rng.randrange(10**14)) / 100 for _ in range(40_000))
    holdings = [position("cs", side="s ", market_value=-size) for size in sizes]
    rng.shuffle(holdings)
    holdings += [
        position("cs", side="S"),
        position("cs", side="?", market_value=Decimal(1)),
    ]
    (row,) = approx_position_quantiles(spark, tables(holdings=holdings)).collect()
    assert row.side == "S"
    assert_quantiles_are_close(row, sizes)


def test_quantiles_of_small_groups(spark, rough_data):
    _, groups = run_sql(
        """select asof_dt, upper(rtrim(side)), list_sort(list(abs(market_value))) from holdings
           where market_value is not null and upper(rtrim(side)) in ('L', 'S') group by 1, 2""",
        rough_data,
    )
    actual = {
        row[:2]: row for row in approx_position_quantiles(spark, rough_data).collect()
    }
    assert len(actual) == len(groups)
    for day, side, sizes in groups:
        assert_quantiles_are_close(actual[day, side], sizes)
