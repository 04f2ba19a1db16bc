"""Portfolio changes between consecutive loads.

Window partitions and arrays here hold one element per date, so their size is bounded by the number
of dates rather than by data volume.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import coalesce_zero
from tickerloom.functions.text import normalise_columns
from tickerloom.operators.joins import lookup
from tickerloom.operators.picks import get_latest_date
from tickerloom.operators.portfolios import PORTFOLIO_DATE_KEYS
from tickerloom.scratch import materialise


def build_load_calendar(holdings: DataFrame) -> DataFrame:
    """Pair each portfolio's load dates with its previous and next, so a missed load is not a gap."""
    window = Window.partitionBy("portcode").orderBy("asof_dt")
    adjacent_dates = {
        "previous_dt": F.lag("asof_dt").over(window),
        "next_dt": F.lead("asof_dt").over(window),
    }
    dates = holdings.select(*normalise_columns("portcode"), "asof_dt").distinct()
    return materialise(dates.withColumns(adjacent_dates))


def detect_weight_changes(
    weights: DataFrame, calendar: DataFrame, min_change: Decimal | float
) -> DataFrame:
    """Find tickers opened, closed, or reweighted by at least `min_change` between consecutive loads."""
    window = Window.partitionBy("portcode", "ticker").orderBy("asof_dt")
    day = F.col("asof_dt")
    weight = coalesce_zero("weight")
    null_weight = F.lit(None)
    held_in_previous_load = F.lag(day).over(window) == F.col("previous_dt")
    with_adjacent_loads = lookup(
        weights, calendar, PORTFOLIO_DATE_KEYS, "inner"
    ).withColumns(
        {
            "weight_before": F.when(held_in_previous_load, F.lag(weight).over(window)),
            "closed_on": F.nullif(F.col("next_dt"), F.lead(day).over(window)),
        }
    )

    def build_transition(
        asof_dt: Column, previous_dt: Column, old: Column, new: Column
    ) -> Column:
        names = ("asof_dt", "previous_dt", "old_weight", "new_weight")
        return F.struct(
            *[
                value.alias(name)
                for value, name in zip((asof_dt, previous_dt, old, new), names)
            ]
        )

    transitions = F.array(
        build_transition(day, F.col("previous_dt"), F.col("weight_before"), weight),
        build_transition(F.col("closed_on"), day, weight, null_weight),
    )
    change = (coalesce_zero("new_weight") - coalesce_zero("old_weight")).cast(
        "decimal(20,8)"
    )
    change_type = (
        F.when(F.col("old_weight").isNull(), "opened")
        .when(F.col("new_weight").isNull(), "closed")
        .when(F.abs(change) >= Decimal(str(min_change)), "reweighted")
    )
    return (
        with_adjacent_loads.select("portcode", "ticker", F.inline(transitions))
        .select(
            *PORTFOLIO_DATE_KEYS,
            "previous_dt",
            "ticker",
            change_type.alias("change_type"),
            "old_weight",
            "new_weight",
            change.alias("weight_change"),
        )
        .dropna(subset=["asof_dt", "previous_dt", "change_type"])
    )


def find_holding_periods(holdings: DataFrame) -> DataFrame:
    """Find each run of consecutive loads in which a portfolio held a symbol (gaps and islands)."""
    position_keys = ["portcode", "security_symbol"]
    sorted_dates = F.sort_array(F.collect_set("asof_dt"))
    held_dates = materialise(
        holdings.groupBy(*normalise_columns(*position_keys)).agg(
            sorted_dates.alias("days")
        )
    )
    calendars = (
        held_dates.select("portcode", F.explode("days").alias("asof_dt"))
        .groupBy("portcode")
        .agg(sorted_dates.alias("calendar"))
    )

    def add_load_number(day: Column) -> Column:
        return F.struct(
            F.array_position("calendar", day).alias("load_no"), day.alias("asof_dt")
        )

    timelines = lookup(
        held_dates.filter("security_symbol is not null"), calendars, "portcode"
    )
    timelines = timelines.withColumn("loads", F.transform("days", add_load_number))
    latest_date = get_latest_date(
        held_dates.select(F.array_max("days").alias("asof_dt"))
    )

    def find_boundaries(offset: int) -> Column:
        """Return the loads that start (`offset` -1) or end (`offset` 1) a consecutive run."""
        return F.filter(
            "loads",
            lambda load, i: ~F.get("loads", i + offset)["load_no"].eqNullSafe(
                load["load_no"] + offset
            ),
        )

    periods = F.arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )
    return timelines.select(*position_keys, F.inline(periods)).select(
        *position_keys,
        F.col("first.asof_dt").alias("first_dt"),
        F.col("last.asof_dt").alias("last_dt"),
        F.expr("last.load_no - first.load_no + 1 as days_held"),
        (F.col("last.asof_dt") == latest_date).alias("still_held"),
    )
