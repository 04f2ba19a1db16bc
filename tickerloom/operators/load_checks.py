"""Data quality and row count reconciliation checks for position loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import literal_struct_array
from tickerloom.functions.dates import is_late_arrival
from tickerloom.functions.symbols import canonical_ticker
from tickerloom.functions.text import fold, normalise_columns
from tickerloom.operators.joins import lookup
from tickerloom.operators.picks import distinct_dates
from tickerloom.operators.portfolios import (
    PORTFOLIO_DATE_KEYS,
    filter_resolved_positions,
)
from tickerloom.operators.securities import (
    SecurityMaster,
    has_known_side,
    is_security,
    join_listings,
)
from tickerloom.scratch import materialise


def _invalid_reasons() -> Column:
    required_columns = ("security_symbol", "market_value", "percent_assets")
    null_reasons = [
        F.when(F.col(name).isNull(), f"no_{name}") for name in required_columns
    ]
    unknown_side = F.when(~has_known_side().eqNullSafe(True), "unknown_side")
    return F.concat_ws(",", *null_reasons, unknown_side)


def find_invalid_rows(holdings: DataFrame) -> DataFrame:
    """Return the rows that cannot be weighted, with a comma-separated `reasons` column."""
    return holdings.withColumn("reasons", _invalid_reasons()).filter("reasons != ''")


def daily_load_checks(holdings: DataFrame) -> DataFrame:
    """Compute load metrics per portfolio and date, with zero counts for missing loads."""
    row_count = F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(row_count * condition.cast("int"))

    load_metrics = materialise(
        holdings.groupBy(holdings.columns)
        .count()
        .groupBy(*normalise_columns("portcode"), "asof_dt")
        .agg(
            F.sum(row_count).alias("positions"),
            F.sum(row_count - 1).alias("repeated_rows"),
            count_rows_where(is_late_arrival()).alias("late_rows"),
            count_rows_where(_invalid_reasons() != "").alias("bad_rows"),
            F.sum(F.abs("percent_assets") * row_count)
            .cast("decimal(22,7)")
            .alias("gross_percent"),
        )
    )
    calendar = literal_struct_array(
        [{"day": day} for day in distinct_dates(load_metrics)], "day date"
    )["day"]
    date_ranges = load_metrics.groupBy("portcode").agg(
        F.min("asof_dt").alias("first_dt"), F.max("asof_dt").alias("last_dt")
    )
    expected_dates = F.filter(
        calendar, lambda day: day.between(F.col("first_dt"), F.col("last_dt"))
    )
    expected_loads = date_ranges.select(
        "portcode", F.explode(expected_dates).alias("asof_dt")
    )
    count_columns = ["positions", "repeated_rows", "late_rows", "bad_rows"]
    return expected_loads.join(load_metrics, list(PORTFOLIO_DATE_KEYS), "left").fillna(
        0, count_columns
    )


def resolution_counts(
    holdings: DataFrame, master: SecurityMaster, market: DataFrame
) -> DataFrame:
    """Reconcile symbol resolution per portfolio and date.

    Counts the positions that are dropped or fan out, and the front sheet rows that are populated.
    """
    listings = master.listings(holdings)
    group_keys = [*normalise_columns("portcode"), "asof_dt"]

    fan_out = listings.groupBy("symbol_key").agg(
        F.count("*").alias("copies"),
        F.count_if(F.isnull("resolved_ticker")).alias("unresolved"),
    )
    is_eligible = is_security() & has_known_side()
    match_count = F.when(is_eligible, F.col("copies"))
    row_counts = (
        lookup(
            holdings.withColumn("symbol_key", fold("security_symbol")),
            fan_out,
            "symbol_key",
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("positions"),
            F.count_if(match_count.isNull()).alias("dropped"),
            F.count_if(match_count > 1).alias("multiplied"),
            F.sum(match_count).alias("output_rows"),
            F.sum(F.when(is_eligible, F.col("unresolved"))).alias("unresolved_rows"),
        )
    )

    sheet_row_counts = market.groupBy(fold(canonical_ticker()).alias("ticker")).count()
    ticker_counts = (
        join_listings(
            holdings,
            lookup(filter_resolved_positions(listings), sheet_row_counts, "ticker"),
        )
        .select(*group_keys, "ticker", "count")
        .distinct()
        .groupBy(*PORTFOLIO_DATE_KEYS)
        .agg(F.count("*").alias("tickers"), F.sum("count").alias("sheet_rows"))
    )
    return row_counts.join(ticker_counts, list(PORTFOLIO_DATE_KEYS), "left").fillna(0)
