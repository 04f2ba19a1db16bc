"""Portfolio weights and symbol lists derived from resolved positions."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickerloom.functions.columns import coalesce_zero
from tickerloom.functions.text import fold, normalise_columns
from tickerloom.operators.joins import semi_join, lookup
from tickerloom.operators.securities import SecurityMaster, matches_side
from tickerloom.scratch import materialise
from tickerloom.sources.schemas import HOLDINGS_SCHEMA, conform_to_schema

WEIGHT_TYPE = "decimal(19,8)"
MEMBERSHIP_TYPE = "Includes"
PORTFOLIO_DATE_KEYS = ("portcode", "asof_dt")


def filter_resolved_positions(positions: DataFrame) -> DataFrame:
    """Keep positions with a resolved ticker and add its normalised form as `ticker`."""
    resolved = positions.filter("resolved_ticker is not null")
    return resolved.withColumn("ticker", fold("resolved_ticker"))


def compute_portfolio_weights(positions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each ticker's signed weight per portfolio and date, plus any extra aggregates."""
    return (
        filter_resolved_positions(positions)
        .groupBy(*normalise_columns("portcode"), "asof_dt", "ticker")
        .agg(
            F.sum("percent_assets").cast(WEIGHT_TYPE).alias("weight"),
            F.count("*").alias("positions"),
            *extra_aggs,
        )
    )


def pivot_portfolio_weights(
    holdings: DataFrame,
    master: SecurityMaster,
    portcode_by_column: Mapping[str, str | None],
) -> DataFrame:
    """Pivot one day's holdings to one row per ticker, with a weight column per mapped portfolio."""
    portfolios = {
        name: fold(F.lit(portcode)) for name, portcode in portcode_by_column.items()
    }
    mapped_holdings = holdings.filter(fold("portcode").isin(*portfolios.values()))
    portcode = F.col("portcode")
    weight = F.col("weight")
    weight_columns = [
        F.max(F.when(portcode == code, weight)).alias(name)
        for name, code in portfolios.items()
    ]
    return (
        compute_portfolio_weights(master.resolve(mapped_holdings))
        .groupBy("ticker")
        .agg(*weight_columns)
    )


def get_list_positions(
    holdings: DataFrame, master: SecurityMaster, lists: DataFrame
) -> DataFrame:
    """Return each resolved position once per configured list matching its portfolio and side."""
    list_holdings = semi_join(
        holdings.withColumn("portfolio", fold("portcode")), lists, "portfolio"
    )
    positions = master.resolve(list_holdings, details=["global_id"])
    return positions.join(lists, "portfolio").filter(matches_side("list_side"))


def get_list_symbols_and_dates(
    holdings: DataFrame, lists: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return the list portfolios' holdings, without amounts, and all input dates, in one scan."""
    list_portfolios = lists.selectExpr("portfolio", "true as listed").distinct()
    observation = Observation()
    list_holdings = materialise(
        holdings.select(*PORTFOLIO_DATE_KEYS, "security_symbol", "side")
        .withColumn("portfolio", fold("portcode"))
        .transform(lookup, list_portfolios, "portfolio")
        .observe(observation, F.concat_ws(" ", F.collect_set("asof_dt")).alias("dates"))
        .filter("listed")
        .drop("portfolio", "listed")
    )
    return conform_to_schema(list_holdings, HOLDINGS_SCHEMA), sorted(
        map(date.fromisoformat, observation.get["dates"].split())
    )


def distinct_symbols(positions: DataFrame) -> DataFrame:
    """Deduplicate tickers per list and date, keeping the minimum raw value as `symbol`."""
    return (
        filter_resolved_positions(positions)
        .groupBy("asof_dt", "list_name", "ticker")
        .agg(F.min("resolved_ticker").alias("symbol"))
        .drop("ticker")
    )


def get_store_members(edges: DataFrame, lists: DataFrame) -> DataFrame:
    """Return (list_name, short_name) for each company in a list's research store portfolio."""
    memberships = edges.filter(F.col("rel_type") == MEMBERSHIP_TYPE).selectExpr(
        "parent_short_name as display_name", "child_short_name as short_name"
    )
    return memberships.join(lists, "display_name").select("list_name", "short_name")


def membership_flags(list_names: Sequence[str]) -> list[Column]:
    """Return one aggregate per list: `X` if any row in the group is on that list, else null."""
    list_name = F.col("list_name")
    return [
        F.when(F.bool_or(list_name == name), "X").alias(name) for name in list_names
    ]


def build_membership_matrix(members: DataFrame, list_names: Sequence[str]) -> DataFrame:
    """Pivot memberships to one row per company short name, with a flag column per list."""
    return members.groupBy("short_name").agg(*membership_flags(list_names))


def find_membership_breaks(
    exported: DataFrame, members: DataFrame, run_date: date
) -> DataFrame:
    """Find tickers to add to or remove from each store portfolio, with their export history."""
    export_history = exported.groupBy("list_name", fold("symbol").alias("ticker")).agg(
        F.min("asof_dt").alias("first_exported"),
        F.max("asof_dt").alias("last_exported"),
        F.count("*").alias("days_exported"),
    )
    store_members = (
        members.filter("short_name is not null")
        .select(
            "list_name", fold("short_name").alias("ticker"), F.lit(True).alias("stored")
        )
        .distinct()
    )
    is_held = F.col("last_exported").eqNullSafe(run_date)
    return (
        export_history.join(store_members, ["list_name", "ticker"], "full")
        .filter(is_held != F.col("stored").isNotNull())
        .select(
            "list_name",
            "ticker",
            F.when(is_held, "add").otherwise("remove").alias("action"),
            "first_exported",
            "last_exported",
            coalesce_zero("days_exported").alias("days_exported"),
        )
    )


def refresh_weight_columns(sheet: DataFrame, weights: DataFrame) -> DataFrame:
    """Overwrite the sheet columns present in `weights`, joining on short name; keep the rest."""
    without_weights = sheet.drop(*weights.columns).withColumn(
        "ticker", fold("short_name")
    )
    return lookup(without_weights, weights, "ticker").select(sheet.columns)
