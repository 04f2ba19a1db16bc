"""Analyst coverage of companies, and gaps in that coverage."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import create_literal_df, coalesce_zero
from tickerloom.functions.text import fold
from tickerloom.operators.entities import (
    ANALYST_TYPE,
    COMPANY_TYPE,
    filter_entities,
    filter_relationships,
)
from tickerloom.operators.graph import find_nearest_source
from tickerloom.operators.joins import semi_join, lookup
from tickerloom.operators.portfolios import filter_resolved_positions

LEAD_ANALYST = "Lead Analyst"
ANALYST_TYPES = (LEAD_ANALYST, "Secondary Analyst")


def get_analyst_edges(
    edges: DataFrame, id_field: str, src_col: str, dst_col: str
) -> DataFrame:
    """Return analyst edges in both directions, since the store may hold them in either.

    `id_field` is `id` or `short_name`; the endpoints are returned in `src_col` and `dst_col`.
    """
    endpoints = (F.col(f"parent_{id_field}"), F.col(f"child_{id_field}"))
    directions = [
        F.struct(a.alias(src_col), b.alias(dst_col))
        for a, b in (endpoints, reversed(endpoints))
    ]
    return filter_relationships(edges, ANALYST_TYPES).select(
        "rel_type", F.inline(F.array(*directions))
    )


def get_covered_companies(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (store_symbol, seq) for companies whose short name is an analyst edge endpoint."""
    names = get_analyst_edges(edges, "short_name", "store_symbol", "other")
    companies = filter_entities(entities, COMPANY_TYPE).selectExpr(
        "short_name as store_symbol", "seq"
    )
    return semi_join(companies, names, "store_symbol")


def append_sentinel(df: DataFrame, column: str, value: str) -> DataFrame:
    """Append a sentinel row with `value` in `column` and nulls elsewhere."""
    sentinel = create_literal_df(df.sparkSession, [{column: value}], f"{column} string")
    return df.unionByName(sentinel, allowMissingColumns=True)


def _gross_value(column: Column) -> Column:
    return coalesce_zero(F.sum(column)).cast("decimal(28,6)").alias("gross_value")


def summarise_held_tickers(positions: DataFrame) -> DataFrame:
    """Return the portfolio count and gross market value for each held ticker."""
    return (
        filter_resolved_positions(positions)
        .groupBy("ticker")
        .agg(
            F.count_distinct(fold("portcode")).alias("portfolios"),
            _gross_value(F.abs("market_value")),
        )
    )


def compute_analyst_workload(
    entities: DataFrame, edges: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return each analyst's covered company counts and the gross market value held in them."""
    companies = filter_entities(entities, COMPANY_TYPE).select(
        F.col("entity_id").alias("company_id"), fold("short_name").alias("ticker")
    )
    assignments = get_analyst_edges(edges, "id", "entity_id", "company_id")
    per_ticker = (
        lookup(assignments, companies, "company_id", "inner")
        .groupBy("entity_id", "ticker", "company_id")
        .agg(F.bool_or(F.col("rel_type") == LEAD_ANALYST).alias("lead"))
        .groupBy("entity_id", "ticker")
        .agg(
            F.count_if("lead").alias("leads"),
            F.count_if(~F.col("lead")).alias("seconds"),
        )
    )
    totals = (
        lookup(per_ticker, summarise_held_tickers(positions), "ticker")
        .groupBy("entity_id")
        .agg(
            F.sum("leads").alias("lead_companies"),
            F.sum("seconds").alias("secondary_companies"),
            F.count("gross_value").alias("held_tickers"),
            _gross_value(F.col("gross_value")),
        )
    )
    analysts = filter_entities(entities, ANALYST_TYPE).select("entity_id", "short_name")
    return analysts.join(totals, "entity_id", "left").fillna(0)


def find_neglected_holdings(
    positions: DataFrame,
    covered: DataFrame,
    notes: DataFrame,
    run_date: date,
    max_age_days: int,
) -> DataFrame:
    """Return held tickers with no analyst, or with no note in the last `max_age_days`."""
    covered_tickers = covered.select(fold("store_symbol").alias("ticker")).distinct()
    latest_notes = (
        notes.select(
            F.explode("entities").alias("name"), F.to_date("submitted_at").alias("day")
        )
        .filter(F.col("day") <= run_date)
        .groupBy(fold("name").alias("ticker"))
        .agg(F.max("day").alias("last_note_dt"))
    )
    has_recent_note = F.datediff(F.lit(run_date), "last_note_dt") <= max_age_days
    return (
        summarise_held_tickers(positions)
        .join(covered_tickers.withColumn("covered", F.lit(True)), "ticker", "left")
        .join(latest_notes, "ticker", "left")
        .fillna({"covered": False})
        .filter(~(F.col("covered") & has_recent_note.eqNullSafe(True)))
    )


def find_nearest_covered_company(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each company with its nearest covered company in the supplier graph, if any."""
    companies = filter_entities(entities, COMPANY_TYPE).select(
        F.col("entity_id").alias("node")
    )
    covered = semi_join(
        companies, get_analyst_edges(edges, "id", "node", "other"), "node"
    )
    supplier_edges = filter_relationships(edges, ["Supplier"]).selectExpr(
        "parent_id as a", "child_id as b"
    )
    for endpoint in supplier_edges.columns:
        supplier_edges = lookup(
            supplier_edges, companies.toDF(endpoint), endpoint, "left_semi"
        )
    return companies.join(
        find_nearest_source(supplier_edges, covered), "node", "left"
    ).selectExpr("node as entity_id", "int(hops) as hops", "source as nearest_id")
