"""Propagate ticker changes to research store names. Names and tickers are compared normalised."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import coalesce_zero
from tickerloom.functions.text import fold
from tickerloom.operators.entities import INACTIVE_MARKERS, explode_edge_endpoints
from tickerloom.operators.joins import semi_join, lookup
from tickerloom.scratch import materialise

# Column holding a renamed row's previous short names; null if none of them changed.
FORMER_NAMES_COLUMN = "former_names"


def _resolve_ticker_listings(periods: DataFrame) -> DataFrame:
    """Resolve each ticker to its current listing, falling back to its historical one.

    Returns (name, global_id, ticker, market_status). Ambiguous tickers are dropped.
    """
    periods = materialise(periods)
    by_ticker = periods.groupBy(F.col("ticker").alias("name"))
    current_id = F.when(F.isnull("valid_to"), F.col("global_id"))
    min_id, max_id = (
        F.coalesce(agg_func(current_id), agg_func("global_id"))
        for agg_func in (F.min, F.max)
    )
    ticker_listings = by_ticker.agg(F.when(min_id == max_id, min_id).alias("global_id"))
    current_periods = periods.filter("valid_to is null and ticker is not null")
    current_listings = current_periods.select("global_id", "ticker", "market_status")
    return lookup(ticker_listings, current_listings, "global_id", "inner")


def plan_renames(
    securities: DataFrame, periods: DataFrame, entities: DataFrame, edges: DataFrame
) -> DataFrame:
    """Find active companies (ticker, entity_id) whose listing changed ticker or became inactive.

    `action` is `conflict` if the new name already exists or is proposed more than once, `retire`
    if it has an inactive marker, and `rename` otherwise. The `edges` column counts the
    relationships that reference the company.
    """
    status = F.col("market_status")
    marker = F.coalesce(
        *[F.when(status == code, suffix) for code, suffix in INACTIVE_MARKERS.items()]
    )
    candidates = materialise(
        securities.select(fold("ticker").alias("name"), "entity_id")
        .transform(lookup, _resolve_ticker_listings(periods), "name", "inner")
        .withColumns(
            {"new_short_name": F.concat_ws("", "ticker", marker), "marker": marker}
        )
        .filter("new_short_name != name")
        .join(
            entities.selectExpr("entity_id", "short_name as old_short_name"),
            "entity_id",
        )
    )
    all_names = candidates.select("new_short_name").union(
        entities.select(fold("short_name"))
    )
    name_counts = all_names.groupBy("new_short_name").agg(F.count("*").alias("claims"))
    edge_counts = (
        semi_join(explode_edge_endpoints(edges), candidates, "entity_id")
        .groupBy("entity_id")
        .count()
    )
    action = F.when(F.col("claims") > 1, "conflict").when(
        F.isnotnull("marker"), "retire"
    )
    return (
        lookup(candidates, name_counts, "new_short_name", "inner")
        .join(edge_counts, "entity_id", "left")
        .select(
            "entity_id",
            "old_short_name",
            "new_short_name",
            "global_id",
            action.otherwise("rename").alias("action"),
            coalesce_zero("count").alias("edges"),
        )
    )


def _with_name(
    df: DataFrame, column: str, new_name: Column, tracked_columns: Iterable[str]
) -> DataFrame:
    """Set a name, saving `tracked_columns` to `FORMER_NAMES_COLUMN` on a row's first change."""
    former_names = F.when(
        ~new_name.eqNullSafe(F.col(column)), F.struct(*tracked_columns)
    )
    return df.withColumns(
        {
            column: new_name,
            FORMER_NAMES_COLUMN: F.coalesce(FORMER_NAMES_COLUMN, former_names),
        }
    )


def apply_renames(df: DataFrame, plan: DataFrame, **name_columns: str) -> DataFrame:
    """Apply the plan's non-conflicting renames and add `FORMER_NAMES_COLUMN`.

    `name_columns` maps each entity ID column to the name column to update.
    """
    renames = plan.filter("action != 'conflict'").select("entity_id", "new_short_name")
    renamed = df.withColumn(FORMER_NAMES_COLUMN, F.lit(None))
    for id_column, name_column in name_columns.items():
        renamed = lookup(renamed, renames.toDF(id_column, "new"), id_column)
        new_name = F.coalesce("new", name_column)
        renamed = _with_name(
            renamed, name_column, new_name, name_columns.values()
        ).drop("new")
    return renamed.select(*df.columns, FORMER_NAMES_COLUMN)


def with_current_names(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Update each edge endpoint to its entity's short name and add `FORMER_NAMES_COLUMN`.

    Null short names are copied too. Endpoints with no matching entity are left unchanged.
    """
    updated = edges.withColumn(FORMER_NAMES_COLUMN, F.lit(None))
    tracked_columns = ("parent_short_name", "child_short_name")
    for endpoint in ("parent", "child"):
        entity_names = entities.selectExpr(
            f"entity_id as {endpoint}_id", "struct(short_name) as entity"
        )
        current_name = F.expr(
            f"if(entity is null, {endpoint}_short_name, entity.short_name)"
        )
        updated = _with_name(
            lookup(updated, entity_names, f"{endpoint}_id"),
            f"{endpoint}_short_name",
            current_name,
            tracked_columns,
        )
        updated = updated.select(*edges.columns, FORMER_NAMES_COLUMN)
    return updated
