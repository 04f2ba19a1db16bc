"""Synchronise the research store's sector classifications with the market feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.symbols import canonical_ticker, is_complete_feed_code
from tickerloom.functions.text import empty_to_null, null_to_empty, strip_level_suffix
from tickerloom.operators.entities import filter_relationships, build_name_index
from tickerloom.operators.joins import lookup
from tickerloom.operators.ordering import next_sequence_number, with_row_numbers
from tickerloom.operators.picks import distinct_normalised
from tickerloom.operators.reconcile import ColumnPair, field_differences


class ClassificationLevel(NamedTuple):
    """A classification level's output column, store relationship type and feed column."""

    name: str
    rel_type: str
    feed_column: str


# The classification scheme, whose name is part of each of its relationship types.
SCHEME = "GICS"

# The store's middle level maps to the feed's industry groups, not its industries. A level's
# categories are the entities whose type is its relationship type without the numeric prefix.
LEVELS = (
    ClassificationLevel("sector", "1-GICS Sector", "gics_sector_name"),
    ClassificationLevel("industry", "2-GICS Industry", "gics_industry_group_name"),
    ClassificationLevel(
        "sub_industry", "3-GICS Sub-Industry", "gics_sub_industry_name"
    ),
)

# The feed's sentinel value for a missing sub-industry.
NO_SUB_INDUSTRY = "Q"

NEW_EDGE_PREFIX = "sync-"


def _filter_level_edges(edges: DataFrame) -> DataFrame:
    level_edges = filter_relationships(edges, [level.rel_type for level in LEVELS])
    return level_edges.withColumnRenamed("parent_id", "entity_id")


def pivot_classifications(securities: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each security (ticker, entity_id) with its latest category and edge id per level."""
    edge = F.struct("child_name", "edge_id")
    rel_type = F.col("rel_type")
    seq = F.col("seq")
    latest_edges = _filter_level_edges(edges).groupBy("entity_id")
    latest_edges = latest_edges.agg(
        *[
            F.max_by(edge, F.when(rel_type == lv.rel_type, seq)).alias(lv.name)
            for lv in LEVELS
        ]
    )
    return securities.join(latest_edges, "entity_id", "left").select(
        "ticker",
        "entity_id",
        *[
            null_to_empty(strip_level_suffix(f"{lv.name}.child_name")).alias(lv.name)
            for lv in LEVELS
        ],
        *[F.col(f"{lv.name}.edge_id").alias(f"{lv.name}_edge_id") for lv in LEVELS],
    )


def get_feed_classifications(market: DataFrame) -> DataFrame:
    """Return the feed's levels per ticker in the store's format, excluding ambiguous tickers."""
    columns = [level.feed_column for level in LEVELS]
    valid_market = market.filter(is_complete_feed_code())
    unambiguous = (
        distinct_normalised(
            valid_market.select(canonical_ticker().alias("ticker"), *columns)
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("variants"),
            *[F.min(name).alias(name) for name in columns],
        )
        .filter("variants = 1")
        .replace(NO_SUB_INDUSTRY, None, subset=[LEVELS[-1].feed_column])
    )
    return unambiguous.select(
        "ticker",
        *[null_to_empty(F.translate(name, ",", "")).alias(name) for name in columns],
    )


def _category_index(entities: DataFrame) -> DataFrame:
    entity_type = F.col("entity_type")
    field = F.coalesce(
        *[F.when(entity_type == lv.rel_type[2:], lv.rel_type) for lv in LEVELS]
    )
    categories = entities.withColumns(
        {"field": field, "feed_value": strip_level_suffix("short_name")}
    )
    valid_categories = categories.filter("field is not null and feed_value != ''")
    return build_name_index(valid_categories, "field", "feed_value").withColumnRenamed(
        "entity_id", "category_id"
    )


def triage_differences(
    stored: DataFrame, feed: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return one row per ticker and level where the store and feed differ, ignoring case.

    The verdict is `actionable` if a store category exactly matches the feed's name. The company's
    `parent_id` and the stored value's `edge_id` are included for planning changes.
    """
    fields = [
        ColumnPair(level.rel_type, level.name, level.feed_column) for level in LEVELS
    ]
    differences = (
        stored.join(feed, "ticker")
        .select("*", F.inline(field_differences(fields)))
        .withColumnsRenamed(
            {
                "left_value": "stored_value",
                "right_value": "feed_value",
                "entity_id": "parent_id",
            }
        )
    )
    verdict = (
        F.when(F.col("feed_value") == "", "empty_feed")
        .when(F.isnull("category_id"), "missing_category")
        .otherwise("actionable")
    )
    edge_id = F.coalesce(
        *[
            F.when(F.col("field") == lv.rel_type, F.col(f"{lv.name}_edge_id"))
            for lv in LEVELS
        ]
    )
    return lookup(
        differences, _category_index(entities), ["field", "feed_value"]
    ).select(
        "ticker",
        "field",
        "stored_value",
        "feed_value",
        "category_id",
        verdict.alias("verdict"),
        "parent_id",
        edge_id.alias("edge_id"),
    )


def filter_actionable_differences(differences: DataFrame) -> DataFrame:
    """Return the differences that can be resolved with an existing store category."""
    return differences.filter("verdict = 'actionable'")


def find_missing_categories(differences: DataFrame) -> DataFrame:
    """Return the categories missing from the store, with the number of affected tickers."""
    missing = differences.filter("verdict = 'missing_category'")
    return missing.groupBy("field", "feed_value").agg(F.count("*").alias("tickers"))


def get_relationship_type_ids(securities: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each level's type id from its first edge, as the store exposes it only on edges."""
    typed_edges = _filter_level_edges(edges).filter("type_id is not null")
    return (
        lookup(typed_edges, securities, "entity_id", "left_semi")
        .groupBy(F.col("rel_type").alias("field"))
        .agg(F.min_by("type_id", "seq").alias("type_id"))
    )


def plan_relationship_changes(differences: DataFrame, type_ids: DataFrame) -> DataFrame:
    """Plan the deletes and inserts that resolve the actionable differences.

    Creating an edge requires a type id. Without one, the difference is rejected and nothing is
    deleted.
    """
    actions = (
        F.when(F.isnull("type_id"), F.lit(["reject"]))
        .when(F.col("stored_value") == "", F.lit(["insert"]))
        .otherwise(F.lit(["delete", "insert"]))
    )
    return (
        lookup(filter_actionable_differences(differences), type_ids, "field")
        .withColumn("action", F.explode(actions))
        .selectExpr(
            "ticker",
            "field",
            "action",
            "parent_id",
            "type_id",
            "if(action = 'delete', edge_id, null) as edge_id",
            "if(action = 'insert', category_id, null) as child_id",
        )
    )


def apply_relationship_changes(
    edges: DataFrame, plan: DataFrame, entities: DataFrame
) -> DataFrame:
    """Apply `plan` to `edges`. New edges are flagged `inserted` and get an unused id and `seq`."""
    id_suffix = F.regexp_extract("edge_id", rf"\A{NEW_EDGE_PREFIX}([0-9]+)\z", 1)
    id_number = empty_to_null(id_suffix).try_cast("bigint")
    next_seq = next_sequence_number(
        edges.select(F.greatest("seq", id_number).alias("used")), "used"
    )
    inserts = with_row_numbers(
        plan.filter("action = 'insert'"), ["ticker", "field"], "seq", next_seq
    )
    for endpoint in ("parent", "child"):
        names = entities.selectExpr(
            f"entity_id as {endpoint}_id", f"short_name as {endpoint}_short_name"
        )
        inserts = lookup(inserts, names, f"{endpoint}_id")
    new_edges = inserts.withColumns(
        {
            "edge_id": F.concat(F.lit(NEW_EDGE_PREFIX), F.col("seq").cast("string")),
            "rel_type": F.col("field"),
            "child_name": F.col("child_short_name"),
        }
    )
    unchanged_edges = edges.join(
        plan.filter("action = 'delete'"), "edge_id", "left_anti"
    )
    return unchanged_edges.withColumn("inserted", F.lit(False)).unionByName(
        new_edges.select(*edges.columns, F.lit(True).alias("inserted"))
    )
