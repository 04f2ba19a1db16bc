"""Data quality checks for research store issues that make other jobs miss or misread records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import fold
from tickerloom.functions.columns import coalesce_zero
from tickerloom.operators.classification import LEVELS
from tickerloom.operators.entities import (
    COMPANY_TYPE,
    explode_edge_endpoints,
    filter_entities,
)
from tickerloom.operators.joins import lookup


def _flag_duplicates(df: DataFrame, keys: list[str], id_column: str) -> DataFrame:
    """Add `first_id`: the id of the earliest row with the same keys, or null on that row itself."""
    duplicate_groups = (
        df.groupBy(keys)
        .agg(F.min_by(id_column, "seq").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup(df, duplicate_groups, keys).withColumn(
        "first_id", F.nullif("first_id", id_column)
    )


def _run_checks(
    df: DataFrame, record_kind: str, id_column: str, checks: dict[str, str]
) -> DataFrame:
    """Return one row per record and failed check; a check fails if its expression is not null."""
    check_exprs = [
        f"{expression} as {check_name}" for check_name, expression in checks.items()
    ]
    return (
        df.selectExpr(
            f"'{record_kind}' as record_kind", f"{id_column} as record_id", *check_exprs
        )
        .unpivot(["record_kind", "record_id"], list(checks), "problem", "detail")
        .filter("detail is not null")
    )


def find_entity_issues(entities: DataFrame) -> DataFrame:
    """Find entities whose short name is missing or duplicates an earlier one of the same type."""
    normalised = entities.withColumn("name", fold("short_name"))
    checks = {
        "no_short_name": "if(coalesce(name, '') = '', coalesce(long_name, ''), null)",
        "shared_short_name": "if(name != '', first_id, null)",
    }
    flagged = _flag_duplicates(normalised, ["entity_type", "name"], "entity_id")
    return _run_checks(flagged, "entity", "entity_id", checks)


def find_edge_issues(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Find duplicate edges, self-loops, and edges with an unknown endpoint or stale endpoint name."""
    flagged = _flag_duplicates(edges, ["rel_type", "parent_id", "child_id"], "edge_id")
    checks = {
        "repeated": "first_id",
        "self_loop": "if(parent_id = child_id, parent_id, null)",
    }
    for role in ("parent", "child"):
        endpoints = entities.selectExpr(
            f"entity_id as {role}_id", f"struct(short_name) as {role}"
        )
        flagged = lookup(flagged, endpoints, f"{role}_id")
        checks[f"unknown_{role}"] = f"if({role} is null, {role}_id, null)"
        checks[f"outdated_{role}_name"] = (
            f"nullif({role}.short_name, {role}_short_name)"
        )
    return _run_checks(flagged, "relationship", "edge_id", checks)


def build_type_inventory(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """List each entity and relationship type in use, with its count and most common spelling."""
    types = entities.selectExpr(
        "'entity' as record_kind", "entity_type as type_name"
    ).union(edges.selectExpr("'relationship'", "rel_type"))
    counts = types.groupBy(types.columns).agg(F.count("*").alias("records"))
    counts = counts.withColumn("folded", fold("type_name"))
    top_spellings = counts.groupBy("record_kind", "folded").agg(
        F.min_by("type_name", F.struct(-F.col("records"), "type_name")).alias(
            "usual_spelling"
        )
    )
    return lookup(counts, top_spellings, ["record_kind", "folded"]).drop("folded")


def build_company_overview(
    entities: DataFrame,
    edges: DataFrame,
    earlier: DataFrame,
    classifications: DataFrame,
    covered: DataFrame,
    name_breaks: DataFrame,
) -> DataFrame:
    """Summarise each company's `earlier` name, edge count, classification, coverage and name break."""
    level_columns = [level.name for level in LEVELS]
    attribute_dfs = [
        earlier.selectExpr("entity_id", "short_name as old_short_name"),
        explode_edge_endpoints(edges).groupBy("entity_id").count(),
        classifications.select("entity_id", *level_columns),
        name_breaks.groupBy("entity_id").agg(F.min("section").alias("name_break")),
    ]
    companies = filter_entities(entities, COMPANY_TYPE).join(covered, "seq", "left")
    for attribute_df in attribute_dfs:
        companies = companies.join(attribute_df, "entity_id", "left")
    return companies.select(
        "entity_id",
        "short_name",
        "old_short_name",
        coalesce_zero("count").alias("edges"),
        *level_columns,
        F.isnotnull("store_symbol").alias("covered"),
        "name_break",
    )
