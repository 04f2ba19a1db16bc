"""Issuer resolution for listings: identifiers, issuer clusters and ultimate parents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.identifiers import (
    MARKET_IDENTIFIER_COLUMNS,
    validate_identifier,
    typed_identifiers,
)
from tickerloom.functions.text import fold, normalise_non_empty, normalise_columns
from tickerloom.operators.graph import connected_components, find_roots
from tickerloom.operators.joins import lookup
from tickerloom.operators.market import get_listing_attribute
from tickerloom.scratch import materialise

IDENTIFIER_COLUMNS = ("id_type", "id_value")


def explode_identifiers(
    df: DataFrame, columns: Mapping[str, str] = MARKET_IDENTIFIER_COLUMNS
) -> DataFrame:
    """Explode each row into one row per non-blank identifier, as normalised (id_type, id_value)."""
    identifiers = typed_identifiers(
        {id_type: fold(column) for id_type, column in columns.items()}
    )
    return df.select("*", F.inline(identifiers)).filter("id_value != ''")


def find_suspect_identifiers(market: DataFrame) -> DataFrame:
    """Find identifiers that are malformed, fail their check digit or map to multiple companies."""
    return (
        explode_identifiers(market)
        .groupBy(*IDENTIFIER_COLUMNS)
        .agg(
            F.count("*").alias("market_rows"),
            F.count_distinct(fold("company_id")).alias("companies"),
        )
        .withColumn("validity", validate_identifier(*IDENTIFIER_COLUMNS))
        .filter("validity != 'valid' or companies > 1")
        .select(*IDENTIFIER_COLUMNS, "validity", "market_rows", "companies")
    )


def cluster_listings(market: DataFrame) -> DataFrame:
    """Cluster listings that are transitively connected by shared company ids or identifiers."""
    identified = market.filter("global_id is not null")
    identifiers = explode_identifiers(
        identified, {"company": "company_id", **MARKET_IDENTIFIER_COLUMNS}
    )
    identifiers = identifiers.select(fold("global_id").alias("a"), *IDENTIFIER_COLUMNS)
    # Link listings that share an identifier to the smallest one to avoid generating all pairs.
    hubs = (
        identifiers.groupBy(*IDENTIFIER_COLUMNS)
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b != last")
    )
    components = connected_components(
        lookup(identifiers, hubs, IDENTIFIER_COLUMNS, "inner")
    )

    listings = identified.select(
        *normalise_columns("global_id"),
        normalise_non_empty("company_id").alias("company_id")
    )
    members = lookup(
        listings, components.withColumnRenamed("node", "global_id"), "global_id"
    )
    members = materialise(
        members.withColumn("component", F.coalesce("component", "global_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("global_id").alias("cluster_id"),
        F.count_distinct("global_id").alias("listings"),
        F.count_distinct("company_id").alias("companies"),
    )
    return lookup(members.drop("company_id").distinct(), clusters, "component").drop(
        "component"
    )


def find_ultimate_parents(market: DataFrame) -> DataFrame:
    """Resolve each company's ultimate parent by following reported parents, and flag cycles."""
    company_id = normalise_non_empty("company_id")
    parent_id = F.nullif(normalise_non_empty("ultimate_parent_id"), company_id)
    parents = (
        market.select(company_id.alias("node"), parent_id.alias("parent"))
        .filter("node is not null")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return find_roots(parents).selectExpr(
        "node as company_id",
        "root as root_id",
        "int(depth) as depth",
        "depth is null as cyclic",
    )


def get_listing_ultimate_parents(market: DataFrame) -> DataFrame:
    """Return (listing, company_id, root_id) for each listing that has a company."""
    ultimate_parents = find_ultimate_parents(market).select("company_id", "root_id")
    return lookup(
        get_listing_attribute(market, "company_id"),
        ultimate_parents,
        "company_id",
        "inner",
    )
