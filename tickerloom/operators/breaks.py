"""Reconciliation breaks between the research store and the accounting system or market feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.symbols import canonical_ticker
from tickerloom.functions.text import fold, empty_to_null, normalise_name, null_to_empty
from tickerloom.operators.entities import filter_active_companies
from tickerloom.operators.joins import (
    anti_join,
    inner_join_many,
    lookup,
    salted_inner_join,
)
from tickerloom.operators.near_names import fuzzy_match_names
from tickerloom.operators.picks import distinct_normalised
from tickerloom.operators.portfolios import membership_flags
from tickerloom.scratch import materialise

HOLDINGS_SECTIONS = ("missing_in_store", "missing_mapping")
NAME_SECTIONS = ("name_mismatch", "unknown_ticker")

# Sort order (nulls last) used to pick the example position reported for each break.
_EXAMPLE_SORT_COLUMNS = (
    "list_name",
    "security_symbol",
    "cusip",
    "security_name",
    "resolved_ticker",
    "global_id",
)


def find_holdings_breaks(
    positions: DataFrame, members: DataFrame, list_names: Sequence[str]
) -> DataFrame:
    """Return securities on a list but in no configured store portfolio, with a flag per list.

    A security on the wrong list is not a break. An unresolved position is matched on its accounting
    symbol, and is reported as `missing_mapping` unless its listing is in the market feed.
    """
    match_key = F.coalesce(empty_to_null(F.upper("resolved_ticker")), "security_symbol")
    store_keys = members.select(F.upper("short_name").alias("match_key"))
    missing = anti_join(
        positions.withColumn("match_key", match_key), store_keys, "match_key"
    )

    sort_keys = [
        key for name in _EXAMPLE_SORT_COLUMNS for key in (F.isnull(name), F.col(name))
    ]
    breaks = missing.groupBy("match_key").agg(
        F.min(F.struct(*sort_keys, "report_date")).alias("example"),
        F.array_join(F.sort_array(F.collect_set("list_name")), ",").alias("lists"),
        F.struct(*membership_flags(list_names)).alias("flags"),
    )
    mapped_symbol = null_to_empty("example.resolved_ticker")
    is_unmapped = (mapped_symbol == "") & F.isnull("example.global_id")
    return breaks.select(
        "match_key",
        F.when(is_unmapped, "missing_mapping")
        .otherwise("missing_in_store")
        .alias("section"),
        mapped_symbol.alias("mapped_symbol"),
        "example.report_date",
        "example.security_symbol",
        "example.cusip",
        "example.security_name",
        "lists",
        "flags.*",
    )


def get_priced_names(market: DataFrame) -> DataFrame:
    """Return the distinct (ticker, company_name) pairs of listings with a price and a ticker."""
    priced = market.filter("px_last is not null")
    names = priced.select(canonical_ticker().alias("ticker"), "company_name")
    return distinct_normalised(names.filter("ticker is not null"))


def _feed_names(market: DataFrame) -> DataFrame:
    return get_priced_names(market).selectExpr(
        "upper(ticker) as match_key", "company_name as feed_name"
    )


def _store_names(entities: DataFrame, skip_tickers: DataFrame) -> DataFrame:
    return filter_active_companies(
        entities, skip_tickers, F.col("short_name")
    ).selectExpr(
        "upper(ticker) as match_key", "entity_id", "long_name as store_name", "seq"
    )


def find_unknown_tickers(
    market: DataFrame, entities: DataFrame, skip_tickers: DataFrame
) -> DataFrame:
    """Return active store tickers with no price in the feed, each with its first entity by `seq`."""
    return (
        anti_join(
            _store_names(entities, skip_tickers), _feed_names(market), "match_key"
        )
        .groupBy("match_key")
        .agg(
            *[F.min_by(name, "seq").alias(name) for name in ("entity_id", "store_name")]
        )
    )


def find_name_breaks(
    market: DataFrame, entities: DataFrame, skip_tickers: DataFrame
) -> DataFrame:
    """Return company name mismatches between the feed and the store, plus the unknown tickers."""
    mismatches = (
        inner_join_many(
            _store_names(entities, skip_tickers), _feed_names(market), "match_key"
        )
        .filter(normalise_name("feed_name") != normalise_name("store_name"))
        .withColumn("section", F.lit("name_mismatch"))
    )
    unknown_tickers = find_unknown_tickers(market, entities, skip_tickers)
    return mismatches.unionByName(
        unknown_tickers.withColumn("section", F.lit("unknown_ticker")),
        allowMissingColumns=True,
    ).select("section", "match_key", "entity_id", "feed_name", "store_name")


def suggest_tickers(unknown_tickers: DataFrame, market: DataFrame) -> DataFrame:
    """Suggest priced feed tickers for `find_unknown_tickers` rows, by name edit distance <= 2."""
    queries = unknown_tickers.withColumn(
        "wanted", F.rtrim(normalise_name("store_name"))
    )
    queries = materialise(queries.filter("wanted != ''"))
    candidates = get_priced_names(market).select(
        fold("ticker").alias("feed_ticker"),
        F.rtrim(normalise_name("company_name")).alias("known"),
    )
    candidates = materialise(candidates.filter("known != ''"))
    fuzzy_matches = fuzzy_match_names(
        queries.select("wanted"), candidates.select("known")
    )
    matched = materialise(lookup(queries, fuzzy_matches, "wanted", "inner"))
    return (
        salted_inner_join(matched, candidates, "known")
        .groupBy("entity_id", "match_key", "feed_ticker")
        .agg(F.min("distance").alias("distance"))
    )
