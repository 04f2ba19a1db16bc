"""Build the desk's market feed requests. Text is normalised before comparison."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.symbols import canonical_ticker, is_complete_feed_code
from tickerloom.functions.text import fold
from tickerloom.operators.joins import inner_join_many, lookup
from tickerloom.operators.market import DESK_REQUEST_ID, filter_desk_requests

# The feed also accepts this prefix followed by a global ID as a request identifier.
GLOBAL_ID_PREFIX = "/gid/"


def build_requests(
    positions: DataFrame, companies: DataFrame, market: DataFrame, asof_date: date
) -> DataFrame:
    """Build one request per listing and matching resolved position or company (ticker, entity_id).

    The request identifier is the listing's minimum complete feed code, or its global ID if it has
    none.
    """
    listing_key = fold("global_id").alias("listing")
    position_listings = positions.select(
        fold("map_global_id").alias("listing"),
        F.lit("accounting").alias("source_system"),
        F.col("symbol_key").alias("source_system_security_id"),
    )
    tickers = market.select(
        fold(canonical_ticker()).alias("ticker"), listing_key
    ).distinct()
    company_listings = inner_join_many(
        companies.withColumn("ticker", fold("ticker")), tickers, "ticker"
    )
    requested_listings = position_listings.distinct().union(
        company_listings.select("listing", F.lit("store"), "entity_id")
    )
    with_complete_code = market.filter(is_complete_feed_code())
    feed_codes = with_complete_code.groupBy(listing_key).agg(
        F.min("feed_code").alias("code")
    )
    identifier = F.coalesce("code", F.concat(F.lit(GLOBAL_ID_PREFIX), "listing"))
    return (
        lookup(requested_listings.filter("listing != ''"), feed_codes, "listing")
        .select(
            identifier.alias("request_identifier"),
            F.lit(asof_date).alias("asof_date"),
            F.lit(DESK_REQUEST_ID.lower()).alias("request_id"),
            "source_system",
            "source_system_security_id",
        )
        .distinct()
    )


def flag_new_requests(
    requests: DataFrame, history: DataFrame, asof_date: date
) -> DataFrame:
    """Add `is_new`, which is true if the desk never requested the identifier before `asof_date`."""
    join_key = fold("request_identifier").alias("key")
    prior_requests = filter_desk_requests(history).filter(
        F.col("asof_date") < asof_date
    )
    seen_keys = prior_requests.select(join_key, F.lit(False).alias("is_new")).distinct()
    return (
        lookup(requests.select("*", join_key), seen_keys, "key")
        .drop("key")
        .fillna({"is_new": True})
    )
