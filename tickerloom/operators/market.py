"""Tables derived from the market feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.symbols import canonical_ticker
from tickerloom.functions.text import fold, normalise_non_empty, normalise_columns
from tickerloom.operators.joins import lookup
from tickerloom.operators.picks import dedupe_by_priority, get_latest_date
from tickerloom.operators.portfolios import WEIGHT_TYPE
from tickerloom.operators.securities import (
    filter_security_type,
    get_held_symbols,
    join_symbol_map,
    build_symbol_map_entries,
)
from tickerloom.scratch import materialise
from tickerloom.sources.schemas import (
    MARKET_ATTRIBUTES_SCHEMA,
    MARKET_HISTORY_SCHEMA,
    conform_to_schema,
    columns_of_type,
)

WEIGHT_COLUMNS = tuple(f"weight_{number:02d}" for number in range(1, 15))

FRONT_SHEET_SCHEMA = {
    **columns_of_type(
        "string", "instrument_type short_name long_name exchange market feed_symbol"
    ),
    **columns_of_type("string", "store_symbol currency eqy_sic_code_name"),
    **columns_of_type("decimal(19,6)", "fx_rate px_last_usd"),
    "eqy_sh_out_actual": "decimal(19,0)",
    "as_of": "timestamp_ntz",
    **MARKET_ATTRIBUTES_SCHEMA,
    **dict.fromkeys(WEIGHT_COLUMNS, WEIGHT_TYPE),
}

DESK_REQUEST_ID = "RESEARCH"
SOURCE_PRIORITY = ("ACCOUNTING", "STORE")
ACTIVE_STATUS = "ACTV"
UNKNOWN_STATUS = "UNKNOWN"

_REQUESTER_COLUMNS = ("source_system_security_id", "source_system")


def with_usd_price(market: DataFrame) -> DataFrame:
    """Add `fx_rate` and `px_last_usd`. The feed has no FX rates, so both are 0 for non-USD rows."""
    is_usd = fold("crncy") == "USD"
    return market.withColumns(
        {
            "fx_rate": F.when(is_usd, 1).otherwise(0),
            "px_last_usd": F.when(is_usd, F.col("px_last")).otherwise(0),
        }
    )


def project_front_sheet(
    market: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Project market rows to the front sheet schema, with one load timestamp and null weights."""
    ticker = canonical_ticker()
    derived_columns = {
        "instrument_type": F.lit("CS"),
        "short_name": ticker,
        "store_symbol": ticker,
        "long_name": F.col("company_name"),
        "feed_symbol": F.col("feed_code"),
        "currency": F.col("crncy"),
        "eqy_sh_out_actual": F.col("eqy_shr_outstanding"),
        "as_of": F.localtimestamp() if loaded_at is None else F.lit(str(loaded_at)),
    }
    return conform_to_schema(
        with_usd_price(market).withColumns(derived_columns), FRONT_SHEET_SCHEMA
    )


def get_listing_attribute(market: DataFrame, column: str) -> DataFrame:
    """Return a column's minimum non-empty normalised value per `listing` (normalised global id)."""
    values = market.select(
        fold("global_id").alias("listing"), normalise_non_empty(column).alias(column)
    )
    return values.dropna().groupBy("listing").agg(F.min(column).alias(column))


def filter_desk_requests(requests: DataFrame) -> DataFrame:
    """Keep only this desk's requests, since the feed also serves other desks."""
    return requests.filter(fold("request_id") == DESK_REQUEST_ID)


def join_request_source(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Add to each response the highest-priority source that requested it that day, if any.

    Requests are deduplicated by date and identifier first, so the join does not fan out.
    """
    join_key = F.concat_ws(
        " ", F.col("asof_dt").cast("string"), fold("request_identifier")
    )
    desk_requests = filter_desk_requests(requests).withColumnRenamed(
        "asof_date", "asof_dt"
    )
    desk_requests = desk_requests.select(join_key.alias("request"), *_REQUESTER_COLUMNS)
    deduped = dedupe_by_priority(
        desk_requests, "request", "source_system", SOURCE_PRIORITY, _REQUESTER_COLUMNS
    )
    return lookup(responses.withColumn("request", join_key), deduped, "request").drop(
        "request"
    )


def get_latest_snapshot(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest snapshot without indices, deduplicated per listing by source priority."""
    latest_date = get_latest_date(history)
    responses = history.filter(F.col("asof_dt") == latest_date)
    responses = filter_security_type(responses, "EQUITY INDEX", keep_null=False)
    with_source = join_request_source(
        responses, requests.filter(F.col("asof_date") == latest_date)
    )
    columns = [*MARKET_HISTORY_SCHEMA, *_REQUESTER_COLUMNS]
    return dedupe_by_priority(
        with_source.select(columns),
        fold("global_id"),
        "source_system",
        SOURCE_PRIORITY,
        columns,
    )


def find_request_gaps(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Find identifiers with no response, no request or no global id, per date."""
    identifier = normalise_columns("request_identifier")
    desk_requests = filter_desk_requests(requests).select(
        F.col("asof_date").alias("asof_dt"), *identifier, F.lit(1).alias("request")
    )
    responses = history.select(
        "asof_dt", *identifier, F.lit(1).alias("answer"), "global_id"
    )
    request_count = F.count("request")
    response_count = F.count("answer")
    gap_type = (
        F.when(response_count == 0, "unanswered")
        .when(request_count == 0, "unrequested")
        .when(F.count("global_id") == 0, "unidentified")
    )
    return (
        desk_requests.unionByName(responses, allowMissingColumns=True)
        .groupBy("asof_dt", "request_identifier")
        .agg(
            gap_type.alias("gap"),
            request_count.alias("requests"),
            response_count.alias("answers"),
        )
        .filter("gap is not null")
    )


def build_daily_states(history: DataFrame) -> DataFrame:
    """Return the minimum normalised ticker, name and status per listing and snapshot date.

    This bounds each listing's window partition by the number of snapshot dates.
    """
    return (
        history.filter("global_id is not null")
        .groupBy(*normalise_columns("global_id"), "asof_dt")
        .agg(
            F.min(fold(canonical_ticker())).alias("ticker"),
            F.min(fold("company_name")).alias("company_name"),
            F.min(fold("market_status")).alias("market_status"),
        )
    )


def build_validity_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of listing ticker, name and status; `valid_to` is exclusive."""
    tracked_columns = ["ticker", "company_name", "market_status"]
    window = Window.partitionBy("global_id").orderBy("asof_dt")
    is_unchanged = (
        F.lag(F.struct(*tracked_columns))
        .over(window)
        .eqNullSafe(F.struct(*tracked_columns))
    )
    return (
        build_daily_states(history)
        .withColumn("unchanged", is_unchanged)
        .filter("not unchanged")
        .select(
            "global_id",
            F.row_number().over(window).alias("version_no"),
            F.col("asof_dt").alias("valid_from"),
            F.lead("asof_dt").over(window).alias("valid_to"),
            *tracked_columns,
        )
    )


def build_status_timelines(history: DataFrame) -> DataFrame:
    """Collect an array of (status_dt, market_status) per listing, one per date with a status."""
    entry = F.struct(F.col("asof_dt").alias("status_dt"), "market_status")
    states = build_daily_states(history.filter("market_status is not null"))
    return states.groupBy("global_id").agg(F.collect_list(entry).alias("timeline"))


def status_as_of(asof_date: Column) -> Column:
    """Return the latest `timeline` entry on or before a date, as an as-of join without fan-out."""
    return F.array_max(
        F.filter("timeline", lambda entry: entry["status_dt"] <= asof_date)
    )


def find_inactive_positions(
    holdings: DataFrame, symbol_map: DataFrame, history: DataFrame
) -> DataFrame:
    """Find positions whose listing's latest known status on the position date was not active."""
    ever_inactive = build_status_timelines(history).filter(
        F.exists("timeline", lambda entry: entry["market_status"] != ACTIVE_STATUS)
    )
    listings = join_symbol_map(
        get_held_symbols(holdings), build_symbol_map_entries(symbol_map)
    ).selectExpr("symbol_key as security_symbol", "map_global_id as global_id")
    candidates = materialise(
        lookup(listings.distinct(), ever_inactive, "global_id", "inner")
    )
    positions = holdings.select(
        *normalise_columns("portcode", "security_symbol"), "asof_dt", "market_value"
    )
    return (
        lookup(positions, candidates, "security_symbol", "inner")
        .select("*", F.inline(F.array(status_as_of(F.col("asof_dt")))))
        .filter(F.col("market_status") != ACTIVE_STATUS)
        .groupBy(
            "portcode",
            "asof_dt",
            "security_symbol",
            "global_id",
            "market_status",
            "status_dt",
        )
        .agg(F.sum("market_value").cast("decimal(24,2)").alias("market_value"))
    )
