"""Sustainability ratings: request building, change detection and rating master upserts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.identifiers import first_non_null_identifier
from tickerloom.functions.symbols import canonical_ticker
from tickerloom.functions.text import fold, empty_to_null
from tickerloom.operators.entities import explode_aliases
from tickerloom.operators.joins import lookup
from tickerloom.operators.market import (
    ACTIVE_STATUS,
    UNKNOWN_STATUS,
    status_as_of,
    build_status_timelines,
)
from tickerloom.operators.ordering import next_sequence_number, with_row_numbers
from tickerloom.operators.skipping import Selection
from tickerloom.sources.landed import select_latest_files
from tickerloom.sources.rating_responses import RATING_FIELDS, parse_selected_responses
from tickerloom.sources.schemas import RATING_MASTER_SCHEMA, conform_to_schema

# Identifiers in priority order; ratings feed requests use the first one a security has.
REQUEST_IDENTIFIERS = {
    "isin": "id_isin",
    "cusip": "id_cusip",
    "sedol": "id_sedol1",
    "ticker": "map_symbol",
}

# Listing columns required on positions for rating.
RATING_DETAIL_COLUMNS = ("map_symbol", "map_global_id", "id_cusip", "id_sedol1")

SECURITY_KEYS = ("security_symbol", "store_id")
CHANGE_DECISIONS = ("insert", "update")
FAILURE_DECISIONS = ("no_identifier", "no_response", "rejected", "download_failed")
NOTE_TYPE = "Sustainability Rating"


def get_securities_to_rate(positions: DataFrame, market: DataFrame) -> DataFrame:
    """Return one row per held symbol and ticker, with its preferred ratings feed identifier."""
    securities = (
        positions.groupBy("security_symbol", F.col("resolved_ticker").alias("store_id"))
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("security_name", "cusip", *RATING_DETAIL_COLUMNS)
            ]
        )
        .withColumnRenamed("map_global_id", "global_id")
    )
    isins = market.groupBy(fold("global_id").alias("global_id")).agg(
        F.min("id_isin").alias("id_isin")
    )
    return (
        lookup(securities, isins, "global_id")
        .withColumn("identifier", first_non_null_identifier(REQUEST_IDENTIFIERS))
        .select(
            "security_symbol",
            "store_id",
            "security_name",
            "cusip",
            "map_symbol",
            "global_id",
            "id_isin",
            "id_cusip",
            "id_sedol1",
            "identifier.*",
        )
    )


def build_rating_requests(
    universe: DataFrame, history: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per identifier; `ask` is true unless all its listings are known inactive."""
    status = F.coalesce(
        status_as_of(F.lit(run_date))["market_status"], F.lit(UNKNOWN_STATUS)
    )
    return (
        lookup(
            universe.filter("id_value != ''"),
            build_status_timelines(history),
            "global_id",
        )
        .withColumn("status", status)
        .groupBy("id_type", "id_value")
        .agg(
            F.count("*").alias("securities"),
            F.array_join(F.sort_array(F.collect_set("status")), ",").alias(
                "market_statuses"
            ),
            F.bool_or(F.col("status").isin(ACTIVE_STATUS, UNKNOWN_STATUS)).alias("ask"),
        )
    )


def detect_rating_changes(
    universe: DataFrame, responses: DataFrame, master: DataFrame
) -> DataFrame:
    """Compare each security's latest response with its first master row and add a `decision`.

    Only a later rating date counts as a change; a different grade alone does not. A change whose
    report failed to download is deferred, so that the next run detects it again.
    """
    stored_ratings = master.groupBy("security_symbol").agg(
        F.min("master_id").alias("master_id"),
        F.min_by("rating_date", "master_id").alias("stored_date"),
    )
    is_new = F.isnull("master_id")
    decision = (
        F.when(F.isnull("id_type"), "no_identifier")
        .when(F.isnull("file_id"), "no_response")
        .when(F.col("outcome") != "ok", "rejected")
        .when(
            ~is_new & F.expr("rating_date is null or rating_date <= stored_date"),
            "unchanged",
        )
        .when(~F.col("report_ok"), "download_failed")
        .when(is_new, "insert")
        .otherwise("update")
    )
    requests = universe.withColumn(
        "file_name", F.concat("id_type", F.lit("/"), "id_value")
    )
    latest_files = select_latest_files(requests, "file_name", responses)
    parsed_responses = parse_selected_responses(latest_files, responses).drop(
        "rejected_body"
    )
    return lookup(parsed_responses, stored_ratings, "security_symbol").withColumn(
        "decision", decision
    )


def _failure_reason() -> Column:
    return F.expr("if(decision = 'rejected', outcome, decision)")


def get_rating_exceptions(decisions: DataFrame) -> DataFrame:
    """Return the securities that could not be processed, with the failure reason."""
    columns = (
        "security_symbol",
        "store_id",
        "security_name",
        "id_type",
        "id_value",
        "file_id",
    )
    failures = decisions.filter(F.col("decision").isin(*FAILURE_DECISIONS))
    return failures.select(*columns, _failure_reason().alias("reason"))


def _apply_updates(master: DataFrame, updates: DataFrame, run_date: date) -> DataFrame:
    join_keys = {"symbol_key": fold("security_symbol"), "store_key": fold("store_id")}
    # Structs compare field by field, so max picks the latest rating date, then the highest file ID.
    rating = F.struct(
        "rating_date", "file_id", *[f for f in RATING_FIELDS if f != "rating_date"]
    )
    latest_updates = (
        updates.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.max(rating).alias("for_ticker"))
    )
    symbol_updates = latest_updates.filter("store_key is null").selectExpr(
        "symbol_key", "for_ticker as for_symbol"
    )

    joined = lookup(
        lookup(master.withColumns(join_keys), latest_updates, list(join_keys)),
        symbol_updates,
        "symbol_key",
    )
    latest_rating = F.greatest("for_ticker", "for_symbol")
    has_update = latest_rating.isNotNull()
    new_values = {
        **{name: latest_rating[name] for name in RATING_FIELDS},
        "db_update_time": F.lit(run_date),
    }
    return joined.withColumns(
        {
            name: F.when(has_update, value).otherwise(F.col(name))
            for name, value in new_values.items()
        }
    ).select(
        *RATING_MASTER_SCHEMA,
        F.when(has_update, "updated").otherwise("kept").alias("action"),
    )


def upsert_ratings(
    master: DataFrame, decisions: DataFrame, run_date: date
) -> DataFrame:
    """Upsert rating changes into the master, recording each row's `action`.

    Inserted rows get IDs above the current maximum. An update without a store ID applies to every
    master row for its symbol.
    """
    inserts = with_row_numbers(
        decisions.filter("decision = 'insert'"),
        SECURITY_KEYS,
        "master_id",
        start=next_sequence_number(master, "master_id"),
    ).withColumnsRenamed(
        {"id_isin": "isin", "id_sedol1": "sedol", "map_symbol": "ticker"}
    )
    inserted = conform_to_schema(
        inserts.withColumn("db_insert_time", F.lit(run_date)), RATING_MASTER_SCHEMA
    )
    existing = _apply_updates(master, decisions.filter("decision = 'update'"), run_date)
    return existing.unionByName(inserted.withColumn("action", F.lit("inserted")))


def _with_target_entity(decisions: DataFrame, entities: DataFrame) -> DataFrame:
    """Add each security's store `entity`: its ticker, falling back to its ISIN alias's owner."""
    alias_owners = (
        explode_aliases(entities.filter("short_name is not null"))
        .filter("id_value != ''")
        .groupBy(F.col("id_value").alias("id_isin"))
        .agg(F.min_by("short_name", "seq").alias("alias_owner"))
    )
    routed_by = (
        F.when(F.isnotnull("store_id"), "ticker")
        .when(F.isnotnull("alias_owner"), "alias")
        .otherwise("none")
    )
    return lookup(decisions, alias_owners, "id_isin").withColumns(
        {"entity": F.coalesce("store_id", "alias_owner"), "routed_by": routed_by}
    )


def compose_rating_notes(
    decisions: DataFrame, entities: DataFrame, files: DataFrame
) -> DataFrame:
    """Build a note, with the report attached, for each new or changed rating."""
    changes = _with_target_entity(
        decisions.filter(F.col("decision").isin(*CHANGE_DECISIONS)), entities
    )
    subject = F.concat_ws(
        " ",
        F.coalesce("entity", "security_symbol"),
        F.lit(NOTE_TYPE),
        empty_to_null("current_rating"),
    )
    return (
        Selection.of(changes, "file_id")
        .fetch(files.select("file_id", "attachment"))
        .select(
            "security_symbol",
            "store_id",
            "entity",
            "routed_by",
            "current_rating",
            F.col("report_name").alias("attachment_name"),
            F.sha2("attachment", 256).alias("attachment_sha256"),
            subject.alias("subject"),
            F.lit(NOTE_TYPE).alias("entry_type"),
            F.col("rating_analysis").alias("body"),
            "attachment",
        )
    )


def compute_batch_outcomes(
    decisions: DataFrame, uploads: DataFrame, master: DataFrame
) -> DataFrame:
    """Compute each security's audit columns: whether its note was delivered, or where it failed.

    `uploads` holds the store's latest response per security, and `master` supplies the IDs of
    inserted ratings. `is_processed` is null for securities that needed no processing.
    """
    security_key = F.struct(*SECURITY_KEYS).alias("security")
    upload_results = uploads.select(
        security_key, "status", "status_code", "url", "error"
    )
    new_ids = master.groupBy(security_key).agg(F.min("master_id").alias("new_id"))
    is_failed = F.col("decision").isin(*FAILURE_DECISIONS)
    is_changed = F.col("decision").isin(*CHANGE_DECISIONS)
    is_delivered = F.col("status").eqNullSafe("delivered")
    is_undelivered = is_changed & ~is_delivered
    delivery_error = F.coalesce("error", "status", F.lit("not_sent"))
    return (
        decisions.select("*", security_key)
        .join(upload_results, "security", "left")
        .join(new_ids, "security", "left")
        .select(
            *SECURITY_KEYS,
            "decision",
            F.coalesce("master_id", "new_id").alias("master_id"),
            F.col("global_id").alias("security_identifier"),
            "security_name",
            F.when(is_failed | is_changed, is_delivered.cast("int")).alias(
                "is_processed"
            ),
            F.when(is_failed, "Ratings")
            .when(is_undelivered, "Store")
            .alias("error_in"),
            F.when(is_failed, _failure_reason())
            .when(is_undelivered, delivery_error)
            .alias("error_message"),
            F.col("status").alias("note_status"),
            F.col("status_code").alias("upload_rc"),
            F.col("url").alias("upload_url"),
            F.col("error").alias("upload_error"),
        )
    )


def build_outcome_report(
    securities: DataFrame, audit_trail: DataFrame, master: DataFrame
) -> DataFrame:
    """Join a batch's securities to their audit records and current master rows."""
    outcomes = securities.select(
        *SECURITY_KEYS,
        "decision",
        "audit_id",
        "master_id",
        "note_status",
        "upload_error",
    )
    audit_records = audit_trail.select(
        "audit_id", "batch_id", "is_processed", "error_in", "upload_rc", "error_message"
    )
    ratings = master.selectExpr(
        "master_id",
        "store_id as store_short_name",
        "isin",
        "current_rating",
        "rating_date",
    )
    return lookup(
        lookup(outcomes, audit_records, "audit_id"), ratings, "master_id"
    ).select(
        *SECURITY_KEYS,
        "decision",
        "batch_id",
        "is_processed",
        "error_in",
        "note_status",
        "upload_rc",
        "upload_error",
        *ratings.columns[1:],
        "error_message",
    )


def find_outdated_short_names(master: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find master rows whose store short name is null or differs from the current feed ticker."""
    listing_key = fold("global_id").alias("listing")
    current_tickers = snapshot.select(
        listing_key, canonical_ticker().alias("feed_ticker"), "market_status"
    )
    return (
        lookup(master.select("*", listing_key), current_tickers, "listing", "inner")
        .filter("feed_ticker is not null")
        .filter(~fold("store_short_name").eqNullSafe(fold("feed_ticker")))
        .selectExpr(
            "master_id",
            "security_symbol",
            "global_id",
            "store_short_name",
            "feed_ticker",
            "market_status",
            "if(store_short_name is null, 'no_short_name', 'different') as problem",
        )
    )
