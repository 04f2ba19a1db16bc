"""Tables updated incrementally from the ratings feed and its batch audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import fold
from tickerloom.scratch import materialise
from tickerloom.sinks.tables import KeyedTable
from tickerloom.sources.rating_responses import parse_rating_responses
from tickerloom.sources.schemas import (
    LANDED_FILES_SCHEMA,
    RATING_AUDIT_SCHEMA,
    columns_of_type,
)
from tickerloom.streaming.feed import Feed

_SELECTED_RATING_SCHEMA = {
    "file_id": "bigint",
    "rating_date": "date",
    **columns_of_type("string", "current_rating previous_rating rating_trend"),
    "received_at": "timestamp_ntz",
}
LATEST_RATINGS_SCHEMA = {
    "file_name": "string",
    **_SELECTED_RATING_SCHEMA,
    "usable_responses": "bigint",
}
QUARANTINE_SCHEMA = {
    "file_id": "bigint",
    **columns_of_type("string", "file_name reason rejected_body"),
}

AUDIT_WINDOWS_SCHEMA = {
    "batch_id": "bigint",
    "window_start": "timestamp_ntz",
    **columns_of_type(
        "bigint", "attempts processed failed store_failures ratings_failures"
    ),
}


def get_quarantine_table(feed: Feed) -> KeyedTable:
    """Return the table of quarantined responses and their rejection reasons."""
    return KeyedTable(feed.output("unusable_responses"), QUARANTINE_SCHEMA, ["file_id"])


def get_latest_ratings_table(feed: Feed) -> KeyedTable:
    """Return the table of the latest rating per identifier.

    An equal rating date does not count as a change, so ties keep the first response received.
    """
    precedence = F.struct(-F.unix_date("rating_date"), "received_at", "file_id")
    merge_aggs = [
        *[F.min_by(name, precedence).alias(name) for name in _SELECTED_RATING_SCHEMA],
        F.sum("usable_responses").alias("usable_responses"),
    ]
    return KeyedTable(
        feed.output("latest_ratings"), LATEST_RATINGS_SCHEMA, ["file_name"], merge_aggs
    )


def maintain_latest_ratings(feed: Feed) -> DataFrame:
    """Upsert the latest rating per identifier as responses land, and quarantine invalid ones."""
    ratings = get_latest_ratings_table(feed)
    quarantine = get_quarantine_table(feed)
    reason = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(~F.col("report_ok"), "download_failed")
        .when(F.isnull("rating_date"), "no_rating_date")
    )

    def process_batch(landed: DataFrame, batch_id: int) -> None:
        parsed_df = parse_rating_responses(landed).drop("rating_analysis")
        responses = materialise(parsed_df.withColumn("reason", reason))
        valid_df = responses.filter("reason is null").withColumn(
            "usable_responses", F.lit(1)
        )
        quarantine.upsert(responses.filter("reason is not null"), batch_id)
        ratings.upsert(ratings.combine(valid_df), batch_id)

    feed.run("latest_ratings", feed.arrivals(LANDED_FILES_SCHEMA), process_batch)
    return ratings.read().drop("received_at")


def get_audit_windows_table(feed: Feed) -> KeyedTable:
    """Return the table of audit counts per ratings batch and hour."""
    return KeyedTable(
        feed.output("audit_windows"), AUDIT_WINDOWS_SCHEMA, ["batch_id", "window_start"]
    )


def maintain_audit_windows(feed: Feed) -> DataFrame:
    """Count each ratings batch's attempts and failures by stage in hourly tumbling windows.

    Streaming state holds one small row per batch and hour, so late rows can always be counted.
    """
    table = get_audit_windows_table(feed)
    is_failed = F.col("is_processed") == 0
    stage = fold("error_in")
    hourly_counts = (
        feed.arrivals(RATING_AUDIT_SCHEMA)
        .groupBy("batch_id", F.window("logged_at", "1 hour"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("is_processed") == 1).alias("processed"),
            F.count_if(is_failed).alias("failed"),
            F.count_if(is_failed & (stage == "STORE")).alias("store_failures"),
            F.count_if(is_failed & (stage == "RATINGS")).alias("ratings_failures"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    # The rows are running totals, so upserting a replayed batch is idempotent.
    feed.run("audit_windows", hourly_counts, lambda totals, _: table.upsert(totals))
    return table.read()
