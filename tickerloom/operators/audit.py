"""Reports on the audit trail of the ratings batches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.text import fold, normalise_columns, null_to_empty
from tickerloom.operators.joins import inner_join_many, lookup
from tickerloom.operators.market import (
    UNKNOWN_STATUS,
    status_as_of,
    build_status_timelines,
)


def select_batch(
    audit: DataFrame, batch_id: int | None, market_date: date | None
) -> DataFrame:
    """Select one batch, or all, and add the `market_date` join key (default: each row's `asof_dt`)."""
    if batch_id is not None:
        audit = audit.filter(F.col("batch_id") == batch_id)
    lookup_date = F.col("asof_dt") if market_date is None else F.lit(market_date)
    return audit.withColumn("market_date", lookup_date)


def _join_market_history(
    audit: DataFrame, history: DataFrame, *columns: str
) -> DataFrame:
    market = history.select(
        fold("global_id").alias("listing"),
        F.col("asof_dt").alias("market_date"),
        *columns
    )
    audit = audit.withColumn("listing", fold("security_identifier"))
    return inner_join_many(audit, market, ["listing", "market_date"])


def enrich_audit(audit: DataFrame, master: DataFrame, history: DataFrame) -> DataFrame:
    """Return audit rows found in the feed, with ISIN and name from the rating master or the feed.

    The rating master takes precedence.
    """
    audit_rows = audit.select(
        "batch_id",
        "audit_id",
        "master_id",
        "security_identifier",
        "market_date",
        "is_processed",
    )
    enriched = lookup(
        audit_rows,
        master.select("master_id", "isin", "security_name", "store_id"),
        "master_id",
    )
    return _join_market_history(
        enriched, history, "id_isin", "company_name"
    ).selectExpr(
        "batch_id",
        "audit_id",
        "coalesce(isin, id_isin) as isin",
        "coalesce(security_name, company_name) as security_name",
        "store_id as store_short_name",
        "is_processed",
    )


def audit_upload_failures(
    audit: DataFrame, history: DataFrame, front_sheet: DataFrame, stage: str
) -> DataFrame:
    """Return the attempts that failed at `stage`, with their store symbol from the front sheet."""
    failed = audit.filter(
        (F.col("is_processed") == 0) & (fold("error_in") == fold(F.lit(stage)))
    )
    failed_requests = _join_market_history(failed, history, "request_identifier")
    symbols = front_sheet.select(fold("feed_symbol").alias("request"), "store_symbol")
    return (
        failed_requests.withColumn("request", fold("request_identifier"))
        .transform(inner_join_many, symbols, "request")
        .select(
            "batch_id",
            "audit_id",
            "store_symbol",
            "security_identifier",
            "security_name",
            "upload_rc",
            "upload_url",
            "error_message",
            "asof_dt",
        )
    )


def count_failures_by_cause(audit: DataFrame, history: DataFrame) -> DataFrame:
    """Count failures by batch, stage and the security's market status as of the failure date."""
    failed = audit.filter("is_processed = 0").withColumn(
        "global_id", fold("security_identifier")
    )
    status = F.coalesce(
        status_as_of(F.col("asof_dt"))["market_status"], F.lit(UNKNOWN_STATUS)
    )
    return (
        lookup(failed, build_status_timelines(history), "global_id")
        .withColumns(
            {"error_in": null_to_empty(fold("error_in")), "market_status": status}
        )
        .groupBy("batch_id", "error_in", "market_status")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("global_id").alias("securities"),
        )
    )


def find_failure_streaks(audit: DataFrame, min_batches: int) -> DataFrame:
    """Return securities that have failed in at least `min_batches` since their last success."""
    # Aggregate retries first, so the window has one row per security and batch.
    batches = (
        audit.filter("security_identifier is not null")
        .groupBy(*normalise_columns("security_identifier"), "batch_id")
        .agg(
            F.bool_or(F.col("is_processed") == 1).alias("succeeded"),
            F.count("*").alias("attempts"),
            F.max(F.struct("logged_at", "audit_id", "error_message")).alias("last"),
        )
    )
    security_window = Window.partitionBy("security_identifier")
    last_success = F.max(F.when(F.col("succeeded"), F.col("batch_id"))).over(
        security_window
    )
    return (
        batches.withColumn("last_success", last_success)
        .filter("last_success is null or batch_id > last_success")
        .groupBy("security_identifier")
        .agg(
            F.count("*").alias("failed_batches"),
            F.min("batch_id").alias("first_batch_id"),
            F.sum("attempts").alias("attempts"),
            F.max("last")["error_message"].alias("last_error"),
        )
        .filter(F.col("failed_batches") >= min_batches)
    )
