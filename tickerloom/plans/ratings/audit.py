"""Audit reports for diagnosing failures in the ratings batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.operators import audit
from tickerloom.operators.market import get_latest_snapshot, project_front_sheet
from tickerloom.operators.ratings import find_outdated_short_names
from tickerloom.plans.desk import Desk, job


@job("market_history", "rating_master", "rating_audit")
def rating_audit_overlay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
    market_date: DateLike | None = None,
) -> DataFrame:
    """Report the processed and failed securities of one batch or all, processed ones first."""
    desk = Desk(spark, data_dir, out_dir)
    attempts = audit.select_batch(
        desk.audit_trail.read(), batch_id, parse_optional_date(market_date)
    )
    report = audit.enrich_audit(attempts, desk["rating_master"], desk["market_history"])
    sorted_df = report.orderBy("batch_id", F.desc("is_processed"), "audit_id")
    scope = "all" if batch_id is None else f"batch_{batch_id}"
    with desk.output(f"rating_audit_overlay/{scope}").publish() as release:
        return release.write("report", sorted_df, partition_by=["batch_id"])


@job("market_daily", "market_history", "rating_audit")
def rating_upload_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stage: str = "Store",
    batch_id: int | None = None,
    market_date: DateLike | None = None,
) -> DataFrame:
    """List the ratings that failed at the given stage, with their front-sheet symbol and error."""
    desk = Desk(spark, data_dir, out_dir)
    attempts = audit.select_batch(
        desk.audit_trail.read(), batch_id, parse_optional_date(market_date)
    )
    sheet = project_front_sheet(desk["market_daily"])
    failures = audit.audit_upload_failures(
        attempts, desk["market_history"], sheet, stage
    )
    return desk.report("rating_upload_failures", failures)


@job("market_history", "rating_audit")
def rating_exception_causes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count failures by cause, separating acquired, delisted and private companies from active."""
    desk = Desk(spark, data_dir, out_dir)
    failure_counts = audit.count_failures_by_cause(
        desk.audit_trail.read(), desk["market_history"]
    )
    return desk.report("rating_exception_causes", failure_counts)


@job("rating_audit")
def audit_failure_streaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_batches: int = 2,
) -> DataFrame:
    """Find securities that fail repeatedly in the ratings batches, and when each streak began."""
    desk = Desk(spark, data_dir, out_dir)
    streaks = audit.find_failure_streaks(desk.audit_trail.read(), min_batches)
    return desk.report("audit_failure_streaks", streaks)


@job("market_history", "market_requests", "rating_master")
def short_name_mismatches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List rated securities whose store short name no longer matches their ticker (uploads fail)."""
    desk = Desk(spark, data_dir, out_dir)
    snapshot = get_latest_snapshot(desk["market_history"], desk["market_requests"])
    mismatches = find_outdated_short_names(desk["rating_master"], snapshot)
    return desk.report("short_name_mismatches", mismatches)
