"""Jobs that export holdings to the proxy adviser and ingest and route the adviser's reports."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.operators import proxy
from tickerloom.operators.joins import anti_join
from tickerloom.operators.proxy import MANIFEST_LINE_KEYS
from tickerloom.operators.skipping import Selection
from tickerloom.plans.desk import Desk, job
from tickerloom.plans.positions.resolution import FIRM_PORTFOLIO
from tickerloom.scratch import materialise, materialise_counted
from tickerloom.session import run_concurrently
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import Output
from tickerloom.sources.landed import (
    PROXY_REPORT,
    filter_by_kind,
    get_proxy_report_files,
)
from tickerloom.sources.manifests import (
    PROXY_MANIFEST,
    current_manifest_lines,
    manifest_run_dates,
)

log = logging.getLogger(__name__)

MANIFEST_COLUMNS = (
    *MANIFEST_LINE_KEYS,
    "run_date",
    "company_name",
    "ticker",
    "meeting_id",
    "policy_id",
    "meeting_date_text",
    "meeting_date",
    "sedol",
    "cusip",
    "isin",
    "report_name",
    "policy_description",
    "policy_code",
    "well_formed",
)


def _get_manifest_with_policies(
    desk: Desk, landed_files: DataFrame, day: date | None = None
) -> DataFrame:
    manifest_lines = current_manifest_lines(landed_files, day)
    return proxy.lookup_policy(manifest_lines, desk.settings.policies()).select(
        *MANIFEST_COLUMNS
    )


@job("holdings")
def proxy_holdings_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    portfolio_name: str = FIRM_PORTFOLIO,
    cutoff: DateLike | None = None,
) -> DataFrame:
    """Write the proxy adviser's holdings file: common-stock CUSIPs with their first-held dates.

    The file is stored under the cutoff date and replaces the contents of the current outgoing
    folder. An empty file would cancel all research, so it is logged as an error and not published.
    """
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(cutoff)
    extract = proxy.build_holdings_file_lines(desk["holdings"], portfolio_name, day)
    lines, line_count = materialise_counted(extract)
    if not line_count:
        log.error(
            "%s holds no common stock up to %s; the previous file stays",
            portfolio_name,
            day,
        )
        return lines
    for output in (
        desk.output("proxy_holdings_file", day),
        desk.output("proxy_outgoing"),
    ):
        with output.publish() as release:
            release.write("holdings", lines.select("line").orderBy("line"), "text")
    return lines


@job("landed_files", "desk_config")
def proxy_manifest_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the adviser's report manifests into one typed table, enriched with voting policies."""
    desk = Desk(spark, data_dir, out_dir)
    landed_files = desk.landed(PROXY_MANIFEST, folder)
    archive = DatedArchive(desk.output("proxy_manifest_ingest"))
    days = manifest_run_dates(landed_files)
    archive.replace_days(_get_manifest_with_policies(desk, landed_files), days)
    return archive.read(days)


@job("landed_files", "market_daily")
def proxy_report_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each report's issuer by SEDOL, CUSIP or ISIN, and return all that issuer's listings."""
    desk = Desk(spark, data_dir)
    return proxy.find_sibling_tickers(
        current_manifest_lines(desk["landed_files"]), desk["market_daily"]
    )


@job("landed_files", "market_daily", "desk_config")
def proxy_notes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Queue each proxy report as a note for every listing of its issuer.

    Processes the manifests of one run date or all dates, using data skipping to read only the
    ranges of `landed_files` that contain those manifests and their reports. A rerun overwrites
    those outbox partitions, so it picks up late-arriving reports without duplicating notes.
    Manifest lines with no matching ticker are published separately.

    A run over all dates skips partitions whose lines, tickers and report files are unchanged, and
    does not read their reports. Files are identified by ID and arrival time.
    """
    desk = Desk(spark, data_dir, out_dir)
    landed_files = desk["landed_files"]
    day = parse_optional_date(run_date)
    manifest_lines, days = run_concurrently(
        spark,
        lambda: materialise(_get_manifest_with_policies(desk, landed_files, day)),
        lambda: manifest_run_dates(landed_files) if day is None else [day],
    )
    routes = materialise(
        proxy.find_sibling_tickers(manifest_lines, desk["market_daily"]).dropna(
            subset="ticker"
        )
    )
    outbox = DatedArchive(desk.output("proxy_notes"))

    def enqueue_notes() -> None:
        reports = filter_by_kind(landed_files, PROXY_REPORT)
        planned_notes = proxy.plan_notes(manifest_lines, routes, reports)
        digests = outbox.digests(planned_notes.rows, days)
        pending_digests = digests if day else outbox.outdated(digests)
        if pending_digests != digests:
            planned_notes = Selection.of(
                planned_notes.rows.filter(F.col("run_date").isin([*pending_digests])),
                planned_notes.key,
            )
        outbox.replace_days(
            proxy.compose_notes(planned_notes, reports),
            pending_digests,
            regroup=False,
            digests=pending_digests,
        )

    with desk.output("proxy_unrouted", day).publish() as release:
        unrouted_df = anti_join(manifest_lines, routes, MANIFEST_LINE_KEYS)
        run_concurrently(
            spark, enqueue_notes, lambda: release.write("lines", unrouted_df)
        )
    return outbox.read(days).drop("attachment", "run_date")


def publish_delivery_status(
    manifest_lines: DataFrame, attempts: DataFrame, output: Output
) -> DataFrame:
    """Publish whether each report was delivered to any ticker, counting the rest as errors."""
    with output.publish() as release:
        statuses = release.write(
            "reports", proxy.get_delivery_status(manifest_lines, attempts)
        )
        release.facts["error_count"] = statuses.filter("status != 'delivered'").count()
        if release.facts["error_count"]:
            log.error("undelivered proxy reports: %d", release.facts["error_count"])
        return statuses


@job("landed_files")
def report_file_inventory(
    spark: SparkSession, data_dir: str, *, report_folder: str | None = None
) -> DataFrame:
    """Reconcile report files with manifests to find missing, empty, resent and unlisted reports.

    Reports are read from `report_folder` if given, otherwise from the landed files.
    """
    desk = Desk(spark, data_dir)
    report_files = get_proxy_report_files(desk.landed(PROXY_REPORT, report_folder))
    return proxy.build_report_inventory(
        current_manifest_lines(desk["landed_files"]), report_files
    )


@job("holdings", "landed_files")
def meeting_exposure(
    spark: SparkSession, data_dir: str, *, run_date: DateLike | None = None
) -> DataFrame:
    """Report the desk's stock holdings in each company with an upcoming shareholder meeting."""
    desk = Desk(spark, data_dir)
    manifest_lines = current_manifest_lines(desk["landed_files"])
    return proxy.get_holdings_for_upcoming_meetings(
        manifest_lines, desk["holdings"], desk.run_date(run_date)
    )
