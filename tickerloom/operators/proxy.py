"""Proxy research: build the outbound holdings file and process inbound reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import coalesce_zero
from tickerloom.functions.identifiers import MARKET_IDENTIFIER_COLUMNS
from tickerloom.functions.symbols import COMMON_STOCK_CLASS, canonical_ticker
from tickerloom.functions.text import (
    fold,
    normalise_columns,
    null_to_empty,
    sanitise_file_name,
)
from tickerloom.operators.issuers import IDENTIFIER_COLUMNS, explode_identifiers
from tickerloom.operators.joins import inner_join_many, lookup
from tickerloom.operators.picks import snapshot_as_of
from tickerloom.operators.skipping import Selection
from tickerloom.sources.landed import select_latest_files

MANIFEST_LINE_KEYS = ("file_name", "line_no")
NOTE_TYPE = "Proxy Review"

# Maps each label in the note body to its manifest column.
NOTE_BODY_FIELDS = {
    "Company Name": "company_name",
    "Ticker": "ticker",
    "Meeting ID": "meeting_id",
    "Voting Policy ID": "policy_id",
    "Voting Policy Description": "policy_description",
    "Meeting Date": "meeting_date_text",
    "SEDOL": "sedol",
    "CUSIP": "cusip",
    "ISIN": "isin",
}


def filter_common_stock(holdings: DataFrame) -> DataFrame:
    """Keep common stock (voting) positions with a CUSIP, which the adviser uses to identify them."""
    is_common = fold("security_type_code").startswith(COMMON_STOCK_CLASS)
    return holdings.filter(is_common & F.col("cusip").isNotNull())


def get_first_held_dates(holdings: DataFrame) -> DataFrame:
    """Return the earliest date on which any portfolio held each `symbol_key`."""
    by_symbol = holdings.groupBy(fold("security_symbol").alias("symbol_key"))
    return by_symbol.agg(F.min("asof_dt").alias("first_held"))


def build_holdings_file_lines(
    holdings: DataFrame, portfolio_name: str, cutoff: date
) -> DataFrame:
    """Format a portfolio's common stock for the adviser, from the latest snapshot up to `cutoff`."""
    common_stock = (
        filter_common_stock(snapshot_as_of(holdings, cutoff))
        .filter(fold("portfolio_name") == fold(F.lit(portfolio_name)))
        .select(
            F.upper("cusip").alias("cusip"), fold("security_symbol").alias("symbol_key")
        )
    )
    line = F.concat(
        "cusip",
        F.lit("|NONE|"),
        null_to_empty(F.date_format("first_held", "MM/dd/yyyy")),
    )
    with_first_held = lookup(common_stock, get_first_held_dates(holdings), "symbol_key")
    return with_first_held.select("cusip", "first_held", line.alias("line"))


def lookup_policy(manifest: DataFrame, policies: DataFrame) -> DataFrame:
    """Add each manifest line's policy description and code; both are empty for unknown policies."""
    return lookup(manifest, policies, "policy_id").fillna(
        "", ["policy_description", "policy_code"]
    )


def find_sibling_tickers(manifest: DataFrame, market: DataFrame) -> DataFrame:
    """Join each manifest line to all market rows of the issuers that its identifiers match.

    Blank identifiers never match, since they would route a report to unrelated companies.
    """
    market = market.filter("company_id is not null").withColumn(
        "issuer", fold("company_id")
    )
    issuer_identifiers = (
        explode_identifiers(market).select(*IDENTIFIER_COLUMNS, "issuer").distinct()
    )
    line_identifiers = explode_identifiers(
        manifest, {id_type: id_type for id_type in MARKET_IDENTIFIER_COLUMNS}
    )
    matched = lookup(line_identifiers, issuer_identifiers, IDENTIFIER_COLUMNS, "inner")
    matched = matched.select(*MANIFEST_LINE_KEYS, "report_name", "issuer").distinct()
    listings = market.select(
        "issuer", "company_id", "global_id", canonical_ticker().alias("ticker")
    )
    return inner_join_many(matched, listings, "issuer").select(
        *MANIFEST_LINE_KEYS, "report_name", "company_id", "global_id", "ticker"
    )


def _format_note_body() -> Column:
    template = "".join(f"{label}: %s\n" for label in NOTE_BODY_FIELDS)
    return F.format_string(template, *NOTE_BODY_FIELDS.values())


def plan_notes(manifest: DataFrame, routes: DataFrame, reports: DataFrame) -> Selection:
    """Select the inputs for each routed ticker's note: its manifest line and latest report file."""
    tickers = routes.filter("ticker is not null").selectExpr(
        *MANIFEST_LINE_KEYS, "ticker as entity"
    )
    notes = lookup(tickers, manifest, MANIFEST_LINE_KEYS, "inner")
    latest_received_at = F.max("received_at").alias("received_at")
    return select_latest_files(notes, "report_name", reports, latest_received_at)


def compose_notes(planned_notes: Selection, reports: DataFrame) -> DataFrame:
    """Build the planned notes, attaching each one's latest report file if it has been received."""
    date_suffix = F.date_format("run_date", "yyyyMMdd")
    attachment_name = sanitise_file_name(
        F.format_string("%s_%s_%s.pdf", "entity", "policy_code", date_suffix)
    )
    return planned_notes.fetch(reports.select("file_id", "attachment")).select(
        *MANIFEST_LINE_KEYS,
        "entity",
        F.lit(NOTE_TYPE).alias("entry_type"),
        F.format_string("%s Proxy Vote (%s)", "entity", "policy_code").alias("subject"),
        _format_note_body().alias("body"),
        attachment_name.alias("attachment_name"),
        F.sha2("attachment", 256).alias("attachment_sha256"),
        "attachment",
        "run_date",
    )


def get_delivery_status(manifest: DataFrame, attempts: DataFrame) -> DataFrame:
    """Derive each manifest line's status from upload attempts (file_name, line_no, succeeded)."""
    attempt_counts = attempts.groupBy(*MANIFEST_LINE_KEYS).agg(
        F.count("*").alias("attempts"), F.count_if("succeeded").alias("successes")
    )
    status = (
        F.when(F.col("attempts") == 0, "no_ticker")
        .when(F.col("successes") > 0, "delivered")
        .otherwise("all_failed")
    )
    reports = manifest.select(*MANIFEST_LINE_KEYS, "report_name")
    return (
        reports.join(attempt_counts, list(MANIFEST_LINE_KEYS), "left")
        .fillna(0)
        .withColumn("status", status)
    )


def build_report_inventory(manifest: DataFrame, report_files: DataFrame) -> DataFrame:
    """List every report named in a manifest or received, with the status of its latest file."""
    manifest_counts = manifest.groupBy("report_name").count()
    file_stats = report_files.groupBy("report_name").agg(
        F.count("*").alias("copies"),
        F.max(F.struct("received_at", "file_id", "size_bytes", "sha256")).alias(
            "latest"
        ),
    )
    status = (
        F.when(F.isnull("copies"), "missing")
        .when(F.isnull("count"), "unlisted")
        .when(coalesce_zero("latest.size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    return manifest_counts.join(file_stats, "report_name", "full").select(
        "report_name",
        coalesce_zero("count").alias("manifest_lines"),
        coalesce_zero("copies").alias("copies"),
        "latest.size_bytes",
        "latest.sha256",
        status.alias("status"),
    )


def get_holdings_for_upcoming_meetings(
    manifest: DataFrame, holdings: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate long common stock held on `run_date` for each meeting on or after that date."""
    meetings = (
        manifest.filter(F.col("well_formed") & (F.col("meeting_date") >= run_date))
        .select("meeting_id", "meeting_date", *normalise_columns("cusip"))
        .filter("cusip != ''")
        .distinct()
    )
    long_holdings = (
        filter_common_stock(holdings)
        .filter((F.col("asof_dt") == run_date) & (fold("side") == "L"))
        .groupBy(*normalise_columns("cusip"))
        .agg(
            F.count_distinct(fold("portcode")).alias("portfolios"),
            F.sum("market_value").cast("decimal(24,2)").alias("market_value"),
        )
    )
    days_ahead = F.datediff("meeting_date", F.lit(run_date)).alias("days_ahead")
    meeting_holdings = lookup(meetings, long_holdings, "cusip").fillna(0)
    return meeting_holdings.select(
        *meetings.columns, days_ahead, "portfolios", "market_value"
    )
