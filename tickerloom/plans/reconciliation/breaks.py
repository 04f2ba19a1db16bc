"""Jobs that find reconciliation breaks between the research store and accounting or market data."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.columns import create_literal_df
from tickerloom.functions.dates import DateLike
from tickerloom.functions.symbols import canonical_ticker
from tickerloom.functions.text import fold, normalise_name
from tickerloom.operators import breaks, portfolios
from tickerloom.operators.reconcile import ColumnPair, reconcile
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.scratch import materialise
from tickerloom.session import map_concurrently

log = logging.getLogger(__name__)

# The desk's portfolio lists, in membership matrix column order.
MATRIX_LISTS = (
    "all_books",
    "kelvor_long",
    "kelvor_short",
    "tessalin_long",
    "tessalin_short",
    "ondrel",
    "brivane",
    "mornaq",
    "ulven_all",
    "ulven_big",
    "zephrun",
    "kelvor_only",
    "ystrade",
    "halvyk",
)

_SUMMARY_SCHEMA = "section string, run_date date, row_count bigint, alert boolean"


def _get_store_members(desk: Desk) -> DataFrame:
    return portfolios.get_store_members(desk["relationships"], desk.settings.lists())


def _find_holdings_breaks(
    desk: Desk, day: date, list_names: Sequence[str]
) -> DataFrame:
    positions = portfolios.get_list_positions(
        desk.holdings(day), desk.securities, desk.settings.lists()
    )
    return breaks.find_holdings_breaks(positions, _get_store_members(desk), list_names)


def _find_name_breaks(desk: Desk) -> DataFrame:
    return breaks.find_name_breaks(
        desk["market_daily"], desk["entities"], desk.settings.skip_tickers()
    )


@job(*RESOLUTION_INPUTS, "relationships")
def holdings_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Find securities that are on an accounting list but missing from every store portfolio.

    The published table also has a column per list, marked `X` where that list holds the security.
    """
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    list_names = desk.settings.list_names()
    with desk.output("holdings_reconciliation", day).publish() as release:
        return release.write(
            "breaks", _find_holdings_breaks(desk, day, list_names)
        ).drop(*list_names)


@job("market_daily", "entities", "desk_config")
def name_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Find store companies that are missing from the market feed or have a different name in it."""
    desk = Desk(spark, data_dir, out_dir)
    with desk.output(
        "name_reconciliation", desk.run_date(run_date)
    ).publish() as release:
        return release.write("breaks", _find_name_breaks(desk))


@job(*RESOLUTION_INPUTS, "entities", "relationships")
def reconciliation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Publish the day's breaks as four CSV sections with row counts, and an alert if any exist."""
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    holdings_breaks = materialise(
        _find_holdings_breaks(desk, day, desk.settings.list_names())
    )
    section_sources = {
        **dict.fromkeys(breaks.HOLDINGS_SECTIONS, holdings_breaks),
        **dict.fromkeys(breaks.NAME_SECTIONS, _find_name_breaks(desk)),
    }
    with desk.output("reconciliation_report", day).publish() as release:

        def write_section(name: str) -> int:
            return release.write(
                name, section_sources[name].filter(F.col("section") == name), "csv"
            ).count()

        counts = dict(
            zip(
                section_sources, map_concurrently(spark, write_section, section_sources)
            )
        )
        has_breaks = any(counts.values())
        summary_rows = [
            {"section": name, "run_date": day, "row_count": count, "alert": has_breaks}
            for name, count in counts.items()
        ]
        summary = release.write(
            "summary", create_literal_df(spark, summary_rows, _SUMMARY_SCHEMA), "csv"
        )
        if has_breaks:
            release.write("alert", summary.drop("alert"), "json")
            log.warning("reconciliation breaks on %s: %s", day, counts)
        return summary


@job("relationships", "desk_config")
def store_membership_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    list_names: Sequence[str] = MATRIX_LISTS,
) -> DataFrame:
    """Show which of the configured portfolios include each company in the research store."""
    desk = Desk(spark, data_dir, out_dir)
    matrix = portfolios.build_membership_matrix(_get_store_members(desk), list_names)
    return desk.report("store_membership_matrix", matrix)


@job(*RESOLUTION_INPUTS, "relationships")
def list_membership_breaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each list with its store portfolio in both directions and report break ages."""
    desk = Desk(spark, data_dir, out_dir)
    positions = portfolios.get_list_positions(
        desk["holdings"], desk.securities, desk.settings.lists()
    )
    list_symbols = portfolios.distinct_symbols(positions)
    membership_breaks = portfolios.find_membership_breaks(
        list_symbols, _get_store_members(desk), desk.run_date()
    )
    return desk.report("list_membership_breaks", membership_breaks)


@job("market_daily", "valuation")
def keyed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the valuation table's tickers, names and currencies against the market feed."""
    desk = Desk(spark, data_dir)
    feed = desk["market_daily"].select(
        "global_id", canonical_ticker().alias("ticker"), "company_name", "crncy"
    )
    return reconcile(
        desk["valuation"],
        feed.distinct(),
        keys=[ColumnPair("match_key", "global_id", "global_id", fold)],
        fields=[
            ColumnPair("ticker", "short_name", "ticker"),
            ColumnPair("name", "long_name", "company_name", normalise_name),
            ColumnPair("currency", "crncy", "crncy"),
        ],
    )
