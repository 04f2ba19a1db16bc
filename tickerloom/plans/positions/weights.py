"""Portfolio weights and their export to the research store via the front sheet and symbol lists."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.operators import portfolios
from tickerloom.operators.market import FRONT_SHEET_SCHEMA, WEIGHT_COLUMNS
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.plans.market.feed import build_front_sheet
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.symbol_lists import write_symbol_lists
from tickerloom.sources.schemas import conform_to_schema

log = logging.getLogger(__name__)

EXPORT_HEADER = "accounting_symbol"


@job(*RESOLUTION_INPUTS)
def portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's weight in every portfolio on every date."""
    return Desk(spark, data_dir).weights()


@job(*RESOLUTION_INPUTS)
def front_sheet_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Populate the front sheet's weight columns, so that analysts see what each portfolio holds.

    Reads the sheet stored for the run date, or builds it if there is none. By default, all weights
    are cleared and repopulated using the configured mapping. Pass `columns` (weight column to
    portcode) to update only those columns. The full sheet is published with the number of rows
    matched per portfolio; the returned DataFrame contains the names, prices and weights.
    """
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    output = desk.output("front_sheet", day)
    sheet = output.read("sheet") if output.latest() else build_front_sheet(desk, day)
    if columns is None:
        columns = desk.settings.weight_columns(WEIGHT_COLUMNS)
        sheet = conform_to_schema(sheet.drop(*WEIGHT_COLUMNS), FRONT_SHEET_SCHEMA)
    columns = {
        name: portcode for name, portcode in columns.items() if name in WEIGHT_COLUMNS
    }
    if columns:
        weights = portfolios.pivot_portfolio_weights(
            desk.holdings(day), desk.securities, columns
        )
        sheet = portfolios.refresh_weight_columns(sheet, weights)

    observation = Observation()
    sheet = sheet.observe(
        observation, *[F.count(name).alias(name) for name in WEIGHT_COLUMNS]
    )
    with output.publish() as release:
        sheet = release.write("sheet", sheet)
        non_null_counts = observation.get
        matched_counts = {
            portcode: non_null_counts[name] for name, portcode in columns.items()
        }
        release.facts["matched_rows"] = matched_counts
        log.info("front sheet rows matched per portfolio: %s", matched_counts)
    return sheet.select("short_name", "feed_symbol", "px_last_usd", *WEIGHT_COLUMNS)


@job(*RESOLUTION_INPUTS)
def portfolio_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Export each configured list's tickers as a CSV per list, for one date or for all dates."""
    desk = Desk(spark, data_dir, out_dir)
    day = parse_optional_date(run_date)
    holdings = desk.holdings(day)
    list_configs = desk.settings.lists()
    days = [day]
    if day is None:
        holdings, days = portfolios.get_list_symbols_and_dates(holdings, list_configs)
    positions = portfolios.get_list_positions(holdings, desk.securities, list_configs)
    with desk.output("exported_symbols", day).publish() as release:
        symbols = release.write("symbols", portfolios.distinct_symbols(positions))
        archive = DatedArchive(desk.output("portfolio_export"), "asof_dt")
        write_symbol_lists(archive, symbols, days, list_configs, EXPORT_HEADER)
        return symbols
