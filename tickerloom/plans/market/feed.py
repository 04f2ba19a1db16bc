"""Tables and checks built from the market feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import DateLike
from tickerloom.operators import market, requests
from tickerloom.operators.entities import build_active_ticker_index
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.sinks.archive import DatedArchive


def build_front_sheet(desk: Desk, day: date, loaded_at: str | None = None) -> DataFrame:
    load_timestamp = datetime.fromisoformat(loaded_at or day.isoformat())
    return market.project_front_sheet(desk["market_daily"], load_timestamp)


@job("market_daily")
def front_sheet_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """Rebuild the front sheet (the market data shown for each company) with null weights.

    The `loaded_at` timestamp defaults to the start of the run date, so reruns are deterministic.
    """
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    with desk.output("front_sheet", day).publish() as release:
        return release.write("sheet", build_front_sheet(desk, day, loaded_at))


@job("market_history", "market_requests")
def latest_market_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest market snapshot, deduplicated by listing, preferring held securities."""
    desk = Desk(spark, data_dir, out_dir)
    snapshot = market.get_latest_snapshot(
        desk["market_history"], desk["market_requests"]
    )
    with desk.output("latest_market_data").publish() as release:
        sorted_df = snapshot.orderBy(
            "source_system", "source_system_security_id", "global_id"
        )
        return release.write("snapshot", sorted_df)


@job("market_history")
def security_master_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collapse the daily snapshots into validity periods for each ticker, name and status."""
    desk = Desk(spark, data_dir, out_dir)
    with desk.output("security_master_history").publish() as release:
        return release.write(
            "periods", market.build_validity_periods(desk["market_history"])
        )


@job("market_history", "market_requests")
def market_request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's market data requests with the responses to find gaps in the feed."""
    desk = Desk(spark, data_dir)
    return market.find_request_gaps(desk["market_history"], desk["market_requests"])


@job(*RESOLUTION_INPUTS, "market_requests", "entities")
def market_request_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Build the day's market data requests for all held securities and active store companies.

    Requests use the `market_requests` schema and are partitioned by date; a rerun overwrites that
    partition. The result also flags identifiers that have never been requested before.
    """
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    positions = desk.positions(day, ["map_global_id"])
    companies = build_active_ticker_index(
        desk["entities"], desk.settings.skip_tickers()
    )
    archive = DatedArchive(desk.output("market_requests"), "asof_date")
    archive.replace_days(
        requests.build_requests(positions, companies, desk["market_daily"], day), [day]
    )
    return requests.flag_new_requests(archive.read([day]), desk["market_requests"], day)
