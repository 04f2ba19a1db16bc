"""Holdings analytics for every portfolio and date."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.operators import exposure, sketches, timelines
from tickerloom.operators.issuers import get_listing_ultimate_parents
from tickerloom.operators.market import find_inactive_positions
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.sinks.archive import DatedArchive


@job(*RESOLUTION_INPUTS)
def weight_changes(
    spark: SparkSession, data_dir: str, *, min_change: float = 0.5
) -> DataFrame:
    """List the tickers that each portfolio opened, closed or reweighted since its previous load."""
    desk = Desk(spark, data_dir)
    calendar = timelines.build_load_calendar(desk["holdings"])
    return timelines.detect_weight_changes(desk.weights(), calendar, min_change)


@job("holdings")
def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's continuous holding periods; a repurchase starts a new period."""
    return timelines.find_holding_periods(Desk(spark, data_dir)["holdings"])


@job(*RESOLUTION_INPUTS)
def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report long, short and net exposure by sector, with a total per portfolio and date."""
    return exposure.exposure_by_sector(
        Desk(spark, data_dir).positions(details=["gics_sector"])
    )


@job(*RESOLUTION_INPUTS)
def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each portfolio is in its largest positions."""
    return exposure.compute_concentration(Desk(spark, data_dir).weights())


@job(*RESOLUTION_INPUTS)
def house_portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of every portfolio's long positions with each house portfolio."""
    desk = Desk(spark, data_dir)
    return exposure.compute_house_overlap(
        desk.weights(), desk.settings.house_portfolios()
    )


@job(*RESOLUTION_INPUTS, "rating_master")
def portfolio_rating_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each portfolio's long weight by sustainability grade, with upgrades and downgrades."""
    desk = Desk(spark, data_dir, out_dir)
    profile = exposure.compute_rating_profile(
        desk["holdings"], desk.securities, desk["rating_master"]
    )
    return desk.report("portfolio_rating_profile", profile)


@job(*RESOLUTION_INPUTS)
def parent_group_exposure(
    spark: SparkSession, data_dir: str, *, min_percent: float = 5
) -> DataFrame:
    """Report large exposures by ultimate parent, which listing-level reports would miss."""
    desk = Desk(spark, data_dir)
    ultimate_parents = get_listing_ultimate_parents(desk["market_daily"])
    return exposure.exposure_by_owner(
        desk["holdings"], desk.securities, ultimate_parents, min_percent
    )


@job("holdings", "symbol_map", "market_history")
def inactive_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions in listings that were already acquired, delisted or private when held."""
    desk = Desk(spark, data_dir)
    return find_inactive_positions(
        desk["holdings"], desk["symbol_map"], desk["market_history"]
    )


@job("holdings")
def similar_portfolios(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of portfolios with nearly the same stocks, such as accounts tracking one model."""
    return exposure.find_similar_portfolios(
        Desk(spark, data_dir)["holdings"], threshold
    )


@job("holdings")
def approx_holding_breadth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Estimate the distinct securities and portfolios per security class, day, month and overall.

    Stores a sketch per class for one date or all dates, then estimates from the stored sketches.
    """
    desk = Desk(spark, data_dir, out_dir)
    archive = DatedArchive(desk.output("holding_breadth"), "asof_dt")
    archive.replace_days(
        sketches.build_breadth_sketches(desk.holdings(parse_optional_date(run_date)))
    )
    with desk.output("approx_holding_breadth").publish() as release:
        return release.write(
            "estimates", sketches.estimate_breadth_by_period(archive.read())
        )


@job("holdings")
def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of long and short position sizes, for setting size limits."""
    return sketches.compute_size_quantiles(Desk(spark, data_dir)["holdings"])
