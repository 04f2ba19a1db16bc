"""Jobs that report on analyst coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike
from tickerloom.operators import coverage
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.sources.store_exports import read_notes

# Sentinel appended to the coverage list so that the store never receives an empty portfolio.
PLACEHOLDER_SYMBOL = "STORE_DUMMY_SYMBOL"


@job("entities", "relationships")
def coverage_portfolio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Publish the day's list of companies that have a lead or secondary analyst, as a CSV."""
    desk = Desk(spark, data_dir, out_dir)
    covered = coverage.get_covered_companies(desk["entities"], desk["relationships"])
    with desk.output(
        "coverage_portfolio", desk.run_date(run_date)
    ).publish() as release:
        with_sentinel = coverage.append_sentinel(
            covered, "store_symbol", PLACEHOLDER_SYMBOL
        )
        companies = release.write("companies", with_sentinel)
        release.write_sorted_csv(
            "list", companies, ["store_symbol"], F.asc_nulls_last("seq")
        )
        return companies


@job(*RESOLUTION_INPUTS, "entities", "relationships", "landed_files")
def research_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
    max_note_age_days: int = 90,
) -> DataFrame:
    """Find held companies that have no analyst or no recent research note."""
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    covered = coverage.get_covered_companies(desk["entities"], desk["relationships"])
    notes = read_notes(desk["landed_files"])
    gaps = coverage.find_neglected_holdings(
        desk.positions(day), covered, notes, day, max_note_age_days
    )
    return desk.report("research_gaps", gaps)


@job(*RESOLUTION_INPUTS, "entities", "relationships")
def analyst_workload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Report the number of companies each analyst covers and the desk's exposure to them."""
    desk = Desk(spark, data_dir, out_dir)
    positions = desk.positions(desk.run_date(run_date))
    workload = coverage.compute_analyst_workload(
        desk["entities"], desk["relationships"], positions
    )
    return desk.report("analyst_workload", workload)


@job("entities", "relationships")
def coverage_distance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each company's nearest covered company in the supplier graph, to help assign analysts."""
    desk = Desk(spark, data_dir, out_dir)
    distances = coverage.find_nearest_covered_company(
        desk["entities"], desk["relationships"]
    )
    return desk.report("coverage_distance", distances)
