"""Example runs with fixed dates, for jobs whose results include or depend on a date argument.

The reference SQL for these jobs describes the same runs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.desk import Desk
from tickerloom.plans.proxy.research import proxy_holdings_file
from tickerloom.plans.ratings.refresh import rating_refresh
from tickerloom.plans.research_run import proxy_ratings_run

QUARTER_END = date(2024, 3, 29)
SUNDAY = date(2024, 3, 24)


def quarter_end_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rating master, and stamp its new and changed rows with `QUARTER_END`."""
    return rating_refresh(spark, data_dir, run_date=QUARTER_END)


def sunday_proxy_holdings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the proxy adviser's holdings file from the latest positions before a `SUNDAY` cutoff."""
    return proxy_holdings_file(spark, data_dir, cutoff=SUNDAY)


def proxy_ratings_run_in_two_starts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop the run after the rating master refresh, then resume it to completion."""
    out_dir = Desk(spark, data_dir, out_dir).out_dir
    dates = {"run_date": QUARTER_END, "cutoff": SUNDAY}
    proxy_ratings_run(spark, data_dir, out_dir, stop_after="rating_refresh", **dates)
    return proxy_ratings_run(spark, data_dir, out_dir, **dates)
