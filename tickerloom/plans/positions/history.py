"""Date-partitioned position and weight histories, restated when late-arriving data is loaded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.functions.text import fold, normalise_columns
from tickerloom.operators.joins import anti_join, semi_join
from tickerloom.operators.picks import distinct_dates
from tickerloom.operators.portfolios import (
    PORTFOLIO_DATE_KEYS,
    compute_portfolio_weights,
)
from tickerloom.operators.securities import SecurityMaster
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.scratch import materialise
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import Output


class WeightHistory:
    """Portfolio weights partitioned by date; `restated` flags the rows recomputed by `restate`."""

    def __init__(self, output: Output, master: SecurityMaster):
        self._archive = DatedArchive(output, "asof_dt")
        self._master = master

    def _weights(self, holdings: DataFrame, restated: bool) -> DataFrame:
        weights = compute_portfolio_weights(self._master.resolve(holdings))
        return weights.withColumn("restated", F.lit(restated))

    def read(self) -> DataFrame:
        return self._archive.read()

    def store(self, holdings: DataFrame) -> None:
        self._archive.replace_days(self._weights(holdings, restated=False))

    def restate(self, holdings: DataFrame, new_rows: DataFrame) -> None:
        """Recompute weights from `holdings` for each (portfolio, date) key in `new_rows`.

        Overwriting those keys, rather than appending, makes the call idempotent. Partitions
        without new rows are neither read nor written.
        """
        affected_keys = materialise(
            new_rows.select(*normalise_columns("portcode"), "asof_dt").distinct()
        )
        days = distinct_dates(affected_keys)
        if not days:
            return
        day_holdings = holdings.filter(F.col("asof_dt").isin(days)).withColumn(
            "portcode", fold("portcode")
        )
        restated_df = self._weights(
            semi_join(day_holdings, affected_keys, PORTFOLIO_DATE_KEYS), restated=True
        )
        unchanged_df = anti_join(
            self._archive.read(days), affected_keys, PORTFOLIO_DATE_KEYS
        )
        self._archive.replace_days(restated_df.unionByName(unchanged_df), days)


@job(*RESOLUTION_INPUTS)
def refresh_weight_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loaded_since: DateLike | None = None,
) -> DataFrame:
    """Incrementally update the weight history, restating only portfolio dates with new rows.

    The first run is a full load. Later runs process the rows loaded after the previous run's
    watermark, or since the start of `loaded_since`.
    """
    desk = Desk(spark, data_dir, out_dir)
    holdings = desk["holdings"]
    start_date = parse_optional_date(loaded_since)
    history = WeightHistory(desk.output("weight_history"), desk.securities)
    checkpoint = desk.output("weight_history_progress")
    last_run = checkpoint.latest()
    with checkpoint.publish() as current_run:
        current_run.facts["loaded_until"] = (
            holdings.agg(F.max("loaded_at")).first()[0] or datetime.min
        )
        if last_run is None:
            history.store(holdings)
        elif start_date:
            history.restate(holdings, holdings.filter(F.col("loaded_at") >= start_date))
        else:
            watermark = F.lit(last_run.facts["loaded_until"]).cast("timestamp_ntz")
            history.restate(holdings, holdings.filter(F.col("loaded_at") > watermark))
    return history.read()


def archive_holdings_by_date(archive: DatedArchive, holdings: DataFrame) -> None:
    """Archive holdings by as-of date. The input is in load order, so no shuffle is needed."""
    archive.replace_days(
        holdings.withColumn("run_date", F.col("asof_dt")), regroup=False
    )


def compute_archive_totals(archive: DatedArchive) -> DataFrame:
    """Compute daily control totals for reconciling the archive with the accounting system."""
    return (
        archive.read()
        .groupBy("run_date")
        .agg(
            F.count("*").alias("archived_rows"),
            F.count_distinct("portcode").alias("portfolios"),
            F.sum("market_value").cast("decimal(24,2)").alias("market_value"),
        )
    )


@job("holdings")
def archive_holdings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Archive the holdings of one date or all dates, and return the archive's control totals."""
    desk = Desk(spark, data_dir, out_dir)
    archive = DatedArchive(desk.output("holdings_archive"))
    archive_holdings_by_date(archive, desk.holdings(parse_optional_date(run_date)))
    return compute_archive_totals(archive)
