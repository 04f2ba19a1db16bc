"""Jobs that compare the research store's sector classifications with the feed and repair them."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike
from tickerloom.operators import classification
from tickerloom.operators.entities import build_active_ticker_index
from tickerloom.plans.desk import Desk, job
from tickerloom.scratch import materialise, materialise_counted
from tickerloom.session import run_concurrently
from tickerloom.sinks.output import Release

log = logging.getLogger(__name__)

_INPUTS = ("market_daily", "entities", "relationships", "desk_config")


class StoreClassifications:
    """Compares the classifications of the store's active companies with the market feed."""

    def __init__(self, desk: Desk):
        self._desk = desk
        self.entities = desk["entities"]
        self.edges = desk["relationships"]
        skip_tickers = desk.settings.skip_tickers()
        self._securities = materialise(
            build_active_ticker_index(self.entities, skip_tickers)
        )

    def classifications(self) -> DataFrame:
        return classification.pivot_classifications(self._securities, self.edges)

    def differences(self) -> DataFrame:
        feed = classification.get_feed_classifications(self._desk["market_daily"])
        return classification.triage_differences(
            self.classifications(), feed, self.entities
        )

    def change_plan(self, differences: DataFrame) -> DataFrame:
        type_ids = classification.get_relationship_type_ids(
            self._securities, self.edges
        )
        return classification.plan_relationship_changes(differences, type_ids)

    def repair(self, release: Release) -> DataFrame:
        """Return the repaired edges, writing the differences, changes and counts to `release`."""
        observation = Observation()
        metric_exprs = [
            "count_if(action = 'insert') changed",
            "count_if(action = 'reject') rejected",
        ]
        differences = release.write("differences", self.differences())
        changes = self.change_plan(differences).observe(
            observation, *map(F.expr, metric_exprs)
        )
        change_plan, *_ = run_concurrently(
            self._desk.spark,
            lambda: release.write("changes", changes),
            lambda: _write_difference_file(release, differences),
            lambda: _write_category_request(release, differences),
        )
        release.facts.update(observation.get)
        log.info("classification fields: %s", release.facts)
        return classification.apply_relationship_changes(
            self.edges, change_plan, self.entities
        )


def _write_difference_file(release: Release, differences: DataFrame) -> None:
    actionable = classification.filter_actionable_differences(differences)
    columns = ["ticker", "field", "stored_value", "feed_value"]
    release.write_sorted_csv(
        "actionable", actionable, columns, F.desc("stored_value"), "ticker", "field"
    )


def _write_category_request(release: Release, differences: DataFrame) -> DataFrame:
    missing, missing_count = materialise_counted(
        classification.find_missing_categories(differences)
    )
    if missing_count:
        release.write_sorted_csv(
            "category_request", missing, missing.columns, *missing.columns
        )
    return missing


@job("entities", "relationships", "desk_config")
def stored_classifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Show each active company's sector, industry and sub-industry as recorded in the store."""
    desk = Desk(spark, data_dir, out_dir)
    return desk.report(
        "stored_classifications", StoreClassifications(desk).classifications()
    )


@job(*_INPUTS)
def classification_diffs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Compare store and feed classifications, and publish the actionable differences as CSV."""
    desk = Desk(spark, data_dir, out_dir)
    computed_differences = (
        StoreClassifications(desk).differences().drop("parent_id", "edge_id")
    )
    with desk.output(
        "classification_diffs", desk.run_date(run_date)
    ).publish() as release:
        differences = release.write("differences", computed_differences)
        _write_difference_file(release, differences)
        return differences


@job(*_INPUTS)
def missing_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List categories that must be created in the store before companies can be assigned."""
    desk = Desk(spark, data_dir, out_dir)
    with desk.output("missing_categories").publish() as release:
        return _write_category_request(
            release, StoreClassifications(desk).differences()
        )


@job(*_INPUTS)
def classification_change_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the edge deletes and inserts that would repair the store, for approval."""
    desk = Desk(spark, data_dir, out_dir)
    store = StoreClassifications(desk)
    with desk.output("classification_change_plan").publish() as release:
        return release.write("changes", store.change_plan(store.differences()))


@job(*_INPUTS)
def classification_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    update: bool = False,
    reseed: bool = False,
) -> DataFrame:
    """Sync the store's classifications from the feed and return the updated relationship table.

    The differences, missing categories, changes and counts are always published; the updated table
    is published only if `update` is set. While the input table is unchanged, the job builds on the
    last published table, so no change is applied twice; `reseed` forces a rebuild from the input
    table. Inserted edges are returned with a null `edge_id` instead of their stored id.
    """
    desk = Desk(spark, data_dir, out_dir, reseed)
    with desk.output("classification_sync").publish() as report_release:
        repaired_edges = StoreClassifications(desk).repair(report_release)
        counts = dict(report_release.facts)
        report_release.facts["dry_run"] = not update
    if update:
        with desk.output("relationships").publish() as release:
            repaired_edges = desk.write_maintained(
                release, "relationships", repaired_edges
            )
            release.facts.update(counts)
    return repaired_edges.withColumn(
        "edge_id", F.when(~F.col("inserted"), F.col("edge_id"))
    ).drop("seq")


def apply_classification_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `classification_sync` with `update=True`."""
    return classification_sync(spark, data_dir, out_dir, update=True)
