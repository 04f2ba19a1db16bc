"""Bringing the research store up to date as one restartable run.

Each step that changes the store leaves its tables in the run's journal, where only the next step
reads them. So other jobs see the store as it was before the run or after it, never in between.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.columns import create_literal_df
from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.operators.entities import has_unique_ids, upsert_records, record_changes
from tickerloom.operators.joins import anti_join
from tickerloom.operators.renames import FORMER_NAMES_COLUMN, with_current_names
from tickerloom.operators.store_checks import build_company_overview
from tickerloom.plans.desk import RESOLUTION_INPUTS, STORE_TABLES, Desk, job
from tickerloom.plans.journal import RunJournal
from tickerloom.plans.reconciliation.breaks import (
    holdings_reconciliation,
    name_reconciliation,
)
from tickerloom.plans.reconciliation.classification import StoreClassifications
from tickerloom.plans.store.coverage import coverage_portfolio
from tickerloom.plans.store.entities import planned_renames, renamed_tables
from tickerloom.scratch import materialise
from tickerloom.session import map_concurrently
from tickerloom.sinks.output import Release
from tickerloom.sources.schemas import TABLE_SCHEMAS
from tickerloom.sources.store_exports import exported_entities, exported_relationships
from tickerloom.sources.tables import require_columns

PRIMARY_KEYS = {"entities": "entity_id", "relationships": "edge_id"}
_EXPORT_READERS = {
    "entities": exported_entities,
    "relationships": exported_relationships,
}

_INPUTS = (*RESOLUTION_INPUTS, *PRIMARY_KEYS, "market_history", "landed_files")
_RECORD_SCHEMA = """job string, changed_entities bigint, changed_relationships bigint,
    output_rows bigint, attempt int"""


class Touched(NamedTuple):
    """The records of a table that a step may have changed, in the columns that may differ."""

    before: DataFrame
    after: DataFrame


# A step writes the next version of some tables into its entry, and says what it touched in each.
Step = Callable[[Desk, Release], dict[str, Touched]]


def _merge_exports(table: str, desk: Desk, entry: Release) -> dict[str, Touched]:
    """A file that an earlier run merged is passed over, or it would undo that run's repairs."""
    incoming, quarantine = _EXPORT_READERS[table](desk["landed_files"])
    incoming = materialise(incoming)
    entry.write("quarantine", quarantine)
    entry.write("files", incoming.select("file_id").distinct())
    entry.facts["lineage"] = desk.lineage(table)
    merged = desk.output(f"merged_exports/{table}").latest()
    if merged and merged.facts == entry.facts["lineage"]:
        incoming = materialise(anti_join(incoming, merged.read("files"), "file_id"))
    replaced = materialise(desk[table].join(incoming, PRIMARY_KEYS[table], "left_semi"))
    drafted = entry.write(
        table, upsert_records(desk[table], incoming, PRIMARY_KEYS[table], replaced)
    )
    return {table: Touched(replaced, drafted.filter("action != 'kept'"))}


def _write_renamed_tables(
    desk: Desk, entry: Release, tables: dict[str, DataFrame]
) -> dict[str, Touched]:
    def write(table: str) -> Touched:
        key = PRIMARY_KEYS[table]
        names = tables[table].select(f"{FORMER_NAMES_COLUMN}.*").columns
        drafted = entry.write(table, tables[table]).select(
            key, *names, FORMER_NAMES_COLUMN
        )
        renamed = materialise(drafted.filter(F.isnotnull(FORMER_NAMES_COLUMN)))
        return Touched(renamed.select(key, f"{FORMER_NAMES_COLUMN}.*"), renamed)

    return dict(zip(tables, map_concurrently(desk.spark, write, tables)))


def _repair_tickers(desk: Desk, entry: Release) -> dict[str, Touched]:
    plan = entry.write("plan", planned_renames(desk))
    return _write_renamed_tables(desk, entry, renamed_tables(desk, plan))


def _align_names(desk: Desk, entry: Release) -> dict[str, Touched]:
    named = with_current_names(desk["relationships"], desk["entities"])
    return _write_renamed_tables(desk, entry, {"relationships": named})


def _sync_classifications(desk: Desk, entry: Release) -> dict[str, Touched]:
    """Edges are only deleted, or inserted under unused ids, so their ids tell all that changed."""
    drafted = entry.write("relationships", StoreClassifications(desk).repair(entry))
    deleted = entry.read("changes").filter("action = 'delete'").select("edge_id")
    return {"relationships": Touched(deleted, drafted.filter("inserted"))}


_MERGE_JOB_NAMES = {
    "entities": "entity_table_merge",
    "relationships": "relationship_table_merge",
}
MUTATING_STEPS = {
    **{
        name: partial(_merge_exports, table) for table, name in _MERGE_JOB_NAMES.items()
    },
    "store_ticker_repair": _repair_tickers,
    "relationship_names": _align_names,
    "classification_sync": _sync_classifications,
}
READ_ONLY_JOBS = (coverage_portfolio, holdings_reconciliation, name_reconciliation)


def _draft(step: Step, desk: Desk, unique_ids: bool | None, entry: Release) -> dict:
    """Do a step and store the ids of the records that it changed; return their numbers.

    Only the touched records are compared, unless null or repeated ids leave open which records
    belong together. No step spoils `unique_ids`, so it is found out once and handed on.
    """
    if unique_ids is None:
        unique_ids = all(
            has_unique_ids(desk[table], key) for table, key in PRIMARY_KEYS.items()
        )
    entry.facts["unique_ids"] = unique_ids
    touched = step(desk, entry)

    def store(table: str) -> int:
        if table not in touched:
            return 0
        before, after = (
            touched[table] if unique_ids else (desk[table], entry.read(table))
        )
        changes = record_changes(before, after, PRIMARY_KEYS[table])
        tally = Observation()
        entry.write(
            f"changed_{table}", changes.observe(tally, F.count("*").alias("rows"))
        )
        return tally.get["rows"]

    counts = map_concurrently(desk.spark, store, PRIMARY_KEYS)
    return {f"changed_{table}": count for table, count in zip(PRIMARY_KEYS, counts)}


def _publish(desk: Desk, entries: dict[str, Release]) -> dict:
    merges = {table: entries[name] for table, name in _MERGE_JOB_NAMES.items()}
    with desk.output(STORE_TABLES).publish() as release:
        for table, merge in merges.items():
            desk.write_maintained(release, table, desk[table], merge.facts["lineage"])
    for table, merge in merges.items():
        with desk.output(f"merged_exports/{table}").publish() as release:
            release.write("files", merge.read("files"))
            release.facts.update(merge.facts["lineage"])
    return {}


def _build_overview(desk: Desk, day: date) -> DataFrame:
    return build_company_overview(
        desk["entities"],
        desk["relationships"],
        earlier=desk.input("entities"),
        classifications=StoreClassifications(desk).classifications(),
        covered=desk.output("coverage_portfolio", day).read("companies"),
        name_breaks=desk.output("name_reconciliation", day).read("breaks"),
    )


@job(*_INPUTS)
def store_refresh_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Bring the research store up to date, and run the jobs that read it on that one version.

    It merges the landed exports, follows ticker changes, gives the relationships their entities'
    names and repairs the classifications. Then it publishes both tables together, and writes the
    coverage list and both reconciliations from them. A restart skips what is finished.

    Each step's folder holds its quarantine or plan, and the ids of the records that it changed.
    The result shows every company as it now stands, beside its short name in the input.
    """
    given_day = parse_optional_date(run_date)
    require_columns(spark, data_dir, _INPUTS)
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(given_day)
    names = [
        *MUTATING_STEPS,
        "publish",
        *(reader.__name__ for reader in READ_ONLY_JOBS),
    ]
    journal = RunJournal(desk, "store_refresh_run", day, names)
    entries = {}

    unique_ids = None
    for name, step in MUTATING_STEPS.items():
        entry = entries[name] = journal.record(
            name, partial(_draft, step, desk, unique_ids)
        )
        drafts = {
            t: entry.read(t).select(*TABLE_SCHEMAS[t])
            for t in PRIMARY_KEYS
            if t in entry.parts
        }
        desk, unique_ids = desk.with_tables(drafts), entry.facts.get("unique_ids")
    published = journal.finish("publish", partial(_publish, desk, entries))

    def read(reader: Callable[..., DataFrame]) -> dict:
        def work() -> dict:
            return {
                "output_rows": reader(
                    spark, data_dir, desk.out_dir, run_date=day
                ).count()
            }

        return journal.finish(reader.__name__, work)

    changed = [entry.facts for entry in entries.values()]
    finished = [*changed, published, *map_concurrently(spark, read, READ_ONLY_JOBS)]
    with desk.output("store_refresh_run", day).publish() as release:
        release.write("jobs", create_literal_df(spark, finished, _RECORD_SCHEMA), "csv")
        return release.write("companies", _build_overview(desk, day))
