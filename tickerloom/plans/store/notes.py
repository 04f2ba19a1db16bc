"""Jobs that ingest, search and thread research notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.coverage import LEAD_ANALYST, get_analyst_edges
from tickerloom.operators.joins import semi_join
from tickerloom.operators.notes import assemble_threads, filter_notes
from tickerloom.plans.desk import Desk, job
from tickerloom.sources.store_exports import NOTE_EXPORT, parse_note_exports, read_notes


@job("landed_files")
def note_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load exported notes from JSON Lines files, keeping the latest version of each note.

    Lines that do not contain a valid note are quarantined with a reference to their source file.
    """
    desk = Desk(spark, data_dir, out_dir)
    parsed = parse_note_exports(desk.landed(NOTE_EXPORT, folder))
    with desk.output("note_ingest").publish() as release:
        release.write("quarantine", parsed.quarantine)
        return release.write("notes", parsed.records)


@job("landed_files", "relationships")
def note_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    entity: str | None = None,
    submitter: str | None = None,
    top_level_only: bool = True,
) -> DataFrame:
    """Find notes by company and submitter.

    If neither is given, return each lead analyst's own notes on the companies they cover.
    """
    desk = Desk(spark, data_dir, out_dir)
    notes = filter_notes(
        read_notes(desk["landed_files"]), entity, submitter, top_level_only
    )
    search_keys = ["entity", "submitter"]
    if entity is None and submitter is None:
        assignments = get_analyst_edges(
            desk["relationships"], "short_name", *search_keys
        )
        notes = semi_join(
            notes, assignments.filter(F.col("rel_type") == LEAD_ANALYST), search_keys
        )
    notes = notes.select(
        *search_keys, "note_id", "entry_type", "subject", "submitted_at"
    )
    return desk.report("note_search", notes)


@job("landed_files")
def note_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble notes into threads by following replies back to their top-level note."""
    return assemble_threads(read_notes(Desk(spark, data_dir)["landed_files"]))
