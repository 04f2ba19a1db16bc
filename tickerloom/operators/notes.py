"""Search research notes and assemble them into threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.graph import find_roots
from tickerloom.operators.joins import lookup
from tickerloom.scratch import materialise


def filter_notes(
    notes: DataFrame,
    entity: str | None = None,
    submitter: str | None = None,
    top_level_only: bool = False,
) -> DataFrame:
    """Explode notes into one row per referenced `entity` and apply the given filters."""
    filtered = notes.withColumn("entity", F.explode(F.array_distinct("entities")))
    for column, value in {"entity": entity, "submitter": submitter}.items():
        if value is not None:
            filtered = filtered.filter(F.col(column) == value)
    return filtered.filter("parent_id is null") if top_level_only else filtered


def assemble_threads(notes: DataFrame) -> DataFrame:
    """Return each note's root, depth and thread size, all null if its parent chain has a cycle.

    A reply to a deleted note becomes the root of an orphaned thread.
    """
    replies = materialise(notes.select("note_id", "parent_id"))
    existing_ids = replies.selectExpr("note_id as parent_id", "note_id as parent")
    parents = lookup(replies, existing_ids, "parent_id").selectExpr(
        "note_id as node", "parent"
    )
    threaded = find_roots(parents).selectExpr(
        "node as note_id",
        "if(depth is null, null, root) as root_id",
        "int(depth) as depth",
    )
    roots = replies.selectExpr(
        "note_id as root_id", "parent_id is not null as orphaned"
    )
    thread_sizes = threaded.groupBy("root_id").agg(F.count("*").alias("thread_notes"))
    return lookup(threaded, thread_sizes.join(roots, "root_id"), "root_id").select(
        "note_id", "root_id", "depth", "orphaned", "thread_notes"
    )
