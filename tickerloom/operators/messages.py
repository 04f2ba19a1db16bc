"""Build research store messages from notes and relationship changes.

A message id is a hash of the message content, including the attachment. Queuing the same note or
change again therefore yields the same id, while a corrected report yields a new message. A message
with a non-null `obstacle` cannot be sent yet.

Messages are built from attachment digests only. The bytes stay in the outbox, under the message's
`run_date`, until `with_attachments` loads them for the messages about to be sent.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.entities import COMPANY_TYPE, filter_entities
from tickerloom.operators.joins import lookup
from tickerloom.operators.picks import first_per_key
from tickerloom.operators.skipping import apply_bloom_filter
from tickerloom.sources.schemas import conform_to_schema, columns_of_type

MESSAGE_SCHEMA = {
    **columns_of_type("string", "message_id kind entity subject payload obstacle"),
    "run_date": "date",
}

_NOTE_FIELDS = (
    "entity",
    "entry_type",
    "subject",
    "body",
    "attachment_name",
    "attachment_sha256",
)
NOTE_COLUMNS = (*_NOTE_FIELDS, "attachment", "run_date")

_EMPTY_DIGEST = hashlib.sha256().hexdigest()


def _with_message_id(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    payload = F.to_json(F.struct(*fields))
    return df.withColumns({"payload": payload, "message_id": F.sha2(payload, 256)})


def _to_messages(df: DataFrame, kind: str, fields: Sequence[str]) -> DataFrame:
    return conform_to_schema(
        _with_message_id(df, fields).withColumn("kind", F.lit(kind)), MESSAGE_SCHEMA
    )


def with_note_message_id(notes: DataFrame) -> DataFrame:
    """Add the `message_id` under which each queued note is sent."""
    return _with_message_id(notes, _NOTE_FIELDS).drop("payload")


def build_note_messages(notes: DataFrame, entities: DataFrame) -> DataFrame:
    """Build one message per distinct note, flagging unknown companies and missing attachments."""
    companies = filter_entities(entities, COMPANY_TYPE).groupBy(
        F.col("short_name").alias("entity")
    )
    no_attachment = (
        F.coalesce("attachment_sha256", F.lit(_EMPTY_DIGEST)) == _EMPTY_DIGEST
    )
    blocked_reason = F.when(F.isnull("count"), "unknown_entity").when(
        no_attachment, "no_attachment"
    )
    validated = lookup(notes, companies.count(), "entity").withColumn(
        "obstacle", blocked_reason
    )
    messages = _to_messages(validated, "note", _NOTE_FIELDS)
    return first_per_key(messages, ["message_id"], [F.desc("run_date")])


def with_attachments(messages: DataFrame, notes: DataFrame) -> DataFrame:
    """Add the source note's `attachment` to each materialised message that can be sent.

    Only run dates with a sendable message are read, and a Bloom filter discards most of the other
    notes on those dates before the shuffle.
    """
    sendable = messages.filter("obstacle is null and run_date is not null")
    counts_by_date = dict(sendable.groupBy("run_date").count().collect())
    queued_notes = with_note_message_id(
        notes.filter(F.col("run_date").isin(list(counts_by_date)))
    )
    candidates = apply_bloom_filter(
        queued_notes, sendable, "message_id", sum(counts_by_date.values())
    )
    attachments = first_per_key(candidates, ["message_id"], ["run_date"])
    return messages.join(
        attachments.select("message_id", "attachment"), "message_id", "left"
    )


def build_change_messages(plan: DataFrame) -> DataFrame:
    """Build one message per repaired classification, so its delete and insert are sent together."""
    changes = (
        plan.filter("action != 'reject'")
        .groupBy("ticker", "field", "parent_id", "type_id")
        .agg(
            F.max("edge_id").alias("delete_edge_id"),
            F.max("child_id").alias("child_id"),
        )
        .withColumnsRenamed({"ticker": "entity", "field": "subject"})
    )
    fields = ("parent_id", "type_id", "delete_edge_id", "child_id")
    return _to_messages(changes, "relationship", fields)
