"""Reconstruct conversations from event logs and render them for training.

An event log has the columns in `EVENT_COLUMNS`. Each message is keyed by
(conv_id, turn, message_id), and its events are applied in `seq` order. The event `kind` is one of:

- `message`, `edit` or `regenerate`: replace the message content with `text`;
- `delta`: append the streamed `text` to the message;
- `delete`: delete the message until a `message`, `edit` or `regenerate` event restores it.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.batches import ROW_OVERHEAD_BYTES, SLICE_BYTES
from tickerloom.llm.chat_template import BEGIN_MARKER, render_turn
from tickerloom.llm.conversations import (
    conversation_join_key,
    add_group_row_number,
    split_by_length,
)
from tickerloom.scratch import materialise, materialise_counted

EVENT_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "message_id": "bigint",
    "seq": "bigint",
    "kind": "string",
    "role": "string",
    "text": "string",
}
REPLACING_EVENT_KINDS = ("message", "edit", "regenerate")
MAX_PART_EVENTS = 1024
MAX_PART_CHARS = 1 << 22

_PARTS_SCHEMA = """conv_id bigint, part bigint, turn bigint, message_id bigint, n_turns bigint,
    formatted string, loss_spans array<struct<start bigint, end bigint>>"""


class Message(NamedTuple):
    turn: int | None
    message_id: int | None
    role: str
    text: str


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert each (conv_id, turn, role, text) row to a `message` event.

    Rows with the same (conv_id, turn) are ordered by role, then text. Duplicate keys are detected
    from the key columns alone, using null-safe equality, so only the tied rows' texts are sorted.
    """
    keyed_df = turns_df.select(
        F.struct("conv_id", "turn").alias("place"), "role", "text"
    )
    tied_keys_df, tie_count = materialise_counted(
        keyed_df.groupBy("place").count().where("count > 1")
    )
    ranked_df = keyed_df.withColumn("rank", F.lit(0))
    if tie_count:
        tied_df = add_group_row_number(
            keyed_df.join(tied_keys_df, "place", "semi"),
            "place",
            ["role", "text"],
            "rank",
        )
        ranked_df = ranked_df.join(tied_keys_df, "place", "anti").unionByName(
            tied_df.drop("size")
        )
    return ranked_df.selectExpr(
        "place.*",
        "rank + 1 as message_id",
        "0 as seq",
        "'message' as kind",
        "role",
        "text",
    )


def _replay_events(events: Iterable[dict]) -> Iterator[Message]:
    """Replay one conversation's sorted events and yield its final messages."""
    for message_key, message_events in groupby(
        events, lambda event: (event["turn"], event["message_id"])
    ):
        role, chunks, deleted = "", [], False
        for event, _duplicates in groupby(message_events):
            role = event["role"] or role
            if event["kind"] != "delta":
                chunks, deleted = [], event["kind"] == "delete"
            chunks.append(event["text"] or "")
        if not deleted:
            yield Message(*message_key, role, "".join(chunks))


def _chunk_messages(
    messages: Iterable[Message], target_chars: int
) -> Iterator[list[Message]]:
    chunk, size = [], 0
    for message in messages:
        chunk.append(message)
        size += len(message.role) + len(message.text) + 1
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _render_part(messages: list[Message], train_on_end: bool) -> dict:
    chunks, spans, offset = [], [], 0
    for message in messages:
        opening, text, closing = render_turn(message.role, message.text)
        start = offset + len(opening)
        offset = start + len(text) + len(closing)
        if message.role == "assistant":
            spans.append(
                {"start": start, "end": offset if train_on_end else start + len(text)}
            )
        chunks += [opening, text, closing]
    return {
        "turn": messages[0].turn,
        "message_id": messages[0].message_id,
        "n_turns": len(messages),
        "formatted": "".join(chunks),
        "loss_spans": spans,
    }


def _render_partitions(
    partitioned_df: DataFrame, part_chars: int, train_on_end: bool
) -> DataFrame:
    """Sort, replay and render the events in each partition.

    Each part carries the key of its first message. Part numbers start at 0 for each conversation
    within a partition.
    """
    schema = StructType.fromDDL(_PARTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        events = (event for batch in batches for event in batch.to_pylist())
        rows, size = [], 0
        for conv_id, conv_events in groupby(events, lambda event: event["conv_id"]):
            for part, messages in enumerate(
                _chunk_messages(_replay_events(conv_events), part_chars)
            ):
                rows.append(
                    {
                        "conv_id": conv_id,
                        "part": part,
                        **_render_part(messages, train_on_end),
                    }
                )
                size += len(rows[-1]["formatted"]) + ROW_OVERHEAD_BYTES
                if size > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_df = partitioned_df.sortWithinPartitions(
        [F.asc_nulls_last(name) for name in EVENT_COLUMNS]
    )
    return sorted_df.mapInArrow(render_batches, schema)


def _renumber_parts(parts_df: DataFrame) -> DataFrame:
    """Number each conversation's parts consecutively across partitions, sorting only their keys."""
    sort_key = F.struct(
        F.isnull("turn"), "turn", F.isnull("message_id"), "message_id"
    ).alias("start")
    materialised_df = materialise(
        parts_df.select("*", conversation_join_key(), sort_key).drop("part")
    )
    part_numbers_df = add_group_row_number(
        materialised_df.select("conv", "start"), "conv", ["start"], "part"
    )
    return materialised_df.join(part_numbers_df, ["conv", "start"])


def _prepend_begin_marker(parts_df: DataFrame) -> DataFrame:
    """Prepend the begin marker to each conversation's first part and shift its loss spans."""
    marker = F.when(F.col("part") == 0, BEGIN_MARKER).otherwise("")
    shift = F.length(marker)
    spans = F.transform(
        "loss_spans",
        lambda span: F.struct(*[(span[f] + shift).alias(f) for f in ("start", "end")]),
    )
    prefixed_df = parts_df.withColumns(
        {"formatted": F.concat(marker, "formatted"), "loss_spans": spans}
    )
    return prefixed_df.select("conv_id", "part", "n_turns", "formatted", "loss_spans")


def render_parts(
    events_df: DataFrame, part_events: int, part_chars: int, train_on_end: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of `format_conversations` as (unsplit, split) DataFrames.

    The parts of an unsplit conversation are in order within a single partition. The second
    DataFrame is None if no conversation had to be split across partitions.
    """
    log_df = events_df.select(
        [F.col(name).cast(dtype) for name, dtype in EVENT_COLUMNS.items()]
    )
    log_df = log_df.where(F.col("kind").isin(*REPLACING_EVENT_KINDS, "delta", "delete"))
    short_df, long_df = split_by_length(log_df, part_events)
    unsplit_df = _prepend_begin_marker(
        _render_partitions(short_df.repartition("conv_id"), part_chars, train_on_end)
    )
    if long_df is None:
        return unsplit_df, None
    message_order = [
        F.asc_nulls_last(name) for name in ("conv_id", "turn", "message_id")
    ]
    partitioned_df = materialise(long_df).repartitionByRange(*message_order)
    return unsplit_df, _prepend_begin_marker(
        _renumber_parts(_render_partitions(partitioned_df, part_chars, train_on_end))
    )


def format_conversations(
    events_df: DataFrame,
    part_events: int = MAX_PART_EVENTS,
    part_chars: int = MAX_PART_CHARS,
    train_on_end: bool = False,
) -> DataFrame:
    """Replay an event log and render it as (conv_id, part, n_turns, formatted, loss_spans).

    `formatted` is the text rendered with the chat template. `loss_spans` holds the [start, end)
    code point offsets of the assistant's texts, including their end markers if `train_on_end`.
    Each conversation produces one row unless it is long: one with more than `part_events` events
    is range-partitioned across tasks, and a new row starts once `part_chars` is reached. Parts are
    numbered from 0 and concatenate to the same text, with a single begin marker, regardless of
    part boundaries or turn numbering.

    Null texts and roles are treated as empty, and a single text is never split. Null turns, message
    ids and sequence numbers sort last, and null conv_ids form one conversation. Exact duplicate
    events are applied once, and ties in `seq` are broken by kind, role and text. Unknown event
    kinds and extra columns are ignored. An empty log, or a conversation whose messages were all
    deleted, produces no rows.
    """
    unsplit_df, split_df = render_parts(
        events_df, part_events, part_chars, train_on_end
    )
    return unsplit_df if split_df is None else unsplit_df.union(split_df)
