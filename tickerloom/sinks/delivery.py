"""Idempotent message delivery to the research store, tracked in a ledger of attempts.

The ledger is updated after every batch, so a restart sends only messages not recorded as delivered.
Messages already sent by a lost task or interrupted batch are detected by their store receipts.
Keep speculative execution disabled, or two copies of a task could both check for a receipt before
either sends.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.functions.columns import coalesce_zero
from tickerloom.functions.text import fold
from tickerloom.operators.joins import lookup
from tickerloom.operators.messages import with_attachments
from tickerloom.scratch import materialise, materialise_counted
from tickerloom.sinks.output import Output
from tickerloom.sinks.store_client import (
    OUTCOMES_SCHEMA,
    TRANSIENT_STATUS_CODES,
    Backoff,
    ReplayStoreClient,
    StoreClient,
    send_all,
)
from tickerloom.sinks.tables import KeyedTable

ATTEMPTS_SCHEMA = {
    "message_id": "string",
    "attempt": "int",
    "status": "string",
    "error": "string",
    "status_code": "int",
    "url": "string",
    "attempted_at": "timestamp_ntz",
}
# Maximum number of message IDs to broadcast when filtering the ledger.
BROADCAST_IDS = 100_000


def get_attempts_table(output: Output) -> KeyedTable:
    """Return the ledger table, which has one row per delivery attempt."""
    return KeyedTable(output, ATTEMPTS_SCHEMA, keys=["message_id", "attempt"])


def add_delivery_status(
    messages_df: DataFrame, ledger: KeyedTable, *extra_aggs: Column
) -> DataFrame:
    """Add each message's attempt count and latest outcome, or nulls if it was never attempted.

    `extra_aggs` are additional aggregates to compute over each message's attempts.
    """
    attempts_df = ledger.read(grouped_by=["message_id"])
    ids_df = messages_df.select("message_id")
    if ids_df.count() <= BROADCAST_IDS:
        # Spark pushes this semi join down to the ledger scan, so unrelated rows are not shuffled.
        attempts_df = attempts_df.join(F.broadcast(ids_df), "message_id", "left_semi")
    outcome_columns = ("status", "error", "status_code", "url")
    agg_exprs = [
        *(F.max_by(name, "attempt").alias(name) for name in outcome_columns),
        *extra_aggs,
    ]
    latest_df = attempts_df.groupBy("message_id").agg(
        F.max("attempt").alias("attempts"), *agg_exprs
    )
    return lookup(messages_df, latest_df, "message_id")


def _get_pending_messages(
    messages_df: DataFrame, ledger: KeyedTable, most_refusals: int
) -> DataFrame:
    """Return undelivered messages below the rejection limit, with their next `attempt` number."""
    is_rejected = (F.col("status") == "failed") & ~F.col("status_code").isin(
        *TRANSIENT_STATUS_CODES
    )
    return (
        add_delivery_status(
            messages_df, ledger, F.count_if(is_rejected).alias("refusals")
        )
        .where("status is distinct from 'delivered'")
        .where(coalesce_zero("refusals") < most_refusals)
        .selectExpr(*messages_df.columns, "coalesce(attempts, 0) + 1 as attempt")
    )


@dataclass(frozen=True)
class Courier:
    """Sends messages over at most `connections` parallel connections to the store.

    A message rejected by the store in `most_refusals` runs is skipped: it keeps its last response
    and is neither read nor sent again unless the limit is raised. Transient failures do not count
    towards the limit, and a corrected note is treated as a new message.
    """

    ledger: KeyedTable
    connect: Callable[[], StoreClient]
    connections: int
    backoff: Backoff = Backoff()
    wave_size: int = 1_000_000
    most_refusals: int = 3

    def __post_init__(self):
        if self.most_refusals < 1:
            raise ValueError("most_refusals must be at least 1")

    def _waves(self, pending_df: DataFrame, count: int) -> Iterator[DataFrame]:
        """Split pending messages into batches of roughly `wave_size`.

        Rows are materialised in batch order, so reading one batch skips the others' attachments.
        """
        num_batches = math.ceil(count / self.wave_size)
        batched_df = pending_df.withColumn(
            "wave", F.pmod(F.xxhash64("message_id"), F.lit(num_batches))
        )
        if num_batches > 1:
            batched_df = materialise(
                batched_df.hint("rebalance", "wave").sortWithinPartitions("wave")
            )
        return (
            batched_df.where(F.col("wave") == i).drop("wave")
            for i in range(num_batches)
        )

    def deliver(
        self, messages_df: DataFrame, notes_df: DataFrame | None = None
    ) -> None:
        """Send undelivered messages and record every attempt. Message IDs must be unique.

        Attachments are loaded from the queued notes in `notes_df`, for pending messages only.
        """
        pending_df, count = self.pending(messages_df)
        if count and notes_df is not None:
            pending_df = with_attachments(pending_df, notes_df)
        self.send(pending_df, count)

    def pending(self, messages_df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise the pending messages and return them with their count."""
        return materialise_counted(
            _get_pending_messages(messages_df, self.ledger, self.most_refusals)
        )

    def send(self, pending_df: DataFrame, count: int) -> None:
        """Send pending messages, including any added columns, and record every attempt."""
        send_partition = functools.partial(send_all, self.connect, self.backoff)
        for batch_df in self._waves(pending_df, count):
            # Send the least-attempted messages first so persistent failures cannot starve them.
            partitioned_df = batch_df.repartition(
                self.connections, "message_id"
            ).sortWithinPartitions("attempt")
            self.ledger.upsert(
                partitioned_df.mapInArrow(
                    send_partition, from_arrow_schema(OUTCOMES_SCHEMA)
                )
            )


@dataclass(frozen=True)
class ReplaySender:
    """Simulates note delivery from a table of store responses when the service is unreachable.

    Notes follow the real delivery path, without backoff delays, outage detection or attachments.
    If a company and attempt number have several responses, the last one entered is used.
    """

    ledger: KeyedTable
    answers: DataFrame
    tries: int = Backoff.tries

    def _by_company(self) -> DataFrame:
        valid_df = self.answers.dropna(subset=["attempt_no", "status_code"])
        response = F.struct("attempt_no", "answer_id", "status_code", "reason")
        return (
            valid_df.where(fold("action") == "NOTE")
            .groupBy(fold("target").alias("target"), "attempt_no")
            .agg(F.max(response).alias("answer"))
            .groupBy("target")
            .agg(F.sort_array(F.collect_list("answer")).alias("answers"))
        )

    def deliver(
        self, messages_df: DataFrame, notes_df: DataFrame | None = None
    ) -> None:
        targets_df = messages_df.select(
            "message_id", "obstacle", fold("entity").alias("target")
        )
        num_tasks = messages_df.sparkSession.sparkContext.defaultParallelism
        retry_policy = Backoff(self.tries, longest_pause=0, outage_after=math.inf)
        sender = Courier(self.ledger, ReplayStoreClient, num_tasks, retry_policy)
        pending_df, count = sender.pending(targets_df)
        sender.send(lookup(pending_df, self._by_company(), "target"), count)
