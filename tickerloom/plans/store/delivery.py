"""Sending what the other jobs have queued to the research store."""

import functools
import logging
import pkgutil
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.files import Folder
from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.operators.messages import (
    NOTE_COLUMNS,
    build_change_messages,
    with_note_message_id,
    build_note_messages,
)
from tickerloom.operators.proxy import MANIFEST_LINE_KEYS
from tickerloom.plans.desk import Desk, job
from tickerloom.plans.proxy.research import proxy_notes, publish_delivery_status
from tickerloom.plans.reconciliation.classification import classification_change_plan
from tickerloom.scratch import materialise, materialise_counted
from tickerloom.session import map_concurrently
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.delivery import Courier, add_delivery_status
from tickerloom.sinks.store_client import Backoff, DropFolder, StoreClient
from tickerloom.sources.manifests import current_manifest_lines

log = logging.getLogger(__name__)


def _read_queued_notes(desk: Desk, since: date) -> DataFrame:
    outputs = [desk.output(name) for name in ("proxy_notes", "rating_note_outbox")]
    notes = [
        outbox.read(day for day in outbox.folders() if day >= since).select(
            *NOTE_COLUMNS
        )
        for outbox in (DatedArchive(output) for output in outputs if output.latest())
    ]
    return functools.reduce(DataFrame.union, notes)


def _ensure_queues_exist(desk: Desk) -> None:
    def ensure(fill_queue: Callable[..., DataFrame]) -> None:
        if desk.output(fill_queue.__name__).latest() is None:
            fill_queue(desk.spark, desk.data_dir, desk.out_dir)

    map_concurrently(desk.spark, ensure, [proxy_notes, classification_change_plan])


def create_sender(
    desk: Desk,
    connect: Callable[[], StoreClient] | str | None,
    backoff: Backoff,
    connections: int | None = None,
    most_refusals: int = Courier.most_refusals,
) -> Courier:
    """`connect` may be named as `module:function`; by default messages go to `store_inbox`."""
    if connect is None:
        inbox = Folder(desk.spark, f"{desk.out_dir}/store_inbox")
        connect = functools.partial(DropFolder, inbox.uri())
    elif isinstance(connect, str):
        connect = pkgutil.resolve_name(connect)
    connections = connections or desk.spark.sparkContext.defaultParallelism
    return Courier(
        desk.ledger, connect, connections, backoff, most_refusals=most_refusals
    )


@job("market_daily", "entities", "relationships", "desk_config", "landed_files")
def store_outbox_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connect: Callable[[], StoreClient] | str | None = None,
    connections: int | None = None,
    since: DateLike | None = None,
    tries: int = Backoff.tries,
    first_pause: float = Backoff.first_pause,
    outage_after: int = Backoff.outage_after,
    most_refusals: int = Courier.most_refusals,
) -> DataFrame:
    """Deliver the queued notes and relationship changes to the research store, each at most once.

    It sends from the outboxes and the change plan under `out_dir`, first building the proxy outbox
    and the plan if they are absent. Reports are read only from the run dates that still have a
    note to send; with `since`, earlier run dates are not looked at at all.
    `connect` opens a client, and may be named as `module:function`; by default messages are left
    in the folder `store_inbox`. A message that meets a passing fault gets `tries` attempts, with
    pauses that double from `first_pause` seconds. A connection on which `outage_after` messages in
    a row run out of tries leaves its other messages for the next run.

    The result has one row per message, with the store's last status code and the reason if it is
    not `delivered`, but `failed` (the store did not take it) or `held` (its company or report is
    missing, or the store is down). A rerun tries those again, but for the ones that the store has
    refused `most_refusals` times. Failures are logged as errors.
    """
    desk = Desk(spark, data_dir, out_dir)
    backoff = Backoff(tries, first_pause, outage_after=outage_after)
    courier = create_sender(desk, connect, backoff, connections, most_refusals)
    first_day = parse_optional_date(since) or date.min
    _ensure_queues_exist(desk)
    notes = _read_queued_notes(desk, first_day)
    changes = build_change_messages(
        desk.output("classification_change_plan").read("changes")
    )
    messages = materialise(build_note_messages(notes, desk["entities"]).union(changes))
    courier.deliver(messages, notes)
    outcomes = add_delivery_status(
        messages.select("message_id", "kind", "entity", "subject"), desk.ledger
    )
    outcomes, refused = materialise_counted(outcomes, F.col("status") == "failed")
    if refused:
        log.error("the store refused %d messages", refused)
    return outcomes.drop("url").withColumnRenamed("error", "reason")


@job("landed_files")
def proxy_delivery_report(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """After a delivery, say of each proxy report whether it reached any of its tickers."""
    desk = Desk(spark, data_dir, out_dir)
    notes = with_note_message_id(DatedArchive(desk.output("proxy_notes")).read())
    tried = add_delivery_status(notes, desk.ledger)
    return publish_delivery_status(
        current_manifest_lines(desk["landed_files"]),
        tried.selectExpr(*MANIFEST_LINE_KEYS, "status = 'delivered' as succeeded"),
        desk.output("proxy_delivery_report"),
    )
