"""Orchestration of the proxy and ratings jobs as a single restartable run."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.columns import create_literal_df
from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.operators.messages import build_note_messages
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.plans.journal import RunJournal, jobs_up_to
from tickerloom.plans.proxy import research
from tickerloom.plans.ratings import refresh
from tickerloom.plans.store.delivery import create_sender, proxy_delivery_report
from tickerloom.scratch import materialise
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.delivery import Courier, ReplaySender, add_delivery_status
from tickerloom.sinks.store_client import Backoff, StoreClient
from tickerloom.sources.tables import require_columns

log = logging.getLogger(__name__)

JOB_NAMES = (
    "proxy_holdings_file",
    "proxy_notes",
    "rating_refresh",
    "rating_note_outbox",
    "proxy_upload",
    "rating_upload",
    "audit_append",
)
RATING_JOBS = ("rating_refresh", "rating_note_outbox", "rating_upload", "audit_append")

_INPUTS = (
    *RESOLUTION_INPUTS,
    "entities",
    "landed_files",
    "rating_master",
    "rating_audit",
)
_RECORD_SCHEMA = (
    "job string, output_rows bigint, errors bigint, batch_id bigint, attempt int"
)


class _ResearchJobs:
    """The run's jobs. Each method named in `JOB_NAMES` publishes its output and returns counts."""

    def __init__(self, desk: Desk, day: date, cutoff: date, deliver: Callable):
        self._desk = desk
        self._day = day
        self._cutoff = cutoff
        self._deliver = deliver
        self._folders = desk.spark, desk.data_dir, desk.out_dir

    def proxy_holdings_file(self) -> dict:
        line_count = research.proxy_holdings_file(
            *self._folders, cutoff=self._cutoff
        ).count()
        return {"output_rows": line_count, "errors": int(not line_count)}

    def proxy_notes(self) -> dict:
        return {
            "output_rows": research.proxy_notes(*self._folders).count(),
            "errors": 0,
        }

    def rating_refresh(self) -> dict:
        master = refresh.rating_refresh(*self._folders, run_date=self._day)
        return {"output_rows": master.count(), "errors": 0}

    def rating_note_outbox(self) -> dict:
        notes = refresh.rating_note_outbox(*self._folders, run_date=self._day)
        return {"output_rows": notes.count(), "errors": 0}

    def _upload(self, notes: DataFrame) -> DataFrame:
        """Send any unsent notes and return the delivered messages with their `run_date`."""
        messages = materialise(build_note_messages(notes, self._desk["entities"]))
        self._deliver(messages, notes)
        outcomes = add_delivery_status(
            messages.select("message_id", "run_date"), self._desk.ledger
        )
        return outcomes.filter("status = 'delivered'")

    def proxy_upload(self) -> dict:
        delivered_count = self._upload(
            DatedArchive(self._desk.output("proxy_notes")).read()
        ).count()
        reports = proxy_delivery_report(*self._folders)
        return {
            "output_rows": delivered_count,
            "errors": reports.filter("status != 'delivered'").count(),
        }

    def rating_upload(self) -> dict:
        """Upload unsent notes, including earlier dates': ratings in the master are not requeued."""
        outbox = DatedArchive(self._desk.output("rating_note_outbox"))
        notes = outbox.read(day for day in outbox.folders() if day <= self._day)
        delivered_count = (
            self._upload(notes).filter(F.col("run_date") == self._day).count()
        )
        outcomes = refresh.get_upload_outcomes(self._desk, self._day)
        undelivered = outcomes.filter("status is distinct from 'delivered'")
        return {"output_rows": delivered_count, "errors": undelivered.count()}

    def audit_append(self) -> dict:
        batch = refresh.rating_batch_audit(*self._folders, run_date=self._day)
        audit_trail = self._desk.audit_trail
        return {
            "output_rows": audit_trail.read().count(),
            "errors": batch.filter("is_processed = 0").count(),
            "batch_id": audit_trail.batch_id(self._day),
        }

    def finish(self, job_names: Sequence[str]) -> list[dict]:
        """Run the given jobs, skipping those completed for the date, and return a record for each."""
        journal = RunJournal(self._desk, "proxy_ratings_run", self._day, job_names)
        return [journal.finish(name, getattr(self, name)) for name in job_names]


def _create_sender(
    desk: Desk, connect: Callable[[], StoreClient] | str | None, retry_policy: Backoff
) -> Courier | ReplaySender:
    if connect:
        return create_sender(desk, connect, retry_policy)
    require_columns(desk.spark, desk.data_dir, ["store_answers"])
    return ReplaySender(desk.ledger, desk["store_answers"], retry_policy.tries)


@job(*_INPUTS)
def proxy_ratings_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
    cutoff: DateLike | None = None,
    connect: Callable[[], StoreClient] | str | None = None,
    tries: int = Backoff.tries,
    first_pause: float = Backoff.first_pause,
    stop_after: str = JOB_NAMES[-1],
) -> DataFrame:
    """Run the proxy and ratings jobs in order, upload their notes and append to the audit trail.

    A restart skips completed jobs. The holdings file's `cutoff` defaults to the run date. Notes are
    sent as in `store_outbox_delivery`; without `connect`, store responses are replayed from the
    input table `store_answers`. An empty extract or a rejected upload does not stop the run, but is
    counted in the job's `errors` and logged as an error at the end of every invocation.

    Undelivered notes from earlier dates are retried. The ledger records those attempts; the earlier
    audit batches remain unchanged until `rating_batch_audit` is rerun for their dates.
    """
    job_names = jobs_up_to(JOB_NAMES, stop_after)
    requested_day = parse_optional_date(run_date)
    cutoff = parse_optional_date(cutoff)
    require_columns(spark, data_dir, _INPUTS)
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(requested_day)
    sender = _create_sender(desk, connect, Backoff(tries, first_pause))
    job_records = _ResearchJobs(desk, day, cutoff or day, sender.deliver).finish(
        job_names
    )
    if errors := {
        record["job"]: record["errors"] for record in job_records if record["errors"]
    }:
        log.error("jobs with errors on %s: %s", day, errors)
    return create_literal_df(spark, job_records, _RECORD_SCHEMA)


@job(*_INPUTS)
def rating_outcome_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
    connect: Callable[[], StoreClient] | str | None = None,
) -> DataFrame:
    """Report the outcome of the nightly ratings run for every held security.

    Any ratings jobs of `proxy_ratings_run` that have not completed for the date are run first. Each
    security is listed with its decision, its audit row, the store's latest response to its note and
    its row in the refreshed master, with processed securities first. Any unprocessed securities are
    also published as an exception report.
    """
    requested_day = parse_optional_date(run_date)
    require_columns(spark, data_dir, _INPUTS)
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(requested_day)
    _ResearchJobs(
        desk, day, day, _create_sender(desk, connect, Backoff()).deliver
    ).finish(RATING_JOBS)
    return refresh.publish_outcomes(desk, day)
