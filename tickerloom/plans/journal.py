"""Durable checkpoints of a run's completed jobs, so that a restart can skip them."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from tickerloom.plans.desk import Desk
from tickerloom.scratch import scratch_scope
from tickerloom.sinks.output import Release

log = logging.getLogger(__name__)


def jobs_up_to(job_names: Sequence[str], stop_after: str) -> Sequence[str]:
    if stop_after not in job_names:
        raise ValueError(f"stop_after must be one of {', '.join(job_names)}")
    return job_names[: job_names.index(stop_after) + 1]


class RunJournal:
    """Tracks one attempt of a run for one date. Attempts are numbered from 1."""

    def __init__(self, desk: Desk, run_name: str, day: date, wanted: Sequence[str]):
        self._desk = desk
        self._run = run_name
        self._day = day
        with desk.output(f"{run_name}/starts", day).publish() as attempt:
            attempt.facts["jobs"] = wanted
        self._attempt = attempt.number

    def record(self, job_name: str, run_job: Callable[[Release], dict]) -> Release:
        """Run a job unless checkpointed. Its writes to the release commit with the checkpoint."""
        checkpoint = self._desk.output(f"{self._run}/{job_name}", self._day)
        if checkpoint.latest() is None:
            with checkpoint.publish() as release, scratch_scope(self._desk.spark):
                counts = run_job(release)
                release.facts.update(
                    counts, job=job_name, run_date=self._day, attempt=self._attempt
                )
            log.info("%s finished: %s", job_name, counts)
        return checkpoint.current()

    def finish(self, job_name: str, run_job: Callable[[], dict]) -> dict:
        """Call `record` for a job that publishes its own output; return its counts and attempt."""
        return self.record(job_name, lambda release: run_job()).facts
