"""The desk's daily jobs as one restartable run."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.columns import create_literal_df
from tickerloom.functions.dates import DateLike, parse_optional_date
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.plans.journal import RunJournal, jobs_up_to
from tickerloom.plans.market.feed import front_sheet_load
from tickerloom.plans.positions.weights import front_sheet_weights, portfolio_export
from tickerloom.plans.reconciliation.breaks import (
    holdings_reconciliation,
    name_reconciliation,
)
from tickerloom.plans.reconciliation.classification import classification_diffs
from tickerloom.plans.store.coverage import coverage_portfolio
from tickerloom.session import map_concurrently
from tickerloom.sources.tables import require_columns

# Within a chain each job needs the one before it. The chains run side by side.
JOB_CHAINS = (
    (front_sheet_load, front_sheet_weights),
    (portfolio_export,),
    (coverage_portfolio,),
    (holdings_reconciliation,),
    (name_reconciliation,),
    (classification_diffs,),
)
JOB_NAMES = tuple(step.__name__ for chain in JOB_CHAINS for step in chain)

_INPUTS = (*RESOLUTION_INPUTS, "entities", "relationships")
_RECORD_SCHEMA = "job string, run_date date, output_rows bigint, attempt int"


@job(*_INPUTS)
def nightly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
    stop_after: str = JOB_NAMES[-1],
) -> DataFrame:
    """Run the daily jobs for one date, skipping those that an earlier start has finished.

    The date and the inputs are checked before anything is written. A failure stops only the jobs
    that depend on the failed one, and is raised when the others are done. The result lists the
    finished jobs with their row counts and the start (`attempt`) that published them.
    """
    wanted = jobs_up_to(JOB_NAMES, stop_after)
    given_day = parse_optional_date(run_date)
    require_columns(spark, data_dir, _INPUTS)
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(given_day)
    journal = RunJournal(desk, "nightly_run", day, wanted)

    def finish(step: Callable[..., DataFrame]) -> dict:
        def work() -> dict:
            return {
                "output_rows": step(spark, data_dir, desk.out_dir, run_date=day).count()
            }

        return journal.finish(step.__name__, work)

    def run_chain(chain: Sequence[Callable[..., DataFrame]]) -> list[dict]:
        return [finish(step) for step in chain if step.__name__ in wanted]

    finished = map_concurrently(spark, run_chain, JOB_CHAINS)
    return create_literal_df(spark, itertools.chain(*finished), _RECORD_SCHEMA)


def nightly_run_in_two_starts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the front sheet and stop, then start again and finish: a rehearsal of a restart."""
    out_dir = Desk(spark, data_dir, out_dir).out_dir
    nightly_run(spark, data_dir, out_dir, stop_after="front_sheet_weights")
    return nightly_run(spark, data_dir, out_dir)
