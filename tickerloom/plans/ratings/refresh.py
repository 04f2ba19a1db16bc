"""Jobs that load new sustainability ratings into the rating master and the research store.

The jobs always use the latest holdings. The run date sets the date the results are recorded under.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.columns import create_literal_df
from tickerloom.functions.dates import DateLike, parse_date
from tickerloom.operators import ratings
from tickerloom.operators.messages import with_note_message_id
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job
from tickerloom.scratch import materialise, materialise_counted
from tickerloom.session import run_concurrently
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.delivery import add_delivery_status
from tickerloom.sinks.output import Release
from tickerloom.sources.landed import filter_by_kind
from tickerloom.sources.rating_responses import RATING_RESPONSE, parse_rating_responses
from tickerloom.sources.schemas import conform_to_schema, to_ddl, columns_of_type

_INPUTS = (*RESOLUTION_INPUTS, "landed_files", "rating_master")
_UPLOAD_OUTCOME_SCHEMA = columns_of_type(
    "string", "security_symbol store_id status error status_code url"
)


def _get_rating_universe(desk: Desk) -> DataFrame:
    positions = desk.positions(desk.run_date(), ratings.RATING_DETAIL_COLUMNS)
    return ratings.get_securities_to_rate(positions, desk["market_daily"])


def _compute_decisions(desk: Desk, master: DataFrame) -> DataFrame:
    responses = filter_by_kind(desk["landed_files"], RATING_RESPONSE)
    return ratings.detect_rating_changes(_get_rating_universe(desk), responses, master)


def _get_previous_release(desk: Desk, day: date) -> Release | None:
    releases = desk.output("rating_master").releases()
    release = next((r for r in releases if parse_date(r.facts["run_date"]) < day), None)
    return release if release and desk.follows_input(release, "rating_master") else None


def _get_master_before_refresh(desk: Desk, day: date) -> DataFrame:
    """Return the master as it was before the day's refresh, so its jobs can run in any order."""
    release = _get_previous_release(desk, day)
    return release.read("rating_master") if release else desk.input("rating_master")


def _get_decision_lineage(desk: Desk, master_release: Release | None) -> dict:
    """Return the decisions' lineage: the input files and the published master, if one was used."""
    return {
        "folder": str(desk.data_dir),
        "master": master_release and master_release.name,
        **desk.markers(_INPUTS),
    }


def _get_or_compute_decisions(desk: Desk, day: date) -> DataFrame:
    """Reuse the latest refresh's decisions if their lineage matches, otherwise recompute them."""
    latest_release = desk.output("rating_master").latest()
    lineage = latest_release and latest_release.facts.get("decided_from")
    if lineage and lineage == _get_decision_lineage(
        desk, _get_previous_release(desk, day)
    ):
        return latest_release.read("decisions")
    return _compute_decisions(desk, _get_master_before_refresh(desk, day))


@job(*RESOLUTION_INPUTS)
def rating_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the securities held on the latest date, each with its ratings feed identifier."""
    return _get_rating_universe(Desk(spark, data_dir))


@job(*RESOLUTION_INPUTS, "market_history")
def rating_request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct identifiers to request from the ratings feed, flagging inactive companies.

    Requests for acquired, delisted and private companies always fail, so their `ask` is false.
    """
    desk = Desk(spark, data_dir)
    return ratings.build_rating_requests(
        _get_rating_universe(desk), desk["market_history"], desk.run_date()
    )


@job("landed_files")
def rating_response_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the ratings feed's responses; publish the accepted ones and quarantine the others."""
    desk = Desk(spark, data_dir, out_dir)
    responses = materialise(parse_rating_responses(desk["landed_files"]))
    accepted = responses.filter("outcome = 'ok'").drop("outcome", "rejected_body")
    rejected = responses.filter("outcome != 'ok'").selectExpr(
        "file_id",
        "file_name",
        "received_at",
        "outcome as reason",
        "rejected_body as body_text",
    )
    with desk.output("rating_response_ingest").publish() as release:
        release.write("accepted", accepted)
        release.write("quarantine", rejected)
    return responses.drop("received_at", "rejected_body")


@job(*_INPUTS)
def rating_change_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Classify each held security's rating as new, changed or unchanged.

    An exception report is published only if at least one security cannot be processed.
    """
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    with desk.output("rating_change_detection", day).publish() as release:
        computed_decisions = _compute_decisions(
            desk, _get_master_before_refresh(desk, day)
        ).drop("rating_analysis")
        decisions = release.write("decisions", computed_decisions)
        exceptions = ratings.get_rating_exceptions(decisions)
        if not exceptions.isEmpty():
            release.write("exceptions", exceptions, "csv")
    return decisions.selectExpr(
        "security_symbol",
        "store_id",
        "file_id",
        "master_id",
        "rating_date as incoming_date",
        "stored_date",
        "decision",
    )


@job(*_INPUTS)
def rating_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
    reseed: bool = False,
) -> DataFrame:
    """Upsert the held securities' new and changed ratings, and publish the updated rating master.

    Securities that could not be processed are published alongside it. While the input table is
    unchanged, the job builds on the last published master, so a rerun inserts no duplicates;
    `reseed` forces a rebuild from the input table. Inserted rows are returned with a null
    `master_id` instead of their stored id.

    The decisions are also published, so that the day's note and audit jobs can reuse them.
    """
    desk = Desk(spark, data_dir, out_dir, reseed)
    lineage = (
        _get_decision_lineage(desk, desk.published("rating_master"))
        if out_dir
        else None
    )
    day = desk.run_date(run_date)
    master = desk["rating_master"]
    with desk.output("rating_master").publish() as release:
        decisions = release.write("decisions", _compute_decisions(desk, master))
        release.facts.update(run_date=day, decided_from=lineage)
        if previous_release := _get_previous_release(desk, day):
            release.builds_on = [previous_release.folder]

        def write_master() -> DataFrame:
            upserted = ratings.upsert_ratings(master, decisions, day)
            return desk.write_maintained(release, "rating_master", upserted)

        rejected = ratings.get_rating_exceptions(decisions)
        updated_master, _ = run_concurrently(
            spark, write_master, lambda: release.write("rejected", rejected)
        )
    return updated_master.withColumn(
        "master_id", F.when(F.col("action") != "inserted", F.col("master_id"))
    )


@job(*_INPUTS, "entities")
def rating_note_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Queue each new or changed rating report as a note for its company.

    Notes that match no company by ticker or ISIN alias are written to an exception list instead.
    """
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    decisions = _get_or_compute_decisions(desk, day)
    responses = filter_by_kind(desk["landed_files"], RATING_RESPONSE)
    notes = materialise(
        ratings.compose_rating_notes(decisions, desk["entities"], responses)
    )
    routed_notes = notes.filter("entity is not null").withColumn("run_date", F.lit(day))
    DatedArchive(desk.output("rating_note_outbox")).replace_days(
        routed_notes, days=[day]
    )
    notes = notes.drop("entry_type", "body", "attachment")
    with desk.output("rating_unrouted", day).publish() as release:
        release.write("notes", notes.filter("entity is null"), "csv")
    return notes


def read_queued_notes(desk: Desk, day: date) -> DataFrame:
    return DatedArchive(desk.output("rating_note_outbox")).read([day])


def get_upload_outcomes(desk: Desk, day: date) -> DataFrame:
    """Return the store's latest response for each of the day's notes, or nulls if it is unsent."""
    unrouted_release = desk.output("rating_unrouted", day).latest()
    if unrouted_release is None:
        return create_literal_df(desk.spark, [], to_ddl(_UPLOAD_OUTCOME_SCHEMA))
    held_status_columns = {"status": F.lit("held"), "error": F.lit("no_entity")}
    notes_with_status = add_delivery_status(
        with_note_message_id(read_queued_notes(desk, day)), desk.ledger
    )
    outcomes = [
        notes_with_status,
        unrouted_release.read("notes").withColumns(held_status_columns),
    ]
    return DataFrame.union(
        *[conform_to_schema(df, _UPLOAD_OUTCOME_SCHEMA) for df in outcomes]
    )


@job(*_INPUTS, "rating_audit")
def rating_batch_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: DateLike | None = None,
) -> DataFrame:
    """Append the day's actual outcomes to the audit trail, one row per security needing processing.

    A security counts as processed only once its note has been delivered. Each run date has its own
    batch, which a rerun overwrites, for example after further uploads. The audit reports read the
    updated trail when they are given the same `out_dir`.
    """
    desk = Desk(spark, data_dir, out_dir)
    day = desk.run_date(run_date)
    decisions = _get_or_compute_decisions(desk, day)
    uploads = get_upload_outcomes(desk, day)
    outcomes = materialise(
        ratings.compute_batch_outcomes(decisions, uploads, desk["rating_master"])
    )
    audited = desk.audit_trail.record(
        day, outcomes.dropna(subset="is_processed"), ratings.SECURITY_KEYS
    )
    unchanged = outcomes.filter("is_processed is null")
    with desk.output("rating_batch_audit", day).publish() as release:
        release.write(
            "securities", audited.unionByName(unchanged, allowMissingColumns=True)
        )
    return desk.audit_trail.batches.read([day])


def publish_outcomes(desk: Desk, day: date) -> DataFrame:
    """Publish the report for a day's audit batch, plus any unprocessed securities as exceptions."""
    report = ratings.build_outcome_report(
        desk.output("rating_batch_audit", day).read("securities"),
        desk.audit_trail.batches.read([day]),
        _get_master_before_refresh(desk, day + timedelta(days=1)),
    )
    report, unprocessed_count = materialise_counted(report, F.col("is_processed") == 0)
    with desk.output("rating_outcome_report", day).publish() as release:
        release.facts["unprocessed"] = unprocessed_count
        if unprocessed_count:
            columns = [
                *ratings.SECURITY_KEYS,
                "isin",
                "error_in",
                "upload_rc",
                "error_message",
            ]
            exceptions = report.filter("is_processed = 0")
            release.write_sorted_csv(
                "exceptions", exceptions, columns, "error_in", *ratings.SECURITY_KEYS
            )
        sorted_report = report.orderBy(F.desc("is_processed"), *ratings.SECURITY_KEYS)
        return release.write("report", sorted_report.drop("error_message"))
