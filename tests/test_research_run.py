"""Tests for the proxy and ratings pipeline, using synthetic store responses and reports."""

from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from tests.support import (
    AS_OF_DATE,
    to_multiset,
    read_data_files,
    make_listing_tables,
    position,
    records,
    run_sql,
    get_sample_data_dir,
)
from tests.test_delivery import make_recording_store
from tests.test_ratings import make_ratings_response, read_sort_keys_per_file
from tickerloom.definitions import get_sql_definition
from tickerloom.operators import ratings
from tickerloom.plans.desk import Desk
from tickerloom.plans.examples import proxy_ratings_run_in_two_starts
from tickerloom.plans.ratings.audit import rating_audit_overlay, rating_upload_failures
from tickerloom.plans.ratings.refresh import rating_batch_audit
from tickerloom.plans.research_run import (
    JOB_NAMES,
    proxy_ratings_run,
    rating_outcome_report,
)

TICKERS = ("OK", "SLOW", "DOWN", "REFUSED", "SILENT")


@pytest.fixture
def desk_data(tables):
    responses = records(
        "target attempt_no status_code reason",
        *[("ok ", 1, 400, "entered by mistake"), ("OK", 1, 201, None)],
        *[("SLOW", 1, 503, "busy"), ("SLOW", 3, 200, None)],
        *[("DOWN", 1, 500, "broken"), ("DOWN", None, 200, None)],
        *[("REFUSED", 1, 403, "forbidden"), ("REFUSED", 2, 200, None)],
        action="note",
    )
    listing_tables = make_listing_tables(*TICKERS)
    return tables(
        holdings=[position(f"csus{ticker}") for ticker in TICKERS]
        + [position("clusOK")],
        entities=[
            {"short_name": ticker, "entity_type": "Corporate"} for ticker in TICKERS
        ],
        landed_files=[
            make_ratings_response(ticker, "2024-01-02") for ticker in TICKERS[:-1]
        ],
        rating_audit=[{"audit_id": 40, "batch_id": 7}],
        market_history=[{"global_id": "GREFUSED", "request_identifier": "REFUSED"}],
        store_answers=responses,
        symbol_map=listing_tables["symbol_map"],
        market_daily=[
            row | {"feed_code": row["ticker"]} for row in listing_tables["market_daily"]
        ],
    )


def test_rating_change_detection_runs_once_across_restart(
    spark, desk_data, out, monkeypatch
):
    detect_spy = Mock(wraps=ratings.detect_rating_changes)
    monkeypatch.setattr(ratings, "detect_rating_changes", detect_spy)
    jobs_df = proxy_ratings_run_in_two_starts(spark, desk_data, out)
    counts = {row.job: (row.output_rows, row.errors) for row in jobs_df.collect()}
    assert (counts["rating_note_outbox"], counts["audit_append"]) == ((5, 0), (7, 3))
    assert detect_spy.call_count == 1


def test_audit_trail_records_final_client_responses(spark, desk_data, out, tmp_path):
    status_codes = {"SLOW": [503, 200], "DOWN": [500], "REFUSED": [403, 200]}
    store = make_recording_store(tmp_path, status_codes)
    proxy_ratings_run(spark, desk_data, out, connect=store, first_pause=0.01)
    uploads_df = (
        Desk(spark, desk_data, out).audit_trail.read().filter("upload_rc is not null")
    )
    assert to_multiset(
        uploads_df, "upload_url", "upload_rc", "error_message"
    ) == to_multiset(
        [
            *[("notes/OK", "201", None)] * 2,
            ("notes/SLOW", "200", None),
            ("notes/DOWN", "500", "said 500"),
            ("notes/REFUSED", "403", "said 403"),
        ]
    )


def test_failed_note_is_delivered_on_next_daily_run(spark, desk_data, out, tmp_path):
    sent_dir = tmp_path / "sent"
    sent_dir.mkdir()
    store_options = {
        "connect": make_recording_store(sent_dir, {"DOWN": [503, 201]}),
        "tries": 1,
    }
    for day, upload_counts, total_received in (
        (AS_OF_DATE, (3, 1), 3),
        (AS_OF_DATE + timedelta(1), (0, 0), 4),
    ):
        jobs_df = proxy_ratings_run(
            spark, desk_data, out, run_date=day, **store_options
        )
        assert to_multiset(
            jobs_df.filter("job = 'rating_upload'"), "output_rows", "errors"
        ) == {upload_counts: 1}
        assert len(list(sent_dir.iterdir())) == total_received
    audit_df = rating_batch_audit(spark, desk_data, out, run_date=AS_OF_DATE)
    retried_df = audit_df.filter("security_identifier = 'GDOWN'")
    assert to_multiset(retried_df, "batch_id", "is_processed", "upload_rc") == {
        (8, 1, "201"): 1
    }


def test_outcome_report_reuses_completed_jobs_and_shows_new_ratings(
    spark, desk_data, out
):
    proxy_ratings_run(spark, desk_data, out, stop_after="rating_refresh")
    report_df = rating_outcome_report(spark, desk_data, out)
    rating_fields = (None, "AA", date(2024, 1, 2))
    assert to_multiset(report_df.drop("store_id", "batch_id")) == to_multiset(
        [
            (
                "clusOK",
                "insert",
                1,
                None,
                "delivered",
                "201",
                None,
                "OK",
                *rating_fields,
            ),
            (
                "csusOK",
                "insert",
                1,
                None,
                "delivered",
                "201",
                None,
                "OK",
                *rating_fields,
            ),
            (
                "csusSLOW",
                "insert",
                1,
                None,
                "delivered",
                "200",
                None,
                "SLOW",
                *rating_fields,
            ),
            (
                "csusDOWN",
                "insert",
                0,
                "Store",
                "failed",
                "500",
                "broken",
                "DOWN",
                *rating_fields,
            ),
            (
                "csusREFUSED",
                "insert",
                0,
                "Store",
                "failed",
                "403",
                "forbidden",
                "REFUSED",
                *rating_fields,
            ),
            ("csusSILENT", "no_response", 0, "Ratings", *[None] * 7),
        ]
    )
    flags = [
        row
        for file in read_sort_keys_per_file(report_df, "is_processed")
        for row in file
    ]
    assert flags == sorted(flags, reverse=True) and to_multiset(
        report_df, "batch_id"
    ) == {(8,): 6}
    desk = Desk(spark, desk_data, out)
    exceptions_path = (
        desk.output("rating_outcome_report", AS_OF_DATE).current().path("exceptions")
    )
    assert "".join(read_data_files(exceptions_path)).splitlines() == [
        "security_symbol,store_id,isin,error_in,upload_rc,error_message",
        "csusSILENT,SILENT,,Ratings,,no_response",
        "csusDOWN,DOWN,,Store,500,broken",
        "csusREFUSED,REFUSED,,Store,403,forbidden",
    ]
    assert to_multiset(rating_outcome_report(spark, desk_data, out)) == to_multiset(
        report_df
    )
    assert {
        desk.output(name).current().number for name in ("rating_master", "rating_audit")
    } == {1}


def test_exceptions_report_is_omitted_when_ratings_are_unchanged(spark, tables, out):
    existing_rating = {
        "security_symbol": "csusA",
        "store_id": "a",
        "current_rating": "B",
    }
    data_dir = tables(
        holdings=[position("csusA")],
        rating_master=[existing_rating],
        landed_files=[make_ratings_response("A", "")],
        **make_listing_tables("A"),
    )
    assert to_multiset(rating_outcome_report(spark, data_dir, out)) == to_multiset(
        [("csusA", "A", "unchanged", *[None] * 6, "a", None, "B", None)]
    )
    release = (
        Desk(spark, data_dir, out).output("rating_outcome_report", AS_OF_DATE).current()
    )
    assert "exceptions" not in release.parts


def test_restarted_run_counts_match_job_outputs(spark):
    data_dir = get_sample_data_dir("sf0.001")
    counts = {
        row.job: row
        for row in proxy_ratings_run_in_two_starts(spark, data_dir).collect()
    }
    for name in JOB_NAMES[:4]:
        assert (
            counts[name].output_rows
            == run_sql(get_sql_definition(name), data_dir)[1].total()
        )
    changes_sql = f"from ({get_sql_definition('rating_change_detection')}) where decision <> 'unchanged'"
    added, existing = (
        run_sql(query, data_dir)[1].total()
        for query in (changes_sql, "from rating_audit")
    )
    delivered = (
        counts["rating_note_outbox"].output_rows - counts["rating_upload"].errors
    )
    assert counts["audit_append"][1:3] == (existing + added, added - delivered)
    assert counts["proxy_upload"].output_rows > 0 < delivered
