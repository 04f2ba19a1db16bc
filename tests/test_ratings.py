import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    AS_OF_DATE,
    create_arrow_table,
    to_multiset,
    make_listing_tables,
    position,
    records,
    get_sample_data_dir,
)
from tickerloom.plans.market.feed import latest_market_data
from tickerloom.plans.ratings.audit import rating_audit_overlay, rating_upload_failures
from tickerloom.plans.ratings.refresh import (
    rating_change_detection,
    rating_note_outbox,
    rating_refresh,
    rating_response_ingest,
)
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import Output

STORED_DATE = date(2020, 1, 2)


def make_ratings_response(name, *rating_dates, **overrides):
    """Build a synthetic ratings feed response with one issuer per rating date."""
    issuers = [
        {"IVA_RATING_DATE": day, "IVA_COMPANY_RATING": "AA"} for day in rating_dates
    ]
    return {
        "kind": "rating_response",
        "file_name": name if "/" in name else f"ticker/{name}",
        "body_text": json.dumps({"result": {"issuers": issuers}}),
        "content_disposition": 'attachment; filename="report.pdf"',
        "attachment": name.encode(),
    } | overrides


EXPECTED_DECISIONS = {
    "LATER": "update",
    "UNDATED": "update",
    "EQUAL": "unchanged",
    "BLANK": "unchanged",
    "NEW": "insert",
    "NOPDF": "download_failed",
    "TWO": "rejected",
    "SILENT": "no_response",
}


@pytest.fixture
def rated(tables):
    stored_tickers = ("LATER", "EQUAL", "BLANK", "NOPDF")
    master_rows = [(f"csus{ticker}", ticker, STORED_DATE) for ticker in stored_tickers]
    master_rows += [
        ("csusUNDATED", "undated ", None),
        ("csusLATER", "ELSE", STORED_DATE),
    ]
    return tables(
        holdings=[position(f"csus{ticker}") for ticker in EXPECTED_DECISIONS],
        rating_master=records(
            "security_symbol store_id rating_date", *master_rows, current_rating="B"
        ),
        landed_files=[
            make_ratings_response("LATER", "2020-01-03"),
            make_ratings_response("UNDATED", "2001-01-01"),
            make_ratings_response("EQUAL", "2020-01-02"),
            make_ratings_response("BLANK", ""),
            make_ratings_response("NEW", ""),
            make_ratings_response("NOPDF", "2020-01-03", attachment=None),
            make_ratings_response("TWO", "2020-01-03", "2020-01-03"),
        ],
        **make_listing_tables(*EXPECTED_DECISIONS),
    )


def test_change_detection_updates_only_on_newer_rating_date(spark, rated, out):
    decisions_df = rating_change_detection(spark, rated, out, run_date=AS_OF_DATE)
    assert to_multiset(decisions_df, "store_id", "decision") == to_multiset(
        EXPECTED_DECISIONS.items()
    )
    exceptions_df = Output(
        spark, f"{out}/rating_change_detection/run_date={AS_OF_DATE}"
    ).read("exceptions")
    assert to_multiset(exceptions_df, "reason") == to_multiset(
        zip(["download_failed", "many_issuers", "no_response"])
    )


def test_empty_exception_report_is_not_written(spark, tables, out):
    data_dir = tables(
        holdings=[position("csusA")],
        landed_files=[make_ratings_response("A", "")],
        **make_listing_tables("A"),
    )
    rating_change_detection(spark, data_dir, out, run_date=AS_OF_DATE)
    release = Output(
        spark, f"{out}/rating_change_detection/run_date={AS_OF_DATE}"
    ).current()
    assert "exceptions" not in release.parts


def test_refresh_is_idempotent_and_preserves_notes(spark, rated, out):
    output = Output(spark, f"{out}/rating_master")
    rating_refresh(spark, rated, out, run_date=AS_OF_DATE)
    first_run_df = output.read("rating_master")
    columns = ("master_id", "store_id", "db_insert_time", "db_update_time")
    assert to_multiset(
        first_run_df.filter("current_rating = 'AA'"), *columns
    ) == to_multiset(
        [
            (1, "LATER", None, AS_OF_DATE),
            (5, "undated ", None, AS_OF_DATE),
            (7, "NEW", AS_OF_DATE, None),
        ]
    )
    assert output.read("rejected").count() == 3

    assert to_multiset(
        rating_refresh(spark, rated, out, run_date=AS_OF_DATE), "action"
    ) == {("kept",): 7}
    assert to_multiset(output.read("rating_master").drop("action")) == to_multiset(
        first_run_df.drop("action")
    )
    assert rating_note_outbox(spark, rated, out, run_date=AS_OF_DATE).count() == 3
    assert rating_note_outbox(spark, rated, out, run_date="2024-03-25").isEmpty()


def test_notes_include_responses_that_arrive_after_refresh(spark, tables, out):
    files = [make_ratings_response(ticker, "2024-01-02") for ticker in "AB"]
    holdings = [position("csusA"), position("csusB")]
    data_dir = tables(
        holdings=holdings, landed_files=files[:1], **make_listing_tables("A", "B")
    )
    rating_refresh(spark, data_dir, out)
    pq.write_table(
        create_arrow_table("landed_files", files), f"{data_dir}/landed_files.parquet"
    )
    assert to_multiset(
        rating_note_outbox(spark, data_dir, out), "entity"
    ) == to_multiset(zip("AB"))


def test_start_of_day_master_version_is_excluded_from_cleanup(spark, tables, out):
    output = Output(spark, f"{out}/rating_master")
    for day in ("2024-03-20", "2024-03-21"):
        with output.publish() as release:
            release.write("rating_master", spark.range(0))
            release.facts["run_date"] = day
    rating_refresh(spark, tables(), out, run_date=AS_OF_DATE, reseed=True)
    *_, oldest = output.releases()
    assert output.superseded() == [f"{oldest.root}/{oldest.folder}"]


def test_notes_without_ticker_are_routed_by_alias_or_reported_as_unrouted(
    spark, tables, out
):
    data_dir = tables(
        holdings=[position("csusA"), position("csusB")],
        symbol_map=make_listing_tables("A", "B")["symbol_map"],
        market_daily=records("global_id id_isin", ("GA", "I1"), ("GB", "I2")),
        entities=records(
            "short_name aliases",
            (None, ["I1"]),
            ("FIRST", ["I1", "i2"]),
            ("NEXT", ["I1"]),
        ),
        landed_files=[
            make_ratings_response("isin/I1", ""),
            make_ratings_response("isin/I2", ""),
        ],
    )
    rating_note_outbox(spark, data_dir, out, run_date=AS_OF_DATE)
    outbox_df = DatedArchive(Output(spark, f"{out}/rating_note_outbox")).read()
    assert to_multiset(outbox_df, "entity", "routed_by", "attachment") == to_multiset(
        [("FIRST", "alias", b"isin/I1")]
    )
    unrouted_df = Output(spark, f"{out}/rating_unrouted/run_date={AS_OF_DATE}").read(
        "notes"
    )
    assert to_multiset(unrouted_df, "security_symbol", "routed_by") == to_multiset(
        [("csusB", "none")]
    )


def test_rejected_responses_are_quarantined_with_raw_body(spark, tables, out):
    # These malformed response bodies are synthetic test data.
    malformed_bodies = [
        None,
        "<html>",
        '{"result": {"issuers": [{}]',
        '{"result": {"issuers": {}}}',
        '{"result": {"issuers": "[]"}}',
    ]
    files = [
        make_ratings_response("A", "2020-1-3"),
        make_ratings_response("B"),
        *[make_ratings_response("C", body_text=b) for b in malformed_bodies],
    ]
    rating_response_ingest(spark, tables(landed_files=files), out)
    output = Output(spark, f"{out}/rating_response_ingest")
    assert to_multiset(
        output.read("accepted"), "current_rating", "rating_date"
    ) == to_multiset([("AA", None)])
    assert to_multiset(output.read("quarantine"), "reason", "body_text") == to_multiset(
        [
            ("no_issuer", files[1]["body_text"]),
            *[("unreadable", body) for body in malformed_bodies],
        ]
    )


def test_audit_batch_can_be_joined_to_historical_market_date(spark, tables, out):
    data_dir = tables(
        rating_audit=records(
            "batch_id error_in",
            (1, "Store"),
            (
                2,
                "ratings",
            ),
            security_identifier="ga",
            is_processed=0,
        ),
        market_history=[{"global_id": "GA", "company_name": "Acme"}],
        **make_listing_tables("A", feed_code="REQUEST"),
    )
    for batch_id in (2, 1):
        rating_audit_overlay(
            spark, data_dir, out, batch_id=batch_id, market_date=AS_OF_DATE
        )
    overlay_df = Output(spark, f"{out}/rating_audit_overlay/batch_2").read("report")
    assert to_multiset(overlay_df, "batch_id", "security_name") == to_multiset(
        [(2, "Acme")]
    )
    failures_df = rating_upload_failures(
        spark, data_dir, stage="Ratings", market_date=AS_OF_DATE
    )
    assert to_multiset(failures_df, "batch_id", "store_symbol") == to_multiset(
        [(2, "A")]
    )


def read_sort_keys_per_file(df, *columns):
    """Yield each input file's sort keys in stored row order. Nulls compare lowest."""
    for path in sorted(df.inputFiles()):
        rows = (
            pq.ParquetFile(path.removeprefix("file://")).read(list(columns)).to_pylist()
        )
        yield [[(row[name] is not None, row[name]) for name in columns] for row in rows]


def test_report_rows_are_sorted_within_each_file(spark):
    data_dir = get_sample_data_dir("sf0.001")
    batch_keys = list(
        read_sort_keys_per_file(rating_audit_overlay(spark, data_dir), "is_processed")
    )
    assert len(batch_keys) > 1 and all(
        keys == sorted(keys, reverse=True) for keys in batch_keys
    )
    (snapshot_keys,) = read_sort_keys_per_file(
        latest_market_data(spark, data_dir),
        "source_system",
        "source_system_security_id",
    )
    assert snapshot_keys == sorted(snapshot_keys)


def test_insert_time_defaults_to_latest_holdings_date_without_run_date(spark, tables):
    files = [make_ratings_response("A", "2024-01-02")]
    data_dir = tables(
        holdings=[position("csusA")], landed_files=files, **make_listing_tables("A")
    )
    assert to_multiset(
        rating_refresh(spark, data_dir).selectExpr("date(db_insert_time)")
    ) == {(AS_OF_DATE,): 1}
