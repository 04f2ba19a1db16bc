import hashlib
import os
from datetime import date, timedelta

import pytest

from tests.support import (
    AS_OF_DATE,
    LOAD_TIME,
    to_multiset,
    read_data_files,
    create_df,
    position,
    records,
)
from tickerloom.plans.proxy.research import (
    proxy_holdings_file,
    proxy_manifest_ingest,
    proxy_notes,
    publish_delivery_status,
    report_file_inventory,
)
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import Output
from tickerloom.sources.folders import list_files

HEADER = "CompanyName|Ticker|MeetingID|VotingPolicyID|MeetingDate|SEDOL|CUSIP|ISIN"
MANIFEST = {
    "kind": "proxy_manifest",
    "file_name": "research_03222024_1.txt",
    "body_text": f"{HEADER}\nAcme 100%|ACM|7|1|04/01/2024|s1||i1\nNobody|N|8|9|||| \n",
}
# The attachment is synthetic placeholder data, not a real PDF.
REPORT = {"kind": "proxy_report", "file_name": "7_1.pdf", "attachment": b"%PDF\x00\xff"}


@pytest.fixture
def research(tables):
    market_rows = records(
        "company_id ticker exch_code id_sedol1 id_isin",
        ("c1", "A/B*", "US", "S1", "I1"),
        ("C1 ", "ACM", "LN", None, None),
        ("c2", "BLANK", "US", "", " "),
    )
    policy = {
        "entry_name": "policy_1",
        "kind": "policy",
        "display_name": "House",
        "short_name": "Std",
    }
    return lambda *files: tables(
        landed_files=files, market_daily=market_rows, desk_config=[policy]
    )


def test_holdings_file_is_overwritten_unless_result_is_empty(
    spark, tables, out, caplog
):
    stock_fields = {"portfolio_name": "Firm", "security_type_code": "csus"}
    data_dir = tables(
        holdings=[
            position("csusA", cusip='a"1 ', **stock_fields),
            position(None, cusip="b", **stock_fields),
            position("CSUSA", cusip="old", asof_dt=date(2024, 1, 2), **stock_fields),
        ]
    )
    outgoing = Output(spark, f"{out}/proxy_outgoing")
    proxy_holdings_file(
        spark, data_dir, out, portfolio_name="firm", cutoff="2024-01-31"
    )
    proxy_holdings_file(spark, data_dir, out, portfolio_name="firm", cutoff=AS_OF_DATE)
    assert not caplog.text.count("ERROR")
    assert proxy_holdings_file(spark, data_dir, out, portfolio_name="nobody").isEmpty()
    assert caplog.text.count("ERROR") == 1

    assert read_data_files(outgoing.current().path("holdings")) == [
        'A"1 |NONE|01/02/2024\nB|NONE|\n'
    ]
    archived_release = Output(
        spark, f"{out}/proxy_holdings_file/run_date=2024-01-31"
    ).current()
    assert read_data_files(archived_release.path("holdings")) == [
        "OLD|NONE|01/02/2024\n"
    ]


def test_each_manifest_in_folder_is_parsed_with_its_own_header(spark, tables, tmp_path):
    folder = tmp_path / "manifests"
    folder.mkdir()
    (folder / "research_03012024_1.txt").write_bytes(
        f'{HEADER}\r\n\r\n"A|T|1|2|4/1/2024|s|c|i\r\nB'.encode()
    )
    (folder / "research_03042024_2.txt").write_text("ISIN|MeetingID|ISIN\ni|3|second")
    lines_df = proxy_manifest_ingest(spark, tables(), folder=str(folder))
    columns = (
        "run_date",
        "line_no",
        "company_name",
        "isin",
        "report_name",
        "meeting_date",
        "well_formed",
    )
    assert to_multiset(lines_df, *columns) == to_multiset(
        [
            (date(2024, 3, 1), 3, '"A', "i", "1_2.pdf", None, True),
            (date(2024, 3, 1), 4, "B", "", "_.pdf", None, False),
            (date(2024, 3, 4), 2, "", "i", "3_.pdf", None, False),
        ]
    )


def test_rerun_attaches_late_arriving_report_without_duplicating_notes(
    spark, research, out
):
    outbox = DatedArchive(Output(spark, f"{out}/proxy_notes"))
    proxy_notes(spark, research(MANIFEST), out)
    assert to_multiset(outbox.read(), "attachment") == {(None,): 2}

    notes_df = proxy_notes(spark, research(MANIFEST, REPORT), out, run_date=AS_OF_DATE)
    assert to_multiset(
        outbox.read(), "subject", "attachment_name", "attachment"
    ) == to_multiset(
        [
            ("A/B* Proxy Vote (Std)", "A_B__Std_20240322.pdf", REPORT["attachment"]),
            (
                "ACM LN Proxy Vote (Std)",
                "ACM LN_Std_20240322.pdf",
                REPORT["attachment"],
            ),
        ]
    )
    assert notes_df.first().body == (
        "Company Name: Acme 100%\nTicker: ACM\nMeeting ID: 7\nVoting Policy ID: 1\n"
        "Voting Policy Description: House\nMeeting Date: 04/01/2024\nSEDOL: s1\nCUSIP: \nISIN: i1\n"
    )
    unrouted_df = Output(spark, f"{out}/proxy_unrouted/run_date={AS_OF_DATE}").read(
        "lines"
    )
    assert to_multiset(unrouted_df, "company_name") == to_multiset([("Nobody",)])


def test_resent_manifest_removes_notes_from_previous_version(spark, research, out):
    proxy_notes(spark, research(MANIFEST), out)
    corrected = MANIFEST | {
        "body_text": HEADER,
        "received_at": LOAD_TIME + timedelta(hours=1),
    }
    assert proxy_notes(spark, research(MANIFEST, corrected), out).isEmpty()


def test_inventory_hashes_raw_bytes_and_flags_empty_and_unlisted_reports(
    spark, research, tmp_path
):
    folder = tmp_path / "reports"
    folder.mkdir()
    contents = {"7_1.pdf": REPORT["attachment"], "8_9.pdf": b"", "other.pdf": b"x"}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    inventory_df = report_file_inventory(
        spark, research(MANIFEST), report_folder=str(folder)
    )
    digests = [hashlib.sha256(content).hexdigest() for content in contents.values()]
    expected = zip(contents, digests, ["ok", "empty", "unlisted"])
    assert to_multiset(inventory_df, "report_name", "sha256", "status") == to_multiset(
        expected
    )


def test_inventory_lists_files_recursively_and_keeps_latest_copy(
    spark, research, tmp_path
):
    folder = tmp_path / "reports é 100%"
    visible_files = {
        "mon/7_1.pdf": b"x",
        "tue/late/7_1.pdf": b"",
        "mon/8_9.pdf": b"",
        "8_9.pdf": b"xy",
    }
    hidden_files = {"_drafts/7_1.pdf": b"", "mon/.partial": b""}
    for mtime, (name, content) in enumerate((visible_files | hidden_files).items(), 1):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (mtime, mtime))
    files_df = list_files(spark, str(folder))
    assert to_multiset(files_df, "path", "size") == to_multiset(
        (f"/{name}", len(visible_files[name])) for name in visible_files
    )
    inventory_df = report_file_inventory(
        spark, research(MANIFEST), report_folder=str(folder)
    )
    assert to_multiset(inventory_df, "report_name", "copies", "status") == to_multiset(
        [("7_1.pdf", 2, "empty"), ("8_9.pdf", 2, "ok")]
    )


def test_report_is_delivered_if_any_upload_succeeds(spark, out):
    lines_df = create_df(
        spark,
        "file_name string, line_no int, report_name string",
        [("f", n, "r") for n in (1, 2, 3)],
    )
    outcomes = [("f", 1, False), ("f", 1, True), ("f", 2, False), ("f", 2, None)]
    attempts_df = create_df(
        spark, "file_name string, line_no int, succeeded boolean", outcomes
    )
    status_df = publish_delivery_status(lines_df, attempts_df, Output(spark, out))
    assert to_multiset(
        status_df, "line_no", "attempts", "successes", "status"
    ) == to_multiset(
        [(1, 2, 1, "delivered"), (2, 2, 0, "all_failed"), (3, 0, 0, "no_ticker")]
    )
    assert Output(spark, out).current().facts == {"error_count": 2}
