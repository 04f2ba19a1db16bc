"""Tests that jobs prune rows and files before reading, hashing or parsing them."""

import hashlib
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    AS_OF_DATE,
    LOAD_TIME,
    create_arrow_table,
    to_multiset,
    corrupt_columns,
    make_listing_tables,
    get_executed_plan,
    position,
    records,
    get_sample_data_dir,
)
from tests.test_ratings import make_ratings_response
from tickerloom.plans.positions.resolution import (
    register_security_list,
    security_list_function,
)
from tickerloom.plans.positions.weights import portfolio_export
from tickerloom.plans.proxy.research import proxy_notes
from tickerloom.plans.ratings.refresh import rating_refresh
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import Output
from tickerloom.sources.landed import scan_landed_folder
from tickerloom.sources.tables import change_marker


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written. Plans list the final operator first."""
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return plans


@pytest.mark.parametrize(
    ("job", "costly"),
    [(proxy_notes, "sha2(attachment"), (rating_refresh, "from_json(")],
)
def test_files_are_filtered_before_hashing_or_parsing(
    shuffling_spark, written_plans, job, costly
):
    job(shuffling_spark, get_sample_data_dir("sf0.001"))
    (plan,) = [
        plan for plan in written_plans if re.search(r"FileScan .*attachment#", plan)
    ]
    assert plan.rindex(costly) < plan.index("Join [file_id")


def write_landed_files(data_dir, files, get_corrupt_cols):
    """Write one row group per file and deliberately corrupt the columns that must not be read."""
    path = Path(data_dir, "landed_files.parquet")
    pq.write_table(create_arrow_table("landed_files", files), path, row_group_size=1)
    corrupt_columns(path, lambda row_group: get_corrupt_cols(files[row_group]))


def test_single_date_run_skips_file_content_of_other_dates(shuffling_spark, tables):
    data_dir = tables(
        market_daily=records("ticker", "A", company_id="c", exch_code="US", id_isin="I")
    )
    files = []
    for days_ago in reversed(range(30)):
        name = f"research_{AS_OF_DATE - timedelta(days_ago):%m%d%Y}_1.txt"
        lines = f"{days_ago}|I\n20|I"
        files += records(
            "kind file_name body_text attachment",
            ("proxy_manifest", name, f"MeetingID|ISIN\n{lines}", None),
            ("proxy_report", f"{days_ago}_.pdf", None, b"report %d" % days_ago),
        )
    required_files = (name, "0_.pdf", "20_.pdf")
    write_landed_files(
        data_dir,
        files,
        lambda f: (
            () if f["file_name"] in required_files else ("body_text", "attachment")
        ),
    )
    notes_df = proxy_notes(shuffling_spark, data_dir, run_date=AS_OF_DATE)
    assert len(to_multiset(notes_df.dropna(), "attachment_sha256")) == 2
    with pytest.raises(ExceptionGroup):
        proxy_notes(shuffling_spark, data_dir, run_date=AS_OF_DATE - timedelta(1))


def test_full_run_rewrites_only_changed_partitions(spark, tables, out):
    scenarios = ["same", "late", "resent", "overwritten", "renamed", "emptied", "new"]
    run_dates = {
        scenario: AS_OF_DATE + timedelta(offset)
        for offset, scenario in enumerate(scenarios)
    }
    outbox = DatedArchive(Output(spark, f"{out}/proxy_notes"))

    def make_manifest(scenario, num_lines=1):
        name = f"research_{run_dates[scenario]:%m%d%Y}.txt"
        text = f"\n{scenario}|{scenario.upper()}" * num_lines
        return {
            "kind": "proxy_manifest",
            "file_name": name,
            "body_text": f"MeetingID|ISIN{text}",
        }

    def make_report(scenario, content=b"first"):
        return {
            "kind": "proxy_report",
            "file_name": f"{scenario}_.pdf",
            "attachment": content,
        }

    def run_job(files, ticker_overrides, corrupt_files):
        listings = [
            (
                ticker_overrides.get(scenario, scenario).upper(),
                scenario,
                scenario.upper(),
            )
            for scenario in scenarios
        ]
        data_dir = tables(
            market_daily=records("ticker company_id id_isin", *listings, exch_code="US")
        )
        write_landed_files(
            data_dir,
            files,
            lambda file: ["attachment"] if file in corrupt_files else [],
        )
        return (
            to_multiset(
                proxy_notes(spark, data_dir, out), "entity", "attachment_sha256"
            ),
            outbox.folders(),
        )

    files = [
        *map(make_report, ["overwritten", "same", "resent", "renamed"]),
        *map(make_manifest, scenarios[:-1]),
    ]
    _, partitions_before = run_job(files, {}, corrupt_files=[])

    files[0] = make_report("overwritten", b"second") | {
        "received_at": LOAD_TIME + timedelta(1)
    }
    files += [
        make_report("late"),
        make_report("resent", b"second"),
        make_manifest("emptied", 0),
        make_manifest("new"),
    ]
    notes, partitions_after = run_job(
        files, {"renamed": "other"}, corrupt_files=[make_report("same")]
    )
    first_hash, second_hash = (
        hashlib.sha256(content).hexdigest() for content in (b"first", b"second")
    )
    assert notes == to_multiset(
        [
            ("SAME", first_hash),
            ("LATE", first_hash),
            ("OTHER", first_hash),
            ("NEW", None),
        ]
        + [("RESENT", second_hash), ("OVERWRITTEN", second_hash)]
    )
    assert [
        day
        for day in partitions_before
        if partitions_before[day] == partitions_after.get(day)
    ] == [run_dates["same"]]
    assert run_job(files, {"renamed": "other"}, corrupt_files=files) == (
        notes,
        partitions_after,
    )


def test_partition_overwritten_without_digest_is_stale(spark, out):
    archive = DatedArchive(Output(spark, out))
    run_dates = [AS_OF_DATE, AS_OF_DATE + timedelta(1)]
    df = spark.range(2).selectExpr("id", f"date '{AS_OF_DATE}' + int(id) as run_date")
    digests = archive.digests(df, run_dates)
    archive.replace_days(df, digests=digests)
    assert [
        *archive.outdated(archive.digests(df.union(df).union(df), run_dates))
    ] == run_dates
    archive.replace_days(df.filter("id = 0"))
    assert [*archive.outdated(digests)] == [AS_OF_DATE]


def test_rating_refresh_does_not_read_or_join_attachments(
    shuffling_spark, tables, written_plans
):
    data_dir = tables(
        holdings=map(position, ["csusA", "csusB"]), **make_listing_tables("A", "B")
    )
    files = [
        make_ratings_response("A", "2024-01-02"),
        make_ratings_response("B", "2024-01-02", attachment=None),
    ]
    write_landed_files(
        data_dir, files, lambda file: ["attachment"] if file["attachment"] else []
    )
    assert to_multiset(
        rating_refresh(shuffling_spark, data_dir), "store_id"
    ) == to_multiset(zip("A"))
    operators = re.findall(r"(?m)^[ :+-]*(\w+) .*attachment#", "".join(written_plans))
    assert set(operators) == {"Filter", "FileScan"}


def test_change_marker_detects_file_changes_without_reading_content(spark, tmp_path):
    partition_dir = tmp_path / "rating_master.parquet" / "year=2024"
    partition_dir.mkdir(parents=True)
    markers = []
    for name, content in (("a", "not Parquet"), ("b", "added"), ("b", "equal")):
        (partition_dir / name).write_text(content)
        markers.append(change_marker(spark, str(tmp_path), "rating_master"))
    assert len({*markers}) == 3
    assert change_marker(spark, str(tmp_path), "rating_master") == markers[-1]


def find_holdings_scans(plan):
    return re.findall(r".*FileScan .*security_symbol#.*", plan)


def test_security_list_function_pushes_down_filters_and_writes_nothing(
    spark, written_plans
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = security_list_function(
        spark, get_sample_data_dir("sf0.001"), portfolio="fund", run_date=AS_OF_DATE
    )
    scans = find_holdings_scans(get_executed_plan(result_df))
    assert scans and all(
        f"EqualTo(asof_dt,{AS_OF_DATE})" in s and "= FUND)" in s for s in scans
    )
    assert not written_plans


def test_registered_function_supports_any_portfolio_and_date(spark, tables):
    cases = [
        ("p", AS_OF_DATE, "A"),
        ("Q", AS_OF_DATE, "B"),
        ("p", AS_OF_DATE + timedelta(1), "C"),
    ]
    holdings = [
        position(f"csus{ticker}", portcode=code, asof_dt=day)
        for code, day, ticker in cases
    ]
    register_security_list(
        spark, tables(holdings=holdings, **make_listing_tables(*"ABC")), "book"
    )
    for code, day, ticker in cases:
        result_df = spark.sql("select * from book(?, ?)", [code.swapcase(), day])
        assert to_multiset(result_df, "resolved_ticker") == to_multiset(zip(ticker))
    lateral_query = f"select * from (values 'p', 'q') t(code), lateral book(code, date '{AS_OF_DATE}')"
    assert to_multiset(spark.sql(lateral_query), "resolved_ticker") == to_multiset(
        zip("AB")
    )


def test_full_export_scans_holdings_once(spark, written_plans):
    spark = spark.newSession()
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    portfolio_export(spark, get_sample_data_dir("sf0.001"))
    assert "".join(written_plans).count("holdings.parquet") == 1


def test_folder_scan_does_not_join_or_shuffle_file_content(shuffling_spark, tmp_path):
    (tmp_path / "report.pdf").write_bytes(b"x")
    plan = get_executed_plan(
        scan_landed_folder(shuffling_spark, str(tmp_path), "proxy_report")
    )
    assert "content#" in plan and not re.search("Join|Exchange|LocalTableScan", plan)
