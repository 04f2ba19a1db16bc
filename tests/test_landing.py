"""Tests for landing folder ingestion. All input files are synthetic."""

import hashlib
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, get_executed_plan
from tickerloom.plans.proxy.research import report_file_inventory
from tickerloom.sinks import landing
from tickerloom.sinks.landing import ingest_landing_folder
from tickerloom.sources import folders
from tickerloom.sources.folders import FILE_OPEN_COST_BYTES, read_files
from tickerloom.sources.landed import scan_landed_folder
from tickerloom.sources.tables import read_table


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox é 100%"
    folder.mkdir()
    return str(folder)


def drop(folder, name, content, mtime):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (mtime, mtime))


def parts(output_dir):
    return sorted(Path(output_dir, "landed_files.parquet").glob("part-*"))


def test_ingest_reads_and_appends_only_new_and_modified_files(
    spark, inbox, out, monkeypatch
):
    drop(inbox, "b.pdf", b"\xff\x00", 1)
    drop(inbox, "mon/a.pdf", b"", 2)
    for ignored_path in (".draft", "_work/c.pdf", "c.pdf._COPYING_"):
        drop(inbox, ignored_path, b"half", 3)
    first_run_df = ingest_landing_folder(spark, inbox, "proxy_report", out)

    opened_paths = []

    def spy_fetch_contents(listing_df, folder):
        opened_paths.extend(row.path for row in listing_df.collect())
        return folders.fetch_contents(listing_df, folder)

    monkeypatch.setattr(landing, "fetch_contents", spy_fetch_contents)
    drop(inbox, "archive/b.pdf", b"\xff\x00", 1)
    drop(inbox, "mon/a.pdf", b"whole", 4)
    assert to_multiset(
        ingest_landing_folder(spark, inbox, "proxy_report", out), "file_id"
    ) == {(3,): 1}
    part_files = parts(out)
    assert (
        ingest_landing_folder(spark, inbox, "proxy_report", out).isEmpty()
        and parts(out) == part_files
    )
    assert opened_paths == ["/mon/a.pdf"] and first_run_df.count() == 2
    expected_files = [
        (1, "b.pdf", 1, b"\xff\x00"),
        (2, "a.pdf", 2, b""),
        (3, "a.pdf", 4, b"whole"),
    ]
    assert to_multiset(read_table(spark, out, "landed_files")) == to_multiset(
        (
            file_id,
            "proxy_report",
            name,
            datetime(1970, 1, 1, 0, 0, mtime),
            None,
            None,
            content,
        )
        for file_id, name, mtime, content in expected_files
    )


def test_tasks_write_contiguous_id_ranges_and_rerun_restores_missing_part_file(
    shuffling_spark, inbox, out
):
    files = [(f"{n * 37 % 100}.pdf", b"report %d" % n) for n in range(100)]
    for mtime, (name, content) in enumerate(files):
        drop(inbox, f"sender{mtime % 3}/{name}", content, mtime)
    ingest_landing_folder(
        shuffling_spark,
        inbox,
        "proxy_report",
        out,
        task_bytes=30 * FILE_OPEN_COST_BYTES,
    )
    rows = [row for part in parts(out) for row in pq.read_table(part).to_pylist()]
    assert [(row["file_name"], row["attachment"]) for row in rows] == files
    assert [row["file_id"] for row in rows] == list(range(1, 101)) and len(
        parts(out)
    ) == 4

    parts(out)[1].unlink()
    assert (
        0
        < ingest_landing_folder(shuffling_spark, inbox, "proxy_report", out).count()
        < 50
    )
    landed_df = read_table(shuffling_spark, out, "landed_files")
    assert (
        to_multiset(landed_df, "file_name", "attachment") == to_multiset(files)
        and len(to_multiset(landed_df, "file_id")) == 100
    )


def test_fetch_contents_keeps_rows_aligned_across_batches_and_does_not_decompress(
    spark, inbox
):
    sizes = {f"/{n}.gz": size for n, size in enumerate([4, 4, 4, 30, 0, 1])}
    for path, size in sizes.items():
        drop(inbox, path[1:], b"x" * size, 1)
    listing_df = create_df(spark, "path string", zip(sizes)).coalesce(1)
    contents_df = folders.fetch_contents(listing_df, inbox, batch_bytes=10)
    assert to_multiset(contents_df) == to_multiset(
        (path, b"x" * size) for path, size in sizes.items()
    )


def test_scan_bypasses_spark_file_index_and_reads_each_file_once(spark, inbox):
    drop(inbox, "mon/a.txt", b"text", 1)
    drop(inbox, "b.txt", b"", 2)
    landed_df = scan_landed_folder(spark, inbox, "proxy_manifest").filter(
        "body_text is not null"
    )
    assert not [path for path in landed_df.inputFiles() if path.endswith(".txt")]
    assert get_executed_plan(landed_df).count("ArrowEvalPython") == 1
    assert to_multiset(
        landed_df, "file_name", "body_text", "attachment"
    ) == to_multiset([("a.txt", "text", b"text"), ("b.txt", "", b"")])


def test_scan_snapshots_listing_and_selects_names_without_opening_files(spark, inbox):
    drop(inbox, "gone.pdf", b"x", 1)
    landed_df = scan_landed_folder(spark, inbox, "proxy_report").filter(
        "kind = 'proxy_report'"
    )
    Path(inbox, "gone.pdf").unlink()
    drop(inbox, "late.pdf", b"y", 2)
    assert to_multiset(landed_df, "file_name") == {("gone.pdf",): 1}
    with pytest.raises(Exception, match="gone.pdf"):
        landed_df.collect()


def test_flat_folder_is_read_in_parallel_with_splits_scaling_by_size(spark, inbox):
    files = [(f"/{n}.pdf", b"report %d" % n) for n in range(400)]
    for path, content in files:
        drop(inbox, path[1:], content, 1)
    files_df = read_files(spark, inbox, share_bytes=20 * FILE_OPEN_COST_BYTES)
    assert (
        to_multiset(files_df, "path", "content") == to_multiset(files)
        and len(files_df.inputFiles()) > 20
    )
    rows_per_partition = to_multiset(files_df.select(F.spark_partition_id()))
    assert len(rows_per_partition) >= min(spark.sparkContext.defaultParallelism, 20) / 2


def test_scan_of_empty_folder_returns_no_rows(spark, inbox):
    assert scan_landed_folder(spark, inbox, "proxy_report").collect() == []
