from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    read_data_files,
    create_df,
    get_executed_plan,
    collect_shuffle_stats,
)
from tickerloom import scratch
from tickerloom.sinks import tables as stored_tables
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import Output
from tickerloom.sinks.symbol_lists import write_symbol_lists
from tickerloom.sinks.tables import KeyedTable, AppendOnlyTable

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (18, 19, 20))


@pytest.fixture
def output(spark, out):
    return Output(spark, out)


def test_failed_release_is_not_visible_and_deletes_no_files(spark, output, out):
    with pytest.raises(FileNotFoundError):
        output.read("rows")
    with output.publish() as release:
        release.write("rows", spark.range(1))
    paths_before = set(Path(out).rglob("*"))
    with pytest.raises(RuntimeError), output.publish() as release:
        release.write("rows", spark.range(2))
        raise RuntimeError("stopped between two parts")
    assert output.read("rows").count() == 1
    with output.publish() as release:
        release.write("rows", spark.range(3))
    assert [release.read("rows").count() for release in output.releases()] == [3, 1]
    assert paths_before <= set(Path(out).rglob("*"))


def test_concurrent_publish_fails_on_second_commit(output):
    with pytest.raises(
        FileExistsError
    ), output.publish(), output.publish() as first_to_commit:
        first_to_commit.facts["winner"] = True
    assert output.current().facts == {"winner": True}


def test_csv_preserves_whitespace_quotes_and_newlines(spark, output):
    rows = [(" a ", 'say "hi", twice'), ("", None), ("two\nlines", "back\\slash")]
    with output.publish() as release:
        written_df = release.write(
            "rows", create_df(spark, "x string, y string", rows).coalesce(1), "csv"
        )
    assert to_multiset(written_df) == to_multiset(rows)
    assert read_data_files(release.path("rows")) == [
        'x,y\n a ,"say ""hi"", twice"\n"",\n"two\nlines",back\\slash\n'
    ]


def test_rerun_overwrites_only_target_date_partitions(spark, output):
    archive = DatedArchive(output)
    schema = "run_date date, n int"
    archive.replace_days(
        create_df(
            spark, schema, [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)]
        )
    )
    archive.replace_days(create_df(spark, schema, [(TUESDAY, 5)]), days=[WEDNESDAY])
    assert to_multiset(archive.read()) == to_multiset(
        [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 5)]
    )
    assert [
        f"run_date={TUESDAY}" in path for path in archive.read([TUESDAY]).inputFiles()
    ] == [True]
    assert archive.read([WEDNESDAY]).isEmpty()


def test_failure_between_write_and_commit_leaves_archive_unchanged(
    spark, output, monkeypatch
):
    archive = DatedArchive(output)
    schema = "run_date date, n int"
    archive.replace_days(create_df(spark, schema, [(MONDAY, 1)]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(output.folder, "create_text", lambda *_: 1 / 0)
        archive.replace_days(create_df(spark, schema, [(MONDAY, 2), (TUESDAY, 2)]))
    archive.replace_days(create_df(spark, schema, [(WEDNESDAY, 3)]))
    assert to_multiset(archive.read()) == to_multiset([(MONDAY, 1), (WEDNESDAY, 3)])


@pytest.mark.parametrize("summing", [True, False], ids=["combine", "replace"])
def test_upserts_are_idempotent_across_replays_and_compaction(
    spark, output, monkeypatch, summing
):
    monkeypatch.setattr(stored_tables, "BATCHES_PER_MERGE", 2)
    agg_exprs = [F.sum("n").alias("n")] if summing else None
    table = KeyedTable(output, {"key": "string", "n": "int"}, ["key"], agg_exprs)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        rows = [
            ("always", batch_id),
            (f"parity {batch_id % 2}", None if batch_id == 3 else 1),
        ]
        table.upsert(create_df(spark, "key string, n int", rows), batch_id)
    expected = (10, 3, 1) if summing else (4, 1, None)
    assert to_multiset(table.read()) == to_multiset(
        zip(["always", "parity 0", "parity 1"], expected)
    )
    assert len(output.current().facts["batches"]) == 2
    with pytest.raises(ValueError, match="older"):
        table.upsert(table.read(), 0)


def test_schema_evolution_preserves_files_and_enforces_primary_key(spark, output):
    table = AppendOnlyTable(output, key="name")
    table.add_columns({"name": "string"})
    table.append(create_df(spark, "name string", [("a",)]))
    files = table.read().inputFiles()
    extra_column_df = create_df(spark, "name string, pe int", [("b", 7)])
    with pytest.raises(ValueError, match="add these columns"):
        table.append(extra_column_df)
    table.add_columns({"pe": "int"})
    assert table.read().inputFiles() == files
    table.append(extra_column_df)

    for names in ([None], ["a"], ["c", "c"]):
        with pytest.raises(ValueError, match="null or repeated"):
            table.append(create_df(spark, "name string", [(name,) for name in names]))
    with pytest.raises(ValueError, match="change their type"):
        table.add_columns({"pe": "string"})
    assert to_multiset(table.read()) == to_multiset([("a", None), ("b", 7)])


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_append_shuffles_only_new_keys_and_candidate_duplicates(
    spark, out, monkeypatch, kind
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    table = AppendOnlyTable(Output(spark, out), key="id")
    table.add_columns({"id": kind})
    table.append(spark.range(100_000, 200_000, 2))
    out_of_range_files = table.read().inputFiles()
    table.append(spark.range(300_000, 400_000, 2))

    candidate_dfs = []
    original_contested_keys = table._contested_keys

    def spy_contested_keys(*args):
        candidate_dfs.append(original_contested_keys(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(table, "_contested_keys", spy_contested_keys)
    table.append(spark.range(300_001, 400_000, 1000))
    assert not {*out_of_range_files} & {*candidate_dfs[0].inputFiles()}
    assert (
        sum(
            row_count
            for row_count, _ in collect_shuffle_stats(
                candidate_dfs[0].groupBy("id").count()
            )
        )
        < 1000
    )
    for existing_key in (100_000, 199_998, 350_001):
        with pytest.raises(ValueError, match=str(existing_key)):
            table.append(create_df(spark, "id bigint", [(9,), (existing_key,)]))


def test_compaction_merges_small_batches_in_key_order_and_skips_large_batch(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_tables, "BATCHES_PER_MERGE", 3)
    table = AppendOnlyTable(output, key="id")
    table.add_columns({"id": "bigint"})
    table.append(spark.range(1000, 2000))
    large_batch_files = {*table.read().inputFiles()}
    for ids in ([5], [], [9]):
        table.append(create_df(spark, "id bigint", zip(ids)))
    table.add_columns({"pe": "int"})
    table.append(create_df(spark, "id bigint, pe int", [(7, 1)]))

    _, compacted_batch = output.current().facts["batches"]
    assert (
        compacted_batch["rows"],
        compacted_batch["low"],
        compacted_batch["high"],
    ) == (3, "5", "9")
    compacted_table = pq.read_table(output.current().path("level-1"), partitioning=None)
    assert compacted_table.to_pydict() == {"id": [5, 7, 9], "pe": [None, 1, None]}
    assert (
        large_batch_files < {*table.read().inputFiles()}
        and table.read().count() == 1003
    )
    assert not [
        f
        for f in table.read().inputFiles()
        for old_dir in output.superseded()
        if old_dir in f
    ]


def test_key_uniqueness_is_enforced_when_new_and_compacted_batches_share_folder(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_tables, "BATCHES_PER_MERGE", 2)
    table = AppendOnlyTable(output, key="id")
    table.add_columns({"id": "bigint"})
    for key in (1, 2, 3, 4, 50):
        table.append(spark.range(key, key + 1, 1, 1))
    metadata = output.current().facts
    new_batch, compacted_batch = metadata["batches"]
    assert (
        new_batch["folder"] == compacted_batch["folder"]
        and compacted_batch["rows"] == 4
    )
    for existing_key in (2, 50):
        with pytest.raises(ValueError, match=f"repeated: {existing_key}"):
            table.append(spark.range(existing_key, existing_key + 1, 1, 1))
    candidates_df = table._contested_keys(
        metadata, new_batch | {"low": "2", "high": "3"}
    )
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,3)" in get_executed_plan(
        candidates_df
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_tables_are_written_to_shared_dir(spark):
    shared_dir = scratch.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in scratch.materialise(spark.range(3)).inputFiles()
    )


def test_scratch_scope_drops_only_tables_created_inside_it(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_paths = get_input_paths(scratch.materialise(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_paths = get_input_paths(scratch.materialise(spark.range(3)))
        assert all(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_current_returns_latest_release(output):
    for number in range(1, 19):
        with output.publish():
            pass
        assert output.current().number == number


def test_superseded_lists_only_replaced_folders(spark, output, out):
    archive = DatedArchive(output)
    schema = "run_date date, n int"
    archive.replace_days(create_df(spark, schema, [(MONDAY, 1), (TUESDAY, 2)]))
    replaced_folder = archive.folders()[TUESDAY]
    archive.replace_days(create_df(spark, schema, [(TUESDAY, 3)]))
    with Output(spark, f"{out}/run_date={WEDNESDAY}").publish() as nested_release:
        nested_release.write("rows", spark.range(1))
    with output.publish() as uncommitted_release:
        uncommitted_release.write("rows", spark.range(1))
        assert output.superseded() == [replaced_folder]


def test_large_symbol_list_files_concatenate_into_one_csv(spark, output):
    rows = [(MONDAY, "huge", f"S{n}") for n in range(100)] + [
        (MONDAY, "small", s) for s in "AB"
    ]
    symbols_df = create_df(
        spark, "run_date date, list_name string, symbol string", rows
    )
    archive = DatedArchive(output)
    lists_df = symbols_df.select("list_name").distinct()
    write_symbol_lists(
        archive, symbols_df, [MONDAY], lists_df, "symbol", symbols_per_block=10
    )
    assert to_multiset(archive.read()) == to_multiset(rows)
    huge_files, small_files = (
        read_data_files(f"{archive.folders()[MONDAY]}/list_name={n}")
        for n in ("huge", "small")
    )
    header, *lines = "".join(huge_files).split()
    assert len(huge_files) > 1 and small_files == ["symbol\nA\nB\n"]
    assert header == "symbol" and lines == sorted(row[2] for row in rows[:100])


def test_concatenated_symbol_list_is_independent_of_block_size(shuffling_spark, out):
    symbols = [
        "",
        " a",
        'say "x", y',
        "Z",
        "é",
        *(f"S{n * 37 % 101}" for n in range(60)),
    ]
    sizes = {"long": 65, "over": 5, "full": 4, "empty": 0}
    days = [MONDAY, TUESDAY]
    rows = [
        (day, name, s) for day in days for name in sizes for s in symbols[: sizes[name]]
    ]
    symbols_df = create_df(
        shuffling_spark, "run_date date, list_name string, symbol string", rows
    )
    lists_df = create_df(shuffling_spark, "list_name string", zip(sizes))
    archive = DatedArchive(Output(shuffling_spark, out))
    contents = {}
    for block_size in (4, 100, 5_000_000):
        write_symbol_lists(archive, symbols_df, days, lists_df, "symbol", block_size)
        folders = [
            f"{archive.folders()[day]}/list_name={name}"
            for day in days
            for name in sizes
        ]
        contents[block_size] = [read_data_files(folder) for folder in folders]
    assert (
        contents[100]
        == contents[5_000_000]
        == [["".join(files)] for files in contents[4]]
    )
    assert max(text.count("\n") for files in contents[4] for text in files) <= 8


def test_multi_partition_sorted_csv_has_one_header(shuffling_spark, out):
    df = shuffling_spark.range(30).selectExpr("concat('n', id) as name", "id")
    with Output(shuffling_spark, out).publish() as release:
        release.write_sorted_csv("rows", df, ["name", "id"], "id")
    contents = read_data_files(release.path("rows"))
    assert len(contents) > 1 and to_multiset(release.read("rows")) == to_multiset(df)
    assert "".join(contents).split() == ["name,id", *(f"n{n},{n}" for n in range(30))]
