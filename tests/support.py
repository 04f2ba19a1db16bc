"""Helpers for building small test inputs and comparing results."""

import os
import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.sources.schemas import TABLE_SCHEMAS, to_ddl

AS_OF_DATE = date(2024, 3, 22)
LOAD_TIME = datetime(2024, 3, 23, 6)

# Default values for non-nullable columns, as functions of the row number n.
REQUIRED_COLUMN_DEFAULTS = {
    "holdings": {
        "portcode": lambda n: "p",
        "asof_dt": lambda n: AS_OF_DATE,
        "loaded_at": lambda n: LOAD_TIME,
    },
    "market_history": {
        "asof_dt": lambda n: AS_OF_DATE,
        "request_identifier": lambda n: "request",
    },
    "market_requests": {
        "asof_date": lambda n: AS_OF_DATE,
        "request_identifier": lambda n: "request",
    },
    "valuation": {"short_name": lambda n: f"V{n}"},
    "entities": {"entity_id": lambda n: f"e{n}", "seq": lambda n: n},
    "relationships": {
        "edge_id": lambda n: f"r{n}",
        "parent_id": lambda n: "parent",
        "child_id": lambda n: "child",
        "seq": lambda n: n,
    },
    "desk_config": {"entry_name": lambda n: f"entry{n}", "kind": lambda n: "list"},
    "landed_files": {
        "file_id": lambda n: n,
        "kind": lambda n: "other",
        "file_name": lambda n: f"file{n}",
        "received_at": lambda n: LOAD_TIME,
    },
    "rating_master": {"master_id": lambda n: n},
    "rating_audit": {
        "audit_id": lambda n: n,
        "batch_id": lambda n: 1,
        "logged_at": lambda n: LOAD_TIME,
    },
    "store_answers": {"answer_id": lambda n: n, "status_code": lambda n: 200},
}
UNKEYED_TABLES = (
    "holdings",
    "symbol_map",
    "market_daily",
    "market_history",
    "market_requests",
)


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(schema)
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, arrow_schema), StructType.fromDDL(schema)
    )


def records(column_names: str, *rows: Sequence, **defaults: object) -> list[dict]:
    return [
        {**defaults, **dict(zip(column_names.split(), row, strict=True))}
        for row in rows
    ]


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table, filling omitted columns with null, or a default if non-nullable."""
    defaults = REQUIRED_COLUMN_DEFAULTS.get(table_name, {})
    filled_rows = [
        {column: default_fn(n) for column, default_fn in defaults.items()} | row
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        filled_rows, ddl_to_arrow_schema(to_ddl(TABLE_SCHEMAS[table_name]))
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    folder.mkdir(parents=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_dirty_tables(source_dir: str, folder: Path) -> str:
    """Copy the tables, injecting nulls, blanks, case changes, padding and duplicate rows."""
    rng = random.Random(7)

    def add_noise(column: str, value: object) -> object:
        if rng.random() > 0.04:
            return value
        if not isinstance(value, str) or column in ("body_text", "symbol_pattern"):
            return None
        return rng.choice([None, "", " ", value.swapcase(), f"{value}  ", f" {value}"])

    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows, required_columns = table.to_pylist(), REQUIRED_COLUMN_DEFAULTS.get(
            name, {}
        )
        if name in UNKEYED_TABLES:
            rows += rng.sample(rows, len(rows) // 10)
        rows = [
            {c: v if c in required_columns else add_noise(c, v) for c, v in row.items()}
            for row in rows
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


def corrupt_columns(
    path: Path, get_columns_to_corrupt: Callable[[int], Sequence[str]]
) -> None:
    """Zero out the selected column chunks in each row group so that reading them fails."""
    metadata = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    for row_group_index in range(metadata.num_row_groups):
        for chunk in map(
            metadata.row_group(row_group_index).column, range(metadata.num_columns)
        ):
            if chunk.path_in_schema in get_columns_to_corrupt(row_group_index):
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                size = chunk.total_compressed_size
                content[start : start + size] = bytes(size)
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(_to_comparable, rows))


def run_sql(statement: str, data_dir: str) -> tuple[list[str], Counter]:
    """Run a statement in DuckDB over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        # Disable spilling so that a runaway query fails fast instead of filling the disk.
        connection.execute("set temp_directory = ''")
        connection.execute("set memory_limit = '2GB'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"create view {name} as select * from '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], to_multiset(
            result.fetchall()
        )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df: DataFrame) -> list[tuple[int, list[int]]]:
    """Run each shuffle in a non-adaptive plan and return its row count and bytes per partition."""
    spark_context = df.sparkSession.sparkContext._jsc.sc()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            partition_bytes = (
                spark_context.submitMapStage(node.shuffleDependency())
                .get()
                .bytesByPartitionId()
            )
            stats.append(
                (
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    list(partition_bytes),
                )
            )
    assert stats
    return stats


def read_data_files(folder: str) -> list[str]:
    """Return the text of each part file in a folder, sorted by file name."""
    return [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]


def position(symbol: str | None, percent: str | None = "1", **other: object) -> dict:
    percent_assets = percent and Decimal(percent)
    return {
        "security_symbol": symbol,
        "percent_assets": percent_assets,
        "side": "L",
        **other,
    }


def make_listing_tables(
    *tickers: str, **market_fields: object
) -> dict[str, list[dict]]:
    """Build symbol map and market rows in which `csus<ticker>` resolves to each ticker."""
    return {
        "symbol_map": [
            {
                "map_type": "csus",
                "map_symbol": ticker,
                "global_id": f"G{ticker}",
            }
            for ticker in tickers
        ],
        "market_daily": [
            {
                "global_id": f"G{ticker}",
                "ticker": ticker,
                "exch_code": "US",
                **market_fields,
            }
            for ticker in tickers
        ],
    }
