"""Read the input tables, each stored as a Parquet file or folder named `<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.sources.schemas import TABLE_SCHEMAS, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Date-partitioned tables support partition pruning."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def change_marker(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fingerprint a table's file paths, sizes and modification times for change detection.

    No file is opened, so even a very large table costs only a file listing.
    """
    files = spark.read.load(
        f"{data_dir}/{name}.parquet", "binaryFile", recursiveFileLookup=True
    )
    relative_path = F.substring_index("path", f"/{name}.parquet", -1)
    return str(
        files.agg(
            F.bit_xor(F.xxhash64(relative_path, "length", "modificationTime"))
        ).first()[0]
    )


def require_columns(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise if a table is missing declared columns, which would otherwise be read as nulls."""
    for name in table_names:
        actual_cols = {
            c.lower() for c in spark.read.parquet(f"{data_dir}/{name}.parquet").columns
        }
        missing_cols = [
            column for column in TABLE_SCHEMAS[name] if column not in actual_cols
        ]
        if missing_cols:
            raise ValueError(
                f"table {name} lacks the columns {', '.join(missing_cols)}"
            )
