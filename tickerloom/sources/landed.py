"""Read raw landed files from the `landed_files` table or from a folder."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.joins import lookup
from tickerloom.operators.picks import first_per_key
from tickerloom.operators.skipping import Selection
from tickerloom.sources.folders import read_files
from tickerloom.sources.schemas import LANDED_FILES_SCHEMA, conform_to_schema

PROXY_REPORT = "proxy_report"


class ParseResult(NamedTuple):
    """A parser's valid records and its quarantined rows, each with a `reason`."""

    records: DataFrame
    quarantine: DataFrame


def filter_by_kind(landed: DataFrame, kind: str) -> DataFrame:
    return landed.filter(F.col("kind") == kind)


def latest_first_order(*tiebreak_cols: str) -> list[Column]:
    """Return the sort order that puts the last record of the latest file first."""
    return [F.desc(name) for name in ("received_at", "file_id", *tiebreak_cols)]


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Keep the latest file for each file name."""
    return first_per_key(files, ["file_name"], latest_first_order())


def select_latest_files(
    df: DataFrame, name_col: str, files: DataFrame, *extra_aggs: Column
) -> Selection:
    """Add the `file_id` of the latest file named by `name_col` to each row; null if none matches.

    Files are selected by name and timestamp only, so the contents of older copies are never read,
    however many there are. Any `extra_aggs` are computed per file name and added as well.
    """
    latest_id = F.max(F.struct("received_at", "file_id"))["file_id"].alias("file_id")
    latest_files = files.groupBy(F.col("file_name").alias(name_col)).agg(
        latest_id, *extra_aggs
    )
    return Selection.of(lookup(df, latest_files, name_col), "file_id")


def get_proxy_report_files(landed: DataFrame) -> DataFrame:
    """Return every landed copy of a proxy report, with its name, size and SHA-256 digest."""
    return filter_by_kind(landed, PROXY_REPORT).withColumns(
        {
            "report_name": F.col("file_name"),
            "size_bytes": F.octet_length("attachment").cast("bigint"),
            "sha256": F.sha2("attachment", 256),
        }
    )


def arrival_columns() -> dict[str, Column]:
    """Derive `file_name` and `received_at` from a file's `path` and `modified` time."""
    return {
        "file_name": F.substring_index("path", "/", -1),
        "received_at": F.col("modified").cast("timestamp_ntz"),
    }


def content_columns() -> dict[str, Column]:
    """Derive `body_text` (decoded as UTF-8) and `attachment` (raw bytes) from `content`."""
    content = F.col("content")
    return {
        "body_text": F.make_valid_utf8(content.cast("string")),
        "attachment": content,
    }


def scan_landed_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Recursively read a folder of files of one kind into the `landed_files` schema.

    `attachment` holds the raw bytes and `body_text` their UTF-8 decoding. `received_at` is the
    modification time and `file_id` is a hash of the relative path, so a file with the same name in
    another subfolder is treated as a resent copy.
    """
    metadata_cols = {"file_id": F.xxhash64("path"), "kind": F.lit(kind)}
    landed = read_files(spark, folder).withColumns(
        metadata_cols | arrival_columns() | content_columns()
    )
    return conform_to_schema(landed, LANDED_FILES_SCHEMA)
