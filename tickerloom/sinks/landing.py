"""Incremental ingestion into `landed_files`, storing each file once and in arrival order.

This ordering lets a job read one day's file contents and skip the data for all other days.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.files import Folder
from tickerloom.functions.columns import create_literal_df
from tickerloom.operators.joins import anti_join
from tickerloom.operators.ordering import next_sequence_number, with_row_numbers
from tickerloom.scratch import materialise_with_metrics
from tickerloom.sources.folders import fetch_contents, list_files, estimate_read_cost
from tickerloom.sources.landed import (
    PROXY_REPORT,
    arrival_columns,
    content_columns,
    filter_by_kind,
)
from tickerloom.sources.schemas import LANDED_FILES_SCHEMA, conform_to_schema, to_ddl
from tickerloom.sources.tables import read_table

LANDED_FILES_TABLE = "landed_files"
BYTES_PER_TASK = 256 << 20

# Parquet readers skip data by page, so limit rows per page and flush after even one large file.
_PARQUET_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 64,
    "parquet.page.size.row.check.min": 1,
}


def ingest_landing_folder(
    spark: SparkSession,
    folder: str,
    kind: str,
    data_dir: str,
    task_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Append a landing folder's new files to the `landed_files` table and return the added rows.

    Files are identified by kind, name and modification time. A rerun therefore adds only what an
    interrupted run missed. A file moved to another subfolder is not new, but a re-sent file is.
    Only new files are opened, and none are modified or moved. Proxy reports are stored in
    `attachment` and all other kinds in `body_text`. Empty files are included.

    The table is a folder under `data_dir`, created if missing. Run one ingestion per table at a time.
    """
    table_exists = Folder(spark, data_dir).has(f"{LANDED_FILES_TABLE}.parquet")
    empty_df = create_literal_df(spark, [], to_ddl(LANDED_FILES_SCHEMA))
    existing_df = (
        read_table(spark, data_dir, LANDED_FILES_TABLE) if table_exists else empty_df
    )

    arrival_exprs = arrival_columns()
    listing_df = list_files(spark, folder).withColumns(arrival_exprs)
    unmatched_df = anti_join(
        listing_df, filter_by_kind(existing_df, kind), list(arrival_exprs)
    )
    new_files_df, (read_cost,) = materialise_with_metrics(
        unmatched_df, estimate_read_cost()
    )
    if table_exists and not read_cost:
        return empty_df

    # Sort the listing before opening the files so that their contents are never shuffled.
    first_id = next_sequence_number(existing_df, "file_id")
    numbered_df = with_row_numbers(
        new_files_df, ["received_at", "path"], "file_id", first_id
    )
    partitioned_df = numbered_df.repartitionByRange(
        math.ceil((read_cost or 1) / task_bytes), "file_id"
    )
    contents_df = fetch_contents(partitioned_df.sortWithinPartitions("file_id"), folder)

    content_column = "attachment" if kind == PROXY_REPORT else "body_text"
    output_df = contents_df.withColumns(
        {"kind": F.lit(kind), content_column: content_columns()[content_column]}
    )
    writer = conform_to_schema(output_df, LANDED_FILES_SCHEMA).write.options(
        **_PARQUET_PAGE_OPTIONS
    )
    writer.parquet(f"{data_dir}/{LANDED_FILES_TABLE}.parquet", mode="append")
    is_new = F.col("file_id").between(first_id, first_id + new_files_df.count() - 1)
    return read_table(spark, data_dir, LANDED_FILES_TABLE).filter(is_new)
