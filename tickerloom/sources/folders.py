"""List and read the files under a folder as a DataFrame, including empty files."""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.files import Folder
from tickerloom.functions.columns import create_literal_df
from tickerloom.operators.joins import spread
from tickerloom.scratch import materialise, materialise_counted

# Paths are relative to the root folder. Subfolders have a null size.
_LISTING_SCHEMA = pa.schema(
    {"path": "string", "size": "int64", "modified": pa.timestamp("us", "UTC")}
)
ENTRIES_PER_BATCH = 10_000
CONTENT_BYTES_PER_BATCH = 16 << 20
# Estimated cost of opening a file, so that many small files are also spread across tasks.
FILE_OPEN_COST_BYTES = 64 << 10
# Target read cost per partition of a materialised listing. By default Spark packs up to 32 small
# files into one task.
BYTES_PER_PARTITION = 64 << 20

# Hadoop's suffix for a file that is still being uploaded.
_IN_PROGRESS_SUFFIX = "._COPYING_"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list (path, size, modified), skipping in-progress and hidden (`_`, `.`) files.

    Executors list the tree breadth-first, each folder within a single task. A landing area with a
    folder per day or sender is therefore listed in parallel, without collecting any file names.
    """
    uri = Folder(spark, folder).uri()

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            file_infos = fs.get_file_info(FileSelector(root + parent))
            for start in range(0, len(file_infos), ENTRIES_PER_BATCH):
                entries = [
                    {
                        "path": f"{parent}/{info.base_name}",
                        "size": info.size,
                        "modified": info.mtime,
                    }
                    for info in file_infos[start : start + ENTRIES_PER_BATCH]
                    if not info.base_name.startswith(("_", "."))
                    and not info.base_name.endswith(_IN_PROGRESS_SUFFIX)
                ]
                yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    levels, pending_count = [], 1
    parents = create_literal_df(spark, [{"path": ""}], "path string")
    while pending_count:
        level = parents.mapInArrow(list_level, from_arrow_schema(_LISTING_SCHEMA))
        level, pending_count = materialise_counted(level, F.isnull("size"))
        parents = spread(level.where("size is null"), "path")
        levels.append(level)
    return reduce(DataFrame.union, levels).where("size is not null")


def estimate_read_cost() -> Column:
    """Return an aggregate estimating a listing's read cost in bytes; null for an empty listing."""
    return F.sum(F.col("size") + FILE_OPEN_COST_BYTES)


def fetch_contents(
    listing: DataFrame, folder: str, batch_bytes: int = CONTENT_BYTES_PER_BATCH
) -> DataFrame:
    """Add a `content` column to selected rows of `list_files`, preserving partitioning and order.

    Only the selected files are opened, and only if the query uses `content`. A task buffers at
    most `batch_bytes` plus one file at a time.
    """
    uri = Folder(listing.sparkSession, folder).uri()

    @F.arrow_udf("binary")
    def fetch(path_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = FileSystem.from_uri(uri)
        for paths in path_batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(paths.to_pylist(), 1):
                with fs.open_input_file(root + path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= batch_bytes or files_read == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    # Spark would inline a deterministic UDF into every filter on its result and reread the file.
    return listing.withColumn("content", fetch.asNondeterministic()("path"))


def read_files(
    spark: SparkSession, folder: str, share_bytes: int = BYTES_PER_PARTITION
) -> DataFrame:
    """Return the rows of `list_files` with their `content`, listed and read on the executors.

    The listing is materialised in partitions of about `share_bytes` of read cost, with at least one
    per core. Contents are never shuffled, and every query and task retry sees the same files, even
    if more have landed since. If a listed file is deleted, any query that reads it fails.
    """
    listing = list_files(spark, folder)
    read_cost = listing.agg(estimate_read_cost()).first()[0] or 0
    num_partitions = max(
        math.ceil(read_cost / share_bytes), spark.sparkContext.defaultParallelism
    )
    return fetch_contents(
        materialise(listing.repartition(num_partitions, "path")), folder
    )
