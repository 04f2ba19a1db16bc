"""Write portfolio lists as single-column CSV files, the research store's import format."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import lookup
from tickerloom.scratch import materialise_with_metrics
from tickerloom.session import get_shuffle_partitions
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import JOINED_CSV

# Longer lists are range-partitioned into blocks of about this many rows, one per write task.
SYMBOLS_PER_BLOCK = 5_000_000


def _split_oversized_lists(
    symbols: DataFrame, partition_cols: Sequence[str], block_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into lists that fit in one block and range-partitioned oversized lists, if any."""
    if symbols.count() <= block_size:
        return symbols, None
    oversized_counts = (
        symbols.groupBy(*partition_cols).count().filter(F.col("count") > block_size)
    )
    oversized_lists, (row_count,) = materialise_with_metrics(
        oversized_counts, F.sum("count")
    )
    if not row_count:
        return symbols, None
    small_df, oversized_df = (
        lookup(symbols, oversized_lists, partition_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return small_df, oversized_df.repartitionByRange(
        math.ceil(row_count / block_size), *partition_cols, "symbol"
    )


def write_symbol_lists(
    archive: DatedArchive,
    symbols: DataFrame,
    days: Sequence[date],
    lists: DataFrame,
    header: str,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> None:
    """Overwrite the given days with one CSV per `list_name`.

    `symbols` holds materialised (day, list_name, symbol) rows. Concatenating a list's part files
    in name order gives the same sorted CSV for any block size. An empty list still gets a header;
    otherwise the store would keep the previous day's members.
    """
    partition_cols = [archive.day_column, "list_name"]
    headers = lists.select(
        F.explode(F.lit(list(days)).cast("array<date>")).alias(archive.day_column),
        "list_name",
    )
    small_df, oversized_df = _split_oversized_lists(
        symbols, partition_cols, symbols_per_block
    )
    num_partitions = get_shuffle_partitions(symbols.sparkSession)
    partitioned_df = small_df.unionByName(
        headers, allowMissingColumns=True
    ).repartition(num_partitions, *partition_cols)
    if oversized_df is not None:
        # Part files are named by partition ID, so union the ranges last to keep the headers first.
        partitioned_df = partitioned_df.unionByName(oversized_df)
    lines = partitioned_df.select(
        *partition_cols,
        F.coalesce("symbol", F.lit(header)).alias(header),
        F.col("symbol").alias("_order"),
    )
    archive.replace_days(
        lines, days, JOINED_CSV, ["list_name"], regroup=False, order=["_order"]
    )
