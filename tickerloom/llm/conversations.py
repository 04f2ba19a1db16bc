"""Shared helpers for conversation operators that handle skew from very long conversations."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.joins import lookup
from tickerloom.operators.ordering import with_row_numbers
from tickerloom.scratch import materialise, materialise_counted

ROWS_PER_BATCH = 10_000


def conversation_join_key() -> Column:
    """Return a null-safe join key for conv_id."""
    return F.struct("conv_id").alias("conv")


def split_by_length(df: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into conversations with at most `max_rows` rows and longer ones (None if none).

    Row counts are computed from the conv_id column alone.
    """
    counts_df = df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df, long_count = materialise_counted(
        counts_df.where(F.col("count") > max_rows).drop("count")
    )
    if not long_count:
        return df, None
    join_condition = F.expr("conv_id <=> long_id")
    return df.join(long_ids_df, join_condition, "left_anti"), df.join(
        long_ids_df, join_condition, "left_semi"
    )


def add_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per group (nulls first) and the group `size`, even for huge groups."""
    # A unique tiebreaker lets the sort distribute identical rows across partitions.
    with_id_df = materialise(df.withColumn("_copy", F.monotonically_increasing_id()))
    numbered_df = with_row_numbers(
        with_id_df, [group_col, *order_by, "_copy"], output_col
    )
    group_stats_df = numbered_df.groupBy(group_col).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("size")
    )
    joined_df = lookup(numbered_df, materialise(group_stats_df), group_col, "inner")
    return joined_df.withColumn(output_col, F.col(output_col) - F.col("_first")).drop(
        "_copy", "_first"
    )


def repartition_and_sort_parts(parts_df: DataFrame) -> DataFrame:
    """Co-locate and sort each conversation's parts, as required for sequential hashing."""
    return parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")


def aggregate_parts(
    parts_df: DataFrame, agg_func: Callable[[Iterator[dict]], dict], output_ddl: str
) -> DataFrame:
    """Stream each conversation's parts through `agg_func` to produce one row per conversation.

    A conversation's parts must be contiguous and sorted within a single partition.
    """
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_parts = (part for batch in batches for part in batch.to_pylist())
        groups = groupby(sorted_parts, lambda part: part["conv_id"])
        rows = (
            {"conv_id": conv_id, **agg_func(conv_parts)}
            for conv_id, conv_parts in groups
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return parts_df.mapInArrow(aggregate_batches, schema)
