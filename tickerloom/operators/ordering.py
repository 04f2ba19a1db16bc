"""Row numbers and ranks over whole tables or large groups, without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import literal_struct_array
from tickerloom.operators.joins import lookup
from tickerloom.scratch import materialise


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by `order_by`, which should be unique.

    Rows are range-partitioned, numbered within each partition and materialised, so retries cannot
    change the sampled range boundaries. Only each partition's row count and first id are collected
    to compute the offsets.
    """
    partitioned = materialise(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    summary = partitioned.groupBy("_range").agg(F.struct(F.count("*"), F.min("_id")))
    partition_stats = dict(summary.collect())
    sizes, first_ids = zip(
        *[
            partition_stats.get(n, (0, 0))
            for n in range(max(partition_stats, default=0) + 1)
        ]
    )
    offsets = literal_struct_array(
        [
            {"by": first_row - first_id}
            for first_row, first_id in zip(accumulate(sizes, initial=start), first_ids)
        ],
        "by bigint",
    )
    row_number = F.col("_id") + F.get(offsets, F.col("_range"))["by"]
    return partitioned.withColumn(output_col, row_number).drop("_range", "_id")


def next_sequence_number(df: DataFrame, column: str) -> int:
    """Return the column's maximum plus one, or 1 if it has no values."""
    return (df.agg(F.max(column)).first()[0] or 0) + 1


def percent_rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    row_key: str,
    output_col: str,
) -> DataFrame:
    """Compute SQL `percent_rank` for non-null values within non-null groups of any size."""
    numbered = with_row_numbers(df, [*group_by, value_col, row_key], "_place")
    group_stats = numbered.groupBy(*group_by).agg(
        F.min("_place").alias("_low"), F.count("*").alias("_size")
    )
    ties = numbered.groupBy(*group_by, value_col).agg(F.min("_place").alias("_first"))
    percent_rank = (F.col("_first") - F.col("_low")) / F.greatest(
        F.col("_size") - 1, F.lit(1)
    )
    ranks = lookup(ties, group_stats, group_by, "inner").select(
        *group_by, value_col, percent_rank.alias(output_col)
    )
    return lookup(numbered.drop("_place"), ranks, [*group_by, value_col], "inner")
