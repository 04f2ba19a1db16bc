"""Tree reduction of per-partition summaries, so that no task merges an unbounded number of them."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 32

Batches = Iterator[pa.RecordBatch]


def with_partition_id(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn("task", F.spark_partition_id())


def tree_reduce(
    summaries: DataFrame,
    num_partitions: int,
    merge_fn: Callable[[Batches], Batches],
    down_to: int = 1,
) -> DataFrame:
    """Merge summary rows in rounds until at most `down_to` remain.

    `task` values must be distinct and less than `num_partitions`. `merge_fn` reduces up to `FAN_IN`
    rows to one, and does not receive the `task` column.
    """
    while num_partitions > down_to:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        repartitioned = summaries.repartitionById(
            num_partitions, F.expr(f"int(task div {FAN_IN})")
        ).drop("task")
        summaries = with_partition_id(
            repartitioned.mapInArrow(merge_fn, repartitioned.schema)
        )
    return summaries.drop("task")
