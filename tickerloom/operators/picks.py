"""Deduplication and snapshot date selection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike
from tickerloom.functions.text import fold


def nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key, treating null as a key value of its own.

    Spark plans this with a partial group limit: every input task keeps one row per key, so a hot
    key contributes at most one row per task to the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def dedupe_by_priority(
    df: DataFrame,
    key: ColumnLike,
    source: ColumnLike,
    priorities: Sequence[str],
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Keep one row per key, preferring sources in `priorities` order; unlisted ones rank last."""
    priority = F.nullif(
        F.array_position(F.lit(list(priorities)), fold(source)), F.lit(0)
    )
    return first_per_key(
        df, [key], [priority.asc_nulls_last(), *nulls_last(*tie_breakers)]
    )


def distinct_normalised(df: DataFrame) -> DataFrame:
    """Deduplicate rows on their normalised values, keeping each column's minimum raw value."""
    columns = df.columns
    grouped = df.groupBy(*[fold(column) for column in columns])
    return grouped.agg(*[F.min(column).alias(column) for column in columns]).select(
        columns
    )


def distinct_dates(df: DataFrame, column: ColumnLike = "asof_dt") -> list[date]:
    """Return the sorted distinct dates. Safe to collect, as date cardinality is always low."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


def get_latest_date(
    df: DataFrame, cutoff: date | None = None, column: str = "asof_dt"
) -> date | None:
    """Return the latest date in `column`, on or before `cutoff` if one is given."""
    if cutoff is not None:
        df = df.filter(F.col(column) <= cutoff)
    return df.agg(F.max(column)).first()[0]


def snapshot_as_of(
    df: DataFrame, cutoff: date | None = None, column: str = "asof_dt"
) -> DataFrame:
    """Return the rows for `get_latest_date`, collecting the date first to allow scan pruning."""
    return df.filter(F.col(column) == get_latest_date(df, cutoff, column))
