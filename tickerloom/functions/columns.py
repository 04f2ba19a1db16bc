"""Helpers for building expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def coalesce_zero(column: ColumnLike) -> Column:
    return F.coalesce(column, F.lit(0))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown does not re-evaluate it.

    The optimiser inlines a plain column's expression into downstream filters, but not a generator's.
    """
    return F.explode(F.array(value))


def literal_struct_array(records: Iterable[Mapping], schema: str) -> Column:
    """Convert a small list of records to a literal array of structs."""
    return F.from_json(
        F.lit(json.dumps(list(records), default=str)), f"array<struct<{schema}>>"
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame in the JVM from a small list of records, such as settings or totals."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal_struct_array(records, schema))
    )
