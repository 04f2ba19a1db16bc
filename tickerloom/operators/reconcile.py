"""Key-based reconciliation of two tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import ignore_case


@dataclass(frozen=True)
class ColumnPair:
    """A left and a right column, and the normalisation applied before comparing them."""

    name: str
    left: str
    right: str
    normalise: Callable[[Column], Column] = ignore_case


def _difference_struct(field_name: str, left: Column, right: Column) -> Column:
    return F.struct(
        F.lit(field_name).alias("field"),
        left.cast("string").alias("left_value"),
        right.cast("string").alias("right_value"),
    )


def field_differences(fields: Sequence[ColumnPair]) -> Column:
    """Return an array of (field, left_value, right_value) for each mismatch in a joined row."""
    differences = []
    for field in fields:
        left = F.col(field.left)
        right = F.col(field.right)
        is_different = ~field.normalise(left).eqNullSafe(field.normalise(right))
        differences.append(
            F.when(is_different, _difference_struct(field.name, left, right))
        )
    return F.array_compact(F.array(*differences))


def _aggregate_by_key(
    df: DataFrame, side: str, keys: Sequence[ColumnPair], fields: Sequence[ColumnPair]
) -> DataFrame:
    """Count rows per key and keep an arbitrary row's values, which are only used for unique keys."""
    key_names = [key.name for key in keys]
    values = [
        F.col(getattr(field, side)).alias(f"value_{n}")
        for n, field in enumerate(fields)
    ]
    return (
        df.select(
            *[key.normalise(F.col(getattr(key, side))).alias(key.name) for key in keys],
            F.struct(*values).alias(f"_{side}"),
        )
        .dropna(subset=key_names)
        .groupBy(key_names)
        .agg(
            F.count("*").alias(f"_{side}_rows"),
            F.any_value(f"_{side}").alias(f"_{side}"),
        )
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[ColumnPair],
    fields: Sequence[ColumnPair],
) -> DataFrame:
    """Compare two tables, returning keys with `outcome`, `field`, `left_value` and `right_value`.

    A key with multiple rows on either side is a `duplicate` and is not compared. A key present on
    only one side is `left_only` or `right_only`. Other keys produce one `different` row per
    mismatched field, with the raw values. Rows with a null normalised key are excluded.
    """
    key_names = [key.name for key in keys]
    joined = _aggregate_by_key(left, "left", keys, fields).join(
        _aggregate_by_key(right, "right", keys, fields), key_names, "full"
    )
    outcome = (
        F.when(F.greatest("_left_rows", "_right_rows") > 1, "duplicate")
        .when(F.isnull("_right_rows"), "left_only")
        .when(F.isnull("_left_rows"), "right_only")
        .otherwise("different")
    )
    field_level_diffs = field_differences(
        [
            ColumnPair(
                field.name, f"_left.value_{n}", f"_right.value_{n}", field.normalise
            )
            for n, field in enumerate(fields)
        ]
    )
    key_level_diff = F.array(_difference_struct("", F.lit(None), F.lit(None)))
    differences = F.when(outcome == "different", field_level_diffs).otherwise(
        key_level_diff
    )
    return joined.select(*key_names, outcome.alias("outcome"), F.inline(differences))
