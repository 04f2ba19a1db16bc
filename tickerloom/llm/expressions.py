"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once


def _doubling_strides(items: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to approximately the array's size."""
    exponents = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def sorted_contains(items: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value, using binary search.

    Both arguments are evaluated repeatedly, so they must be cheap expressions.
    """

    def advance(index: Column, stride: Column) -> Column:
        return F.when(F.get(items, index + stride) <= value, index + stride).otherwise(
            index
        )

    candidate_index = F.aggregate(
        F.reverse(_doubling_strides(items)), F.lit(0), advance
    )
    return F.coalesce(F.get(items, candidate_index) == value, F.lit(False))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan under an associative operation (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    return evaluate_once(
        values, lambda items: F.aggregate(_doubling_strides(items), items, scan_step)
    )


def text_hash_key(text: Column) -> Column:
    """Return a 128-bit hash of the text to use as a join key, since ids may be null or duplicated."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def wrap_in_struct(df: DataFrame) -> DataFrame:
    """Nest all columns in a `doc` struct to avoid name collisions. Select `doc.*` to restore them."""
    return df.select(F.struct("*").alias("doc"))
