"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows.

None of these helpers forces a broadcast. Spark broadcasts a side only if it is under the session's
threshold, and otherwise shuffles. The helpers structure the shuffle join so hot keys are split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike
from tickerloom.scratch import materialise, materialise_with_metrics
from tickerloom.session import get_shuffle_partitions

JoinKeys = str | Sequence[str]

# In `salted_inner_join`, each pair of salt buckets produces roughly this number of rows squared.
ROWS_PER_SALT_BUCKET = 500


def _to_key_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def spread(rows: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive for its input size.

    The partition count is explicit so that adaptive query execution (AQE) does not coalesce the
    small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def lookup(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join rows with a possibly skewed key to a lookup table that has few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but a table just
    grouped by the join key would reuse its partitioning. Wrapping its key in an identity expression
    forces that shuffle, and costs nothing if the table is broadcast.
    """
    keys = _to_key_list(on)
    return rows.join(
        table.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def semi_join(rows: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Left semi join, deduplicating the right side's keys before the shuffle."""
    return lookup(rows, right.select(_to_key_list(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Left anti join, deduplicating the right side's keys before the shuffle."""
    return lookup(rows, right.select(_to_key_list(on)).distinct(), on, "left_anti")


def materialise_and_detect_skew(
    partners: DataFrame, key: str
) -> tuple[DataFrame, bool]:
    """Materialise a table that is joined repeatedly, and report whether it has a hot key.

    A bounded-size sketch finds the most frequent keys during the write. Null keys are ignored
    because they never match in a join.
    """
    is_hot = f"top -> top.item is not null and top.count > {ROWS_PER_SALT_BUCKET}"
    any_hot = F.expr(f"exists(approx_top_k(`{key}`, 2), {is_hot})")
    materialised, (is_skewed,) = materialise_with_metrics(partners, any_hot)
    return materialised, is_skewed


def left_join_many(
    rows: DataFrame,
    partners: DataFrame,
    on: JoinKeys,
    hot_partners: bool = True,
    unused: Sequence[str] = (),
) -> DataFrame:
    """Left join where the right side, `partners`, may also be skewed.

    Spark cannot split the right side of a left join, so one too large to broadcast is handled as
    an inner join, which can split both sides, unioned with the unmatched rows. If it has no hot
    keys, pass `hot_partners=False` to use a plain left join instead, unless the inner join could
    broadcast `rows`.

    The `unused` columns are dropped from `partners` first, because Spark cannot prune them from
    the materialised join result.
    """
    if fits_broadcast(partners):
        return rows.join(partners.drop(*unused), _to_key_list(on), "left")
    rows = materialise(rows)
    partners = partners.drop(*unused)
    if not hot_partners and not fits_broadcast(rows):
        return lookup(rows, partners, on)
    matched = materialise(lookup(rows, partners, on, "inner"))
    return matched.unionByName(anti_join(rows, matched, on), allowMissingColumns=True)


def _assign_salt(
    rows: DataFrame, bucket_count_col: str, offset: Column | int = 0
) -> Column:
    bucket_count = F.coalesce(bucket_count_col, F.lit(1))
    return (F.pmod(F.xxhash64(*rows.columns), bucket_count) + offset) % bucket_count


def _explode_salts(bucket_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(bucket_count_col, F.lit(1)) - 1))


def salt_skewed_keys(rows: DataFrame, keys: JoinKeys, block_rows: int) -> DataFrame:
    """Add a `_block` salt splitting keys into buckets of about `block_rows`; 0 for small keys."""
    bucket_counts = rows.groupBy(_to_key_list(keys)).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    joined = lookup(rows, bucket_counts.filter("_blocks > 1"), keys)
    return joined.select(*rows.columns, _assign_salt(rows, "_blocks").alias("_block"))


def _collapse_duplicate_rows(rows: DataFrame, size: int) -> DataFrame:
    """Collapse duplicates into numbered batches of `_copies` so they do not all share one salt."""
    batch_starts = F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(size)))
    batches = rows.groupBy(rows.columns).count().withColumn("_start", batch_starts)
    return batches.withColumn("_copies", F.expr(f"least(count - _start, {size})")).drop(
        "count"
    )


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    block_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join for output far larger than the inputs. Only `right` may contain duplicate rows.

    AQE considers only input bytes and would leave a key with high fan-out in one task. Instead,
    both sides of a hot key are salted into buckets, and each bucket pair gets its own join key.
    """
    keys = _to_key_list(on)
    tagged_keys = left.select(*keys, F.lit(1).alias("_left")).unionByName(
        right.select(*keys, F.lit(1).alias("_right")), allowMissingColumns=True
    )
    bucket_counts = [
        F.greatest(F.ceil(F.count(side) / block_rows), F.lit(1)).alias(side)
        for side in ("_left", "_right")
    ]
    hot_keys = (
        tagged_keys.groupBy(keys).agg(*bucket_counts).filter("_left > 1 or _right > 1")
    )

    right_batches = _collapse_duplicate_rows(right, block_rows)
    salted_left = lookup(left, hot_keys, keys).select(
        *left.columns,
        _assign_salt(left, "_left").alias("_i"),
        _explode_salts("_right").alias("_j"),
    )
    salted_right = lookup(right_batches, hot_keys, keys).select(
        *right_batches.columns,
        _explode_salts("_left").alias("_i"),
        _assign_salt(right, "_right", F.expr(f"_start div {block_rows}")).alias("_j"),
    )
    return (
        # A broadcast join would skip the shuffle that distributes the salt buckets across tasks.
        salted_left.hint("merge")
        .join(salted_right, [*keys, "_i", "_j"])
        .withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies")))
        .drop("_i", "_j", "_start", "_copies")
    )


def inner_join_many(rows: DataFrame, partners: DataFrame, on: JoinKeys) -> DataFrame:
    """Inner join where both sides may be skewed.

    Uses a salted join if `partners` is too large to broadcast. Both sides are materialised first,
    because the salted join reads each of them more than once.
    """
    if fits_broadcast(partners):
        return rows.join(partners, _to_key_list(on))
    return salted_inner_join(materialise(rows), materialise(partners), on)
