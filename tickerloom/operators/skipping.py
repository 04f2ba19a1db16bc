"""Data skipping with id ranges and Bloom filters, to scan and shuffle less of a large table.

Both filters have a bounded size regardless of the number of keys. They allow false positives but
never false negatives, so an exact join must follow.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import fits_broadcast
from tickerloom.scratch import materialise_with_metrics

RANGE_BUCKETS = 1024
MAX_RANGES = 16

# These keys per 64-bit word and bits per key give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
MOST_WORDS = 1 << 21


def compute_id_ranges(
    df: DataFrame, key: str, low: int, high: int
) -> list[tuple[int, int]]:
    """Return up to `MAX_RANGES` inclusive ranges that cover all ids, split at the widest gaps."""
    bucket_width = (high - low) // RANGE_BUCKETS + 1
    buckets = df.filter(F.isnotnull(key)).groupBy(F.expr(f"{key} div {bucket_width}"))
    _, starts, ends = zip(*sorted(buckets.agg(F.min(key), F.max(key)).collect()))
    indices_by_gap = sorted(
        range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
    )
    splits = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(starts)]
    return [(starts[first], ends[stop - 1]) for first, stop in zip(splits, splits[1:])]


def flag_bloom_matches(
    df: DataFrame, wanted: DataFrame, key: str, count: int
) -> DataFrame:
    """Add `may_match` by probing a Bloom filter of `count` keys in `wanted`, without shuffling `df`.

    The filter is a table of at most `MOST_WORDS` words, so it is safe to broadcast. Exceeding its
    capacity only raises the false positive rate. The key must have the same type on both sides.
    """
    num_words = min(count // KEYS_PER_WORD + 1, MOST_WORDS)
    word_index = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(num_words))
    bit_exprs = (
        f"shiftleft(1L, int((xxhash64(`{key}`) >> {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    key_mask = F.expr(" | ".join(bit_exprs))
    bloom = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    probed = df.withColumn("_own", key_mask).join(
        F.broadcast(bloom), word_index == F.col("_word"), "left"
    )
    flagged = probed.withColumn("may_match", F.expr("(_bits & _own) <=> _own"))
    return flagged.drop("_own", "_word", "_bits")


def apply_bloom_filter(
    df: DataFrame, wanted: DataFrame, key: str, count: int
) -> DataFrame:
    """Return the rows that `flag_bloom_matches` flags as possible matches."""
    return (
        flag_bloom_matches(df, wanted, key, count).filter("may_match").drop("may_match")
    )


@dataclass(frozen=True)
class Selection:
    """Materialised rows that reference a large table by a nullable integer foreign `key`.

    Their id `ranges` are pushed down to the scan, where Parquet statistics skip the files, row
    groups and pages outside them. This helps when the table is stored roughly in id order, as
    appended data is.
    """

    rows: DataFrame
    key: str
    count: int
    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Selection":
        df, (count, low, high) = materialise_with_metrics(
            df, F.count(key), F.min(key), F.max(key)
        )
        return cls(
            df, key, count, compute_id_ranges(df, key, low, high) if count else []
        )

    def _in_ranges(self) -> Column:
        predicates = [
            F.expr(f"{self.key} >= {low}L and {self.key} <= {high}L")
            for low, high in self.ranges
        ]
        return reduce(operator.or_, predicates, F.lit(False))

    def narrow(self, table: DataFrame) -> DataFrame:
        """Pre-filter `table` to drop most of the rows that the selection does not reference."""
        in_range = table.filter(self._in_ranges())
        if fits_broadcast(self.rows):
            return in_range
        return apply_bloom_filter(in_range, self.rows, self.key, self.count)

    def fetch(self, table: DataFrame) -> DataFrame:
        """Add the columns of `table`, which must hold each id once; rows with a null id get nulls.

        An inner join lets Spark broadcast a small selection instead of shuffling the large table.
        """
        matched = self.rows.join(self.narrow(table), self.key)
        return matched.unionByName(
            self.rows.filter(F.isnull(self.key)), allowMissingColumns=True
        )
