"""Approximate summaries of the holdings, with a fixed size regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.symbols import security_class
from tickerloom.functions.text import fold, normalise_columns
from tickerloom.operators.securities import has_known_side

# 2^14 registers give a standard error of about 0.8% in at most 16 kB.
SKETCH_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_DISTINCT_COUNT_COLUMNS = {"symbols": "security_symbol", "portfolios": "portcode"}


def build_breadth_sketches(holdings: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of symbols and portfolios per class and day."""
    sketches = [
        F.hll_sketch_agg(F.xxhash64(fold(column)), SKETCH_PRECISION).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        holdings.filter("security_symbol is not null")
        .groupBy(
            security_class(fold("security_symbol")).alias("security_class"), "asof_dt"
        )
        .agg(F.count("*").alias("positions"), *sketches)
    )


def estimate_breadth_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct count estimates per day, per month and overall (`all`)."""
    periods = F.array(
        F.date_format("asof_dt", "yyyy-MM-dd"),
        F.date_format("asof_dt", "yyyy-MM"),
        F.lit("all"),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("security_class", "period")
        .agg(F.sum("positions").alias("positions"), *estimates)
    )


def compute_size_quantiles(holdings: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact max of absolute market value per day and side."""
    position_size = F.abs("market_value")
    quantiles = F.percentile_approx(
        position_size, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        holdings.filter(has_known_side() & position_size.isNotNull())
        .groupBy("asof_dt", *normalise_columns("side"))
        .agg(
            F.count("*").alias("positions"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
            F.max(position_size).alias("max_size"),
        )
    )
