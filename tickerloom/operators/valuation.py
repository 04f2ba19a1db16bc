"""Formatting and ranking of the valuation table for short-idea screening."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.amounts import format_price, format_whole_number
from tickerloom.functions.text import fold
from tickerloom.operators.exposure import UNCLASSIFIED
from tickerloom.operators.joins import lookup
from tickerloom.operators.market import get_listing_attribute
from tickerloom.operators.ordering import percent_rank_within
from tickerloom.operators.portfolios import filter_resolved_positions
from tickerloom.scratch import materialise
from tickerloom.sources.schemas import VALUATION_SCHEMA

# Decimal places shown for each metric: one for the five-year multiples, two for the rest.
DISPLAY_SCALES = {
    name: 1 if name.endswith("_last_5yrs") else 2
    for name, data_type in VALUATION_SCHEMA.items()
    if data_type == "decimal(20,6)"
}

RANKED_METRICS = {
    "pe_rank": "pe_ntm",
    "growth_rank": "rev_growth_ntm_vs_pri_yr_pct",
    "short_interest_rank": "short_interest",
}


def format_for_display(valuation: DataFrame) -> DataFrame:
    """Round metrics to display precision and format amounts as text, with market cap in millions."""
    return valuation.select(
        "short_name",
        "long_name",
        *[
            F.col(name).cast(f"decimal(20,{scale})")
            for name, scale in DISPLAY_SCALES.items()
        ],
        "crncy",
        format_price("crncy", "px_last").alias("share_price"),
        format_whole_number("cur_entp_val").alias("cur_entp_val"),
        format_whole_number("cur_mkt_cap", millions=True).alias("cur_mkt_cap"),
        "asof_date",
    )


def compute_sector_ranks(valuation: DataFrame, market: DataFrame) -> DataFrame:
    """Compute each company's percent rank in its sector on valuation, growth and short interest."""
    companies = materialise(
        lookup(
            valuation.withColumn("listing", fold("global_id")),
            get_listing_attribute(market, "gics_sector_name"),
            "listing",
        ).select(
            "short_name",
            F.coalesce("gics_sector_name", F.lit(UNCLASSIFIED)).alias("sector"),
            *[F.col(metric).alias(rank) for rank, metric in RANKED_METRICS.items()],
        )
    )
    unpivoted = companies.unpivot(
        ["short_name", "sector"], list(RANKED_METRICS), "metric", "value"
    )
    ranked = percent_rank_within(
        unpivoted.filter("value is not null"),
        ["metric", "sector"],
        "value",
        "short_name",
        "rank",
    )
    metric, rank = F.col("metric"), F.col("rank")
    company_ranks = ranked.groupBy("short_name").agg(
        *[F.max(F.when(metric == name, rank)).alias(name) for name in RANKED_METRICS]
    )
    return companies.select("short_name", "sector").join(
        company_ranks, "short_name", "left"
    )


def flag_held_short(companies: DataFrame, positions: DataFrame) -> DataFrame:
    """Add `held_short`: whether any of the positions is short the company's ticker."""
    short_counts = (
        filter_resolved_positions(positions.filter("exposure = 'short'"))
        .groupBy("ticker")
        .count()
    )
    joined = lookup(
        companies.withColumn("ticker", fold("short_name")), short_counts, "ticker"
    )
    return joined.select(
        *companies.columns, F.col("count").isNotNull().alias("held_short")
    )
