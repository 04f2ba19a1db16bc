"""Portfolio exposure by sector, single name, owner and rating, and overlap between portfolios."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import coalesce_zero
from tickerloom.functions.symbols import COMMON_STOCK_CLASS
from tickerloom.functions.text import (
    fold,
    normalise_non_empty,
    normalise_columns,
    null_to_empty,
)
from tickerloom.operators.joins import semi_join, lookup
from tickerloom.operators.picks import first_per_key
from tickerloom.operators.portfolios import (
    PORTFOLIO_DATE_KEYS,
    compute_portfolio_weights,
    filter_resolved_positions,
)
from tickerloom.operators.securities import SecurityMaster, join_listings
from tickerloom.operators.similar_sets import find_similar_sets
from tickerloom.scratch import materialise

UNCLASSIFIED = "UNCLASSIFIED"
TOP_N_TICKERS = 10
# Sustainability grades, best first.
GRADES = ["AAA", "AA", "A", "BBB", "BB", "B", "CCC"]


def _cast_percent(value: Column, name: str) -> Column:
    return value.cast("decimal(24,6)").alias(name)


def _sum_weights(value: Column, name: str) -> Column:
    return coalesce_zero(F.sum(value)).cast("decimal(24,8)").alias(name)


def exposure_by_sector(positions: DataFrame) -> DataFrame:
    """Return long, short and net percent per sector, plus a total row per portfolio and date."""
    abs_percent = F.abs("percent_assets")
    exposure = F.col("exposure")
    sector = F.coalesce(normalise_non_empty("gics_sector"), F.lit(UNCLASSIFIED))
    per_sector = (
        positions.withColumn("sector", sector)
        .groupBy(*normalise_columns("portcode"), "asof_dt", "sector")
        .agg(
            F.sum(F.when(exposure == "long", abs_percent)).alias("long"),
            F.sum(F.when(exposure == "short", abs_percent)).alias("short"),
            F.count("*").alias("positions"),
        )
    )
    # Roll up totals from the sector aggregates, so the grouping sets don't duplicate every position.
    long = coalesce_zero(F.sum("long"))
    short = coalesce_zero(F.sum("short"))
    grouping_sets = [[*PORTFOLIO_DATE_KEYS, "sector"], list(PORTFOLIO_DATE_KEYS)]
    return (
        per_sector.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            (F.grouping("sector") == 1).alias("is_total"),
            _cast_percent(long, "long_percent"),
            _cast_percent(short, "short_percent"),
            _cast_percent(long - short, "net_percent"),
            F.sum("positions").alias("positions"),
        )
        .withColumn("sector", null_to_empty("sector"))
    )


def compute_concentration(weights: DataFrame) -> DataFrame:
    """Compute the largest ticker, top-ten share and Herfindahl index from absolute weights."""
    abs_weights = weights.filter("weight != 0").withColumn("size", F.abs("weight"))
    totals = abs_weights.groupBy(*PORTFOLIO_DATE_KEYS).agg(
        F.count("*").alias("tickers"),
        _sum_weights(F.col("size"), "gross_weight"),
        F.sum(F.pow("size", 2)).alias("squares"),
    )
    # Spark applies the rank limit in each task before the shuffle, so large portfolios cause no skew.
    size_window = Window.partitionBy(*PORTFOLIO_DATE_KEYS).orderBy(
        F.desc("size"), "ticker"
    )
    top_holdings = (
        abs_weights.withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") <= TOP_N_TICKERS)
        .groupBy(*PORTFOLIO_DATE_KEYS)
        .agg(
            F.min_by("ticker", "place").alias("largest_ticker"),
            F.sum("size").alias("top"),
        )
    )
    gross = F.col("gross_weight").cast("double")
    return totals.join(top_holdings, list(PORTFOLIO_DATE_KEYS)).select(
        *PORTFOLIO_DATE_KEYS,
        "tickers",
        "gross_weight",
        "largest_ticker",
        (F.col("top") / gross).alias("top10_share"),
        (F.col("squares") / F.pow(gross, 2)).alias("herfindahl"),
    )


def compute_house_overlap(weights: DataFrame, house_portfolios: DataFrame) -> DataFrame:
    """Compute the long weight that each portfolio shares with each house portfolio.

    Each weight joins to at most one row per house portfolio, however many accounts hold its ticker.
    """
    longs = materialise(weights.filter("weight > 0").drop("positions"))
    house_longs = semi_join(longs, house_portfolios, "portcode").withColumnsRenamed(
        {"portcode": "house_portcode", "weight": "house_weight"}
    )
    return (
        lookup(longs, house_longs, ["asof_dt", "ticker"], "inner")
        .filter("portcode != house_portcode")
        .groupBy("asof_dt", "portcode", "house_portcode")
        .agg(
            F.count("*").alias("shared_tickers"),
            _sum_weights(F.least("weight", "house_weight"), "overlap_weight"),
        )
    )


def find_similar_portfolios(holdings: DataFrame, threshold: float) -> DataFrame:
    """Return portfolio pairs whose common stock sets, over all dates, meet a Jaccard threshold."""
    members = holdings.select(*normalise_columns("portcode", "security_symbol")).toDF(
        "owner", "item"
    )
    pairs = find_similar_sets(
        members.filter(F.col("item").startswith(COMMON_STOCK_CLASS)), threshold
    )
    return pairs.toDF("portcode_a", "portcode_b", "shared_symbols", "similarity")


def compute_rating_profile(
    holdings: DataFrame, master: SecurityMaster, ratings: DataFrame
) -> DataFrame:
    """Compute total, upgraded and downgraded long weight per grade, by latest stored rating."""

    def grade_rank(grade_col: str) -> Column:
        return F.nullif(
            F.array_position(F.lit(GRADES), F.col(grade_col)), F.lit(0)
        ).cast("int")

    latest_ratings = first_per_key(
        ratings.withColumn("ticker", fold("store_id")),
        ["ticker"],
        [F.desc_nulls_last("rating_date"), "master_id"],
    ).select(
        "ticker",
        grade_rank("current_rating").alias("now"),
        grade_rank("previous_rating").alias("was"),
    )
    # Join the ratings to the listings first, to avoid a second join on the positions.
    rated_listings = materialise(
        lookup(
            filter_resolved_positions(master.listings(holdings)),
            latest_ratings,
            "ticker",
        )
    )
    rank_aggs = [F.max(name).alias(name) for name in ("now", "was")]
    weight = F.col("weight")
    current_rank = F.col("now")
    previous_rank = F.col("was")
    grade = F.coalesce(F.get(F.lit(GRADES), current_rank - 1), F.lit("UNRATED"))
    return (
        compute_portfolio_weights(join_listings(holdings, rated_listings), *rank_aggs)
        .filter(weight > 0)
        .groupBy(*PORTFOLIO_DATE_KEYS, grade.alias("grade"))
        .agg(
            F.count("*").alias("tickers"),
            _sum_weights(weight, "weight"),
            _sum_weights(
                F.when(current_rank < previous_rank, weight), "upgraded_weight"
            ),
            _sum_weights(
                F.when(current_rank > previous_rank, weight), "downgraded_weight"
            ),
        )
    )


def exposure_by_owner(
    holdings: DataFrame,
    master: SecurityMaster,
    roots: DataFrame,
    min_percent: Decimal | float,
) -> DataFrame:
    """Return the gross percent held per ultimate parent, across its listings and subsidiaries.

    Exposures below `min_percent` are dropped. `roots` maps each `listing` to its `company_id` and
    `root_id`.
    """
    listings = master.listings(holdings, ["map_global_id"])
    listings = listings.selectExpr("symbol_key", "map_global_id as listing")
    listing_owners = materialise(lookup(listings, roots, "listing", "inner"))
    group_keys = [*PORTFOLIO_DATE_KEYS, "root_id"]
    # Each listing belongs to one company, so a two-stage aggregation gives both distinct counts.
    per_company = (
        join_listings(holdings, listing_owners)
        .withColumn("portcode", fold("portcode"))
        .groupBy(*group_keys, "company_id")
        .agg(
            F.sum(F.abs("percent_assets")).alias("gross"),
            F.count_distinct("listing").alias("n"),
        )
    )
    return (
        per_company.groupBy(group_keys)
        .agg(
            _cast_percent(F.sum("gross"), "gross_percent"),
            F.count("*").alias("companies"),
            F.sum("n").alias("listings"),
        )
        .filter(F.col("gross_percent") >= Decimal(str(min_percent)))
    )
