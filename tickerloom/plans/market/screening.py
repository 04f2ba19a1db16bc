"""Jobs that screen the valuation table for short candidates."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike
from tickerloom.models.least_squares import fit_least_squares
from tickerloom.models.peer_groups import fit_peer_groups
from tickerloom.operators import valuation
from tickerloom.plans.desk import RESOLUTION_INPUTS, Desk, job

PEER_METRICS = ("rev_growth_ntm_vs_pri_yr_pct", "op_margin_ntm_pct", "short_interest")
MULTIPLE_INPUTS = (*PEER_METRICS, "eps_growth_ntm_vs_pri_yr_pct")


@job("valuation")
def valuation_view(
    spark: SparkSession, data_dir: str, *, view_name: str = "valuation_view"
) -> DataFrame:
    """Format the valuation table for analysts and register it as a temporary view."""
    view = valuation.format_for_display(Desk(spark, data_dir)["valuation"])
    view.createOrReplaceTempView(view_name)
    return view


@job(*RESOLUTION_INPUTS, "valuation")
def short_candidate_ranks(
    spark: SparkSession, data_dir: str, *, run_date: DateLike | None = None
) -> DataFrame:
    """Rank companies within their sector and flag those that the desk is already short."""
    desk = Desk(spark, data_dir)
    ranks = valuation.compute_sector_ranks(desk["valuation"], desk["market_daily"])
    short_positions = desk.positions(desk.run_date(run_date), exposure="short")
    return valuation.flag_held_short(ranks, short_positions)


@job("valuation")
def valuation_peer_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, groups: int = 6
) -> DataFrame:
    """Cluster companies by growth, margin and short interest; publish the scaling and centroids."""
    desk = Desk(spark, data_dir, out_dir)
    model = fit_peer_groups(desk["valuation"], PEER_METRICS, groups)
    assignments = model.assign(desk["valuation"]).select(
        "short_name", "peer_group", "distance"
    )
    with desk.output("valuation_peer_groups").publish() as release:
        release.facts["model"] = asdict(model)
        return release.write("companies", assignments)


@job("valuation")
def fair_multiple_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each company's forward P/E with the fair P/E predicted from its fundamentals.

    Forward P/E is regressed on growth, margin and short interest; the coefficients are published.
    """
    desk = Desk(spark, data_dir, out_dir)
    model = fit_least_squares(desk["valuation"], MULTIPLE_INPUTS, "pe_ntm")
    fair_pe = model.predict() if model else F.lit(None).cast("double")
    scored_df = desk["valuation"].select(
        "short_name",
        F.forall(F.array(*MULTIPLE_INPUTS, "pe_ntm"), F.isnotnull).alias("trained_on"),
        "pe_ntm",
        fair_pe.alias("fair_pe"),
        F.when(fair_pe > 0, F.col("pe_ntm") / fair_pe).alias("richness"),
    )
    with desk.output("fair_multiple_model").publish() as release:
        release.facts["model"] = model and asdict(model)
        return release.write("companies", scored_df)
