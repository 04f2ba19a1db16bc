"""Identity, ownership and sectors of the listed companies."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.sectors import (
    SectorModel,
    held_out_accuracy,
    build_sector_examples,
)
from tickerloom.operators import issuers
from tickerloom.plans.desk import Desk, job
from tickerloom.scratch import materialise

log = logging.getLogger(__name__)


@job("market_daily")
def identifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid and shared identifiers, which would route research to the wrong company."""
    return issuers.find_suspect_identifiers(Desk(spark, data_dir)["market_daily"])


@job("market_daily")
def issuer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into connected components linked by shared company IDs or identifiers."""
    return issuers.cluster_listings(Desk(spark, data_dir)["market_daily"])


@job("market_daily")
def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's ultimate parent, since a reported parent may itself be a subsidiary."""
    return issuers.find_ultimate_parents(Desk(spark, data_dir)["market_daily"])


@job("market_daily")
def sector_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reuse_model: bool = False
) -> DataFrame:
    """Predict a sector for unclassified listings from company names and SIC codes.

    The model is published with its accuracy on held-out companies. With `reuse_model`, listings
    are scored by the published model without training.
    """
    desk = Desk(spark, data_dir, out_dir)
    output = desk.output("sector_imputation")
    listings = materialise(build_sector_examples(desk["market_daily"]))
    if reuse_model:
        model = SectorModel.load(output.current())
    else:
        model = SectorModel.fit(listings.filter("split_name = 'train'"))
    scored_df = model.predict(listings).select(
        "global_id", "split_name", "known_sector", "predicted_sector", "confidence"
    )
    with output.publish() as release:
        model.save(release)
        predictions = release.write("predictions", scored_df)
        release.facts["test_accuracy"] = held_out_accuracy(predictions)
        log.info(
            "sector accuracy on held-out companies: %s", release.facts["test_accuracy"]
        )
        return predictions
