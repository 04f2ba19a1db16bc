"""Data quality checks for the research store."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import store_checks
from tickerloom.plans.desk import Desk, job


@job("entities", "relationships")
def store_integrity_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List entities with missing or duplicate names, and duplicate, dangling or stale edges.

    `detail` holds the value needed for a fix: the earlier record, missing id or current name.
    """
    desk = Desk(spark, data_dir, out_dir)
    edge_issues = store_checks.find_edge_issues(desk["entities"], desk["relationships"])
    issues = store_checks.find_entity_issues(desk["entities"]).union(edge_issues)
    return desk.report("store_integrity_checks", issues)


@job("entities", "relationships")
def store_type_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the entity and relationship types in use, to spot spellings that other jobs ignore."""
    desk = Desk(spark, data_dir, out_dir)
    inventory = store_checks.build_type_inventory(
        desk["entities"], desk["relationships"]
    )
    return desk.report("store_type_inventory", inventory)
