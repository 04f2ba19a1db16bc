"""Intermediate tables, written to the cluster's shared directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerloom.files import TemporaryFolder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_APPLICATION_FOLDERS: dict[str, TemporaryFolder] = {}
_SCOPE_FOLDER: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[app_id] = TemporaryFolder(spark, get_shared_dir(spark))
    return _APPLICATION_FOLDERS[app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, kept until the scope or application ends."""
    folder = _SCOPE_FOLDER.get() or _get_application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Required for jobs that run indefinitely."""
    folder = TemporaryFolder(spark, get_shared_dir(spark))
    token = _SCOPE_FOLDER.set(folder)
    try:
        yield
    finally:
        _SCOPE_FOLDER.reset(token)
        folder.discard()


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the optimiser
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialise a DataFrame and collect small aggregate metrics during the write."""
    observation = Observation()
    metric_exprs = {f"value{i}": aggregate for i, aggregate in enumerate(aggregates)}
    materialised_df = materialise(
        rows.observe(observation, *[a.alias(name) for name, a in metric_exprs.items()])
    )
    metrics = observation.get
    return materialised_df, [metrics[name] for name in metric_exprs]


def materialise_counted(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialise a DataFrame, counting rows (that match `condition`, if set) during the write."""
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialised_df, (count,) = materialise_with_metrics(rows, count_expr)
    return materialised_df, count
