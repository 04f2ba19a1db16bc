"""Deterministic k-means clustering, independent of row order and partitioning.

Spark aggregates the points into a coarse grid, and the best of several k-means++ runs on the grid
cells provides the initial centres. Lloyd's algorithm then runs over all points on Spark, and needs
only a few iterations from this initialisation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_RESTARTS = 12
INITIAL_CELL_WIDTH = 0.25
MOST_CELLS = 20_000
# The fit has converged when at most this fraction of points is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.005

Vectors = list[list[float]]


def _squared_distance_sql(feature_cols: Sequence[str], centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow(`z_{name}` - ({coord!r}D), 2)"
        for name, coord in zip(feature_cols, centre)
    )


def _squared_distances(feature_cols: Sequence[str], centres: Vectors) -> Column:
    terms = ", ".join(_squared_distance_sql(feature_cols, centre) for centre in centres)
    return F.expr(f"array({terms})").cast("array<double>")


def _nearest_centre_index(feature_cols: Sequence[str], centres: Vectors) -> Column:
    distances = _squared_distances(feature_cols, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _standardise(df: DataFrame, scaling: dict[str, list[float]]) -> DataFrame:
    return df.withColumns(
        {
            f"z_{name}": (F.col(name).cast("double") - mean)
            * (1 / stddev if stddev else 0)
            for name, (mean, stddev) in scaling.items()
        }
    )


def _mean_vector(feature_cols: Sequence[str]) -> Column:
    return F.array(*[F.avg(f"z_{name}") for name in feature_cols]).alias("mean")


@dataclass(frozen=True)
class PeerModel:
    """A fitted k-means model: per-feature (mean, stddev), assignment centres and cluster means."""

    scaling: dict[str, list[float]]
    centres: Vectors
    group_means: Vectors

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `peer_group` and the `distance` to its mean. Both are null if any feature is null."""
        feature_cols = list(self.scaling)
        assigned_df = _standardise(df, self.scaling).withColumn(
            "peer_group", _nearest_centre_index(feature_cols, self.centres)
        )
        squared_distance = F.get(
            _squared_distances(feature_cols, self.group_means), F.col("peer_group")
        )
        return assigned_df.select(
            *df.columns, "peer_group", F.sqrt(squared_distance).alias("distance")
        )


def _cluster_cells(
    cells: np.ndarray, sizes: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, Vectors]:
    """Run weighted k-means++ once on the grid cells and return (cost, centres)."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres[None]) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centres = cells[[rng.choice(len(cells), p=sizes / sizes.sum())]]
    while (
        len(centres) < num_clusters
        and (weights := sizes * squared_distances(centres).min(axis=1)).any()
    ):
        centres = np.vstack(
            [centres, cells[rng.choice(len(cells), p=weights / weights.sum())]]
        )
    cost = np.inf
    while (new_cost := sizes @ squared_distances(centres).min(axis=1)) < cost:
        cost, labels = new_cost, squared_distances(centres).argmin(axis=1)
        cluster_masks = [labels == label for label in np.unique(labels)]
        centres = np.array(
            [np.average(cells[m], axis=0, weights=sizes[m]) for m in cluster_masks]
        )
    return float(cost), sorted(centres.tolist())


def _initialise_centres(
    points_df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> Vectors:
    """Choose initial centres, refining the grid until its quantisation error is small relative to cost.

    Cells widen away from the mean, so the cell count grows only logarithmically with outliers. A
    grid with more than `MOST_CELLS` cells is never fully collected; the finest grid within that
    limit is used instead.
    """
    cell_width, centres = INITIAL_CELL_WIDTH, None
    while True:
        cell_key = F.array(
            *[F.floor(F.asinh(f"z_{name}") / cell_width + 0.5) for name in feature_cols]
        )
        variance = sum(F.var_pop(f"z_{name}") for name in feature_cols)
        grid_df = points_df.groupBy(cell_key).agg(
            _mean_vector(feature_cols), F.count("*"), variance
        )
        cell_stats = grid_df.take(MOST_CELLS + 1)
        if len(cell_stats) > MOST_CELLS:
            if centres:
                return centres
            cell_width *= 2
            continue
        _, cells, sizes, variances = map(np.array, zip(*sorted(cell_stats)))
        cost, centres = min(
            _cluster_cells(cells, sizes, num_clusters, seed)
            for seed in range(NUM_RESTARTS)
        )
        if sizes @ variances <= cost / 4:
            return centres
        cell_width /= 2


def fit_peer_groups(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> PeerModel:
    """Fit at most `num_clusters` clusters on the standardised features, ignoring rows with nulls."""
    non_null_df = df.select(
        *[F.col(name).cast("double") for name in feature_cols]
    ).dropna()
    moments = [F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols]
    count, *feature_stats = non_null_df.agg(F.count("*"), *moments).first()
    if not count:
        return PeerModel({name: [0.0, 0.0] for name in feature_cols}, [], [])
    scaling = dict(zip(feature_cols, feature_stats))
    points_df = _standardise(non_null_df, scaling)

    def run_lloyd_iteration(
        centres: Vectors, prev_centres: Vectors
    ) -> tuple[Vectors, int]:
        assigned_df = points_df.withColumns(
            {
                "group": _nearest_centre_index(feature_cols, centres),
                "earlier": _nearest_centre_index(feature_cols, prev_centres),
            }
        )
        moved_count = F.count_if(F.col("group") != F.col("earlier")).alias("moved")
        cluster_stats = (
            assigned_df.groupBy("group")
            .agg(_mean_vector(feature_cols), moved_count)
            .collect()
        )
        means = {row.group: row.mean for row in cluster_stats}
        return [means.get(i, centre) for i, centre in enumerate(centres)], sum(
            row.moved for row in cluster_stats
        )

    centres = _initialise_centres(points_df, feature_cols, num_clusters)
    means, _ = run_lloyd_iteration(centres, centres)
    while True:
        next_means, num_reassigned = run_lloyd_iteration(means, centres)
        if num_reassigned <= CONVERGENCE_TOLERANCE * count:
            return PeerModel(scaling, centres, means)
        centres, means = means, next_means
