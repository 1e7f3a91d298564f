"""K-means clustering of low-dimensional data in a small number of passes.

Iterating over all rows from a random initialization takes dozens of passes and may reach a poor local optimum.
Instead, one pass aggregates the rows into a bounded grid of weighted cells, k-means runs on those cells with
multiple restarts, and the best result is refined on the full dataset until its centres converge.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.sql import double_literal, quoted

MAX_CELLS = 100_000

# Minimum number of restarts. Small grids have more poor local optima but are cheap to fit, so they get more.
MIN_STARTS = 12
CELLS_TIMES_STARTS = 2000

# In sample standard deviations: the cell size near the mean, and the convergence tolerance for centre movement.
CELL_SIDE = 0.08
STANDSTILL = 0.005


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model. Centres are in original units, sorted ascending; distances use scaled columns."""

    columns: Sequence[str]
    scales: np.ndarray
    centres: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the 1-based `cluster_no` of the nearest centre and the `squared_distance` to it."""
        distances = ", ".join(map(self._squared_distance, self.centres))
        return (
            df.withColumn(
                "_distances", F.expr(f"CAST(array({distances}) AS ARRAY<DOUBLE>)")
            )
            .withColumn("squared_distance", F.array_min("_distances"))
            .withColumn(
                "cluster_no",
                F.expr("int(array_position(_distances, squared_distance))"),
            )
            .drop("_distances")
        )

    def centre_of(self, column: str) -> Column:
        """Return the `column` coordinate of the centre identified by each row's `cluster_no`."""
        coordinates = map(double_literal, self.centres[:, self.columns.index(column)])
        return F.expr(
            f"element_at(CAST(array({', '.join(coordinates)}) AS ARRAY<DOUBLE>), cluster_no)"
        )

    def _squared_distance(self, centre: np.ndarray) -> str:
        offsets = (
            f"(({quoted(name)} - {double_literal(coordinate)}) / {double_literal(scale)})"
            for name, coordinate, scale in zip(
                self.columns, centre, self.scales, strict=True
            )
        )
        return " + ".join(f"{offset} * {offset}" for offset in offsets)


def fit_kmeans(
    points: DataFrame, columns: Sequence[str], k: int, seed: int = 42
) -> Clustering:
    """Fit k-means on `columns`, which must be finite. Returns fewer than `k` centres only for fewer distinct points."""
    stats_df = points.selectExpr(
        *(f"{stat}({quoted(name)})" for stat in ("avg", "stddev") for name in columns)
    )
    means, stddevs = np.array([stat or 0.0 for stat in stats_df.first()]).reshape(2, -1)
    if not np.isfinite([means, stddevs]).all():
        raise ValueError(f"{list(columns)} hold numbers too large to cluster.")
    means = _round_significant(means)
    scales = _round_significant(np.where(stddevs > 0, stddevs, 1.0))
    centres = (
        _find_initial_centres(points, columns, means, scales, k, seed) * scales + means
    )
    clustering = Clustering(tuple(columns), scales, _sort_centres(centres))
    while len(clustering.centres):
        cluster_means = (
            clustering.assign(points).groupBy("cluster_no").avg(*columns).collect()
        )
        new_centres = clustering.centres.copy()
        for cluster_no, *cluster_mean in cluster_means:
            new_centres[cluster_no - 1] = cluster_mean
        if (
            np.linalg.norm((new_centres - clustering.centres) / scales, axis=1).max()
            <= STANDSTILL
        ):
            break
        clustering = replace(clustering, centres=_sort_centres(new_centres))
    return clustering


def _find_initial_centres(
    points: DataFrame,
    columns: Sequence[str],
    means: np.ndarray,
    scales: np.ndarray,
    k: int,
    seed: int,
) -> np.ndarray:
    """Return the best centres from several k-means restarts on the grid, in standardized units.

    The grid is refined until the within-cell sum of squares is small relative to the clustering's inertia.
    Refinement is needed when the data is concentrated in a few tight clusters.
    """
    scaled_df = points.selectExpr(
        *(
            f"({quoted(name)} - {double_literal(mean)}) / {double_literal(scale)} AS z{i}"
            for i, (name, mean, scale) in enumerate(
                zip(columns, means, scales, strict=True)
            )
        )
    )
    cell_size = CELL_SIDE
    while (cells := _aggregate_grid_cells(scaled_df, cell_size)) is None:
        cell_size *= 2
    best_centres = np.empty((0, len(columns)))
    while cells is not None and len(cells):
        weights, within_cell_sse, centroids = (
            cells[:, 0],
            cells[:, 1].sum(),
            cells[:, 2:],
        )
        rng, num_starts = np.random.default_rng(seed), max(
            MIN_STARTS, CELLS_TIMES_STARTS // len(cells)
        )
        fits = (
            _run_lloyd(
                centroids, weights, _init_kmeans_plus_plus(centroids, weights, k, rng)
            )
            for _ in range(num_starts)
        )
        inertia, best_centres = min(fits, key=lambda fit: _round_significant(fit[0]))
        if within_cell_sse <= 0.05 * inertia or cell_size < 1e-15:
            break
        cell_size /= 8
        cells = _aggregate_grid_cells(scaled_df, cell_size)
    return best_centres


def _aggregate_grid_cells(scaled_df: DataFrame, cell_size: float) -> np.ndarray | None:
    """Return each non-empty cell's row count, sum of squared errors and centroid, or None above `MAX_CELLS` cells.

    Cells widen with distance from the mean, so extreme outliers add few extra cells.
    """
    num_dims = len(scaled_df.columns)
    cell_keys = (
        F.expr(f"floor(asinh({name}) / {double_literal(cell_size)})")
        for name in scaled_df.columns
    )
    variance = " + ".join(f"var_pop({name})" for name in scaled_df.columns)
    cells = scaled_df.groupBy(*cell_keys).agg(
        F.count("*"), F.expr(f"count(*) * ({variance})"), *map(F.avg, scaled_df.columns)
    )
    table = cells.limit(MAX_CELLS + 1).toArrow()
    if len(table) > MAX_CELLS:
        return None
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    return rows[np.lexsort(rows[:, :num_dims].T), num_dims:]


def _init_kmeans_plus_plus(
    centroids: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize with k-means++, sampling in proportion to weighted squared distance from the nearest centre."""
    centres, sample_weights = centroids[:0], weights
    while len(centres) < k and sample_weights.sum() > 0:
        centres = np.vstack(
            [
                centres,
                centroids[
                    rng.choice(
                        len(sample_weights), p=sample_weights / sample_weights.sum()
                    )
                ],
            ]
        )
        sample_weights = weights * _squared_distances(centroids, centres).min(axis=0)
    return centres


def _run_lloyd(
    centroids: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on the weighted cells until it converges, and return the inertia and centres."""
    previous_inertia = np.inf
    while True:
        distances = _squared_distances(centroids, centres)
        labels = distances.argmin(axis=0)
        inertia = weights @ distances.min(axis=0)
        if not inertia < previous_inertia * (1 - 1e-7):
            return inertia, centres
        membership = (labels == np.arange(len(centres))[:, None]) * weights
        cluster_sizes = membership.sum(axis=1, keepdims=True)
        # Reinitialize empty clusters at the cell with the largest weighted squared error.
        max_error_cell = centroids[(weights * distances.min(axis=0)).argmax()]
        centres = np.where(
            cluster_sizes > 0,
            membership @ centroids / np.maximum(cluster_sizes, 1),
            max_error_cell,
        )
        previous_inertia = inertia


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (centres[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def _round_significant(numbers: np.ndarray) -> np.ndarray:
    """Round to ten significant digits for reproducibility, since later digits depend on summation order."""
    return np.vectorize(lambda number: float(f"{number:.10g}"), otypes=[float])(numbers)


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    centres = _round_significant(centres)
    return centres[np.lexsort(centres.T[::-1])]
