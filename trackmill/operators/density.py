"""Gaussian kernel density estimation (KDE) on a grid, with bandwidths chosen by Scott's rule.

To avoid a cross join with the grid, each value is exploded only to the grid points within its kernel
radius, and contributions are partially aggregated per grid point before the shuffle. The bandwidth
shrinks as the dataset grows, so each value contributes to fewer grid points.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmill.functions.sql import double_literal, quoted
from trackmill.operators.distributions import extents
from trackmill.operators.skew import join_lookup
from trackmill.workspace import settle

# Truncation radius in bandwidths. Beyond it, the kernel is below 1e-31 of its peak.
CURVE_KERNEL_RADIUS = 12

# 2D settings, in kernel standard deviations: the size of a cell whose points are replaced by their centroid,
# the squared truncation radius, and the distance at which the kernel underflows. The centroid approximation is
# exact to first order, so the error per cell is at most side^2 / 4, or 0.4%. Truncation drops under 0.01% of the mass.
CELL_SIDE = 0.125
KERNEL_RADIUS_2D_SQUARED = 20
UNDERFLOW_DISTANCE = 39


def density_curves(
    weights: DataFrame, keys: Sequence[str], grid_size: int, cut: float
) -> DataFrame:
    """Estimate the density of each series in a `tally` at `grid_size` evenly spaced points.

    The grid extends `cut` bandwidths beyond the minimum and maximum. Returns the keys,
    `point_no`, `x` and `density`, along with the series' `value_count`, `minimum` and
    `maximum`. Series with fewer than two distinct values are omitted.
    """
    ranges = extents(weights, keys)
    stddev = "sqrt(sum(weight * pow(value - mean, 2)) / (value_count - 1))"
    grids = settle(
        join_lookup(weights, ranges, keys)
        .filter("minimum < maximum")
        .groupBy(*ranges.columns)
        .agg(F.expr(f"{stddev} * pow(value_count, -0.2D) AS bandwidth"))
        .filter("bandwidth > 0 AND bandwidth < double('inf')")
        .selectExpr(
            "*",
            f"minimum - {cut}D * bandwidth AS start",
            f"maximum + {cut}D * bandwidth AS stop",
        )
        .selectExpr("*", f"(stop - start) / {grid_size - 1} AS step"),
        "density-grids",
    )
    indices_in_radius = _grid_index_range(
        "value", f"{CURVE_KERNEL_RADIUS} * bandwidth", "start", "step", grid_size
    )
    term = f"weight * {_gaussian('(start + point_no * step - value) / bandwidth')}"
    terms = (
        join_lookup(weights, grids, keys)
        .selectExpr("*", f"explode({indices_in_radius}) AS point_no")
        .select(*keys, "point_no", F.expr(f"{term} AS term"))
    )
    grid_points = grids.select(
        *keys, F.expr(f"explode(sequence(0, {grid_size - 1})) AS point_no")
    )
    return join_lookup(_sum_by_grid_point(terms, grid_points), grids, keys).select(
        *keys,
        "point_no",
        F.expr(f"IF(point_no = {grid_size - 1}, stop, start + point_no * step) AS x"),
        F.expr("total / (value_count * bandwidth * sqrt(2 * pi())) AS density"),
        "value_count",
        "minimum",
        "maximum",
    )


def density_grids(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    grid_size: int = 200,
    cut: float = 3,
) -> DataFrame:
    """Estimate the joint density of two columns per group on a `grid_size` by `grid_size` grid.

    Returns the grouping keys, `x_no`, `y_no`, the coordinates in columns named by `x` and `y`, and
    `density`, whose error is within 1% of the group's peak density. Groups with fewer than three
    points or a singular covariance matrix are omitted.

    The data is scanned twice, and only per-cell aggregates are shuffled. The kernel is then applied
    one axis at a time: first along each strip of cells onto the grid's columns, and then along
    each column onto the grid's rows.
    """
    points_df = df.selectExpr(
        *map(quoted, by), f"double({quoted(x)}) AS x", f"double({quoted(y)}) AS y"
    ).dropna()
    grids = settle(_build_2d_grids(points_df, by, grid_size, cut), "density-grids")
    cells = (
        join_lookup(points_df, grids, by)
        .groupBy(
            *by,
            F.expr("floor((x - x_start) / (x_width * cell_side)) AS across"),
            F.expr(
                "floor((y - y_start - slope * (x - x_start)) / (y_width * cell_side)) AS along"
            ),
        )
        .agg(F.expr("count(*) AS weight"), F.expr("avg(x) AS x"), F.expr("avg(y) AS y"))
    )
    # Cells and strips are small but compute-heavy, so fix the partition count to stop AQE from coalescing them.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    strips = (
        join_lookup(cells.repartition(num_partitions, *by, "along"), grids, by)
        .selectExpr(
            "*",
            f"explode({_grid_index_range('x', 'reach * x_width', 'x_start', 'x_step', grid_size)}) AS x_no",
        )
        .selectExpr("*", "x_start + x_no * x_step - x AS dx")
        .selectExpr("*", f"weight * {_gaussian('dx / x_width')} AS term")
        .groupBy(*by, "along", "x_no")
        .agg(
            F.expr("sum(term) AS weight"),
            F.expr("try_divide(sum(term * (y + slope * dx)), sum(term)) AS ridge"),
        )
        .filter("weight > 0")
    )
    term = f"weight * {_gaussian('(y_start + y_no * y_step - ridge) / y_width')}"
    terms = (
        join_lookup(strips, grids, by)
        .selectExpr(
            "*",
            f"explode({_grid_index_range('ridge', 'reach * y_width', 'y_start', 'y_step', grid_size)}) AS y_no",
        )
        .select(*by, "x_no", "y_no", F.expr(f"{term} AS term"))
    )
    axis_indices = F.expr(f"explode(sequence(0, {grid_size - 1}))")
    grid_points = (
        grids.select(*by)
        .withColumn("x_no", axis_indices)
        .withColumn("y_no", axis_indices)
    )
    return join_lookup(_sum_by_grid_point(terms, grid_points), grids, by).select(
        *by,
        "x_no",
        "y_no",
        F.expr(f"x_start + x_no * x_step AS {quoted(x)}"),
        F.expr(f"y_start + y_no * y_step AS {quoted(y)}"),
        F.expr("total / (point_count * 2 * pi() * x_width * y_width) AS density"),
    )


def contour_levels(
    grids: DataFrame, by: Sequence[str], levels: int = 8, lowest_mass: float = 0.05
) -> DataFrame:
    """Compute the density thresholds below which evenly spaced fractions of the mass lie, from `lowest_mass` to 1.

    Expects the output of `density_grids`, so each window partition is a single fixed-size grid.
    """
    grid_window = Window.partitionBy(*by)
    cumulative_window = grid_window.orderBy(F.desc("density"))
    cumulative_mass = F.try_divide(
        F.sum("density").over(cumulative_window), F.sum("density").over(grid_window)
    )
    step = (1 - lowest_mass) / (levels - 1)
    masses = [*(lowest_mass + i * step for i in range(levels - 1)), 1.0]
    return (
        grids.select(*by, "density", cumulative_mass.alias("share_above"))
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(double_literal, masses))})) AS (level_no, mass_below)",
        )
        .groupBy(*by, "level_no", "mass_below")
        .agg(
            F.expr(
                "max(IF(share_above >= 1 - mass_below, density, 0)) AS density_level"
            )
        )
    )


def _build_2d_grids(
    points_df: DataFrame, by: Sequence[str], grid_size: int, cut: float
) -> DataFrame:
    """Compute the grid and kernel parameters for each group.

    The kernel is factored into a Gaussian of width `x_width` along x and one of width `y_width` along y,
    whose centre follows a line with the given `slope`. `gap` is the maximum distance to the nearest grid
    point, in kernel standard deviations. When outliers make it large, the grid samples only the
    kernel tails, so the cell size is reduced and the truncation radius increased.
    """
    moments = points_df.groupBy(*by).agg(
        F.expr("count(*) AS point_count"),
        F.expr("try_divide(covar_samp(x, y), stddev_samp(x) * stddev_samp(y)) AS rho"),
        *(
            F.expr(f"stddev_samp({axis}) * pow(count(*), -1D / 6) AS {axis}_spread")
            for axis in "xy"
        ),
        *(
            F.expr(f"{stat}({axis}) AS {axis}_{stat}")
            for axis in "xy"
            for stat in ("min", "max")
        ),
    )
    return (
        moments.filter(
            "point_count >= 3 AND x_min < x_max AND y_min < y_max AND rho * rho < 1 - 1e-12"
        )
        .selectExpr(
            *map(quoted, by),
            "point_count",
            "x_spread AS x_width",
            "y_spread * sqrt(1 - rho * rho) AS y_width",
            "rho * y_spread / x_spread AS slope",
            *(f"{axis}_min - {cut}D * {axis}_spread AS {axis}_start" for axis in "xy"),
            *(
                f"({axis}_max - {axis}_min + {2 * cut}D * {axis}_spread) / {grid_size - 1} AS {axis}_step"
                for axis in "xy"
            ),
        )
        .selectExpr(
            "*",
            f"least(hypot(x_step / x_width, y_step / y_width) / 2, {UNDERFLOW_DISTANCE}) AS gap",
        )
        .selectExpr(
            "*",
            f"{CELL_SIDE}D / greatest(gap, 1) AS cell_side",
            f"sqrt(gap * gap + {KERNEL_RADIUS_2D_SQUARED}) AS reach",
        )
    )


def _gaussian(distance: str) -> str:
    return f"exp(-0.5D * pow({distance}, 2))"


def _grid_index_range(
    centre: str, radius: str, start: str, step: str, grid_size: int
) -> str:
    """Build SQL for the grid indices from `centre - radius` to `centre + radius`, always including the nearest."""

    def nearest_index(position: str) -> str:
        return f"int(least(greatest(rint(({position} - {start}) / {step}), 0), {grid_size - 1}))"

    return f"sequence({nearest_index(f'{centre} - {radius}')}, {nearest_index(f'{centre} + {radius}')})"


def _sum_by_grid_point(terms: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Sum the kernel terms at each grid point into `total`, which is 0 for points with no terms."""
    padded_df = terms.unionByName(grid_points.withColumn("term", F.lit(0.0)))
    return padded_df.groupBy(*grid_points.columns).agg(F.expr("sum(term) AS total"))
