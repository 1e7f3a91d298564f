"""Test histograms, density estimates and correlations against reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.building import make_partitioned_df
from trackmill.operators.correlation import correlations, group_moments
from trackmill.operators.density import contour_levels, density_curves, density_grids
from trackmill.operators.distributions import describe, histogram
from trackmill.operators.series import tally
from trackmill.queries.charts import dance_energy_contours, dance_energy_density


def exact_kde_grid(
    points: np.ndarray, size: int = 200
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both grid axes and the exact Gaussian KDE, evaluating each point's kernel on the full grid."""
    kernel_cov = np.cov(points.T) * len(points) ** (-1 / 3)
    padding = 3 * np.sqrt(np.diag(kernel_cov))
    xs, ys = np.linspace(
        points.min(axis=0) - padding, points.max(axis=0) + padding, size
    ).T
    (a, b), (_, c) = np.linalg.inv(kernel_cov)
    kernel_sum = np.zeros((size, size))
    for x, y in points:
        dx, dy = xs[:, None] - x, ys[None, :] - y
        kernel_sum += np.exp(-0.5 * (a * dx**2 + 2 * b * dx * dy + c * dy**2))
    return (
        xs,
        ys,
        kernel_sum / (len(points) * 2 * np.pi * np.sqrt(np.linalg.det(kernel_cov))),
    )


def assert_close_to_exact_kde(
    actual: pd.DataFrame, points: np.ndarray, x_col: str, y_col: str
) -> None:
    xs, ys, expected = exact_kde_grid(points)
    actual = actual.sort_values(["x_no", "y_no"])
    np.testing.assert_allclose(
        actual[x_col], np.repeat(xs, len(ys)), rtol=1e-9, atol=1e-9
    )
    np.testing.assert_allclose(
        actual[y_col], np.tile(ys, len(xs)), rtol=1e-9, atol=1e-9
    )
    assert actual.density.min() >= 0
    assert (
        np.abs(actual.density.to_numpy() - expected.ravel()).max()
        <= 0.005 * expected.max()
    )


def load_cohorts(data_dir: str) -> dict[str, np.ndarray]:
    tracks = pd.read_parquet(f"{data_dir}/catalogue_tracks.parquet")
    masks = {"high": tracks.popularity >= 67, "low": tracks.popularity <= 33}
    return {
        name: tracks.loc[mask, ["danceability", "energy"]].dropna().to_numpy()
        for name, mask in masks.items()
    }


def test_histogram_matches_numpy_for_values_on_bin_edges(spark):
    steps = np.arange(601)
    columns = {
        "hundredths": (steps + 100) / 100,
        "tenths": (steps - 300) / 10,
        "constant": np.full(601, 3.0),
    }
    bins = (
        histogram(
            tally(make_partitioned_df(spark, **columns), list(columns)), ["feature"], 60
        )
        .toPandas()
        .sort_values("bin_no")
    )
    for feature, values in columns.items():
        counts, edges = np.histogram(values, 60)
        actual = bins[bins.feature == feature]
        assert actual["count"].tolist() == counts.tolist()
        assert (actual.bin_low.tolist(), actual.bin_high.tolist()) == (
            edges[:-1].tolist(),
            edges[1:].tolist(),
        )


def test_stddev_is_numerically_stable_for_large_values(spark):
    df = make_partitioned_df(
        spark, far=[1e12, 1e12 + 1, 1e12 + 2], lone=[1, None, None]
    )
    stats_df = describe(tally(df, df.columns), ["feature"])
    assert dict(stats_df.select("feature", "std").collect()) == {
        "far": 1.0,
        "lone": None,
    }


def test_density_curves_integrate_to_one_and_skip_constant_columns(spark):
    df = make_partitioned_df(
        spark, x=np.random.default_rng(1).gamma(2, size=500), constant=np.ones(500)
    )
    curves = (
        density_curves(tally(df, df.columns), ["feature"], 200, cut=6)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(curves.feature) == {"x"}
    assert curves.density.sum() * np.diff(curves.x)[0] == pytest.approx(1, abs=1e-6)


def test_density_grids_match_exact_kde_and_skip_degenerate_groups(spark):
    rng = np.random.default_rng(2)
    samples = rng.normal(size=(1500, 2))
    shapes = {
        "slanted": samples @ [[1, 0.9], [0, 0.1]],
        "needle": samples @ [[1, -1], [0, 1e-4]],
        "far outliers": np.vstack([samples, [[900, -40], [-30, 700]]]),
        "a third alike": np.vstack([samples[:600], np.full((300, 2), 0.5)]),
        "three points": np.array([[0.0, 0.0], [1.0, 0.2], [0.3, 1.0]]),
    }
    degenerate = {
        "two points": samples[:2],
        "line": np.outer(samples[:, 0], [0.1, 0.3]),
        "flat": samples * [1, 0] + 0.1,
    }
    names = [name for name, points in (shapes | degenerate).items() for _ in points]
    x, y = np.vstack([*shapes.values(), *degenerate.values()]).T
    grids = (
        density_grids(
            make_partitioned_df(spark, shape=names, a=x, b=y), "a", "b", ["shape"]
        )
        .toArrow()
        .to_pandas()
    )
    assert set(grids["shape"]) == set(shapes)
    for name, points in shapes.items():
        assert_close_to_exact_kde(grids[grids["shape"] == name], points, "a", "b")


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_cohort_densities_and_contours_match_exact_kde(spark, request, data):
    data_dir = request.getfixturevalue(data)
    grids = dance_energy_density(spark, data_dir).toArrow().to_pandas()
    contours = dance_energy_contours(spark, data_dir).toPandas().sort_values("level_no")
    for cohort, points in load_cohorts(data_dir).items():
        assert_close_to_exact_kde(
            grids[grids.cohort == cohort], points, "danceability", "energy"
        )
        densities_desc = np.sort(exact_kde_grid(points)[2].ravel())[::-1]
        masses = np.linspace(0.05, 1, 8)
        expected = densities_desc[
            np.searchsorted(densities_desc.cumsum() / densities_desc.sum(), 1 - masses)
        ]
        actual = contours[contours.cohort == cohort]
        np.testing.assert_allclose(actual.mass_below, masses)
        np.testing.assert_allclose(
            actual.density_level, expected, atol=0.005 * densities_desc[0]
        )


def test_contour_level_is_highest_density_reaching_cumulative_mass(spark):
    grid_df = make_partitioned_df(spark, key=["a"] * 4, density=[4.0, 3.0, 2.0, 1.0])
    levels_df = contour_levels(grid_df, ["key"], levels=3, lowest_mass=0.0).orderBy(
        "level_no"
    )
    assert [row[2:] for row in levels_df.collect()] == [
        (0.0, 1.0),
        (0.5, 3.0),
        (1.0, 4.0),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    data = pd.DataFrame(
        {
            "x": x,
            "noisy": x + rng.normal(size=300),
            "far": np.round(-8 * x),
            "constant": 0.1,
        }
    )
    data = data.mask(rng.random(data.shape) < 0.2)
    data["only without x"] = np.where(data.x.isna(), x, np.nan)
    data["constant beside x"] = np.where(data.x.isna(), x, 0.7)
    shifted = data.assign(far=data.far + 1e12)
    df = make_partitioned_df(
        spark, **{name: pa.Array.from_pandas(shifted[name]) for name in shifted}
    )
    expected = data.corr()
    for a, b, pair_count, r in correlations(
        df, [(a, b) for a in data for b in data]
    ).collect():
        assert pair_count == (data[a].notna() & data[b].notna()).sum()
        assert r == (
            None
            if np.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-12)
        )


@pytest.mark.parametrize("extremes_first", [True, False])
def test_extreme_rows_affect_only_their_own_pair_and_group(spark, extremes_first):
    rng = np.random.default_rng(4)
    x = rng.random(300)
    baseline = pd.DataFrame(
        {"key": "plain", "x": x, "y": x + rng.random(300), "z": rng.random(300)}
    )
    outliers_missing_y = pd.DataFrame(
        {"key": "plain", "x": 999_999_999.0, "y": np.nan, "z": rng.random(200)}
    )
    shifted_group = baseline.assign(key="far", x=baseline.x + 1e6, y=baseline.y - 1e6)
    data = pd.concat(
        [baseline, outliers_missing_y, shifted_group][:: -1 if extremes_first else 1]
    )
    df = spark.createDataFrame(pa.Table.from_pandas(data, preserve_index=False))

    actual = correlations(
        df, [("x", "y"), ("x", "z")], make_partitioned_df(spark, key=["plain", "far"])
    ).collect()
    assert len(actual) == 4
    for key, a, b, _, r in actual:
        assert r == pytest.approx(data[data.key == key][[a, b]].corr()[a][b], abs=1e-8)
    for (key,), moments in group_moments(df, ["x", "y"], by=["key"]).items():
        complete_rows = data[data.key == key][["x", "y"]].dropna()
        np.testing.assert_allclose(
            moments.scatter / (moments.count - 1), complete_rows.cov(), rtol=1e-8
        )
