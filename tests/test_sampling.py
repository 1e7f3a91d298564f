from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import make_partitioned_df
from tests.comparing import assert_same_rows, collect_rows
from trackmill.operators.sampling import (
    count_by_fingerprint,
    draw_samples,
    fetch_sampled_rows,
    sample_rows,
)
from trackmill.plans import charts, explorer, popularity
from trackmill.plans.genres import keep_largest_genres
from trackmill.sources.tables import read_catalogue, read_table


def assert_fair_sample(
    sample: list[tuple], population: list[tuple], size: int, popularity_index: int
) -> None:
    """Assert that `sample` is drawn without replacement and its mean popularity is close to the population's.

    Each sample row starts with its draw number. `popularity_index` is the index of popularity in a population row.
    """
    assert sorted(row[0] for row in sample) == list(
        range(1, min(size, len(population)) + 1)
    )
    assert Counter(row[1:] for row in sample) <= Counter(population)
    if len(population) > size:
        population_scores = pd.Series([row[popularity_index] for row in population])
        sample_scores = pd.Series([row[popularity_index + 1] for row in sample])
        assert abs(
            sample_scores.mean() - population_scores.mean()
        ) <= 5 * population_scores.std() / np.sqrt(size)


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = make_partitioned_df(spark, a=[None, 1, *range(2000)], b=[1, None, *[0] * 2000])
    sample = sample_rows(df, 50, seed=42).collect()
    assert len(sample) == 50
    assert_same_rows(
        sample_rows(df.orderBy(F.desc("a")).repartition(3), 50, seed=42), sample
    )
    assert set(sample_rows(df, 50, seed=1).collect()) != set(sample)


def test_small_population_returns_all_rows_including_duplicates(spark):
    df = make_partitioned_df(spark, a=[1, 1, 1, None, None, 2])
    assert_same_rows(sample_rows(df, 100, seed=0).drop("draw_no"), df)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    """Across many seeds, sample counts for each third of the population must match the hypergeometric mean and variance."""
    values = (
        [("flood", 0)] * 600
        + [("triple", n // 3) for n in range(600)]
        + [("lone", n) for n in range(600)]
    )
    df = make_partitioned_df(
        spark, kind=[kind for kind, _ in values], n=[n for _, n in values]
    )
    trials, size = 400, 60
    populations_df = count_by_fingerprint(df).selectExpr(
        "*",
        f"explode(sequence(1, {trials})) AS trial",
        f"{len(values)} AS pool_size",
        f"{size} AS sample_size",
    )
    sampled_df = fetch_sampled_rows(
        draw_samples(populations_df.withColumn("seed", F.col("trial")), ["trial"]), df
    )
    counts = sampled_df.groupBy("kind", "trial").count()
    expected_variance = size * (1 / 3) * (2 / 3) * (1800 - size) / 1799
    stats = counts.groupBy("kind").agg(F.avg("count"), F.variance("count")).collect()
    assert len(stats) == 3
    for _, mean, variance in stats:
        assert mean == pytest.approx(
            size / 3, abs=4 * np.sqrt(expected_variance / trials)
        )
        assert variance == pytest.approx(expected_variance, rel=0.25)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_chart_samples(spark, request, data):
    tracks = read_catalogue(spark, request.getfixturevalue(data))
    samples = charts.chart_samples(tracks)
    track_columns = samples.columns[2:]
    sampled_rows = collect_rows(samples)
    sizes = {
        "tier_scatter": 5000,
        "genre_scatter": 3000,
        "pair_plot": 2000,
        "duration_scatter": 8000,
    }
    for name, size in sizes.items():
        population_df = (
            keep_largest_genres(tracks) if name == "genre_scatter" else tracks
        ).select(track_columns)
        assert_fair_sample(
            [row[1:] for row in sampled_rows if row[0] == name],
            collect_rows(population_df),
            size,
            track_columns.index("popularity"),
        )


@pytest.mark.parametrize(
    ("data", "size"), [("medium_data", 5000), ("awkward_data", 30)]
)
def test_explorer_samples(spark, request, data, size):
    data_dir = request.getfixturevalue(data)
    tracks = read_catalogue(spark, data_dir)
    settings = read_table(spark, data_dir, "explorer_settings")
    samples = explorer.setting_samples(tracks, settings, size)
    track_columns = samples.columns[3:]
    sampled_rows = collect_rows(samples)
    for setting_id, genres, *bounds in settings.collect():
        population = collect_rows(
            explorer.filter_tracks(tracks, genres or (), bounds[:2], bounds[2:]).select(
                track_columns
            )
        )
        setting_rows = [row for row in sampled_rows if row[0] == setting_id]
        assert all(row[2] == len(population) for row in setting_rows)
        assert_fair_sample(
            [(row[1], *row[3:]) for row in setting_rows],
            population,
            size,
            track_columns.index("popularity"),
        )


@pytest.mark.parametrize("truncate", [False, True])
def test_duration_trend_is_moving_mean_of_scatter_sample(spark, awkward_data, truncate):
    tracks = read_catalogue(spark, awkward_data)
    trend_df = popularity.sampled_duration_trend(
        tracks, size=100, frame=10, truncate=truncate
    )
    trend_pdf = trend_df.toPandas().sort_values("place")
    scatter_df = charts.chart_samples(tracks).where(
        "sample_name = 'duration_scatter' AND draw_no <= 100"
    )
    points = (
        scatter_df.dropna(subset=["duration_ms", "popularity"])
        .select("track_id", "popularity")
        .collect()
    )
    assert_same_rows(trend_df.select("track_id", "popularity"), points)
    assert trend_pdf.place.tolist() == list(range(1, len(points) + 1))
    assert trend_pdf.duration_min.is_monotonic_increasing
    expected = (
        np.convolve(
            np.pad(trend_pdf.popularity, (5, 4), mode="symmetric"),
            np.ones(10),
            mode="valid",
        )
        / 10
    )
    np.testing.assert_allclose(
        trend_pdf.smoothed, np.trunc(expected) if truncate else expected
    )
