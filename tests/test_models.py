from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    INF,
    catalogue,
    append_rows,
    make_partitioned_df,
    make_stored_track,
)
from tests.comparing import assert_same_rows
from trackmill.jobs.studies import write_clusters
from trackmill.operators import clustering as grid
from trackmill.operators.clustering import fit_kmeans
from trackmill.plans import models
from trackmill.queries.models import (
    audio_clusters,
    genre_classifier,
    hit_classifier,
    popularity_regression,
)
from trackmill.schema import AUDIO_FEATURES, PREDICTORS
from trackmill.sources.tables import read_catalogue
from trackmill.sources.warehouse import Snapshot


def load_non_null_tracks(spark, data_dir: str, *columns: str) -> pd.DataFrame:
    return (
        read_catalogue(spark, data_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset=list(columns))
    )


def with_intercept(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest sum of squared errors across random restarts of Lloyd's algorithm on all points."""
    rng = np.random.default_rng(0)
    distinct_points = np.unique(points, axis=0)
    costs = []
    for _ in range(10):
        centroids = rng.choice(distinct_points, k, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "flooded_data"])
def test_clusters_converge_near_optimum_and_are_deterministic(
    spark, request, location, data
):
    data_dir = request.getfixturevalue(data)
    tracks = load_non_null_tracks(spark, data_dir, "tempo", "energy")
    scales = tracks[["tempo", "energy"]].std().to_numpy()
    points = tracks[["tempo", "energy"]].to_numpy() / scales
    clusters = sorted(audio_clusters(spark, data_dir, location).collect())
    assert [row.cluster_no for row in sorted(clusters, key=lambda row: row[1:3])] == [
        1,
        2,
        3,
        4,
        5,
    ]

    centroids = np.array([row[1:3] for row in clusters]) / scales
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    for i, cluster in enumerate(clusters):
        genres = tracks.genre[labels == i]
        assert np.linalg.norm(points[labels == i].mean(axis=0) - centroids[i]) <= 0.01
        assert (cluster.track_count, cluster.top_genre) == (
            len(genres),
            genres.mode().min(),
        )
        assert cluster.top_genre_share == pytest.approx(
            (genres == cluster.top_genre).mean()
        )
        assert cluster.squared_error == pytest.approx(
            squared_distances[labels == i, i].sum()
        )
    assert squared_distances.min(axis=1).sum() <= 1.05 * best_kmeans_cost(points, 5)

    assignments_df = (
        Snapshot(spark, location)
        .read("track_clusters")
        .select("track_id", "cluster_no")
    )
    assert_same_rows(
        assignments_df, zip(tracks.track_id, (labels + 1).tolist(), strict=True)
    )
    assert [row[:5] for row in sorted(audio_clusters(spark, data_dir).collect())] == [
        row[:5] for row in clusters
    ]


def test_clusters_stay_near_optimum_with_coarsened_grid(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(grid, "MAX_CELLS", 300)
    columns = ["tempo", "energy"]
    points_df = read_catalogue(spark, medium_data).select(columns).dropna()
    (cost,) = (
        fit_kmeans(points_df, columns, 5)
        .assign(points_df)
        .agg(F.sum("squared_distance"))
        .first()
    )
    points = points_df.toPandas()
    assert cost <= 1.05 * best_kmeans_cost((points / points.std()).to_numpy(), 5)


@pytest.mark.parametrize("xs", [[0.0, 1e-6, 2e-6, 500.0, 1000.0], [3.0, 4.0], [7.0]])
def test_kmeans_with_at_most_k_distinct_points_uses_each_as_centroid(spark, xs):
    model = fit_kmeans(
        make_partitioned_df(spark, x=xs * 3, y=[0.1] * len(xs) * 3), ["x", "y"], 5
    )
    np.testing.assert_allclose(model.centres, [[x, 0.1] for x in xs], atol=1e-9)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_regression_matches_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tracks = load_non_null_tracks(spark, data_dir, "popularity", *PREDICTORS)
    features = tracks[list(PREDICTORS)]
    target = tracks.popularity
    coefficients, (rss,), *_ = np.linalg.lstsq(
        with_intercept(features), target, rcond=None
    )
    standardized = [*(coefficients[:-1] * features.std() / target.std()), None]
    fit_stats = (len(tracks), 1 - rss / ((target - target.mean()) ** 2).sum())
    expected = zip([*PREDICTORS, "intercept"], coefficients, standardized, strict=True)
    assert_same_rows(
        popularity_regression(spark, data_dir),
        [(*term, *fit_stats) for term in expected],
    )


def test_regression_handles_constant_and_collinear_features(spark):
    rows = [
        make_stored_track(danceability=x / 10, energy=x / 10, popularity=5 + 4 * x)
        for x in range(10)
    ]
    terms = {
        row.term: row
        for row in models.popularity_regression(catalogue(spark, rows)).collect()
    }
    assert terms["danceability"].coefficient + terms[
        "energy"
    ].coefficient == pytest.approx(40)
    assert (terms["intercept"].coefficient, terms["tempo"].r_squared) == pytest.approx(
        (5, 1)
    )


def test_hit_classifier_log_loss_meets_logistic_regression_baseline(spark, medium_data):
    tracks = load_non_null_tracks(
        spark, medium_data, "release_year", "popularity", *PREDICTORS
    )
    x = with_intercept(tracks[list(PREDICTORS)])
    is_hit = (tracks.popularity >= 67).to_numpy()
    is_train = (tracks.release_year < 2024).to_numpy()
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x[is_train] @ weights))
        weights += np.linalg.solve(
            (x[is_train].T * p * (1 - p)) @ x[is_train],
            x[is_train].T @ (is_hit[is_train] - p),
        )

    def log_loss(labels, probabilities) -> float:
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    scored = hit_classifier(spark, medium_data).toPandas()
    assert sorted(zip(scored.track_id, scored.is_hit)) == sorted(
        zip(tracks.track_id[~is_train], is_hit[~is_train])
    )
    baseline_loss = log_loss(
        is_hit[~is_train], 1 / (1 + np.exp(-x[~is_train] @ weights))
    )
    assert log_loss(scored.is_hit, scored.hit_probability) <= 1.001 * baseline_loss


def test_holdout_labels_do_not_leak_into_training(spark, awkward_data):
    tracks_df = read_catalogue(spark, awkward_data)
    flipped_df = tracks_df.withColumn(
        "popularity", F.expr("IF(release_year >= 2024, 100 - popularity, popularity)")
    )
    assert_same_rows(
        models.score_hits(flipped_df).drop("is_hit"),
        models.score_hits(tracks_df).drop("is_hit"),
    )
    relabelled_df = tracks_df.withColumn(
        "genre", F.expr("IF(release_year >= 2024, 'Rock', genre)")
    )
    assert_same_rows(
        models.suggest_genres(relabelled_df).drop("genre"),
        models.suggest_genres(tracks_df).drop("genre"),
    )


def test_training_includes_all_finite_rows_and_excludes_infinite_rows(spark, location):
    finite_rows = [
        *(make_stored_track(tempo=100.0 + i, popularity=60 + 2 * i) for i in range(8)),
        make_stored_track(tempo=1e100),
    ]
    infinite_rows = [
        make_stored_track(tempo=INF),
        make_stored_track(tempo=INF, release_date=date(2024, 1, 1)),
    ]
    tracks_df = catalogue(spark, finite_rows + infinite_rows)
    assert models.popularity_regression(tracks_df).first().row_count == len(finite_rows)
    assert sum(
        row.track_count for row in write_clusters(tracks_df, location).collect()
    ) == len(finite_rows)
    assert 0 < models.score_hits(tracks_df).first().hit_probability < 1
    assert models.suggest_genres(tracks_df).first().predicted_genre == "Pop"


def test_all_models_raise_when_squared_value_overflows(spark, location):
    tracks_df = catalogue(spark, [make_stored_track(), make_stored_track(tempo=-1e300)])
    fit_clusters = partial(write_clusters, location=location)
    for fit in (
        models.popularity_regression,
        models.score_hits,
        models.suggest_genres,
        fit_clusters,
    ):
        with pytest.raises(Exception, match="too large to fit a model"):
            fit(tracks_df)


def test_hit_probability_is_nonzero_without_positive_training_examples(spark):
    rows = [
        make_stored_track(popularity=10),
        make_stored_track(tempo=90.0),
        make_stored_track(release_date=date(2024, 1, 1)),
    ]
    (prediction,) = models.score_hits(catalogue(spark, rows)).collect()
    assert 0 < prediction.hit_probability < 0.5


@pytest.fixture
def flooded_data(medium_data, tmp_path) -> str:
    """Write a skewed catalogue in which a third of the rows duplicate one typical training-set track."""
    rows = pq.read_table(f"{medium_data}/catalogue_tracks.parquet").to_pylist()
    append_rows(
        tmp_path,
        "catalogue_tracks",
        rows + [make_stored_track(genre="Indie")] * (len(rows) // 2),
    )
    return str(tmp_path)


@pytest.mark.parametrize("data", ["medium_data", "flooded_data"])
def test_genre_classifier_accuracy_meets_nearest_centroid_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    all_tracks = load_non_null_tracks(spark, data_dir)
    classes = all_tracks.genre[all_tracks.genre != "Unknown"].value_counts().index[:12]
    tracks = all_tracks.dropna(subset=list(AUDIO_FEATURES))
    features = list(AUDIO_FEATURES)
    train = tracks[tracks.genre.isin(classes) & (tracks.release_year < 2024)]
    holdout = tracks[tracks.genre.isin(classes) & (tracks.release_year >= 2024)]
    centroids = train.groupby("genre")[features].mean()
    offsets = (holdout[features].to_numpy()[:, None] - centroids.to_numpy()) / train[
        features
    ].std().to_numpy()
    baseline_accuracy = (
        centroids.index[(offsets**2).sum(axis=2).argmin(axis=1)] == holdout.genre
    ).mean()

    predictions = genre_classifier(spark, data_dir).toPandas()
    labelled = predictions[predictions.genre != "Unknown"]
    assert sorted(predictions.track_id) == sorted(
        [*holdout.track_id, *tracks.track_id[tracks.genre == "Unknown"]]
    )
    assert set(predictions.predicted_genre) <= set(classes)
    assert (labelled.genre == labelled.predicted_genre).mean() >= baseline_accuracy


def test_feature_with_zero_within_class_variance_separates_genres(spark):
    rows = [make_stored_track(genre="Pop", tempo=100.0)] * 3 + [
        make_stored_track(genre="Rock", tempo=180.0)
    ]
    unlabelled = make_stored_track(genre="Unknown", tempo=170.0, release_date=None)
    assert models.suggest_genres(catalogue(spark, [*rows, unlabelled])).collect() == [
        ("t1", "Unknown", "Rock")
    ]
