"""Catalogue models. All passes over the tracks run in Spark, and scoring uses column expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.features import HIGH_POPULARITY_MIN
from trackmill.functions.sql import double_literal
from trackmill.operators.clustering import Clustering
from trackmill.operators.correlation import Moments, group_moments
from trackmill.plans.genres import largest_genres
from trackmill.schema import AUDIO_FEATURES, PREDICTORS, UNKNOWN
from trackmill.workspace import create_constant_table

CLUSTER_FEATURES = ("tempo", "energy")

# Classifiers are trained on releases before this year and score releases from this year onwards.
FIRST_SCORED_YEAR = 2024


def filter_finite(tracks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the tracks usable for training: those with a finite value in every given column.

    A finite magnitude of 1e140 or more fails the job, because sums of squares could silently overflow.
    """

    def all_below(limit: float) -> str:
        return " AND ".join(
            f"abs(double({name})) < {double_literal(limit)}" for name in columns
        )

    error_expr = f"raise_error('A number in {', '.join(columns)} is too large to fit a model to.')"
    return tracks.filter(
        f"CASE WHEN {all_below(1e140)} THEN true WHEN {all_below(np.inf)} THEN {error_expr} END"
    )


def cluster_summary(assignments: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each cluster's centroid, size, top genre with its share, and sum of squared errors."""
    by_genre = assignments.groupBy("cluster_no", "genre").agg(
        F.expr("count(*) AS tracks"), F.expr("sum(squared_distance) AS error")
    )
    return by_genre.groupBy("cluster_no").agg(
        *(
            clustering.centre_of(name).alias(f"centre_{name}")
            for name in clustering.columns
        ),
        F.expr("sum(tracks) AS track_count"),
        F.expr("min_by(genre, struct(-tracks, genre)) AS top_genre"),
        F.expr("max(tracks) / sum(tracks) AS top_genre_share"),
        F.expr("sum(error) AS squared_error"),
    )


def popularity_regression(
    tracks: DataFrame, features: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Fit a least-squares linear regression of popularity on the features and return one row per term.

    `standardized` is the coefficient in standard deviations of popularity per standard deviation
    of the feature. The fit takes two passes and gives the minimum-norm solution for collinear features.
    """
    columns = [*features, "popularity"]
    moments = group_moments(filter_finite(tracks, columns), columns).get(())
    if moments is None:
        rows = [(term, None, None, 0, None) for term in (*features, "intercept")]
    else:
        scatter = moments.scatter[:-1, :-1]
        cross_products = moments.scatter[:-1, -1]
        total_ss = moments.scatter[-1, -1]
        slopes = _solve(scatter, cross_products)
        has_variance = total_ss > 0
        fit_stats = (
            moments.count,
            slopes @ cross_products / total_ss if has_variance else None,
        )
        rows = [
            (
                name,
                slope,
                (
                    slope * np.sqrt(max(feature_ss, 0) / total_ss)
                    if has_variance
                    else None
                ),
                *fit_stats,
            )
            for name, slope, feature_ss in zip(
                features, slopes, np.diag(scatter), strict=True
            )
        ]
        rows.append(
            (
                "intercept",
                moments.mean[-1] - slopes @ moments.mean[:-1],
                None,
                *fit_stats,
            )
        )
    ddl = "term string, coefficient double, standardized double, row_count bigint, r_squared double"
    return create_constant_table(tracks.sparkSession, rows, ddl)


def score_hits(
    tracks: DataFrame,
    features: Sequence[str] = PREDICTORS,
    first_scored_year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Train a logistic regression on older tracks and return each newer track's hit label and probability."""
    labelled = tracks.dropna(subset=["popularity", *features]).withColumn(
        "is_hit", F.col("popularity") >= HIGH_POPULARITY_MIN
    )
    training_tracks = filter_finite(
        labelled.filter(F.col("release_year") < first_scored_year), features
    )
    log_odds = "0D"
    if not training_tracks.isEmpty():
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_tracks)
        model = LogisticRegression(family="binomial").fit(
            assembled.selectExpr("features", "double(is_hit) AS label")
        )
        log_odds = _linear_expr(features, model.coefficients.toArray(), model.intercept)
    # Clip the log-odds; separable or single-class training data would otherwise give probabilities of 0 or 1.
    probability = f"1 / (1 + exp(-least(greatest({log_odds}, -30), 30)))"
    scoring_tracks = labelled.filter(F.col("release_year") >= first_scored_year)
    return scoring_tracks.selectExpr(
        "track_id", "is_hit", f"{probability} AS hit_probability"
    )


def suggest_genres(
    tracks: DataFrame,
    features: Sequence[str] = AUDIO_FEATURES,
    class_count: int = 12,
    first_scored_year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Return a `predicted_genre` for newer tracks in the largest genres and for tracks of unknown genre.

    Uses linear discriminant analysis, which needs only per-genre moments and so takes two passes.
    Class priors are uniform, so class imbalance does not bias predictions towards a large genre.
    """
    genre = F.col("genre")
    year = F.col("release_year")
    classes = [
        row.genre
        for row in largest_genres(
            tracks.filter(genre != UNKNOWN), class_count
        ).collect()
    ]
    training_tracks = filter_finite(
        tracks.filter(genre.isin(classes) & (year < first_scored_year)), features
    )
    moments = group_moments(training_tracks, features, by=["genre"])
    model_classes = [name for name in classes if (name,) in moments]
    if model_classes:
        scores = [
            _linear_expr(features, *params)
            for params in _discriminants([moments[name,] for name in model_classes])
        ]
    else:
        model_classes, scores = classes[:1], ["0D"]
    should_score = (genre.isin(classes) & (year >= first_scored_year)) | (
        genre == UNKNOWN
    )
    best_index = F.expr("int(array_position(scores, array_max(scores)))")
    predicted = F.try_element_at(F.lit(model_classes).cast("array<string>"), best_index)
    return (
        tracks.dropna(subset=list(features))
        .filter(should_score)
        .selectExpr("track_id", "genre", f"array({', '.join(scores)}) AS scores")
        .select("track_id", "genre", predicted.alias("predicted_genre"))
    )


def _discriminants(class_moments: Sequence[Moments]) -> list[tuple[np.ndarray, float]]:
    """Return the LDA weights and intercept for each class. The highest-scoring class is the most likely."""
    counts = np.array([group.count for group in class_moments])
    means = np.array([group.mean for group in class_moments])
    overall_mean = counts @ means / counts.sum()
    offsets = means - overall_mean
    # Regularize with a little between-class variance so features with zero within-class variance stay usable.
    covariance = (
        sum(group.scatter for group in class_moments)
        + 1e-6 * np.diag(counts @ offsets**2)
    ) / counts.sum()
    weights = [_solve(covariance, offset) for offset in offsets]
    return [
        (weight, -weight @ (overall_mean + offset / 2))
        for weight, offset in zip(weights, offsets, strict=True)
    ]


def _solve(scatter: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve `scatter @ x = target` with feature scaling, tolerating constant and collinear features."""
    diagonal = np.diag(scatter)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1))
    return (
        np.linalg.lstsq(scatter / np.outer(scale, scale), target / scale, rcond=1e-12)[
            0
        ]
        / scale
    )


def _linear_expr(features: Sequence[str], weights: np.ndarray, intercept: float) -> str:
    terms = (
        f"{name} * {double_literal(weight)}"
        for name, weight in zip(features, weights, strict=True)
    )
    return " + ".join([double_literal(intercept), *terms])
