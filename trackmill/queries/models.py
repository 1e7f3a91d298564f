"""Queries that fit a model to the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs.studies import write_clusters
from trackmill.plans import models
from trackmill.sources.tables import read_catalogue
from trackmill.workspace import create_scratch_folder


def audio_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five clusters on tempo and energy, write track assignments, and return each cluster with its top genre."""
    return write_clusters(
        read_catalogue(spark, data_dir),
        output_dir or create_scratch_folder(spark, "clusters"),
    )


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress popularity on the audio features and duration, estimating each effect with the others held constant."""
    return models.popularity_regression(read_catalogue(spark, data_dir))


def hit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on older releases to predict high popularity, and score the newer releases."""
    return models.score_hits(read_catalogue(spark, data_dir))


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on audio features, and predict genres for newer tracks and unlabelled tracks."""
    return models.suggest_genres(read_catalogue(spark, data_dir))
