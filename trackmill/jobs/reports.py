"""Reporting jobs. Each publishes a set of tables that replaces the previous report."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.jobs.refresh import refresh
from trackmill.operators import profiling
from trackmill.operators.cleaning import text_columns
from trackmill.plans import artists, charts, genres, overview, popularity, trends
from trackmill.plans.cells import rollup_tracks
from trackmill.plans.insights import compute_insights
from trackmill.sources.warehouse import Draft, Snapshot, publish
from trackmill.workspace import (
    run_concurrently,
    create_constant_table,
    materialize,
    releasing_tables,
    settle,
)


def write_report(
    spark: SparkSession, location: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> Snapshot:
    """Build tables concurrently, submitting them in the given order, and publish them atomically."""
    with Draft(spark, location) as draft, releasing_tables():
        run_concurrently(
            spark,
            *(
                partial(lambda name: draft.replace(name, builders[name]()), name)
                for name in builders
            )
        )
    return Snapshot(spark, location)


@releasing_tables()
def write_exploration_report(tracks: DataFrame, location: str) -> DataFrame:
    """Publish the chart tables, then read them back and return their names, row counts and column counts.

    Eleven of the fourteen tables are derived from two shared aggregates. A DataFrame lists its files
    once, so all charts reflect the same snapshot of the catalogue.
    """
    spark = tracks.sparkSession
    rollup, value_counts = run_concurrently(
        spark,
        lambda: settle(rollup_tracks(tracks), "cells"),
        lambda: materialize(
            charts.shared_value_counts(tracks), "tally", partition_by=["feature"]
        ),
    )
    builders = {
        "chart_samples": lambda: charts.chart_samples(tracks, cells=rollup),
        "genre_violins": lambda: charts.genre_violins(value_counts, cells=rollup),
        "tier_feature_densities": lambda: charts.tier_feature_densities(value_counts),
        "audio_box_stats": lambda: charts.box_summary(
            charts.feature_boxes(value_counts)
        ),
        "popularity_duration_histograms": lambda: charts.feature_histograms(
            value_counts
        ),
        "histogram_density_curves": lambda: charts.histogram_curves(value_counts),
        "correlation_matrix": lambda: popularity.correlation_matrix(tracks),
        "category_shares": lambda: overview.category_shares(rollup),
        "most_prolific_artists": lambda: artists.most_prolific_artists(tracks),
        "genre_volume_pivot": lambda: trends.genre_volume_pivot(rollup),
        "seasonal_danceability_pivot": lambda: trends.seasonal_pivot(rollup),
        "dashboard_trends": lambda: trends.popularity_band(rollup),
        "tier_feature_means": lambda: popularity.tier_feature_means(rollup),
        "top_genres": lambda: genres.top_genres(rollup),
    }
    snapshot = write_report(spark, location, builders)
    row_counts = run_concurrently(
        spark, *(snapshot.read(name).count for name in builders)
    )
    sizes = [
        (name, count, len(snapshot.schema(name)))
        for name, count in zip(builders, row_counts, strict=True)
    ]
    return create_constant_table(
        spark, sizes, "table_name string, row_count bigint, column_count int"
    )


@releasing_tables()
def write_profile_report(table: DataFrame, location: str) -> Snapshot:
    """Profile any table and publish `profile` (one row per column) along with four detailed profile tables."""
    with Draft(table.sparkSession, location) as draft:

        def write_value_profiles() -> None:
            summary = settle(
                profiling.summarize_values(table, table.columns), "value-summary"
            )
            draft.replace("profile", profiling.profile_columns(table, summary))
            draft.replace(
                "profile_text",
                summary.filter(F.col("column_name").isin(text_columns(table))).coalesce(
                    1
                ),
            )

        run_concurrently(
            draft.spark,
            write_value_profiles,
            lambda: draft.replace("profile_numeric", profiling.profile_numeric(table)),
            lambda: draft.replace(
                "profile_duplicates", profiling.profile_duplicates(table)
            ),
            lambda: draft.replace(
                "profile_top_values", profiling.profile_top_values(table)
            ),
        )
    return Snapshot(table.sparkSession, location)


def write_insights_report(raw: DataFrame, location: str) -> Snapshot:
    """Refresh `location` from a raw load, then compute and publish `insights` from its tracks table."""
    refresh(raw, location)
    return write_insights(raw.sparkSession, location)


@releasing_tables()
def write_insights(spark: SparkSession, location: str) -> Snapshot:
    """Compute and publish `insights` from the existing tracks table at `location`."""
    return publish(
        location, insights=compute_insights(Snapshot(spark, location).read("tracks"))
    )
