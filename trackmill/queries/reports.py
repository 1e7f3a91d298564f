"""Queries that generate complete reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs.answers import QUESTIONS, answer
from trackmill.jobs.dashboard import DashboardOptions, write_dashboard_report
from trackmill.jobs.refresh import export_folder, refresh_from_files
from trackmill.jobs.reports import write_exploration_report, write_insights_report
from trackmill.operators.listing import unpivot_tables
from trackmill.queries.artists import most_consistent_artists_sql
from trackmill.queries.cleaning import CLEAN_TRACKS_SQL
from trackmill.queries.popularity import (
    duration_buckets_sql,
    build_popularity_correlates_sql,
    build_sweet_spot_sql,
)
from trackmill.queries.trends import build_genre_trend_slopes_sql
from trackmill.sources.csv_files import write_cleaned_csv
from trackmill.sources.tables import read_catalogue, read_table
from trackmill.sources.warehouse import Snapshot
from trackmill.workspace import create_scratch_folder


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source table for each exploratory analysis chart and list the tables written."""
    location = output_dir or create_scratch_folder(spark, "exploration")
    return write_exploration_report(read_catalogue(spark, data_dir), location)


def dashboard_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue, build all four dashboard pages from the export and return their data in long format."""
    location = output_dir or create_scratch_folder(spark, "dashboard")
    tracks = read_catalogue(spark, data_dir)
    export_path = export_folder(location)
    write_cleaned_csv(tracks, export_path)
    options = DashboardOptions(
        first_artist="Orvane Tulmesk",
        second_artist="dj_kelbrix",
        genres=("Jazz", "Metal"),
        years=(2016, 2022),
        popularity=(20, 90),
        axes=("loudness", "tempo"),
        trend_years=(2010, 2020),
    )
    snapshot = write_dashboard_report(
        spark, export_path, location, options, tracks.schema
    )
    table_readers = {
        name: partial(snapshot.read, name)
        for name in snapshot.names
        if name != "explorer_samples"
    }
    return unpivot_tables(spark, table_readers)


def published_queries_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh from the delivered files, run all ten queries on the published tables and unpivot the results."""
    location = output_dir or create_scratch_folder(spark, "catalogue")
    refresh_from_files(read_table(spark, data_dir, "track_files"), location)
    snapshot = Snapshot(spark, location)
    parameters = {
        "top_artists": {"n": 25},
        "genre_profile": {"genre": "Jazz"},
        "top_danceable": {"n": 50},
        "artist_search": {"text": "orvane"},
    }
    queries = {
        name: partial(answer, snapshot, name, **parameters.get(name, {}))
        for name in QUESTIONS
    }
    return unpivot_tables(spark, queries).withColumnRenamed("table_name", "query_name")


def insights_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh from the raw tracks and return five business insights."""
    location = output_dir or create_scratch_folder(spark, "insights")
    return write_insights_report(
        read_table(spark, data_dir, "raw_tracks"), location
    ).read("insights")


INSIGHTS_REPORT_SQL = f"""
    WITH tracks AS MATERIALIZED ({CLEAN_TRACKS_SQL})
    SELECT 'popularity_driver' AS insight, feature AS subject, r AS amount FROM ({build_popularity_correlates_sql("tracks")})
    UNION ALL SELECT 'genre_trend', genre, slope FROM ({build_genre_trend_slopes_sql("tracks")})
    UNION ALL SELECT 'sweet_spot', 'percentage', sweet_pct FROM ({build_sweet_spot_sql("tracks")})
    UNION ALL SELECT 'consistent_artist', artist_name, std_pop FROM ({most_consistent_artists_sql("tracks")})
    UNION ALL SELECT 'best_duration', duration_range, avg_popularity
        FROM ({duration_buckets_sql("tracks")}) WHERE is_best
"""
