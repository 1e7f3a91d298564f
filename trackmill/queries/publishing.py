"""Queries that publish tables or exports and read the results back."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs import refresh
from trackmill.plans import tables
from trackmill.plans.cleaning import clean_tracks
from trackmill.queries import duckdb_terms as duck
from trackmill.queries.deliveries import READ_TRACK_FILES_SQL
from trackmill.sources.csv_files import read_cleaned_csv, write_cleaned_csv
from trackmill.sources.tables import read_catalogue, read_table
from trackmill.sources.warehouse import Draft, Snapshot, publish
from trackmill.workspace import releasing_tables, create_scratch_folder


def catalogue_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh from the delivered CSV files and return the published tracks table."""
    location = output_dir or create_scratch_folder(spark, "catalogue")
    refresh.refresh_from_files(read_table(spark, data_dir, "track_files"), location)
    return Snapshot(spark, location).read("tracks")


CATALOGUE_REFRESH_SQL = duck.to_tracks_table(duck.cleaned(f"({READ_TRACK_FILES_SQL})"))


def publish_partner_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each partner load using its own medians and inferred date format, then publish them together."""
    location = output_dir or create_scratch_folder(spark, "catalogue")
    refresh.refresh_from_loads(read_table(spark, data_dir, "partner_tracks"), location)
    return Snapshot(spark, location).read("tracks")


def catalogue_refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted refresh, rerun it and reconcile the four outputs to verify recovery."""
    location = output_dir or create_scratch_folder(spark, "catalogue")
    raw = read_table(spark, data_dir, "raw_tracks")
    with releasing_tables():
        refresh.write_tracks(Draft(spark, location), clean_tracks(raw))
    refresh.refresh(raw, location)
    return refresh.reconcile(spark, location)


CATALOGUE_REFRESH_RESTART_SQL = f"""
    SELECT unnest(['cleaned_csv', 'tracks', 'artists', 'genres']) AS output_name,
        unnest([count(*), count(*), count(DISTINCT artist_name), count(DISTINCT genre)]) AS row_count,
        unnest([26, 26, 6, 6]) AS column_count, count(*) AS tracks_covered
    FROM {duck.cleaned(duck.RAW)}
"""


def cleaned_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue and its derived columns to CSV, then read it back with the same schema."""
    export_path = refresh.export_folder(
        output_dir or create_scratch_folder(spark, "export")
    )
    tracks = read_catalogue(spark, data_dir)
    write_cleaned_csv(tracks, export_path)
    return read_cleaned_csv(spark, export_path, tracks.schema)


CLEANED_CSV_ROUND_TRIP_SQL = f"""
    SELECT * REPLACE ({duck.expand_template("nullif(@, '') AS @", [name for name in duck.TEXT_COLUMNS if name != "release_date"])})
    FROM {duck.CATALOGUE}
"""


def publish_tracks_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored catalogue, with its derived columns, as the tracks table."""
    location = output_dir or create_scratch_folder(spark, "tables")
    with Draft(spark, location) as draft:
        refresh.write_tracks(draft, read_catalogue(spark, data_dir))
    return Snapshot(spark, location).read("tracks")


PUBLISH_TRACKS_TABLE_SQL = duck.to_tracks_table(duck.CATALOGUE)


def publish_artists_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the per-artist table of track counts, mean scores and total streams."""
    location = output_dir or create_scratch_folder(spark, "tables")
    return publish(
        location, artists=tables.artists_table(read_catalogue(spark, data_dir))
    ).read("artists")


PUBLISH_ARTISTS_TABLE_SQL = f"SELECT * FROM {duck.artists(duck.STORED)}"


def publish_genres_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the per-genre table of track counts and mean scores."""
    location = output_dir or create_scratch_folder(spark, "tables")
    return publish(
        location, genres=tables.genres_table(read_catalogue(spark, data_dir))
    ).read("genres")


PUBLISH_GENRES_TABLE_SQL = f"""
    SELECT genre, count(*) AS track_count, {duck.means(to_even=True, popularity=2, danceability=2, energy=2, tempo=2)}
    FROM {duck.STORED} GROUP BY genre
"""
