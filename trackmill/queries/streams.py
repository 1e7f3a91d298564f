"""Queries that run a streaming job over all available data and return its output table.

When rerun with the same `output_dir`, a query resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmill.queries import duckdb_terms as duck
from trackmill.queries.artists import TOP_ARTISTS_SQL
from trackmill.queries.deliveries import READ_TRACK_FILES_SQL, RECORD_COUNTS_SQL
from trackmill.queries.trends import build_genre_year_popularity_sql
from trackmill.queries.updates import UPSERT_CATALOGUE_SQL, WINNING_UPDATES_SQL
from trackmill.sources.tables import read_catalogue, stream_table
from trackmill.sources.warehouse import Snapshot
from trackmill.streaming import aggregates, duplicates, feed, ingest
from trackmill.streaming.running import run_available_now, read_appended
from trackmill.workspace import create_scratch_folder


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV file into the raw table exactly once and return a per-file summary."""
    location = output_dir or create_scratch_folder(spark, "ingest")
    run_available_now(
        ingest.ingest_files(stream_table(spark, data_dir, "track_files"), location)
    )
    return ingest.summarize_ingestion(spark, location)


STREAM_INGEST_FILES_SQL = f"""
    SELECT file_id, count(record_no) AS accepted_count,
        coalesce(max(record_count), 0) - count(record_no) AS rejected_count,
        (19 * count(record_no) - sum({duck.NON_NULL_COUNT}))::BIGINT AS missing_cells
    FROM (SELECT file_id FROM track_files)
    LEFT JOIN ({RECORD_COUNTS_SQL}) USING (file_id) LEFT JOIN ({READ_TRACK_FILES_SQL}) USING (file_id)
    GROUP BY file_id
"""


def stream_clean_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and clean incoming updates, imputing missing values with the stored catalogue's medians."""
    location = output_dir or create_scratch_folder(spark, "cleaned-updates")
    updates = stream_table(spark, data_dir, "track_updates")
    run_available_now(
        feed.clean_updates(updates, read_catalogue(spark, data_dir), location)
    )
    return read_appended(spark, location, "cleaned_updates")


STREAM_CLEAN_UPDATES_SQL = "SELECT * FROM " + duck.with_derived_columns(f"""(
    WITH fills AS MATERIALIZED {duck.medians(f"(SELECT * REPLACE (0 AS explicit) FROM {duck.STORED})")}
    SELECT DISTINCT * EXCLUDE (changed_at, received_at) REPLACE (
        {duck.IMPUTED_TEXT_COLUMNS}, {duck.PARSED_RELEASE_DATE} AS release_date, coalesce(explicit != 0, false) AS explicit,
        {duck.expand_template("coalesce(@, (SELECT @ FROM fills)) AS @", [name for name in duck.NUMERIC_COLUMNS if name != "explicit"])})
    FROM {duck.UPDATES} WHERE {duck.NON_NULL_COUNT} >= 9)
""")


def stream_drop_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the update feed, emitting each distinct track row once."""
    location = output_dir or create_scratch_folder(spark, "distinct-updates")
    run_available_now(
        duplicates.append_distinct_tracks(
            stream_table(spark, data_dir, "track_updates"), location
        )
    )
    return duplicates.read_distinct_tracks(spark, location)


STREAM_DROP_DUPLICATES_SQL = f"SELECT DISTINCT * EXCLUDE (update_id, changed_at, received_at) FROM {duck.UPDATES}"


def stream_latest_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each updated track, handling late and duplicate messages."""
    location = output_dir or create_scratch_folder(spark, "latest-tracks")
    run_available_now(
        feed.upsert_latest_tracks(
            stream_table(spark, data_dir, "track_updates"), location
        )
    )
    return feed.LATEST_TRACKS.read(Snapshot(spark, location))


STREAM_LATEST_TRACKS_SQL = WINNING_UPDATES_SQL


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily quality metrics for the update feed: duplicate, late and sparse messages, and invalid dates."""
    location = output_dir or create_scratch_folder(spark, "feed-quality")
    run_available_now(
        feed.maintain_daily_quality(
            stream_table(spark, data_dir, "track_updates"), location
        )
    )
    return Snapshot(spark, location).read("daily_quality")


STREAM_DAILY_QUALITY_SQL = f"""
    SELECT make_timestamp(epoch_us(coalesce(changed_at, received_at)))::DATE AS change_day,
        count(*) AS message_count, sum(copies - 1)::BIGINT AS repeat_count,
        count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_count,
        count(*) FILTER ({duck.NON_NULL_COUNT} < 9) AS sparse_count,
        count(release_date) - count({duck.PARSED_RELEASE_DATE}) AS bad_date_count,
        sum(19 - {duck.NON_NULL_COUNT})::BIGINT AS missing_cells
    FROM (SELECT *, count(*) AS copies FROM {duck.UPDATES} GROUP BY ALL) GROUP BY change_day
"""


def stream_top_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the artists table and the top ten artists as tracks arrive."""
    location = output_dir or create_scratch_folder(spark, "live-artists")
    run_available_now(
        aggregates.maintain_top_artists(
            stream_table(spark, data_dir, "catalogue_tracks"), location
        )
    )
    return Snapshot(spark, location).read("top_artists")


STREAM_TOP_ARTISTS_SQL = TOP_ARTISTS_SQL


def stream_genre_year_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update popularity per genre and year as tracks are upserted from the feed."""
    location = output_dir or create_scratch_folder(spark, "live-genres")
    updates = stream_table(spark, data_dir, "track_updates")
    run_available_now(
        aggregates.maintain_genre_year_popularity(
            updates, read_catalogue(spark, data_dir), location
        )
    )
    return Snapshot(spark, location).read("genre_year_popularity")


STREAM_GENRE_YEAR_POPULARITY_SQL = build_genre_year_popularity_sql(
    duck.with_derived_columns(f"({UPSERT_CATALOGUE_SQL})")
)
