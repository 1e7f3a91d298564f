"""Queries that apply the update feed to the catalogue as one batch."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs import updates
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_table
from trackmill.sources.warehouse import Snapshot
from trackmill.workspace import create_scratch_folder

WINNING_UPDATES_SQL = f"""
    SELECT * EXCLUDE (received_at) FROM {duck.UPDATES} WHERE track_id IS NOT NULL AND {duck.NON_NULL_COUNT} >= 9
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the updates into a copy of the catalogue, created on the first run, and return the merged table."""
    location = output_dir or create_scratch_folder(spark, "merged")
    if "catalogue_base" not in Snapshot(spark, location):
        updates.init_catalogue_base(
            read_table(spark, data_dir, "catalogue_tracks"), location
        )
    merged = updates.merge_updates(
        read_table(spark, data_dir, "track_updates"), location
    )
    return updates.read_merged_catalogue(merged).drop("changed_at")


UPSERT_CATALOGUE_SQL = f"""
    WITH winners AS ({WINNING_UPDATES_SQL})
    SELECT *, NULL::BIGINT AS update_id FROM {duck.STORED} WHERE track_id NOT IN (SELECT track_id FROM winners)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at)
        REPLACE ({duck.IMPUTED_TEXT_COLUMNS}, {duck.PARSED_RELEASE_DATE} AS release_date, coalesce(explicit != 0, false) AS explicit)
    FROM winners
"""


def update_artists_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the updates to the artists table, initializing it from the catalogue on the first run."""
    location = output_dir or create_scratch_folder(spark, "artists")
    if updates.ARTISTS.name not in Snapshot(spark, location):
        updates.init_artists_table(
            read_table(spark, data_dir, "catalogue_tracks"), location
        )
    return updates.read_current_artists(
        updates.update_artists(read_table(spark, data_dir, "track_updates"), location)
    )


UPDATE_ARTISTS_TABLE_SQL = f"SELECT * FROM {duck.artists(f'({UPSERT_CATALOGUE_SQL})')}"
