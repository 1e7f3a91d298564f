"""Readers for the input tables in a data directory, each stored as a NAME.parquet file or folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackmill import schema
from trackmill.functions.features import derived_columns
from trackmill.operators.cleaning import nan_as_null

TABLES = {
    "catalogue_tracks": schema.CATALOGUE_TRACKS,
    "raw_tracks": schema.RAW_TRACKS,
    "partner_tracks": schema.PARTNER_TRACKS,
    "track_files": schema.TRACK_FILES,
    "track_updates": schema.TRACK_UPDATES,
    "artist_requests": schema.ARTIST_REQUESTS,
    "artist_searches": schema.ARTIST_SEARCHES,
    "explorer_settings": schema.EXPLORER_SETTINGS,
}

# Streams process a backlog in micro-batches of this size, so a failure reprocesses only one batch.
MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, converting NaN to null."""
    return nan_as_null(
        spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue and add the seven derived columns that reports expect."""
    return read_table(spark, data_dir, "catalogue_tracks").withColumns(
        derived_columns()
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet file, or the files arriving in a folder, converting NaN to null."""
    # Spark's file source requires a plain path to be a folder, but a glob can also match a file.
    path_glob = re.sub(r"(\w)/*$", r"[\1]", path)
    # By default, Spark skips files more than a week older than the newest one it has read.
    reader = spark.readStream.schema(table_schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return nan_as_null(reader.parquet(path_glob))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as an append-only stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])
