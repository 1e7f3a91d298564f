"""Queries that run each cleaning step in isolation, to preview its effect before running the full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.operators import cleaning as steps
from trackmill.plans import cleaning
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_table


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the raw tracks. Distinct rows that share a track_id are kept."""
    return steps.drop_duplicate_rows(read_table(spark, data_dir, "raw_tracks"))


DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT * FROM {duck.RAW}"


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with fewer than nine non-null values from the raw tracks."""
    return steps.drop_sparse_rows(read_table(spark, data_dir, "raw_tracks"))


DROP_SPARSE_ROWS_SQL = f"SELECT * FROM {duck.RAW} WHERE {duck.NON_NULL_COUNT} >= 9"


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the raw tracks with each column's exact median."""
    return steps.fill_medians(read_table(spark, data_dir, "raw_tracks"))


IMPUTE_MEDIAN_SQL = f"""
    WITH fills AS MATERIALIZED {duck.medians(duck.RAW)}
    SELECT * REPLACE ({duck.expand_template("coalesce(@, (SELECT @ FROM fills)) AS @", duck.NUMERIC_COLUMNS)}) FROM {duck.RAW}
"""


def impute_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing strings in the raw tracks, including the unparsed release date, with 'Unknown'."""
    return steps.fill_text(read_table(spark, data_dir, "raw_tracks"))


IMPUTE_UNKNOWN_SQL = f"""SELECT * REPLACE ({duck.expand_template("coalesce(@, 'Unknown') AS @", duck.TEXT_COLUMNS)}) FROM {duck.RAW}"""


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the release dates of the raw tracks and cast `explicit` to boolean."""
    return cleaning.coerce_types(read_table(spark, data_dir, "raw_tracks"))


COERCE_TYPES_SQL = f"""
    SELECT * REPLACE ({duck.PARSED_RELEASE_DATE} AS release_date, coalesce(explicit != 0, false) AS explicit) FROM {duck.RAW}
"""


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, minutes, streams in millions, tier, energy level and a danceable flag to the stored catalogue."""
    return cleaning.add_features(read_table(spark, data_dir, "catalogue_tracks"))


DERIVE_FEATURES_SQL = f"SELECT * FROM {duck.CATALOGUE}"
