"""Queries that clean and validate raw tracks and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs import loads
from trackmill.plans import cleaning, quality
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_table
from trackmill.workspace import create_scratch_folder


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and sparse rows, impute missing values, cast types and add seven derived columns."""
    return cleaning.clean_tracks(read_table(spark, data_dir, "raw_tracks"))


CLEAN_TRACKS_SQL = f"SELECT * FROM {duck.cleaned(duck.RAW)}"


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw tracks, export them as CSV, and return audit metrics for each step."""
    output_path = output_dir or create_scratch_folder(spark, "audit")
    return loads.clean_and_audit(read_table(spark, data_dir, "raw_tracks"), output_path)


CLEANING_AUDIT_SQL = f"""
    WITH unique_rows AS (SELECT DISTINCT * FROM {duck.RAW}),
        left_over AS (SELECT * FROM unique_rows WHERE {duck.NON_NULL_COUNT} >= 9),
        cleaned AS MATERIALIZED ({CLEAN_TRACKS_SQL}),
        levels AS {duck.melt("cleaned", ["popularity_tier", "energy_level"], "VARCHAR")}
    SELECT 'load' AS step, '*' AS column_name, 'rows' AS metric, count(*)::DOUBLE AS amount FROM raw_tracks
    UNION ALL SELECT 'deduplicate', '*', 'rows_removed', count(*) - (SELECT count(*) FROM unique_rows) FROM raw_tracks
    UNION ALL SELECT 'drop_sparse', '*', 'rows_removed', count(*) - (SELECT count(*) FROM left_over) FROM unique_rows
    UNION ALL SELECT 'fill', feature, 'nulls_found', count(*)
        FROM {duck.melt("left_over", duck.TRACK_COLUMNS, "VARCHAR")} WHERE value IS NULL GROUP BY feature
    UNION ALL SELECT 'fill', feature, 'median', median(value)
        FROM {duck.melt("left_over", duck.NUMERIC_COLUMNS)} GROUP BY feature HAVING count(value) < count(*)
    UNION ALL SELECT 'types', 'release_date', 'nulls_left', count(*) FROM cleaned WHERE release_date IS NULL
    UNION ALL SELECT 'derive', '*', 'columns_added', 7
    UNION ALL SELECT 'derive', name, level, (SELECT count(*) FROM levels WHERE feature = name AND value = level)
        FROM {duck.values_table("name", ["popularity_tier", "energy_level"])},
            {duck.values_table("level", ["Low", "Medium", "High"])}
    UNION ALL SELECT 'finish', '*', 'rows', count(*) FROM cleaned
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row, column, missing value and duplicate counts before and after cleaning."""
    return quality.quality_report(
        cleaning.clean_load(read_table(spark, data_dir, "raw_tracks"))
    )


QUALITY_REPORT_SQL = f"""
    WITH raw AS {duck.RAW}, cleaned AS MATERIALIZED ({CLEAN_TRACKS_SQL})
    SELECT 'raw' AS stage, count(*) AS row_count, 19 AS column_count,
        coalesce(sum(19 - {duck.NON_NULL_COUNT}), 0)::BIGINT AS missing_cells,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS duplicate_rows,
        'string' AS release_date_type
    FROM raw
    UNION ALL
    SELECT 'cleaned', count(*), 26,
        (25 * count(*) - coalesce(sum({duck.NON_NULL_COUNT}), 0) - count(release_year) - count(release_month)
            - count(duration_min) - count(popularity_tier) - count(energy_level) - count(stream_millions))::BIGINT,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)), 'date'
    FROM cleaned
"""


def validate_raw_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return rows that are sparse or have an unparseable date or out-of-range value."""
    output_path = output_dir or create_scratch_folder(spark, "validation")
    return loads.validate_load(
        read_table(spark, data_dir, "raw_tracks"), output_path
    ).read("quarantine")


VALIDATE_RAW_TRACKS_SQL = f"""
    SELECT *, concat_ws(',',
        CASE WHEN {duck.NON_NULL_COUNT} < 9 THEN 'sparse' END,
        CASE WHEN release_date IS NOT NULL AND {duck.PARSED_RELEASE_DATE} IS NULL THEN 'release_date' END,
        CASE WHEN duration_ms < 0 THEN 'duration_ms' END,
        CASE WHEN popularity NOT BETWEEN 0 AND 100 THEN 'popularity' END,
        {duck.expand_template("CASE WHEN @ NOT BETWEEN 0 AND 1 THEN '@' END", ["danceability", "energy", "instrumentalness"])},
        CASE WHEN tempo NOT BETWEEN 50 AND 200 THEN 'tempo' END) AS failed_rules
    FROM {duck.RAW} WHERE failed_rules != ''
"""


def guess_release_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the date format that matches the most raw release dates, and parse them with it."""
    return cleaning.parse_inferred_dates(read_table(spark, data_dir, "raw_tracks"))


def approx_median_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and publish the raw tracks, imputing approximate medians, and return each column's fill value."""
    output_path = output_dir or create_scratch_folder(spark, "cleaned")
    return loads.clean_with_approx_medians(
        read_table(spark, data_dir, "raw_tracks"), output_path
    )
