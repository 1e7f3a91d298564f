"""Queries that profile raw data before it is cleaned."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs.reports import write_profile_report
from trackmill.operators import profiling
from trackmill.operators.sketches import estimate_distinct
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_table
from trackmill.workspace import create_scratch_folder

_TEXT_VALUE_COUNTS_SQL = f"""(
    SELECT feature AS column_name, value AS value_text, count(*) AS value_count,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value))::INT AS place
    FROM {duck.melt("raw_tracks", duck.TEXT_COLUMNS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY feature, value)
"""


def raw_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profile report and return each column's type, missing count and distinct count."""
    location = output_dir or create_scratch_folder(spark, "profile")
    return write_profile_report(
        read_table(spark, data_dir, "raw_tracks"), location
    ).read("profile")


RAW_PROFILE_REPORT_SQL = f"""
    SELECT *, (sum(missing_count) OVER ())::BIGINT AS total_missing
    FROM (
        SELECT feature AS column_name, list_position({duck.TRACK_COLUMNS}, feature) AS column_no,
            CASE WHEN feature IN {duck.TEXT_COLUMNS} THEN 'string' WHEN feature IN {duck.AUDIO_FEATURES} THEN 'double'
                ELSE 'bigint' END AS data_type,
            (SELECT count(*) FROM raw_tracks) AS row_count, count(is_row) - count(value) AS missing_count,
            {duck.rounded_ratio("100 * (count(is_row) - count(value))", "count(is_row)", 2, to_even=True)} AS missing_pct,
            count(DISTINCT CASE WHEN value = '-0.0' THEN '0.0' ELSE value END) AS distinct_count
        FROM {duck.values_table("feature", duck.TRACK_COLUMNS)}
        LEFT JOIN {duck.melt(f"(SELECT *, true AS is_row FROM {duck.RAW})", duck.TRACK_COLUMNS, "VARCHAR")} USING (feature)
        GROUP BY feature)
"""


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values, highest count first, in a single scan."""
    return profiling.profile_missing(read_table(spark, data_dir, "raw_tracks"))


PROFILE_MISSING_SQL = f"""
    SELECT column_name, missing_count, missing_pct FROM ({RAW_PROFILE_REPORT_SQL}) WHERE missing_count > 0
"""


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact distinct count, to distinguish keys from categorical columns."""
    return profiling.profile_cardinality(read_table(spark, data_dir, "raw_tracks"))


PROFILE_CARDINALITY_SQL = (
    f"SELECT column_name, distinct_count FROM ({RAW_PROFILE_REPORT_SQL})"
)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.profile_numeric(read_table(spark, data_dir, "raw_tracks"))


PROFILE_NUMERIC_SQL = f"""
    SELECT feature AS column_name, count(value) AS value_count, avg(value) AS mean, stddev(value) AS std,
        min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS maximum
    FROM {duck.values_table("feature", duck.NUMERIC_COLUMNS)} LEFT JOIN {duck.melt(duck.RAW, duck.NUMERIC_COLUMNS)} USING (feature)
    GROUP BY feature
"""


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of each text column."""
    return profiling.profile_text(read_table(spark, data_dir, "raw_tracks"))


PROFILE_TEXT_SQL = f"""
    SELECT column_name, coalesce(sum(value_count), 0)::BIGINT AS value_count, count(value_text) AS distinct_count,
        arg_min(value_text, place) AS top_value, max(value_count) AS top_count
    FROM {duck.values_table("column_name", duck.TEXT_COLUMNS)} LEFT JOIN {_TEXT_VALUE_COUNTS_SQL} USING (column_name) GROUP BY column_name
"""


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each text column with fewer than 500 distinct values."""
    return profiling.profile_top_values(read_table(spark, data_dir, "raw_tracks"))


PROFILE_TOP_VALUES_SQL = f"""
    SELECT column_name, place, value_text, value_count FROM {_TEXT_VALUE_COUNTS_SQL}
    QUALIFY count(*) OVER (PARTITION BY column_name) < 500 AND place <= 10
"""


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of duplicate rows."""
    return profiling.profile_duplicates(read_table(spark, data_dir, "raw_tracks"))


PROFILE_DUPLICATES_SQL = f"""
    SELECT *, {duck.rounded_ratio("100 * duplicate_rows", "row_count", 2, to_even=True)} AS duplicate_pct
    FROM (
        SELECT count(*) AS row_count,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {duck.RAW})) AS duplicate_rows
        FROM raw_tracks)
"""


def track_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-unique track IDs, distinguishing exact duplicates from conflicting versions."""
    return profiling.find_key_conflicts(
        read_table(spark, data_dir, "raw_tracks"), "track_id"
    )


TRACK_ID_CONFLICTS_SQL = f"""
    SELECT track_id, count(*) AS row_count, count(DISTINCT row({duck.expand_template("@", duck.TRACK_COLUMNS)})) AS version_count,
        concat_ws(',', {duck.expand_template("CASE WHEN count(DISTINCT [@]) > 1 THEN '@' END", duck.TRACK_COLUMNS)}) AS differing_columns
    FROM {duck.RAW} WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1
"""


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quartiles to within 0.1% rank error, usually in a single scan."""
    return profiling.approx_quartiles(read_table(spark, data_dir, "raw_tracks"))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling its values."""
    raw = read_table(spark, data_dir, "raw_tracks")
    return estimate_distinct(raw, raw.columns)
