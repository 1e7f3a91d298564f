"""Queries that remove outliers from the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs.studies import write_trimmed_tracks
from trackmill.operators.outliers import compute_removal_steps, remove_outliers
from trackmill.plans.outliers import CHECKED_COLUMNS, removal_audit
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_table
from trackmill.workspace import create_scratch_folder

_REMOVAL_STEP_CTES = f"left_0 AS {duck.STORED}, " + ", ".join(
    f"""fences_{step_no} AS (
            SELECT {step_no} AS step_no, '{column}' AS column_name,
                quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3,
                round({duck.to_decimal("q1 - 1.5 * (q3 - q1)")}, 9)::VARCHAR::DOUBLE AS lower_fence,
                round({duck.to_decimal("q3 + 1.5 * (q3 - q1)")}, 9)::VARCHAR::DOUBLE AS upper_fence,
                count(*) AS rows_before
            FROM left_{step_no - 1}),
        left_{step_no} AS MATERIALIZED (
            SELECT left_{step_no - 1}.* FROM left_{step_no - 1} JOIN fences_{step_no} ON {column} BETWEEN lower_fence AND upper_fence)"""
    for step_no, column in enumerate(
        ["duration_ms", "tempo", "loudness", "stream_count"], 1
    )
)


def remove_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove tracks that are IQR outliers in duration, tempo, loudness or stream count, filtering in that order."""
    return remove_outliers(
        read_table(spark, data_dir, "catalogue_tracks"), CHECKED_COLUMNS
    )


REMOVE_IQR_OUTLIERS_SQL = f"WITH {_REMOVAL_STEP_CTES} SELECT * FROM left_4"


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences and the number of tracks removed at each step of `remove_iqr_outliers`."""
    tracks = read_table(spark, data_dir, "catalogue_tracks")
    return removal_audit(tracks, compute_removal_steps(tracks, CHECKED_COLUMNS))


_STEP_AUDIT_TEMPLATE = (
    "SELECT *, (SELECT count(*) FROM left_@) AS rows_left FROM fences_@"
)
OUTLIER_AUDIT_SQL = f"""
    WITH {_REMOVAL_STEP_CTES}
    SELECT * EXCLUDE (rows_left), rows_before - rows_left AS rows_removed, rows_left
    FROM ({duck.expand_template(_STEP_AUDIT_TEMPLATE, list("1234"), " UNION ALL ")})
"""


def trim_outliers_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repeat outlier removal until no more tracks are removed, write the rest, and return a per-step audit."""
    output_path = output_dir or create_scratch_folder(spark, "trimmed")
    return write_trimmed_tracks(
        read_table(spark, data_dir, "catalogue_tracks"), output_path
    )
