"""Columns used for outlier detection, and the outlier removal audit."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from trackmill.operators.outliers import Fences, count_remaining_rows
from trackmill.workspace import create_constant_table

# Columns checked once each, and columns trimmed iteratively. Stream counts are too skewed for trimming to converge.
CHECKED_COLUMNS = ("duration_ms", "tempo", "loudness", "stream_count")
TRIMMED_COLUMNS = ("duration_ms", "tempo", "loudness")


def removal_audit(tracks: DataFrame, steps: Sequence[Fences]) -> DataFrame:
    """Return each step's quartiles and fences, with its input, removed and remaining row counts."""
    counts = pairwise(count_remaining_rows(tracks, steps))
    rows = [
        (
            step_no,
            step.column,
            step.q1,
            step.q3,
            step.lower_fence,
            step.upper_fence,
            before,
            before - after,
            after,
        )
        for step_no, (step, (before, after)) in enumerate(
            zip(steps, counts, strict=True), 1
        )
    ]
    return create_constant_table(
        tracks.sparkSession,
        rows,
        "step_no int, column_name string, q1 double, q3 double, lower_fence double, upper_fence double,"
        " rows_before bigint, rows_removed bigint, rows_left bigint",
    )
