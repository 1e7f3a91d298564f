"""Row-level null counts and completeness checks. NaN values must be converted to null first."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted


def missing_cells(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def is_sparse(columns: Sequence[str]) -> Column:
    """Check whether fewer than half of `columns` (rounded down) are non-null, e.g. under 9 of a track's 19."""
    return missing_cells(columns) > len(columns) - len(columns) // 2
