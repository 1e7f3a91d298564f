"""Select record versions by key. Versions are sorted by the ordering columns, with nulls treated as oldest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted


def _struct(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"


def get_latest_versions(
    versions: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest version per key. Partial aggregation avoids skew from frequently updated keys."""
    latest = F.expr(f"max_by({_struct(versions.columns)}, {_struct(order)}) AS latest")
    columns = (
        quoted(name) if name == key else f"latest.{quoted(name)}"
        for name in versions.columns
    )
    return versions.groupBy(key).agg(latest).selectExpr(*columns)


def filter_newer_versions(
    candidates: DataFrame, applied: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """The candidates, one per key, that are later than every version of their key already applied."""
    latest_applied = applied.groupBy(key).agg(
        F.expr(f"max({_struct(order)}) AS _applied")
    )
    joined = candidates.join(latest_applied, key, "left")
    return joined.filter(f"_applied IS NULL OR {_struct(order)} > _applied").select(
        *candidates.columns
    )
