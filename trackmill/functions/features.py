"""Expressions for the seven derived track columns and the popularity cohorts."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackmill.functions.sql import double_literal, quoted, string_array_literal

# Bin labels and edges. Each bin excludes its lower edge and includes its upper edge.
LEVELS = ("Low", "Medium", "High")
POPULARITY_EDGES = (-1, 33, 66, 100)
ENERGY_EDGES = (-0.01, 0.33, 0.66, 1.0)

# The danceability threshold is exclusive; the popularity cohort bounds are inclusive.
DANCEABILITY_THRESHOLD = 0.6
LOW_POPULARITY_MAX = 33
HIGH_POPULARITY_MIN = 67


def level(column: str, edges: Sequence[float]) -> Column:
    """Bin values into Low, Medium or High using four edges. Return null for missing or out-of-range values."""
    value = quoted(column)
    cases = (
        f"WHEN {value} > {double_literal(low)} AND {value} <= {double_literal(high)} THEN '{label}'"
        for label, (low, high) in zip(LEVELS, pairwise(edges), strict=True)
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def level_order(column: str) -> Column:
    """Map Low, Medium and High to the sort keys 1, 2 and 3."""
    return F.expr(
        f"int(array_position({string_array_literal(LEVELS)}, {quoted(column)}))"
    )


def convert_units(column: str, divisor: int) -> Column:
    """Divide by `divisor` and round half to even to two decimal places.

    Dividing directly into hundredths preserves exact ties; dividing and then scaling would not.
    """
    return F.expr(
        f"rint({quoted(column)} / {double_literal(divisor / 100)}) / 100 + 0D"
    )


def derived_columns() -> dict[str, Column]:
    """Return the derived track columns by name. `release_date` must already be a date column."""
    return {
        "release_year": F.year("release_date"),
        "release_month": F.month("release_date"),
        "duration_min": convert_units("duration_ms", 60_000),
        "popularity_tier": level("popularity", POPULARITY_EDGES),
        "energy_level": level("energy", ENERGY_EDGES),
        "is_danceable": F.expr(
            f"(danceability > {DANCEABILITY_THRESHOLD}D AND NOT isnan(danceability)) IS TRUE"
        ),
        "stream_millions": convert_units("stream_count", 1_000_000),
    }


def popularity_cohort() -> Column:
    """Label popular tracks 'high' and unpopular tracks 'low', including those with out-of-range scores."""
    return F.expr(
        f"CASE WHEN popularity >= {HIGH_POPULARITY_MIN} THEN 'high'"
        f" WHEN popularity <= {LOW_POPULARITY_MAX} THEN 'low' END"
    )
