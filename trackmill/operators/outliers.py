"""Sequential, per-column outlier removal using Tukey's fences (the IQR rule)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.sql import double_literal, quoted
from trackmill.operators.quantiles import quantiles
from trackmill.operators.series import melt

# Distance from each quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def fence_columns() -> dict[str, Column]:
    """Build the lower and upper fence expressions from `q1` and `q3`.

    Rounding to nine decimals prevents floating-point error from excluding a value exactly on a fence.
    """
    return {
        "lower_fence": F.expr(f"round(q1 - {IQR_MULTIPLIER}D * (q3 - q1), 9)"),
        "upper_fence": F.expr(f"round(q3 + {IQR_MULTIPLIER}D * (q3 - q1), 9)"),
    }


@dataclass(frozen=True)
class Fences:
    """Column statistics and bounds for one outlier removal step. A step with no values rejects every row."""

    column: str
    value_count: int = 0
    minimum: float | None = None
    q1: float | None = None
    q3: float | None = None
    maximum: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @property
    def spread(self) -> float:
        """The interquartile range."""
        return self.q3 - self.q1 if self.value_count else 0.0

    @property
    def cuts_values(self) -> bool:
        return (
            self.value_count > 0
            and not self.lower_fence <= self.minimum <= self.maximum <= self.upper_fence
        )


def compute_fences(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    likely: Sequence[tuple[float, float]] = (),
) -> dict[str, Fences]:
    """Compute each column's fences from its exact quartiles over the same rows. See `melt` and `quantiles`."""
    probabilities = {"minimum": 0.0, "q1": 0.25, "q3": 0.75, "maximum": 1.0}
    stats_df = quantiles(
        melt(df, columns, weight=weight), ["feature_no"], probabilities, likely=likely
    )
    stats_by_feature = {
        feature_no: stats
        for feature_no, *stats in stats_df.withColumns(fence_columns()).collect()
    }
    return {
        column: Fences(column, *stats_by_feature.get(i, ()))
        for i, column in enumerate(columns)
    }


def inlier_condition(steps: Sequence[Fences]) -> str:
    """Build a SQL predicate for rows that pass every step, merging the steps into one pair of bounds per column."""
    columns = dict.fromkeys(step.column for step in steps)
    conditions = (
        _bounds_condition(*(step for step in steps if step.column == column))
        for column in columns
    )
    return " AND ".join(conditions) or "true"


def filter_inliers(df: DataFrame, steps: Sequence[Fences]) -> DataFrame:
    """Return the rows that pass every step."""
    return df.filter(inlier_condition(steps))


def compute_removal_steps(df: DataFrame, columns: Sequence[str]) -> list[Fences]:
    """Compute each column's fences in order, on the rows that passed earlier steps. Missing columns are skipped."""
    steps: list[Fences] = []
    for column in columns:
        if column in df.columns:
            steps.append(compute_fences(filter_inliers(df, steps), [column])[column])
    return steps


def remove_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null or outside the fences in any of `columns`, processed in the given order."""
    return filter_inliers(df, compute_removal_steps(df, columns))


def count_remaining_rows(df: DataFrame, steps: Sequence[Fences]) -> list[int]:
    """Count the rows before the first step and after each step, in a single pass."""
    when_clauses = " ".join(
        f"WHEN ({_bounds_condition(step)}) IS NOT TRUE THEN {i}"
        for i, step in enumerate(steps)
    )
    steps_passed = F.expr(
        f"CASE {when_clauses} WHEN true THEN {len(steps)} END AS steps_passed"
    )
    counts = dict(df.groupBy(steps_passed).count().collect())
    return list(
        accumulate(counts.get(passed, 0) for passed in range(len(steps), -1, -1))
    )[::-1]


def _bounds_condition(*steps: Fences) -> str:
    """Build a SQL predicate for values within all the given fences of one column. Nulls never match."""
    if not all(
        step.value_count and step.lower_fence <= step.upper_fence for step in steps
    ):
        return "false"
    lower = max(step.lower_fence for step in steps)
    upper = min(step.upper_fence for step in steps)
    column = quoted(steps[0].column)
    return (
        f"{column} >= {double_literal(lower)} AND {column} <= {double_literal(upper)}"
    )
