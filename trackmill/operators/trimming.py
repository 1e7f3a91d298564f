"""Iterative outlier removal until convergence.

The fences tighten over dozens of steps, more for larger tables, so a full scan per step would
dominate the runtime. However, only rows near a fence can still be removed. After the first
iteration, the other rows are aggregated into value counts, which are exact only near the quartiles,
and the remaining steps run on a summary that is a few percent of the original size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.sql import double_literal, quoted
from trackmill.operators.outliers import (
    Fences,
    compute_fences,
    compute_removal_steps,
    inlier_condition,
    filter_inliers,
)
from trackmill.workspace import settle

# Expected drift of the fences and quartiles, as a fraction of the interquartile range.
# Larger drift costs extra passes; the result is exact either way.
FENCE_DRIFT = 0.3
QUARTILE_DRIFT = 0.12


def steps_until_stable(df: DataFrame, columns: Sequence[str]) -> list[Fences]:
    """Repeat `compute_removal_steps` until a full iteration removes no rows. That final iteration is included."""
    steps = compute_removal_steps(df, columns)
    num_columns = len(steps)
    if not any(step.cuts_values for step in steps) and {
        step.value_count for step in steps
    } <= {df.count()}:
        return steps
    if filter_inliers(df, steps).isEmpty():
        return steps + [Fences(step.column) for step in steps]

    # Nulls are already filtered out, so a step now removes rows if and only if `cuts_values` is true.
    # Until then, the fences computed for all columns in a single pass remain valid.
    summary = _build_weighted_summary(filter_inliers(df, steps), steps)
    cached_fences = {}
    stable_steps = 0
    while stable_steps < num_columns or len(steps) % num_columns:
        cached_fences = cached_fences or summary.fences_after(steps)
        step = cached_fences[steps[-num_columns].column]
        is_exact = summary.resolves(step)
        if not is_exact:
            (step,) = compute_removal_steps(filter_inliers(df, steps), [step.column])
        steps.append(step)
        stable_steps += 1
        if step.cuts_values:
            cached_fences, stable_steps = {}, 0
        if not is_exact or (step.cuts_values and not summary.keeps_core(step)):
            summary = _build_weighted_summary(
                filter_inliers(df, steps), steps[-num_columns:]
            )
            cached_fences = {}
    return steps


@dataclass(frozen=True)
class _WeightedSummary:
    """Weighted rows that preserve the minimum, maximum and quartiles of each source column.

    Rows outside the `core` bounds are kept intact. Rows inside are counted per column, as entries
    that are null in the other columns. This is valid as long as none of those rows is removed.
    For each value range away from the quartiles, only the minimum, maximum and count are stored.
    """

    rows: DataFrame
    core: dict[str, Fences]

    def fences_after(self, steps: Sequence[Fences]) -> dict[str, Fences]:
        inliers = self.rows.filter(f"({inlier_condition(steps)}) IS NOT FALSE")
        search_ranges = [
            bounds
            for step in steps[-len(self.core) :]
            for bounds in _quartile_search_ranges(step)
        ]
        return compute_fences(inliers, list(self.core), "_weight", search_ranges)

    def resolves(self, step: Fences) -> bool:
        """Return whether the step's quartiles fall within the ranges that store exact values."""
        (q1_low, q1_high), (q3_low, q3_high) = _quartile_search_ranges(
            self.core[step.column]
        )
        return q1_low <= step.q1 <= q1_high and q3_low <= step.q3 <= q3_high

    def keeps_core(self, step: Fences) -> bool:
        core = self.core[step.column]
        return (
            step.lower_fence <= core.lower_fence <= core.upper_fence <= step.upper_fence
        )


def _quartile_search_ranges(step: Fences) -> list[tuple[float, float]]:
    drift = QUARTILE_DRIFT * step.spread
    return [(quartile - drift, quartile + drift) for quartile in (step.q1, step.q3)]


def _build_weighted_summary(
    df: DataFrame, latest_steps: Sequence[Fences]
) -> _WeightedSummary:
    core = {
        step.column: replace(
            step,
            lower_fence=step.lower_fence + FENCE_DRIFT * step.spread,
            upper_fence=step.upper_fence - FENCE_DRIFT * step.spread,
        )
        for step in latest_steps
    }

    def masked_struct(*columns: str) -> str:
        fields = (
            f"double({quoted(name) if name in columns else 'NULL'}) AS {quoted(name)}"
            for name in core
        )
        return f"struct({', '.join(fields)})"

    def bucket_keys(step: Fences) -> list[str]:
        """Return the grouping keys: the value's range index (0-4), and the value itself if it must stay exact."""
        value = quoted(step.column)
        range_index = " + ".join(
            f"int({value} >= {double_literal(low)}) + int({value} > {double_literal(high)})"
            for low, high in _quartile_search_ranges(step)
        )
        return [range_index, f"IF(_in_core AND ({range_index}) % 2 = 0, NULL, {value})"]

    def endpoint_struct(agg_func: str, weight: str) -> str:
        fields = (f"{agg_func}({quoted(name)}) AS {quoted(name)}" for name in core)
        return f"struct({', '.join(fields)}, {weight} AS _weight)"

    column_structs = ", ".join(map(masked_struct, core))
    row_struct = masked_struct(*core)
    buckets = (
        df.withColumn("_in_core", F.expr(inlier_condition(list(core.values()))))
        .selectExpr(
            "_in_core",
            f"inline(IF(_in_core, array({column_structs}), array({row_struct})))",
        )
        .groupBy(*(F.expr(key) for step in latest_steps for key in bucket_keys(step)))
        .agg(
            F.expr(
                f"array({endpoint_struct('min', '1L')}, {endpoint_struct('max', 'count(*) - 1')}) AS ends"
            )
        )
    )
    return _WeightedSummary(
        settle(
            buckets.selectExpr("inline(ends)").filter("_weight > 0"), "condensed-rows"
        ),
        core,
    )
