"""Exact quantiles by iterative histogram refinement, without sorting or shuffling the values.

Spark's `percentile` collects all distinct values of a group in one task. Here, each pass only counts
values per bucket, using map-side aggregation, and finds the bucket containing the target rank.
The next pass subdivides only that bucket. Two passes are enough for most data, and since each
narrows the range by a factor of 16,384, six exhaust the precision of any double.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.sql import double_literal, quoted
from trackmill.operators.series import melt, with_feature_names
from trackmill.operators.skew import join_lookup
from trackmill.workspace import settle

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

FIRST_PASS_BITS = 11
FINE_BUCKETS = 16_384


def quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float | None = None,
    likely: Sequence[tuple[float, float]] = (),
) -> DataFrame:
    """Compute quantiles per non-empty series, returning its keys, `value_count` and a column per named probability.

    `values` is the output of `melt` or `tally`. Quantile p is at position (n - 1) * p of the sorted
    values, with linear interpolation. If `rank_error` is set, the result is instead a value whose
    rank is off by at most `rank_error` * n, which usually takes a single pass.

    Passing narrow ranges expected to contain the quantiles as `likely` also usually allows a single
    pass. A wrong hint costs an extra pass but does not affect correctness.
    """
    quantile_expr = (
        _exact_quantile() if rank_error is None else _approx_quantile(rank_error)
    )
    brackets = _initial_brackets(
        values, keys, sorted(set(probabilities.values())), likely
    )
    pass_results = []
    while True:
        pass_results.append(
            settle(brackets.withColumn("quantile", quantile_expr), "quantile-brackets")
        )
        unresolved_df = pass_results[-1].filter("quantile IS NULL")
        if unresolved_df.isEmpty():
            break
        brackets = _refine_brackets(values, keys, unresolved_df)
    results_df = reduce(DataFrame.unionByName, pass_results)
    if pass_results[0].isLocal():
        results_df = results_df.coalesce(1)
    pivot_exprs = (
        F.expr(
            f"max(IF(probability = {double_literal(probability)}, quantile, NULL)) AS {quoted(name)}"
        )
        for name, probability in probabilities.items()
    )
    return results_df.groupBy(*keys).agg(
        F.expr("max(value_count) AS value_count"), *pivot_exprs
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float | None = None,
) -> DataFrame:
    """Compute `quantiles` for several columns in shared passes, returning one row per `feature`."""
    return with_feature_names(
        quantiles(melt(df, columns), ["feature_no"], probabilities, rank_error), columns
    )


def _initial_brackets(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    likely: Sequence[tuple[float, float]],
) -> DataFrame:
    """Bracket each quantile by bucketing values on their leading bits, with finer buckets in the `likely` ranges.

    The value range need not be known in advance. Veltkamp splitting rounds a double to those bits in
    three operations and preserves order, giving at most 1,024 buckets per power of two. Values are
    scaled down first to prevent overflow.
    """
    scaled = f"(value * {double_literal(2.0**-64)})"
    split = f"({scaled} * {double_literal(2.0 ** (53 - FIRST_PASS_BITS) + 1)})"
    fine = (
        _bucket_index(double_literal(start), double_literal(stop))
        for start, stop in likely
        if start < stop
    )
    buckets = _count_buckets(
        values,
        keys,
        f"nanvl({split} - ({split} - {scaled}), value)",
        " + ".join(fine) or "0L",
    )
    candidates = buckets.selectExpr(
        "*",
        f"sum(size) OVER (PARTITION BY {', '.join(map(quoted, keys))}) AS value_count",
    ).selectExpr(
        "*",
        f"explode(array({', '.join(map(double_literal, probabilities))})) AS probability",
    )
    return _find_rank_buckets(
        candidates, keys, "floor((value_count - 1) * probability)"
    )


def _refine_brackets(
    values: DataFrame, keys: Sequence[str], brackets: DataFrame
) -> DataFrame:
    """Split each bracket into equal-width buckets and keep the one containing the target rank."""
    ranges = brackets.selectExpr(
        *map(quoted, keys),
        "probability",
        "value_count",
        "rank AS target",
        "low AS start",
        "high AS stop",
    )
    in_range = join_lookup(values, ranges, keys).filter("value BETWEEN start AND stop")
    buckets = _count_buckets(
        in_range,
        [*keys, "probability", "value_count", "target"],
        _bucket_index("start", "stop"),
    )
    return _find_rank_buckets(buckets, keys, "target")


def _bucket_index(start: str, stop: str) -> str:
    """Build SQL for a value's equal-width bucket index. Out-of-range values go to an underflow or overflow bucket."""
    return f"least(greatest(floor((value - {start}) / ({stop} - {start}) * {FINE_BUCKETS}), -1), {FINE_BUCKETS})"


def _count_buckets(
    values: DataFrame, keys: Sequence[str], *bucket_exprs: str
) -> DataFrame:
    """Compute each bucket's `size`, `low` and `high` values, the count of values `below` it, and the `next` value."""
    window_spec = f"(PARTITION BY {', '.join(map(quoted, keys))} ORDER BY low)"
    return (
        values.groupBy(*keys, *map(F.expr, bucket_exprs))
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .selectExpr(
            "*",
            f"sum(size) OVER {window_spec} - size AS below",
            f"lead(low) OVER {window_spec} AS next",
        )
    )


def _find_rank_buckets(
    buckets: DataFrame, keys: Sequence[str], target_rank: str
) -> DataFrame:
    """Return the buckets containing `target_rank`, with its 0-based `rank` within the bucket."""
    bucket_columns = ("probability", "value_count", "size", "low", "high", "next")
    ranked_df = buckets.selectExpr(
        *map(quoted, keys), *bucket_columns, f"{target_rank} - below AS rank"
    )
    return ranked_df.filter("rank >= 0 AND rank < size")


def _exact_quantile() -> Column:
    """Return the exact quantile if the bracket's bounds determine its two adjacent values, otherwise null."""
    fraction = "((value_count - 1) * probability % 1)"

    def interpolate(lower: str, upper: str) -> str:
        """Interpolate linearly, in decimal if both bounds fit, so the midpoint of 0.5 and 0.501 is exactly 0.5005."""
        start, stop = (
            f"try_cast({bound} AS DECIMAL(30, 18))" for bound in (lower, upper)
        )
        decimal_fraction = f"CAST({fraction} AS DECIMAL(5, 4))"
        return f"""IF(
            double({start}) = {lower} AND double({stop}) = {upper} AND double({decimal_fraction}) = {fraction},
            double({start} + ({stop} - {start}) * {decimal_fraction}),
            {lower} * (1 - {fraction}) + {upper} * {fraction})"""

    return F.expr(f"""
        CASE
            WHEN rank = size - 1 THEN IF({fraction} = 0, high, {interpolate("high", "next")})
            WHEN low = high OR (rank = 0 AND {fraction} = 0) THEN low
            WHEN size = 2 THEN {interpolate("low", "high")}
        END
    """)


def _approx_quantile(rank_error: float) -> Column:
    """Return the bracket's nearest bound if it is within `rank_error` of the target rank, otherwise null."""
    return F.expr(f"""
        IF(
            low = high OR least(rank, size - 1 - rank) <= value_count * {double_literal(rank_error)},
            IF(rank <= size - 1 - rank, low, high),
            NULL)
    """)
