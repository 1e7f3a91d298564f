"""Summary statistics, histograms and box plot statistics. Each function takes a `tally` and its series keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.exact import HALF_EVEN, exact_mean, round_statistic
from trackmill.functions.sql import alias_columns
from trackmill.operators.outliers import fence_columns
from trackmill.operators.quantiles import QUARTILES, quantiles
from trackmill.operators.skew import join_lookup
from trackmill.workspace import settle


def extents(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `value_count`, `mean`, `minimum` and `maximum` per series."""
    stats_df = weights.groupBy(*keys).agg(
        F.expr("sum(weight) AS value_count"),
        F.expr("sum(weight * value) / sum(weight) AS mean"),
        F.expr("min(value) AS minimum"),
        F.expr("max(value) AS maximum"),
    )
    return settle(stats_df, "extents")


def describe(
    weights: DataFrame, keys: Sequence[str], digits: int | None = None
) -> DataFrame:
    """Compute `value_count`, `mean`, sample standard deviation `std`, min, max and exact quartiles per series.

    If `digits` is given, each statistic is treated as an exact decimal and rounded half to even.
    """
    probabilities = {"minimum": 0.0, **QUARTILES, "maximum": 1.0}
    quantiles_df = quantiles(weights, keys, probabilities)
    # Centre on the median so the sum of squares stays numerically stable for values far from zero.
    offset = "(value - median)"
    sum_of_squares = f"sum(weight * {offset} * {offset}) - pow(sum(weight * {offset}), 2) / sum(weight)"
    agg_exprs = {
        "mean": F.expr("sum(weight * value) / sum(weight)"),
        "std": F.expr(f"sqrt(try_divide({sum_of_squares}, sum(weight) - 1))"),
        **{name: F.first(name) for name in probabilities},
    }
    if digits is not None:
        agg_exprs = {
            "mean": exact_mean("value", digits, HALF_EVEN, "weight"),
            "std": round_statistic(agg_exprs["std"], digits),
            **{name: F.bround(agg_exprs[name], digits) for name in probabilities},
        }
    grouped = join_lookup(weights, quantiles_df, keys).groupBy(*keys)
    return grouped.agg(F.expr("sum(weight) AS value_count"), *alias_columns(agg_exprs))


def histogram(
    weights: DataFrame,
    keys: Sequence[str],
    bins: int | Column,
    split: Sequence[str] = (),
) -> DataFrame:
    """Compute an equal-width histogram per series, with 0-based `bin_no`, `bin_low`, `bin_high` and `count`.

    Bins include their lower edge; the last also includes its upper edge. Empty bins are kept. The
    range of a constant series is padded by 0.5 on each side. Columns in `split` break the counts into
    subgroups that share the same bin edges. Each row also includes the `mean` of its series.
    """
    padding = "IF(minimum = maximum, 0.5D, 0D)"
    binned_df = (
        join_lookup(weights, extents(weights, keys), keys)
        .withColumn("bins", F.lit(bins))
        .selectExpr(
            "*", f"minimum - {padding} AS start", f"maximum + {padding} AS stop"
        )
        .selectExpr("*", "(stop - start) / bins AS width")
        .selectExpr(
            "*",
            "int(least(floor(try_divide(value - start, width)), bins - 1)) AS guess",
        )
    )
    # Floating-point division can be off by one bin for a value on an edge, so correct it against the bin edges.
    bin_no = F.expr("""
        guess - int(value < start + guess * width)
            + int(guess < bins - 1 AND value >= start + (guess + 1) * width) AS bin_no
    """)
    group_cols = [*keys, *split, "mean", "bins", "start", "stop", "width"]
    counts_df = (
        binned_df.groupBy(*group_cols, bin_no)
        .agg(F.expr("sum(weight) AS count"))
        .groupBy(*group_cols)
        .agg(F.expr("map_from_entries(collect_list(struct(bin_no, count))) AS counts"))
    )
    return counts_df.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin_no").select(
        *keys,
        *split,
        "bin_no",
        F.expr("start + bin_no * width AS bin_low"),
        F.expr("IF(bin_no = bins - 1, stop, start + (bin_no + 1) * width) AS bin_high"),
        F.expr("coalesce(counts[bin_no], 0) AS count"),
        "mean",
    )


def box_stats(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, fences, whiskers (min and max within the fences) and `outlier_count` per series."""
    bounds_df = quantiles(weights, keys, QUARTILES).withColumns(fence_columns())
    within_fences = "value BETWEEN lower_fence AND upper_fence"
    return (
        join_lookup(weights, bounds_df, keys)
        .groupBy(*bounds_df.columns)
        .agg(
            F.expr(f"min(IF({within_fences}, value, NULL)) AS whisker_low"),
            F.expr(f"max(IF({within_fences}, value, NULL)) AS whisker_high"),
            F.expr(f"sum(IF({within_fences}, 0, weight)) AS outlier_count"),
        )
    )
