"""Sums, means and rounding with exact decimal semantics.

Each double is interpreted as its shortest decimal representation, so the mean of 0.5 and 0.501 is
exactly 0.5005. A floating-point mean can fall on either side of such a rounding tie depending on
row order; these functions are deterministic across runs and partitionings.

This guarantee holds while every value and the sum stay below `EXACT_UPPER_BOUND` in magnitude. Otherwise
means fall back to floating point, whether fully recomputed or maintained incrementally from totals.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted

EXACT_DIGITS = 15
EXACT_UPPER_BOUND = f"1e{EXACT_DIGITS}"

Rounding = Callable[[Column, int], Column]

# Published tables and dashboard metrics round half to even; reports round half away from zero.
HALF_EVEN: Rounding = F.bround
HALF_AWAY: Rounding = F.round


def decimal_sum(column: str, weight: str | None = None) -> Column:
    """Compute the optionally weighted sum to 20 decimal places. Return null on overflow or if there are no values.

    Casting every double to decimal is slow, so values with at most six decimal places are summed as
    two integers: units and millionths. Only values with more digits need the cast.
    """
    value = f"double({quoted(column)})"
    weight_sql = quoted(weight) if weight else "1"
    units = f"rint({value})"
    use_fast_path = f"abs({value}) < 1e9 AND rint({value} * 1e6) / 1e6 = {value}"
    millionths = f"bigint(rint(({value} - {units}) * 1e6)) * {weight_sql}"
    fraction = (
        f"try_cast({value} AS DECIMAL(37, 20)) - try_cast({units} AS DECIMAL(17, 0))"
    )
    if weight:
        fraction = f"CAST({fraction} AS DECIMAL(22, 20)) * CAST({weight_sql} AS DECIMAL(15, 0))"
    return F.expr(f"""
        try_cast(sum({units} * {weight_sql}) AS DECIMAL({EXACT_DIGITS}, 0))
        + CAST(sum(IF({use_fast_path}, {millionths}, 0)) * 0.000001BD AS DECIMAL(19, 6))
        + CAST(coalesce(sum(IF({use_fast_path}, NULL, {fraction})), 0) AS DECIMAL(34, 20))
    """)


def exact_mean(
    column: str, digits: int, rounding: Rounding, weight: str | None = None
) -> Column:
    """Compute the rounded mean of the non-null values as a double.

    If `decimal_sum` overflows, fall back to floating point rather than failing the job.
    """
    value = f"double({quoted(column)})"
    weight_sql = quoted(weight) if weight else "1"
    count = f"sum(nvl2({value}, {weight_sql}, 0))" if weight else f"count({value})"
    exact = rounding(
        F.try_divide(decimal_sum(column, weight), F.expr(count)), digits
    ).cast("double")
    return F.coalesce(
        exact,
        rounding(F.expr(f"try_divide(sum({value} * {weight_sql}), {count})"), digits),
    )


def exact_sum_as_double(column: str) -> Column:
    """Sum counts exactly and return the nearest double. Counts may be very large or have up to six decimal places."""
    value = quoted(column)
    exact = f"try_cast({value} AS DECIMAL(28, 6))"
    return F.expr(
        f"coalesce(IF(count({exact}) = count({value}), double(try_sum({exact})), NULL), sum({value}))"
    )


def percentage(count: Column, total: Column, digits: int, rounding: Rounding) -> Column:
    """Compute 100 * count / total for integer counts with exact rounding. Return null if `total` is 0."""
    return rounding(
        F.try_divide(count.cast("decimal(19, 0)") * 100, total), digits
    ).cast("double")


def round_half_away(column: str, digits: int) -> Column:
    """Round a double like `F.round`, without allocating a decimal per row.

    The midpoint between two candidate results comes from one correctly rounded division, so it equals
    the double parsed from its decimal representation. Comparing against it matches a decimal comparison.
    """
    value = f"double({quoted(column)})"
    scale = f"1e{digits}"
    scaled_floor = f"floor(abs({value}) * {scale})"
    rounded = f"({scaled_floor} + int(abs({value}) >= ({scaled_floor} + 0.5D) / {scale})) / {scale}"
    return F.expr(
        f"IF(abs({value}) * {scale} < 1e13, signum({value}) * {rounded} + 0D, round({value}, {digits}))"
    )


def round_statistic(value: Column, digits: int) -> Column:
    """Round a deviation or correlation half to even, ignoring floating-point noise near a tie."""
    return F.bround(F.round(value, 11), digits)
