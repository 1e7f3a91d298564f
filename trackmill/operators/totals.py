"""Group totals that support inserts and deletes, for maintaining a table of means incrementally.

The sums are exact, so any sequence of changes gives the same result as a full rebuild.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.exact import EXACT_UPPER_BOUND, Rounding, decimal_sum


@dataclass(frozen=True)
class TotalsSpec:
    """The group keys of an incremental aggregate, and the columns to average and to sum."""

    by: Sequence[str]
    means: Sequence[str]
    sums: Sequence[str] = ()

    @property
    def inputs(self) -> list[str]:
        return [*self.by, *self.means, *self.sums]

    def of(self, rows: DataFrame) -> DataFrame:
        """Aggregate `rows` into group totals. If there is a `sign` column, rows with -1 are subtracted."""
        if "sign" not in rows.columns:
            rows = rows.withColumn("sign", F.lit(1))
        agg_exprs = [F.expr("sum(sign) AS row_count")]
        agg_exprs += [
            F.expr(f"coalesce(sum(sign * {name}), 0) AS {name}_sum")
            for name in self.sums
        ]
        for name in self.means:
            # Values that would overflow the exact decimal sum are summed separately in floating point.
            exact_sum = decimal_sum(f"{name}_term")
            out_of_range_sum = F.expr(
                f"sum(IF(abs({name}) >= {EXACT_UPPER_BOUND}, sign * double({name}), 0))"
            )
            overflow_sum = F.when(
                exact_sum.isNull(), F.expr(f"sum(double({name}_term))")
            ).otherwise(0)
            agg_exprs += [
                F.zeroifnull(exact_sum).alias(f"{name}_sum"),
                (out_of_range_sum + overflow_sum).alias(f"{name}_huge"),
                F.expr(f"sum(nvl2({name}, sign, 0)) AS {name}_count"),
            ]
        terms = (
            f"IF(abs({name}) < {EXACT_UPPER_BOUND}, sign * {name}, 0) AS {name}_term"
            for name in self.means
        )
        return rows.selectExpr("*", *terms).groupBy(*self.by).agg(*agg_exprs)

    def after(
        self, totals: DataFrame, changes: DataFrame, keep_emptied: bool = False
    ) -> DataFrame:
        """Apply signed `changes` to `totals`, adding new groups and dropping empty ones unless `keep_emptied`."""
        agg_exprs = [
            F.expr(f"sum({name}) AS {name}")
            for name in totals.columns
            if name not in self.by
        ]
        updated_totals = (
            totals.unionByName(self.of(changes)).groupBy(*self.by).agg(*agg_exprs)
        )
        return (
            updated_totals if keep_emptied else updated_totals.filter("row_count > 0")
        )


def mean_from_totals(column: str, digits: int, rounding: Rounding) -> Column:
    """Compute the rounded mean of a column from its stored totals."""
    exact_mean = rounding(
        F.expr(f"try_divide({column}_sum, {column}_count)"), digits
    ).cast("double")
    float_mean = rounding(
        F.expr(f"try_divide(double({column}_sum) + {column}_huge, {column}_count)"),
        digits,
    )
    return F.when(F.col(f"{column}_huge") == 0, exact_mean).otherwise(float_mean)
