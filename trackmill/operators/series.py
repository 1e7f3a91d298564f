"""Unpivot numeric columns to long format so that a single aggregation covers all of them.

A series is the values of one column within one group. The distribution operators take the names
of the key columns that identify a series; those keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted, string_array_literal
from trackmill.workspace import settle


def melt(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot `columns` into rows of group keys, `feature_no`, `value` (double) and `weight`, dropping null and NaN.

    The weight is the number of rows a value represents. It is 1 unless a `weight` column is given.
    """
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    long_df = df.selectExpr(
        *map(quoted, by),
        f"posexplode(array({cast_exprs})) AS (feature_no, value)",
        f"{quoted(weight) if weight else '1L'} AS weight",
    )
    return long_df.filter("value IS NOT NULL AND NOT isnan(value)")


def with_feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the `feature_no` index with the `feature` name. Grouping by the index first is twice as fast."""
    feature_name = F.expr(
        f"CAST({string_array_literal(columns)} AS ARRAY<STRING>)[feature_no]"
    )
    return df.withColumn("feature_no", feature_name).withColumnRenamed(
        "feature_no", "feature"
    )


def explode_features(
    groups: DataFrame, columns: Sequence[str], output_column: str = "feature"
) -> DataFrame:
    """Repeat each row once per feature, with the feature name in `output_column`."""
    return groups.withColumn(
        output_column,
        F.expr(f"explode(CAST({string_array_literal(columns)} AS ARRAY<STRING>))"),
    )


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each value, returning the group keys, `feature`, `value` and `weight`.

    `df` may also be pre-aggregated counts with more features or finer groups. These are rolled up,
    so one scan can be reused for several aggregations.
    """
    if "weight" in df.columns and not set(columns) <= set(df.columns):
        selected_df = df.filter(F.col("feature").isin(*columns))
        return selected_df.groupBy(*by, "feature", "value").agg(
            F.expr("sum(weight) AS weight")
        )
    counts = (
        melt(df, columns, by)
        .groupBy(*by, "feature_no", "value")
        .agg(F.expr("count(*) AS weight"))
    )
    return with_feature_names(counts, columns)


def tally(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute `count_values` and materialize the result for reuse.

    Scores and audio features have low cardinality, so after this single scan an entire chart can be
    computed from a small table. Large results stay distributed.
    """
    return settle(count_values(df, columns, by), "tally")
