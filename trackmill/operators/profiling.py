"""Data profiling for any table: shape, missing values, value distributions and duplicate rows.

NaN values must already be converted to null, which the readers in `trackmill.sources` do.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmill.functions.exact import HALF_EVEN, percentage
from trackmill.functions.missing import missing_cells
from trackmill.functions.sql import quoted, string_array_literal, text_literal
from trackmill.operators.cleaning import numeric_columns, text_columns
from trackmill.operators.distributions import describe
from trackmill.operators.quantiles import QUARTILES, column_quantiles
from trackmill.operators.ranking import top_n
from trackmill.operators.series import melt, with_feature_names
from trackmill.operators.sketches import estimate_distinct
from trackmill.operators.skew import filter_by_keys
from trackmill.workspace import create_constant_table, materialize


def list_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `column_name`, 1-based `column_no` and `data_type` for the given columns (all by default)."""
    rows = [
        (name, i, dtype)
        for i, (name, dtype) in enumerate(df.dtypes, 1)
        if columns is None or name in columns
    ]
    return create_constant_table(
        df.sparkSession, rows, "column_name string, column_no int, data_type string"
    )


def profile_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric column.

    A column may have as many distinct values as rows, so this scans it a few times instead of building value counts.
    """
    columns = numeric_columns(df)
    stats_df = with_feature_names(describe(melt(df, columns), ["feature_no"]), columns)
    return align_to_columns(
        df, columns, stats_df.withColumnRenamed("feature", "column_name")
    ).fillna(0, "value_count")


def approx_quartiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quartiles, returning one row per numeric column and `percent`.

    Each `estimate` is an actual value of the column, within `rank_error` of the target rank.
    """
    columns = numeric_columns(df)
    stats = column_quantiles(
        df, columns, QUARTILES, rank_error=rank_error
    ).withColumnRenamed("feature", "column_name")
    stack_args = ", ".join(
        f"{round(100 * p)}, coalesce(value_count, 0), {name}"
        for name, p in QUARTILES.items()
    )
    return align_to_columns(df, columns, stats).selectExpr(
        "column_name",
        f"stack({len(QUARTILES)}, {stack_args}) AS (percent, value_count, estimate)",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-null value, returning `column_name`, `value_text` and `value_count`.

    Columns of the same type share a shuffle, and values are cast to string only after aggregation.
    """
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)
    count_dfs = [
        df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, names))})) AS (column_no, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
        .selectExpr(
            f"{string_array_literal(names)}[column_no]", "string(value)", "count"
        )
        for names in columns_by_type.values()
    ]
    empty_df = create_constant_table(
        df.sparkSession, [], "column_name string, value_text string, value_count bigint"
    )
    return reduce(DataFrame.union, count_dfs, empty_df)


def summarize_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, exact distinct count, and most frequent value with its count."""
    summary = (
        value_counts(df, columns)
        # There are few distinct frequencies, so keeping the smallest value of each shrinks the final aggregation.
        .groupBy("column_name", F.col("value_count").alias("frequency"))
        .agg(
            F.expr("count(*) AS distinct_count"),
            F.expr("min(value_text) AS first_value"),
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(frequency * distinct_count) AS value_count"),
            F.expr("sum(distinct_count) AS distinct_count"),
            F.expr("max_by(first_value, frequency) AS top_value"),
            F.expr("max(frequency) AS top_count"),
        )
    )
    return align_to_columns(df, columns, summary).fillna(
        0, ["value_count", "distinct_count"]
    )


def profile_text(df: DataFrame) -> DataFrame:
    """Run `summarize_values` on every text column. Ties go to the first value in code point order."""
    return summarize_values(df, text_columns(df))


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact number of distinct non-null values in each column, highest first."""
    counts = summarize_values(df, df.columns).select("column_name", "distinct_count")
    return counts.orderBy(F.desc("distinct_count"), "column_name")


def profile_columns(df: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Return the position, data type, null count and exact distinct count of every column.

    If `summarize_values` has already been run on all columns, pass the result as `summary` to avoid recomputing it.
    """
    if summary is None:
        summary = summarize_values(df, df.columns)
    row_count = F.lit(df.count()).cast("long")
    missing_count = row_count - F.col("value_count")
    profile = list_columns(df).join(summary, "column_name")
    return profile.select(
        "column_name",
        "column_no",
        "data_type",
        row_count.alias("row_count"),
        missing_count.alias("missing_count"),
        percentage(missing_count, row_count, 2, HALF_EVEN).alias("missing_pct"),
        "distinct_count",
        F.sum(missing_count).over(Window.partitionBy()).alias("total_missing"),
    ).orderBy("column_no")


def profile_missing(df: DataFrame) -> DataFrame:
    """List the columns with nulls, highest null count first. Unlike `profile_columns`, this shuffles no values."""
    null_counts = ", ".join(
        f"struct({text_literal(name)}, count_if({quoted(name)} IS NULL))"
        for name in df.columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"array({null_counts}) AS counts")
        .selectExpr("inline(counts) AS (column_name, missing_count)", "row_count")
        .filter("missing_count > 0")
        .withColumn(
            "missing_pct",
            percentage(F.col("missing_count"), F.col("row_count"), 2, HALF_EVEN),
        )
        .drop("row_count")
        .orderBy(F.desc("missing_count"), "column_name")
    )


def profile_top_values(
    df: DataFrame, k: int = 10, cardinality_limit: int = 500
) -> DataFrame:
    """Return the `k` most frequent values of each text column with fewer than `cardinality_limit` distinct values.

    High-cardinality columns such as names and IDs would dominate the shuffle only to be discarded,
    so a HyperLogLog sketch first excludes columns estimated at over twice the limit. That margin
    is a hundred times the sketch's error.
    """
    estimates = estimate_distinct(df, text_columns(df)).collect()
    candidates = [
        name for name, estimate in estimates if estimate <= 2 * cardinality_limit
    ]
    column_window = Window.partitionBy("column_name")
    rank = F.row_number().over(
        column_window.orderBy(F.desc("value_count"), "value_text")
    )
    return (
        value_counts(df, candidates)
        .withColumns(
            {"place": rank, "distinct_count": F.count("*").over(column_window)}
        )
        .filter((F.col("distinct_count") < cardinality_limit) & (F.col("place") <= k))
        .select("column_name", "place", "value_text", "value_count")
    )


def profile_rows(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count`, `column_count`, `missing_cells` and `duplicate_rows`.

    Nulls compare as equal. First occurrences are not duplicates, so three identical rows count as two.
    """
    distinct_df = df.groupBy(*map(quoted, df.columns)).agg(
        F.expr("count(*) AS _copies")
    )
    return distinct_df.withColumn("_missing", missing_cells(df.columns)).selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"{len(df.columns)} AS column_count",
        "coalesce(sum(_copies * _missing), 0) AS missing_cells",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
    )


def profile_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the number and percentage of duplicate rows."""
    duplicate_pct = percentage(
        F.col("duplicate_rows"), F.col("row_count"), 2, HALF_EVEN
    )
    return profile_rows(df).select(
        "row_count", "duplicate_rows", duplicate_pct.alias("duplicate_pct")
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its `row_count`, `version_count` and `differing_columns`.

    Duplicate keys are detected from the key column alone, so full rows are compared only for those keys.
    """
    keyed_df = df.dropna(subset=key)
    duplicate_keys = materialize(
        keyed_df.groupBy(key).count().filter("count > 1").select(key), "repeated-keys"
    )
    versions = filter_by_keys(keyed_df, duplicate_keys).groupBy(
        *map(quoted, df.columns)
    )
    diff_exprs = ", ".join(
        f"IF(min({col}) < max({col}) OR count({col}) NOT IN (0, count(*)), {text_literal(name)}, NULL)"
        for name, col in zip(df.columns, map(quoted, df.columns), strict=True)
    )
    return (
        versions.agg(F.expr("count(*) AS _copies"))
        .groupBy(key)
        .agg(
            F.expr("sum(_copies) AS row_count"),
            F.expr("count(*) AS version_count"),
            F.expr(f"concat_ws(',', {diff_exprs}) AS differing_columns"),
        )
    )


def preview_rows(
    df: DataFrame, order: Sequence[str], n: int = 5, row_count: int | None = None
) -> DataFrame:
    """Return the first and last `n` rows, labelled with `side` ('head' or 'tail') and a 0-based `row_no`.

    If `df` contains only the head and tail of a table, pass the full table's `row_count`.
    """
    row_count = df.count() if row_count is None else row_count
    reverse_order = [F.desc(name) for name in order]
    head = top_n(df, n, order).selectExpr("'head' AS side", "place - 1L AS row_no", "*")
    tail = top_n(df, n, reverse_order).selectExpr(
        "'tail' AS side", f"{row_count}L - place AS row_no", "*"
    )
    return head.unionByName(tail).drop("place")


def align_to_columns(
    df: DataFrame, columns: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Return `stats_df` with one row per `column_name` in schema order, using nulls for columns without statistics."""
    joined_df = list_columns(df, columns).join(stats_df, "column_name", "left")
    return (
        joined_df.coalesce(1)
        .sortWithinPartitions("column_no")
        .select(*stats_df.columns)
    )
