"""Row numbering and ranking into a `place` column, without sorting an unbounded group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.operators.skew import find_skewed_keys, join_lookup
from trackmill.workspace import materialize, settle

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, n: int, order: SortOrder) -> DataFrame:
    """Return the top `n` rows with a leading 1-based `place` column. Each task emits only its local top `n`."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")


def most_frequent(
    df: DataFrame, column: str, n: int, count_name: str = "count"
) -> DataFrame:
    """Return the `n` most frequent non-null values with their counts. Ties go to the smaller value."""
    counts = (
        df.dropna(subset=column).groupBy(column).agg(F.count("*").alias(count_name))
    )
    return top_n(counts, n, [F.desc(count_name), column])


def number_rows(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), place_type: str = "bigint"
) -> DataFrame:
    """Number each group's rows from 1, in a single partition if `df` is small or with a distributed sort otherwise."""
    df = settle(df, "unnumbered-rows")
    if not df.isLocal():
        return sort_and_number(df, order, by).withColumn(
            "place", F.col("place").cast(place_type)
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.coalesce(1).select(row_number.cast(place_type).alias("place"), "*")


def sort_and_number(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Number each group's rows from 1, for groups of any size. Group keys must not be null.

    Rows are range-partitioned, sorted and numbered within each partition. A row's `place` is that
    local number plus its group's row count in earlier partitions. The sorted rows are materialized
    first because Spark resamples the range boundaries on every evaluation.

    The input partition ID is the last sort key, so even large numbers of identical rows are spread
    across partitions. Set `tasks` explicitly if the data may contain them: such rows compress so
    well that Spark would otherwise coalesce their partitions again.
    """
    keys = [*by, *order, "_source"]
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df = (
        tagged_df.repartitionByRange(tasks, *keys)
        if tasks
        else tagged_df.repartitionByRange(*keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys).drop("_source")
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_stretch": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "numbered-rows",
    )
    cumulative_window = Window.partitionBy(*by).orderBy("_stretch")
    offsets = (
        indexed_df.groupBy(*by, "_stretch")
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(
            *by,
            "_stretch",
            (F.sum("_size").over(cumulative_window) - F.col("_last")).alias("_shift")
        )
    )
    numbered_df = join_lookup(indexed_df, offsets, [*by, "_stretch"]).selectExpr(
        "_serial + _shift AS place", "*"
    )
    return numbered_df.drop("_stretch", "_serial", "_shift")


def rank_by_counting(df: DataFrame, key: str, score: str) -> DataFrame:
    """Add the rank as `place`: 1 plus the number of rows with the same key and a higher score. Nulls rank last.

    Best for a few large groups. Only the counts per distinct score are sorted. The ranks are then
    joined back to the rows, which avoids shuffling them if the counts are small enough to broadcast.
    """
    # Wrap the score in a struct to make the join null-safe.
    scored_df = df.withColumn("_score", F.struct(score))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        scored_df.groupBy(key, "_score")
        .count()
        .select(
            key,
            "_score",
            (F.zeroifnull(F.sum("count").over(preceding_window)) + 1).alias("place"),
        )
    )
    return join_lookup(scored_df, ranks, [key, "_score"]).drop("_score")


def rank_selected_groups(
    df: DataFrame, selected_keys: DataFrame, key: str, score: str
) -> DataFrame:
    """Return the rows whose key is in `selected_keys`, ranked as in `rank_by_counting`.

    Best for many groups of which a few are large. Non-skewed groups are shuffled once for both the
    join and the ranking. Skewed groups bypass that shuffle and use `rank_by_counting`.
    """
    skewed_keys = F.broadcast(find_skewed_keys(df, [key]).select(key))
    selected_keys = selected_keys.select(key).distinct()
    non_skewed_df = df.join(skewed_keys, key, "left_anti").join(
        selected_keys, key, "left_semi"
    )
    skewed_df = df.join(
        F.broadcast(selected_keys.join(skewed_keys, key, "left_semi")), key, "left_semi"
    )
    rank = F.rank().over(Window.partitionBy(key).orderBy(F.desc(score))).cast("long")
    return non_skewed_df.withColumn("place", rank).unionByName(
        rank_by_counting(skewed_df, key, score)
    )
