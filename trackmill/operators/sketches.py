"""Approximate aggregations using fixed-size sketches, for tables too large for exact value counts.

Sketches are merged in two stages, so no task has to read a sketch from every input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trackmill.functions.sql import double_literal, quoted, text_literal
from trackmill.workspace import create_constant_table

MERGE_GROUPS = 256

# 2^14 registers give a relative standard error of 0.8%.
HLL_PRECISION_BITS = 14


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct non-null counts with HyperLogLog, returning `column_name` and `distinct_estimate`."""
    if not columns:
        return create_constant_table(
            df.sparkSession, [], "column_name string, distinct_estimate bigint"
        )
    hashes = df.selectExpr(
        *(
            f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL) AS c{i}"
            for i, name in enumerate(columns)
        )
    )
    sketches = _group_for_merge(hashes).agg(
        *(
            F.expr(f"hll_sketch_agg({name}, {HLL_PRECISION_BITS}) AS {name}")
            for name in hashes.columns
        )
    )
    estimate_exprs = ", ".join(
        f"struct({text_literal(name)}, hll_sketch_estimate(hll_union_agg(c{i}, true)))"
        for i, name in enumerate(columns)
    )
    merged_df = sketches.selectExpr(f"array({estimate_exprs}) AS estimates")
    return merged_df.selectExpr("inline(estimates) AS (column_name, distinct_estimate)")


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return the frequent values (heavy hitters) of a column, with an `estimate` of each count.

    Every value whose fraction of the non-null rows exceeds `support` is reported, and none below half
    of it. The sketch is sized to keep the error under a quarter of `support` times the row count.
    """
    max_items = int(16 / support)
    sketches = _group_for_merge(df.selectExpr(f"{quoted(column)} AS item")).agg(
        F.expr(f"approx_top_k_accumulate(item, {max_items}) AS sketch"),
        F.expr("count(item) AS row_count"),
    )
    return (
        # Group by a constant because an ungrouped approx_top_k_combine fails on an empty partition.
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.expr("sum(row_count) AS row_count"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / support)}))", "row_count"
        )
        .filter(
            f"item IS NOT NULL AND count > row_count * {double_literal(0.75 * support)}"
        )
        .selectExpr(f"item AS {quoted(column)}", "count AS estimate")
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "merge_group"
    )
