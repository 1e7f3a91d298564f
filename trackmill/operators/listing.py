"""Unpivot tables with different schemas into one long table, for tools that expect a report as a single result."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from trackmill.functions.sql import text_literal
from trackmill.operators.ranking import number_rows
from trackmill.workspace import run_concurrently


def unpivot_tables(
    spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Return one row per cell, with `table_name`, `row_no`, `column_name`, and `text_value` or `number_value`.

    Null cells are included. Rows are numbered from 1, sorted ascending by all columns. Booleans become 0 or 1.
    """
    long_dfs = run_concurrently(
        spark,
        *(partial(_unpivot_table, name, compute) for name, compute in tables.items()),
    )
    return reduce(DataFrame.union, long_dfs)


def _unpivot_table(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
    df = compute()
    aliases = [f"cell{position}" for position in range(len(df.columns))]
    stack_args = (
        f"{text_literal(col)}, "
        + (
            f"{alias}, double(NULL)"
            if dtype == "string"
            else f"string(NULL), double({alias})"
        )
        for alias, (col, dtype) in zip(aliases, df.dtypes, strict=True)
    )
    return number_rows(df.toDF(*aliases), aliases).selectExpr(
        f"{text_literal(name)} AS table_name",
        "place AS row_no",
        f"stack({len(aliases)}, {', '.join(stack_args)}) AS (column_name, text_value, number_value)",
    )
