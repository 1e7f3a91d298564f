"""Two-pass correlation and covariance for many columns: compute the means, then aggregate the deviations."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted, text_literal
from trackmill.operators.skew import join_lookup
from trackmill.workspace import materialize_if_small

ColumnPair = tuple[str, str]


def correlations(
    df: DataFrame, pairs: Sequence[ColumnPair], groups: DataFrame | None = None
) -> DataFrame:
    """Compute Pearson's `r` and `pair_count` for each column pair, identified by `feature_a` and `feature_b`.

    Each pair uses the rows where both columns are non-null; `r` is null if either is constant over those rows.
    If `groups`, a DataFrame of grouping keys, is given, results are computed per group, including empty groups.
    """
    if groups is None:
        groups = df.sparkSession.range(1, numPartitions=1).select()
    pair_keys = [*groups.columns, "feature_a", "feature_b"]
    partial_sums = _sums_per_pair(df, pairs, groups)
    # Recentre each null pattern's sums on the pairwise mean, so rows excluded from the pair have no effect.
    pair_window = Window.partitionBy(*pair_keys)
    for side in "ab":
        origin = F.col(f"{side}.origin")
        mean = F.try_divide(
            F.sum(origin * F.col("n")).over(pair_window), F.sum("n").over(pair_window)
        )
        partial_sums = partial_sums.withColumn(f"{side}_shift", origin - mean)

    def build_scatter_expr(u: str, v: str, product: str) -> Column:
        products = f"{product} + {u}_shift * {v}.total + {v}_shift * {u}.total + n * {u}_shift * {v}_shift"
        totals = f"sum({u}.total + n * {u}_shift) * sum({v}.total + n * {v}_shift)"
        return F.expr(f"sum({products}) - try_divide({totals}, sum(n)) AS {u}{v}")

    totals = partial_sums.groupBy(*pair_keys).agg(
        F.expr("sum(n) AS pair_count"),
        F.expr("min(a.low) < max(a.high) AND min(b.low) < max(b.high) AS both_vary"),
        build_scatter_expr("a", "b", "product"),
        build_scatter_expr("a", "a", "a.squares"),
        build_scatter_expr("b", "b", "b.squares"),
    )
    return (
        totals.withColumn(
            "r",
            F.expr(
                "IF(both_vary, nanvl(try_divide(ab, sqrt(aa) * sqrt(bb)), NULL), NULL)"
            ),
        )
        .withColumn("r", F.expr("IF(abs(r) > 1, signum(r), r)"))
        .drop("both_vary", "ab", "aa", "bb")
    )


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (sums of products of deviations) of a set of rows."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


def group_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Collect the sufficient statistics for a linear model from the complete rows of each of a few groups."""
    num_cols = len(columns)
    centred_df = _centre_columns(df.dropna(subset=list(columns)), columns, by)
    sums = materialize_if_small(
        centred_df.groupBy(*by).agg(
            F.expr("count(*) AS n"),
            _array_expr(f"min(origin{i})" for i in range(num_cols)).alias("origin"),
            _array_expr(f"sum(d{i})" for i in range(num_cols)).alias("totals"),
            _summed_products(combinations_with_replacement(range(num_cols), 2)),
        )
    )
    if sums is None:
        raise ValueError(f"{list(by)} form too many groups to fit a model to each.")
    moments = {}
    for *group_key, count, origin, totals, products in sums.filter("n > 0").collect():
        upper = np.zeros((num_cols, num_cols))
        upper[np.triu_indices(num_cols)] = products
        offset = np.array(totals) / count
        scatter = upper + np.triu(upper, 1).T - count * np.outer(offset, offset)
        moments[tuple(group_key)] = Moments(count, np.array(origin) + offset, scatter)
    return moments


def _sums_per_pair(
    df: DataFrame, pairs: Sequence[ColumnPair], groups: DataFrame
) -> DataFrame:
    """Compute partial sums per group and pair: `n`, `product`, and the per-column aggregates `a` and `b`.

    Rows are grouped by null pattern, so each column is aggregated once rather than once per pair.
    A pattern contributes only to pairs whose product is non-null. `groups` is appended as placeholder
    rows with null products, so that every group appears in the result.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    col_index = {name: i for i, name in enumerate(columns)}
    pair_indices = {
        (a, b): tuple(sorted((col_index[a], col_index[b]))) for a, b in pairs
    }
    products = sorted(set(pair_indices.values()))

    column_aggs = (
        f"struct(min(origin{i}) origin, sum(d{i}) total, sum(d{i} * d{i}) squares, min(x{i}) low, max(x{i}) high)"
        for i in col_index.values()
    )
    pattern_sums = (
        _centre_columns(df, columns, groups.columns)
        .groupBy(*groups.columns, "pattern")
        .agg(
            F.expr("count(*) AS n"),
            _array_expr(column_aggs).alias("own_sums"),
            _summed_products(products),
        )
    )
    pair_structs = _array_expr(
        f"({text_literal(a)}, {text_literal(b)}, {col_index[a]}, {col_index[b]}, products[{products.index(product)}])"
        for (a, b), product in pair_indices.items()
    )
    return (
        pattern_sums.unionByName(groups, allowMissingColumns=True)
        .select(
            "*",
            F.inline(pair_structs).alias("feature_a", "feature_b", "i", "j", "product"),
        )
        .withColumns(
            {
                "n": F.expr("nvl2(product, n, 0)"),
                "a": F.expr("nvl2(product, own_sums[i], NULL)"),
                "b": F.expr("nvl2(product, own_sums[j], NULL)"),
            }
        )
    )


def _array_expr(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def _summed_products(pairs: Iterable[tuple[int, int]]) -> Column:
    return _array_expr(f"sum(d{i} * d{j})" for i, j in pairs).alias("products")


def _centre_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Mean-centre `columns`, returning the value `x{i}`, mean `origin{i}` and deviation `d{i}` for every row.

    Sums of squares lose precision when values are far from their origin, so each row is centred on
    the mean of the rows it is aggregated with: those with the same group and null `pattern`.
    """
    indices = range(len(columns))
    values_df = df.selectExpr(
        *map(quoted, by),
        *(f"nanvl(double({quoted(columns[i])}), NULL) AS x{i}" for i in indices),
    )
    values_df = values_df.withColumn(
        "pattern", F.xxhash64(*(F.isnull(f"x{i}") for i in indices))
    )
    origins_df = values_df.groupBy(*by, "pattern").agg(
        *(
            F.expr(f"least(greatest(avg(x{i}), min(x{i})), max(x{i})) AS origin{i}")
            for i in indices
        )
    )
    deviations = (f"x{i} - origin{i} AS d{i}" for i in indices)
    return join_lookup(values_df, origins_df, [*by, "pattern"]).selectExpr(
        "*", *deviations
    )
