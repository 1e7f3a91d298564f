"""Test that joins, row numbering and smoothing are correct and keep partitions balanced under data skew."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_partitioned_df
from tests.comparing import assert_matches_duckdb, assert_same_rows
from trackmill.operators import ranking, skew, smoothing
from trackmill.queries import all_queries, get_duckdb_sql
from trackmill.workspace import materialize

# Queries whose execution strategy depends on table size or skew.
SIZE_DEPENDENT = [
    "artist_head_to_head",
    "artist_search",
    "artist_tracks",
    "catalogue_refresh",
    "category_shares",
    "dashboard_artist_page",
    "dashboard_explorer",
    "explorer_correlations",
    "genre_comparison",
    "genre_violins",
    "histogram_by_tier",
    "selector_values",
    "track_id_conflicts",
    "update_artists_table",
    "upsert_catalogue",
]


def largest_partition_fraction(
    df, partition_expr: str = "spark_partition_id()"
) -> float:
    sizes = [size for _, size in df.groupBy(F.expr(partition_expr)).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_partitioned_df(
        spark,
        n=[0] * 100 + list(range(100)),
        key=["hot"] * 100 + ["lost"] * 97 + ["cold", "rare", None],
    )
    lookup_df = make_partitioned_df(
        spark, key=["hot", "hot", "cold", "unused", None], tag=[1, 2, 3, 4, 5]
    )
    joined_df = skew.join_lookup(df, lookup_df, ["key"], how)
    assert joined_df.columns[:2] == df.columns
    assert_same_rows(
        joined_df, df.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_salted_join_spreads_skewed_key_across_partitions(plain_session):
    df = plain_session.range(0, 4_000_000, 1, 32).selectExpr(
        "IF(id % 4 = 0, id % 1000, -1) AS key"
    )
    lookup_df = plain_session.range(-1, 1000).selectExpr("id AS key", "id AS tag")
    assert [row.key for row in skew.find_skewed_keys(df, ["key"]).collect()] == [-1]
    assert largest_partition_fraction(skew.salted_join(df, lookup_df, ["key"])) < 1 / 3


def test_row_numbering_spreads_duplicates_across_partitions(plain_session, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda *args: materialized_dfs.append(materialize(*args))
        or materialized_dfs[-1],
    )
    df = plain_session.range(0, 8000, 1, 16).selectExpr("IF(id % 4 = 0, id, 4000) AS x")
    numbered_df = ranking.sort_and_number(df, ["x"])
    assert_same_rows(numbered_df, enumerate(sorted(row.x for row in df.collect()), 1))
    assert largest_partition_fraction(materialized_dfs[0], "_stretch") < 0.25


def test_grouped_numbering_matches_row_number_window(plain_session):
    df = plain_session.range(1000).selectExpr(
        "IF(id < 900, 'large', string(id % 7)) AS key", "id"
    )
    expected = df.selectExpr(
        "bigint(row_number() OVER (PARTITION BY key ORDER BY id DESC))", "*"
    )
    assert_same_rows(ranking.sort_and_number(df, [F.desc("id")], ["key"]), expected)


@pytest.mark.parametrize(
    ("size", "frame_size"),
    [(1, 300), (4, 4), (7, 300), (150, 300), (500, 300), (500, 7), (90, 1)],
)
def test_moving_mean_uses_symmetric_padding_and_spans_blocks(
    spark, monkeypatch, size, frame_size
):
    monkeypatch.setattr(smoothing, "BLOCK_ROWS", 64)
    values = np.random.default_rng(size).integers(0, 100, size)
    padded = np.pad(values, (frame_size // 2, (frame_size - 1) // 2), mode="symmetric")
    expected = np.convolve(padded, np.ones(frame_size), mode="valid") / frame_size
    smoothed_df = smoothing.moving_mean(
        make_partitioned_df(spark, x=np.arange(size), y=values), ["x"], "y", frame_size
    )
    assert_same_rows(
        smoothed_df.select("place", "smoothed"), enumerate(expected.tolist(), 1)
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
@pytest.mark.usefixtures("as_if_large")
def test_large_table_strategy_matches_duckdb(spark, awkward_data, name):
    query = all_queries()[name]
    assert_matches_duckdb(
        query(spark, awkward_data), get_duckdb_sql(query), awkward_data
    )
