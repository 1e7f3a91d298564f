"""Test that approximate queries stay within their documented error bounds."""

import pandas as pd
import pytest

from trackmill.operators.profiling import profile_top_values
from trackmill.operators.sketches import estimate_distinct, frequent_values
from trackmill.queries.artists import approx_prolific_artists
from trackmill.queries.cleaning import approx_median_fill
from trackmill.queries.profiling import approx_cardinality, approx_profile_quantiles
from trackmill.sources.warehouse import Snapshot


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    values: pd.Series, estimate: float, quantile: float
) -> None:
    assert (values < estimate).sum() <= (quantile + 0.001) * values.count() + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * values.count() - 1


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    raw = pd.read_parquet(f"{data_dir}/raw_tracks.parquet")
    rows = approx_profile_quantiles(spark, data_dir).collect()
    numeric = raw.select_dtypes("number")
    assert [row[:2] for row in rows] == [
        (column, percentile) for column in numeric for percentile in (25, 50, 75)
    ]
    for column, percentile, value_count, estimate in rows:
        assert value_count == raw[column].count()
        assert_within_rank_error(raw[column], estimate, percentile / 100)


def test_published_tracks_are_imputed_with_reported_medians(spark, data_dir, location):
    valid = (
        pd.read_parquet(f"{data_dir}/raw_tracks.parquet")
        .drop_duplicates()
        .dropna(thresh=9)
    )
    imputation_stats = approx_median_fill(spark, data_dir, location).collect()
    cleaned = Snapshot(spark, location).read("cleaned_tracks").toArrow().to_pandas()
    assert cleaned.shape == (len(valid), 26)
    assert len(imputation_stats) == 11
    for column, value_count, missing_count, median in imputation_stats:
        assert (value_count, missing_count) == (
            valid[column].count(),
            valid[column].isna().sum(),
        )
        assert_within_rank_error(valid[column], median, 0.5)
        imputed = valid[column].fillna(median)
        assert sorted(cleaned[column]) == sorted(
            imputed != 0 if column == "explicit" else imputed
        )


def test_approx_cardinality_is_within_relative_error(spark, data_dir):
    expected = pd.read_parquet(f"{data_dir}/raw_tracks.parquet").nunique().to_dict()
    assert dict(approx_cardinality(spark, data_dir).collect()) == pytest.approx(
        expected, rel=0.03
    )


def test_distinct_estimates_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(1_000_000).selectExpr(
        "id", "string(id % 200000) AS text", "double(NULL) AS nothing"
    )
    expected = {"id": 1_000_000, "text": 200_000, "nothing": 0}
    assert dict(estimate_distinct(df, df.columns).collect()) == pytest.approx(
        expected, rel=0.03
    )


def test_approx_prolific_artists_are_within_error_bounds(spark, data_dir):
    counts = pd.read_parquet(
        f"{data_dir}/catalogue_tracks.parquet"
    ).artist_name.value_counts()
    actual = dict(approx_prolific_artists(spark, data_dir).collect())
    total = counts.sum()
    assert (
        set(counts[counts > 0.002 * total].index)
        <= set(actual)
        <= set(counts[counts >= 0.001 * total].index)
    )
    assert actual == pytest.approx(counts[list(actual)].to_dict(), abs=0.001 * total)


def test_frequent_values_stay_accurate_beyond_sketch_capacity(plain_session):
    names_df = plain_session.range(0, 1_000_000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'a third' WHEN id < 3010 THEN 'just above'"
        " WHEN id >= 998510 THEN 'just below' ELSE string(id) END AS name"
    )
    expected = {"a third": 333_334, "just above": 2006}
    assert dict(frequent_values(names_df, "name", 0.002).collect()) == pytest.approx(
        expected, abs=500
    )


def test_top_values_cardinality_limit_is_exact_despite_sketch(spark):
    df = spark.range(5000).selectExpr(
        "string(id % 499) AS under", "string(id % 500) AS at", "string(id) AS over"
    )
    assert {row.column_name for row in profile_top_values(df).collect()} == {"under"}
