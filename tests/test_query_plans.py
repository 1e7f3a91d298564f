"""Check physical plans for column and partition pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from trackmill.operators import sampling
from trackmill.plans import trends
from trackmill.queries import all_queries
from trackmill.queries.publishing import publish_tracks_table
from trackmill.sources.deliveries import parse_files
from trackmill.sources.tables import read_table
from trackmill.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "pushed", "shuffles"),
    [
        (
            "genre_year_popularity",
            "genre popularity release_date",
            "GreaterThanOrEqual(release_date,2015-01-01)",
            1,
        ),
        ("genre_profile", None, "EqualTo(genre,Pop)", 1),
        (
            "top_artists",
            "artist_name danceability energy popularity stream_count",
            "",
            1,
        ),
        ("top_danceable", None, "GreaterThan(popularity,50)", 0),
        (
            "sweet_spot",
            "danceability energy popularity",
            "GreaterThanOrEqual(popularity,67)",
            1,
        ),
        ("filter_tracks", None, "In(genre", 1),
        ("remove_iqr_outliers", None, "IsNotNull(duration_ms)", 0),
        ("artist_search", None, "", 0),
        ("header_check", "csv_text file_id", "", 0),
        ("derive_features", None, "", 0),
    ],
)
def test_scans_and_shuffles(
    spark, small_data, plan_of, name, columns, pushed, shuffles
):
    plan = plan_of(all_queries()[name](spark, small_data))
    assert pushed in " ".join(re.findall(r"PushedFilters: .*", plan))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    if columns:
        assert (
            sorted(
                re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
            )
            == columns.split()
        )


def test_sampling_shuffles_track_names_only_for_sampled_rows(
    spark, small_data, plan_of, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        sampling,
        "settle",
        lambda df, purpose: materialized_dfs.append(df) or materialize(df, purpose),
    )
    samples = all_queries()["explorer_samples"](spark, small_data)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(*materialized_dfs))
    assert shuffle_inputs
    assert "track_name" not in " ".join(shuffle_inputs)
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(.*(Project|Filter).*\n)*.*Scan parquet",
        plan_of(samples),
    )


def test_year_filter_prunes_published_track_partitions(spark, small_data, plan_of):
    plan = plan_of(
        trends.yearly_trends(
            publish_tracks_table(spark, small_data), years=(2020, 2021)
        )
    )
    assert re.search(
        r"PartitionFilters: .*release_year#\d+ >= 2020.*release_year#\d+ <= 2021", plan
    )


def test_file_contents_are_not_copied_into_exploded_rows(spark, small_data, plan_of):
    plan = plan_of(parse_files(read_table(spark, small_data, "track_files")))
    passthrough_columns = re.findall(
        r"Arguments: posexplode.*\), \[(.*?)\], false, \[", plan
    )
    assert len(passthrough_columns) == 2
    assert not re.search("csv_text|lines|records", " ".join(passthrough_columns))
