"""Tests for shared storage, atomic publishing, and job failures and reruns."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.building import make_partitioned_df, make_raw_track, make_input_df
from tests.comparing import assert_matches_duckdb, assert_same_rows
from trackmill import workspace
from trackmill.jobs import refresh
from trackmill.queries import all_queries, get_duckdb_sql
from trackmill.queries.cleaning import validate_raw_tracks
from trackmill.queries.profiling import raw_profile_report
from trackmill.queries.publishing import catalogue_refresh
from trackmill.queries.reports import exploration_report
from trackmill.sources import keyed_table
from trackmill.sources.csv_files import read_cleaned_csv
from trackmill.sources.tables import read_table
from trackmill.sources.warehouse import Draft, Snapshot, publish


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "example")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_session)


def test_materialize_if_small_respects_row_limit(spark):
    assert workspace.materialize_if_small(spark.range(5), max_rows=5).isLocal()
    assert workspace.materialize_if_small(spark.range(6), max_rows=5) is None


def test_materialize_if_small_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SMALL_TABLE_BYTES", 100)
    assert (
        workspace.materialize_if_small(
            make_partitioned_df(spark, text=["é" * 50, None])
        ).count()
        == 2
    )
    assert (
        workspace.materialize_if_small(make_partitioned_df(spark, text=["é" * 50, "x"]))
        is None
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_result_is_computed_only_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    df = spark.range(10).select(
        F.udf(lambda _: udf_calls.add(1))("id").alias("nothing")
    )
    assert len(workspace.settle(df, "example").collect()) == udf_calls.value == 10


def test_scope_deletes_its_tables_and_defers_kept_tables_to_outer_scope(spark):
    def files_exist(*dfs) -> list[bool]:
        return [Path(urlsplit(df.inputFiles()[0]).path).exists() for df in dfs]

    with workspace.releasing_tables():
        outer_df = workspace.materialize(spark.range(1), "example")
        with workspace.releasing_tables():
            (inner_df,) = workspace.run_concurrently(
                spark, lambda: workspace.materialize(outer_df, "example")
            )
            retained_df = workspace.materialize(inner_df, "example", keep=True)
        assert files_exist(outer_df, inner_df, retained_df) == [True, False, True]
    assert files_exist(outer_df, retained_df) == [False, False]


def test_conflicting_draft_does_not_overwrite_published_rows(spark, location):
    for value in (0, 0):
        publish(location, a=make_partitioned_df(spark, x=[value]))
    stale_draft = Draft(spark, location)
    for value in (1, 2, 3):
        publish(location, a=make_partitioned_df(spark, x=[value]))
        stale_draft.replace("a", make_partitioned_df(spark, x=[99]))
        with pytest.raises(FileExistsError):
            stale_draft.publish()
        assert Snapshot(spark, location).read("a").collect() == [(value,)]


def test_replacing_table_reuses_two_slots_and_preserves_other_tables(spark, location):
    publish(location, other=make_partitioned_df(spark, x=[0]))
    for value in range(1, 6):
        snapshot = publish(location, numbers=make_partitioned_df(spark, x=[value]))
        assert (snapshot.number, snapshot.read("numbers").collect()) == (
            value + 1,
            [(value,)],
        )
    assert snapshot.read("other").collect() == [(0,)]
    assert sorted(folder.name for folder in Path(location, "numbers").iterdir()) == [
        "slot-0",
        "slot-1",
    ]


def test_draft_is_isolated_and_fails_after_concurrent_publish(spark, location):
    stale_draft = Draft(spark, location)
    stale_draft.replace("a", make_partitioned_df(spark, x=[1]))
    with pytest.raises(LookupError):
        Snapshot(spark, location).read("a")
    publish(location, b=make_partitioned_df(spark, x=[2]))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert Snapshot(spark, location).names == ["b"]


def test_compaction_preserves_latest_row_per_key(spark, location, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    table = keyed_table.KeyedTable("scores", "key", ["version"])
    for version in (2, 5, 1, 4, 4):
        with Draft(spark, location) as draft:
            table.upsert(
                draft,
                make_partitioned_df(
                    spark, key=["always", f"only {version}"], version=[version, version]
                ),
            )
    snapshot = Snapshot(spark, location)
    assert len(snapshot.folders("scores")) == 2
    assert_same_rows(
        table.read(snapshot),
        [("always", 5), *((f"only {version}", version) for version in (1, 2, 4, 5))],
    )


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, location, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    table = keyed_table.KeyedTable("scores", "id", ["version"])
    for version, size in enumerate([50_000, 1, 2, 1, 1]):
        with Draft(spark, location) as draft:
            written_df = table.upsert(
                draft,
                spark.range(size, numPartitions=1).withColumn(
                    "version", F.lit(version)
                ),
            )
        if not version:
            base_files = written_df.inputFiles()
    current_df = table.read(Snapshot(spark, location))
    assert set(base_files) < set(current_df.inputFiles())
    assert_same_rows(
        current_df.groupBy("version").count(), [(0, 49_998), (2, 1), (4, 1)]
    )


def test_failed_refresh_preserves_tables_and_rerun_replaces_them(
    spark, location, monkeypatch
):
    def read_artist_names(table_name: str) -> list[str]:
        return sorted(
            row.artist_name
            for row in Snapshot(spark, location).read(table_name).collect()
        )

    def raise_connection_error(_tracks):
        raise ConnectionError("made-up outage")

    refresh.refresh(
        make_input_df(spark, "raw_tracks", [make_raw_track(artist_name="Old")]),
        location,
    )
    failed_batch_df = make_input_df(
        spark,
        "raw_tracks",
        [make_raw_track(artist_name="Abandoned", release_date="1999-01-01")],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "genres_table", raise_connection_error)
        refresh.refresh(failed_batch_df, location)
    assert read_artist_names("tracks") == read_artist_names("artists") == ["Old"]
    assert [
        row.artist_name
        for row in read_cleaned_csv(spark, refresh.export_folder(location)).collect()
    ] == ["Old"]

    new_batch_df = make_input_df(
        spark,
        "raw_tracks",
        [make_raw_track(artist_name="A"), make_raw_track(artist_name="B")],
    )
    report = refresh.refresh(new_batch_df, location)
    assert read_artist_names("tracks") == read_artist_names("artists") == ["A", "B"]
    assert report.rows_processed == 2
    assert all(Path(folder, "_SUCCESS").exists() for folder in report.outputs.values())
    assert {
        row.tracks_covered for row in refresh.reconcile(spark, location).collect()
    } == {2}


def test_refresh_from_files_writes_consistent_outputs(spark, awkward_data, location):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    tracks_df = catalogue_refresh(spark, awkward_data, location)
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert {
        row.tracks_covered for row in refresh.reconcile(spark, location).collect()
    } == {tracks_df.count()}
    rejected = Snapshot(spark, location).read("rejected_records").collect()
    assert rejected
    assert all(row.fields[-1] == "extra" for row in rejected)


def test_union_of_valid_and_quarantined_rows_equals_input(
    spark, awkward_data, location
):
    quarantined_df = validate_raw_tracks(spark, awkward_data, location).drop(
        "failed_rules"
    )
    valid_df = Snapshot(spark, location).read("passed")
    assert_same_rows(
        valid_df.union(quarantined_df), read_table(spark, awkward_data, "raw_tracks")
    )


def assert_tables_match_their_queries(
    snapshot: Snapshot, table_names: list[str], data_dir: str
) -> None:
    for name in table_names:
        assert_matches_duckdb(
            snapshot.read(name), get_duckdb_sql(all_queries()[name]), data_dir
        )


def test_profile_report_publishes_detail_tables(spark, awkward_data, location):
    raw_profile_report(spark, awkward_data, location)
    detail_tables = [
        "profile_duplicates",
        "profile_numeric",
        "profile_text",
        "profile_top_values",
    ]
    assert_tables_match_their_queries(
        Snapshot(spark, location), detail_tables, awkward_data
    )


def test_exploration_report_overwrites_previous_output(
    spark, small_data, awkward_data, location
):
    exploration_report(spark, small_data, location)
    summary_df = exploration_report(spark, awkward_data, location)
    snapshot = Snapshot(spark, location)
    assert len(snapshot.names) == 14
    tables = {name: snapshot.read(name) for name in snapshot.names}
    assert_same_rows(
        summary_df, [(name, df.count(), len(df.columns)) for name, df in tables.items()]
    )
    assert_tables_match_their_queries(
        snapshot, sorted(tables.keys() - {"chart_samples"}), awkward_data
    )
