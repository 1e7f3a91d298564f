"""Tests for jobs that execute multiple queries or clean multiple loads in a single run."""

from datetime import date

import pytest

from tests.building import (
    append_rows,
    make_partitioned_df,
    make_raw_track,
    make_input_df,
)
from tests.comparing import (
    assert_matches_duckdb,
    assert_same_rows,
    collect_rows,
    run_duckdb,
)
from trackmill.jobs import refresh
from trackmill.jobs.answers import QUESTIONS
from trackmill.jobs.dashboard import DashboardOptions
from trackmill.operators.listing import unpivot_tables
from trackmill.plans.cleaning import INFER_FORMAT, clean_loads, clean_tracks
from trackmill.plans.tables import tracks_table
from trackmill.queries import all_queries, get_duckdb_sql
from trackmill.queries.publishing import publish_partner_loads
from trackmill.queries.reports import dashboard_report, published_queries_report
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.tables import read_table
from trackmill.sources.warehouse import Snapshot


def expected_cells(name: str, statement: str, data_dir: str) -> list[tuple]:
    result = run_duckdb(
        f"SELECT * FROM ({statement}) ORDER BY ALL NULLS FIRST", data_dir
    )
    return [
        (
            name,
            row_no,
            column,
            *((cell, None) if isinstance(cell, str | None) else (None, float(cell))),
        )
        for row_no, row in enumerate(collect_rows(result), 1)
        for column, cell in zip(result.column_names, row, strict=True)
    ]


def render_statement(name: str, replacements: dict[str, str]) -> str:
    statement = get_duckdb_sql(all_queries()[name])
    for default, replacement in replacements.items():
        statement = statement.replace(default, replacement)
    return statement


@pytest.mark.usefixtures("as_if_large")
def test_unpivot_sorts_nulls_first_and_numbers_duplicate_rows(spark):
    unpivoted_df = unpivot_tables(
        spark,
        {
            "t": lambda: make_partitioned_df(
                spark, place=["b", None, "b"], flag=[True, None, True]
            )
        },
    )
    duplicate_cells = [
        cell
        for row_no in (2, 3)
        for cell in [
            ("t", row_no, "place", "b", None),
            ("t", row_no, "flag", None, 1.0),
        ]
    ]
    assert_same_rows(
        unpivoted_df,
        [("t", 1, "place", None, None), ("t", 1, "flag", None, None), *duplicate_cells],
    )


def test_dashboard_tables_match_duckdb_for_selected_options(
    spark, small_data, tmp_path, location
):
    data_dir = str(tmp_path)
    tracks = read_table(spark, small_data, "catalogue_tracks").toArrow().to_pylist()
    append_rows(
        tmp_path,
        "catalogue_tracks",
        [*tracks, tracks[0] | {"artist_name": "", "genre": ""}],
    )
    bounds = {
        "year_from": 2016,
        "year_to": 2022,
        "popularity_from": 20,
        "popularity_to": 90,
    }
    append_rows(
        tmp_path,
        "explorer_settings",
        [{"setting_id": 1, "genres": ["Jazz", "Metal"], **bounds}],
    )
    artist_names = {"first_artist": "Orvane Tulmesk", "second_artist": "dj_kelbrix"}
    append_rows(tmp_path, "artist_requests", [{"request_id": 1, **artist_names}])

    report_df = dashboard_report(spark, data_dir, location)
    snapshot, expected = Snapshot(spark, location), []
    assert len(snapshot.names) == 13
    assert snapshot.read("explorer_samples").columns[-3:] == [
        "popularity",
        "loudness",
        "tempo",
    ]
    for name in set(snapshot.names) - {"explorer_samples"}:
        statement = render_statement(name, {"2015 AND 2025": "2010 AND 2020"})
        assert_matches_duckdb(snapshot.read(name), statement, data_dir)
        expected += expected_cells(name, statement, data_dir)
    assert_same_rows(report_df, expected)


def test_only_audio_features_can_be_scatter_axes():
    with pytest.raises(ValueError, match="axes"):
        DashboardOptions("Velmora", axes=("tempo", "label"))


def test_published_queries_report_matches_duckdb(spark, small_data, tmp_path, location):
    report_df = published_queries_report(spark, small_data, location)
    snapshot = Snapshot(spark, location)
    snapshot.read("tracks").select(*TRACK_COLUMNS).write.parquet(
        str(tmp_path / "catalogue_tracks.parquet")
    )
    append_rows(
        tmp_path, "artist_searches", [{"search_id": 1, "search_text": "orvane"}]
    )
    replacements = {
        "LIMIT 10": "LIMIT 25",
        "LIMIT 20": "LIMIT 50",
        "'Pop'": "'Jazz'",
        "::BIGINT AS total": " AS total",
    }
    expected = [
        cell
        for name in QUESTIONS
        for cell in expected_cells(
            name, render_statement(name, replacements), str(tmp_path)
        )
    ]
    assert_same_rows(report_df, expected)
    assert snapshot.number == 1


def test_deduplication_imputation_and_date_inference_are_per_load(spark):
    loads = {
        1: [
            ("03/04/2020", 10),
            ("03/04/2020", 10),
            ("25/04/2020", 21),
            ("2020-01-01", None),
        ],
        2: [("03/04/2020", 10), ("04/25/2020", None)],
        3: [("15.3.2021", None), (None, None)],
        4: [(None, 1)],
    }
    rows = [
        make_raw_track(load_id=load_id, release_date=raw_date, popularity=score)
        for load_id in loads
        for raw_date, score in loads[load_id]
    ]
    assert_same_rows(
        clean_loads(make_input_df(spark, "partner_tracks", rows)).select(
            "release_date", "popularity"
        ),
        [
            *[(date(2020, 4, 3), 10.0), (date(2020, 4, 25), 21.0), (None, 15.5)],
            *[(date(2020, 3, 4), 10.0), (date(2020, 4, 25), 10.0)],
            *[(date(2021, 3, 15), None), (None, None), (None, 1.0)],
        ],
    )


def test_loads_published_together_match_loads_cleaned_individually(
    spark, awkward_data, location
):
    published_df = publish_partner_loads(spark, awkward_data, location)
    loads = read_table(spark, awkward_data, "partner_tracks")
    cleaned_loads = (
        clean_tracks(loads.filter(f"load_id = {load_id}").drop("load_id"), INFER_FORMAT)
        for load_id in range(3)
    )
    assert_same_rows(
        published_df,
        [row for load in cleaned_loads for row in collect_rows(tracks_table(load))],
    )
    assert {
        row.tracks_covered for row in refresh.reconcile(spark, location).collect()
    } == {published_df.count()}
