"""Test the business rules of individual reports on minimal inputs."""

from datetime import date

import pytest

from tests.building import catalogue, make_stored_track
from tests.comparing import assert_matches_duckdb, assert_same_rows
from trackmill.plans import (
    artists,
    explorer,
    genres,
    overview,
    popularity,
    search,
    trends,
)
from trackmill.plans.tables import artists_table
from trackmill.queries.artists import ARTIST_SEARCH_SQL, artist_search


def test_five_track_minimum_applies_to_ranking_but_not_overview(spark):
    rows = [make_stored_track(artist_name="X", popularity=100)] * 4 + [
        make_stored_track(artist_name="Y", popularity=50)
    ] * 5
    tracks = catalogue(spark, rows)
    assert [
        row.artist_name for row in artists.top_artists(artists_table(tracks)).collect()
    ] == ["Y"]
    assert overview.overview_metrics(tracks).first().top_artist == "X"


def test_genre_match_is_case_sensitive(spark):
    assert genres.genre_profile(
        catalogue(spark, [make_stored_track(genre="Pop")]), "pop"
    ).isEmpty()


def test_top_danceable_requires_popularity_above_fifty(spark):
    tracks = catalogue(
        spark,
        [
            make_stored_track(popularity=50),
            make_stored_track(popularity=51, danceability=0.5005),
        ],
    )
    assert popularity.top_danceable(tracks).select(
        "popularity", "danceability"
    ).collect() == [(51, 0.501)]


def test_durations_are_bucketed_by_rounded_minutes(spark):
    popularity_by_duration = {119_000: 57, 119_800: 60, 360_000: 56, None: 56}
    tracks = catalogue(
        spark,
        [
            make_stored_track(duration_ms=ms, popularity=score)
            for ms, score in popularity_by_duration.items()
        ],
    )
    assert popularity.duration_buckets(tracks).collect() == [
        (1, "< 2 min", 1, 57.0, True),
        (2, "2-3 min", 1, 60.0, True),
        (3, "6+ min", 2, 56.0, False),
    ]


def test_trend_slope_uses_row_position_instead_of_year(spark):
    popularity_by_year = {2015: 10, 2016: 20, 2025: 30}
    rows = [
        make_stored_track(release_date=date(year, 1, 1), popularity=score)
        for year, score in popularity_by_year.items()
    ]
    short_series_rows = [row | {"genre": "Rock"} for row in rows[:2]]
    assert trends.genre_trend_slopes(
        catalogue(spark, rows + short_series_rows)
    ).collect() == [(1, "Pop", 3, 10.0, True)]


def test_pivot_fills_missing_counts_with_zero_and_unused_genre_slots_with_null(spark):
    rows = [make_stored_track()] * 2 + [
        make_stored_track(genre="Rock", release_date=date(2021, 1, 1))
    ]
    assert trends.genre_volume_pivot(catalogue(spark, rows), k=3).collect() == [
        (2020, "Pop", "Rock", None, 2, 0, None),
        (2021, "Pop", "Rock", None, 0, 1, None),
    ]


def test_default_filter_includes_all_genres_and_excludes_null_years(spark):
    tracks = catalogue(
        spark,
        [
            make_stored_track(),
            make_stored_track(genre="Rock"),
            make_stored_track(release_date=None),
        ],
    )
    assert_same_rows(
        explorer.filter_tracks(tracks).select("genre"), [("Pop",), ("Rock",)]
    )


def test_single_artist_page_request_returns_summary_and_ranked_tracks(spark):
    rows = [
        make_stored_track(artist_name="X", popularity=score)
        for score in (10, 30, 30, None)
    ]
    request_args = artists.build_single_request(
        catalogue(spark, [*rows, make_stored_track()]), "X", "Nobody"
    )
    pages = artists.artist_pages(*request_args).select(
        "slot", "track_count", "avg_popularity"
    )
    assert_same_rows(pages, [(1, 4, 70 / 3), (2, 0, None)])
    ranked_tracks = artists.artist_tracks(*request_args).select("place", "popularity")
    assert_same_rows(ranked_tracks, [(1, 30), (1, 30), (3, 10), (4, None)])


@pytest.mark.parametrize(
    ("text", "found"),
    [("a_c", ["ABC"]), ("é", []), ("ÉA", ["Éa"]), ("", ["Éa", "ABC"])],
)
def test_search_ignores_case_only_for_ascii_and_supports_wildcards(spark, text, found):
    tracks = catalogue(
        spark,
        [
            make_stored_track(artist_name="ABC"),
            make_stored_track(artist_name="Éa", popularity=90),
        ],
    )
    assert [
        row.artist_name for row in search.search_artist(tracks, text).collect()
    ] == found


def test_indexed_search_matches_duckdb(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(search, "MAX_SEARCHES_PER_SCAN", 1)
    assert_matches_duckdb(
        artist_search(spark, awkward_data), ARTIST_SEARCH_SQL, awkward_data
    )
