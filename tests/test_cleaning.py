from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import (
    NAN,
    make_partitioned_df,
    make_raw_track,
    make_stored_track,
    make_input_df,
)
from tests.comparing import assert_same_rows
from trackmill.functions.features import derived_columns
from trackmill.functions.text import normalize_name, normalized_name
from trackmill.operators.cleaning import (
    drop_sparse_rows,
    normalize_names,
    numeric_columns,
)
from trackmill.plans.cleaning import (
    add_features,
    clean_tracks,
    infer_date_format,
    parse_inferred_dates,
)
from trackmill.plans.tables import tracks_table
from trackmill.schema import CLEANED_TRACKS, TRACK_COLUMNS

HEADERS = {
    " Track  Name ": "track_name",
    "Tempo (BPM)": "tempo_bpm",
    "TrackID": "trackid",
    "a-b": "ab",
    "\tStream Count\n": "stream_count",
    "Größe.`x`": "grex",
}


def test_header_normalization_matches_for_column_names_and_values(spark):
    assert {header: normalize_name(header) for header in HEADERS} == HEADERS
    normalized_df = make_partitioned_df(spark, header=list(HEADERS)).select(
        "header", normalized_name(F.col("header"))
    )
    assert dict(normalized_df.collect()) == HEADERS
    assert normalize_names(
        make_partitioned_df(spark, **dict.fromkeys(HEADERS, [1]))
    ).columns == list(HEADERS.values())


@pytest.mark.parametrize("headers", [["Genre", "genre "], ["???"]])
def test_rejects_empty_or_duplicate_normalized_headers(spark, headers):
    with pytest.raises(ValueError, match="empty or repeated"):
        normalize_names(make_partitioned_df(spark, **dict.fromkeys(headers, [1])))


def test_drops_rows_with_fewer_than_nine_non_null_values(spark):
    rows = [
        make_raw_track(
            track_id=f"{count} values", **dict.fromkeys(TRACK_COLUMNS[count:])
        )
        for count in (8, 9)
    ]
    assert [
        row.track_id
        for row in drop_sparse_rows(make_input_df(spark, "raw_tracks", rows)).collect()
    ] == ["9 values"]


def test_deduplicates_before_median_imputation(spark):
    row_with_nulls = make_raw_track(popularity=None, tempo=None, track_name=None)
    rows = [make_raw_track(popularity=1, tempo=None)] * 5 + [
        make_raw_track(popularity=2, tempo=NAN),
        row_with_nulls,
        row_with_nulls | {"tempo": NAN},
    ]
    cleaned_df = clean_tracks(make_input_df(spark, "raw_tracks", rows))
    assert_same_rows(
        cleaned_df.select("popularity", "tempo", "track_name"),
        [
            (1.0, None, "Paper Lantern"),
            (2.0, None, "Paper Lantern"),
            (1.5, None, "Unknown"),
        ],
    )
    assert cleaned_df.schema.simpleString() == CLEANED_TRACKS.simpleString()
    assert not {"key", "mode"} & set(numeric_columns(cleaned_df))


def test_keeps_duplicates_created_by_imputation(spark):
    assert (
        clean_tracks(
            make_input_df(
                spark, "raw_tracks", [make_raw_track(), make_raw_track(tempo=None)]
            )
        ).count()
        == 2
    )


def test_allows_missing_optional_columns_and_extra_columns(spark):
    raw_df = make_input_df(
        spark, "raw_tracks", [make_raw_track(release_date="15.06.2020")]
    ).drop("explicit", "label")
    tracks_df = tracks_table(
        clean_tracks(raw_df.withColumn("Sender Notes", F.lit("x")), "dd.MM.yyyy")
    )
    assert len(tracks_df.columns) == 24
    assert tracks_df.first().release_date == date(2020, 6, 15)


@pytest.mark.parametrize(
    ("source", "derived", "cases"),
    [
        (
            "stream_count",
            "stream_millions",
            {125_000: 0.12, 375_000: 0.38, 1_005_000: 1.0, None: None},
        ),
        (
            "duration_ms",
            "duration_min",
            {300: 0.0, 900: 0.02, 119_700: 2.0, 60_900: 1.02},
        ),
        (
            "popularity",
            "popularity_tier",
            {
                -1: None,
                0: "Low",
                33: "Low",
                34: "Medium",
                66: "Medium",
                67: "High",
                100: "High",
                101: None,
            },
        ),
        (
            "energy",
            "energy_level",
            {
                -0.01: None,
                0.0: "Low",
                0.33: "Low",
                0.331: "Medium",
                1.0: "High",
                1.01: None,
            },
        ),
        ("danceability", "is_danceable", {0.6: False, 0.601: True, None: False}),
        ("release_date", "release_month", {date(2020, 2, 29): 2, None: None}),
    ],
)
def test_derived_columns(spark, source, derived, cases):
    tracks_df = add_features(
        make_input_df(
            spark,
            "catalogue_tracks",
            [make_stored_track(**{source: value}) for value in cases],
        )
    )
    assert dict(tracks_df.select(source, derived).collect()) == cases


def test_nan_yields_false_is_danceable_and_null_energy_level(spark):
    columns = derived_columns()
    result_df = make_partitioned_df(spark, danceability=[NAN], energy=[NAN]).select(
        columns["is_danceable"], columns["energy_level"]
    )
    assert result_df.first() == (False, None)


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["2021", "2020-01-31", "2020-02-01", "soon"], "yyyy-MM-dd"),
        (["01/02/2020", "03/04/2020"], "MM/dd/yyyy"),
        (["01/02/2020", "03/04/2020", "25/12/2020"], "dd/MM/yyyy"),
        (["2020/01/31"] * 3 + ["2020-01-01", "2020-01-02"], "yyyy/MM/dd"),
        (["20200131", None], "yyyyMMdd"),
        ([None, "soon"], "yyyy-MM-dd"),
    ],
)
def test_infers_date_format_that_parses_most_values(spark, texts, expected):
    assert infer_date_format(make_partitioned_df(spark, release_date=texts)) == expected


def test_dates_not_matching_inferred_format_are_null(spark):
    expected = {
        "25/12/2020": date(2020, 12, 25),
        "01/02/2020": date(2020, 2, 1),
        "30/02/2020": None,
        "2020": None,
    }
    parsed_df = parse_inferred_dates(
        make_input_df(
            spark,
            "raw_tracks",
            [make_raw_track(release_date=text) for text in expected],
        )
    )
    assert (
        dict(parsed_df.select("release_date_text", "release_date").collect())
        == expected
    )
