from itertools import count

import pandas as pd
import pytest

from tests.building import make_partitioned_df, make_stored_track, make_input_df
from tests.comparing import assert_same_rows
from trackmill.jobs.studies import write_trimmed_tracks
from trackmill.operators.outliers import remove_outliers
from trackmill.queries.charts import audio_box_stats
from trackmill.queries.outliers import trim_outliers_until_stable
from trackmill.sources.warehouse import Snapshot


def reference_trim_outliers(tracks: pd.DataFrame) -> tuple[list[tuple], pd.DataFrame]:
    steps = []
    for iteration in count(1):
        initial_count = len(tracks)
        for column in ("duration_ms", "tempo", "loudness"):
            q1, q3 = tracks[column].quantile([0.25, 0.75])
            lower = round(q1 - 1.5 * (q3 - q1), 9)
            upper = round(q3 + 1.5 * (q3 - q1), 9)
            count_before = len(tracks)
            tracks = tracks[tracks[column].between(lower, upper)]
            steps.append(
                (
                    iteration,
                    column,
                    lower,
                    upper,
                    count_before - len(tracks),
                    len(tracks),
                )
            )
        if len(tracks) == initial_count:
            return steps, tracks


@pytest.mark.parametrize(("last", "kept"), [(7, [1, 2, 3, 4, 7]), (8, [1, 2, 3, 4])])
def test_remove_outliers_keeps_boundary_values_and_drops_nulls(spark, last, kept):
    assert_same_rows(
        remove_outliers(
            make_partitioned_df(spark, x=[1, 2, 3, 4, last, None]), ["x", "absent"]
        ),
        zip(kept),
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_trimming_repeats_until_no_rows_are_removed(spark, request, location, data):
    data_dir = request.getfixturevalue(data)
    expected_steps, inliers = reference_trim_outliers(
        pd.read_parquet(f"{data_dir}/catalogue_tracks.parquet")
    )
    assert_same_rows(
        trim_outliers_until_stable(spark, data_dir, location), expected_steps
    )
    assert_same_rows(
        Snapshot(spark, location).read("trimmed_tracks").select("track_id"),
        zip(inliers.track_id),
    )


def test_trimming_handles_large_shifts_in_iqr_bounds(spark, location):
    durations = [*range(10), *(3**power for power in range(3, 9))]
    tempos = [60.0, 131.0, *range(110, 124)]
    tracks = pd.DataFrame(
        {"duration_ms": durations, "tempo": tempos, "loudness": -10.0}
    )
    expected_steps, _ = reference_trim_outliers(tracks)
    assert [upper_fence for _, _, _, upper_fence, _, _ in expected_steps[::3]] == [
        298.125,
        38.25,
        14.0,
        12.5,
    ]
    assert_same_rows(
        write_trimmed_tracks(make_partitioned_df(spark, **tracks), location),
        expected_steps,
    )


def test_trimming_stops_after_one_iteration_without_outliers(spark, location):
    steps_df = write_trimmed_tracks(
        make_input_df(spark, "catalogue_tracks", [make_stored_track()] * 3), location
    )
    assert (
        steps_df.select("round_no", "rows_removed", "rows_left").collect()
        == [(1, 0, 3)] * 3
    )


def test_trimming_on_all_null_column_removes_every_track(spark, location):
    steps_df = write_trimmed_tracks(
        make_input_df(spark, "catalogue_tracks", [make_stored_track(tempo=None)] * 2),
        location,
    )
    assert steps_df.select("round_no", "lower_fence", "rows_removed").collect() == [
        (1, 180_000.0, 0),
        (1, None, 2),
        (1, None, 0),
        *[(2, None, 0)] * 3,
    ]


def test_box_stats_writes_all_points_outside_whiskers(spark, small_data, location):
    tracks = pd.read_parquet(f"{small_data}/catalogue_tracks.parquet")
    expected = [
        (box_stats.feature, track_id, value)
        for box_stats in audio_box_stats(spark, small_data, location).collect()
        for track_id, value in zip(
            tracks.track_id, tracks[box_stats.feature], strict=True
        )
        if value < box_stats.whisker_low or value > box_stats.whisker_high
    ]
    assert expected
    assert_same_rows(Snapshot(spark, location).read("outlying_points"), expected)
