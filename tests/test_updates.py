import re

import pytest

from tests.building import make_partitioned_df, make_stored_track, make_input_df, update
from tests.comparing import assert_same_rows
from trackmill.jobs import updates
from trackmill.plans.tables import artists_table
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources import lookup_table
from trackmill.sources.tables import read_table

STORED_TRACKS = [
    make_stored_track(track_id="moves", artist_name="Leaver"),
    make_stored_track(track_id="moves", artist_name="Stayer", popularity=7),
    *[make_stored_track(track_id="untouched", artist_name="Stayer", danceability=0.501)]
    * 2,
]
FIRST_BATCH = [
    update(1, hour=5, track_id="moves", artist_name="Loses the tie"),
    update(
        2,
        hour=5,
        track_id="moves",
        artist_name=None,
        release_date="2020-02-30",
        explicit=None,
        popularity=None,
    ),
    update(3, hour=None, track_id="new", artist_name="Undated"),
    update(4, hour=9, track_id=None),
    update(5, hour=9, track_id="untouched", **dict.fromkeys(TRACK_COLUMNS[8:])),
]
SECOND_BATCH = [
    update(6, hour=1, track_id="moves", artist_name="Too late"),
    update(0, hour=1, track_id="new", artist_name="Stayer"),
]
BATCHES = [FIRST_BATCH, SECOND_BATCH, FIRST_BATCH]


@pytest.mark.parametrize("fold_share", [0, 100])
def test_late_and_replayed_batches_match_single_merge(
    spark, tmp_path, monkeypatch, fold_share
):
    monkeypatch.setattr(updates, "FOLD_SHARE", fold_share)
    tracks = make_input_df(spark, "catalogue_tracks", STORED_TRACKS)
    catalogue_path = str(tmp_path / "merged")
    artists_path = str(tmp_path / "artists")
    updates.init_catalogue_base(tracks, catalogue_path)
    updates.init_artists_table(tracks, artists_path)
    for batch in BATCHES:
        batch_df = make_input_df(spark, "track_updates", batch)
        catalogue_snapshot = updates.merge_updates(batch_df, catalogue_path)
        artists_snapshot = updates.update_artists(batch_df, artists_path)
        assert_same_rows(
            updates.read_current_artists(artists_snapshot),
            artists_table(updates.read_merged_catalogue(catalogue_snapshot)),
        )

    assert_same_rows(
        updates.read_merged_catalogue(catalogue_snapshot).select(
            "track_id", "artist_name", "popularity", "update_id"
        ),
        [
            ("moves", "Unknown", None, 2),
            ("new", "Stayer", 50, 0),
            *[("untouched", "Stayer", 50, None)] * 2,
        ],
    )
    assert_same_rows(
        updates.REJECTED_UPDATES.read(catalogue_snapshot).select("update_id"),
        [(4,), (5,)],
    )
    with pytest.raises(ValueError, match="already applied"):
        updates.init_artists_table(tracks, artists_path)


def test_small_batch_writes_and_looks_up_only_affected_rows(
    spark, medium_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup_table, "SOURCE_BYTES_PER_BUCKET", 100_000)
    tracks = read_table(spark, medium_data, "catalogue_tracks")
    catalogue_path = str(tmp_path / "merged")
    artists_path = str(tmp_path / "artists")
    base_files = (
        updates.init_catalogue_base(tracks, catalogue_path)
        .read("catalogue_base")
        .inputFiles()
    )
    initial_snapshot = updates.init_artists_table(tracks, artists_path)
    unique_id_tracks = tracks.join(
        tracks.groupBy("track_id").count().filter("count = 1"), "track_id"
    )
    for batch_no, track in enumerate(unique_id_tracks.orderBy("track_id").take(2), 1):
        batch_df = make_input_df(
            spark,
            "track_updates",
            [update(batch_no, track_id=track.track_id, artist_name=track.artist_name)],
        )
        catalogue_snapshot = updates.merge_updates(batch_df, catalogue_path)
        artists_snapshot = updates.update_artists(batch_df, artists_path)
        assert catalogue_snapshot.read("catalogue_base").inputFiles() == base_files
        assert (
            catalogue_snapshot.read(updates.CATALOGUE_CHANGES.name).count() == batch_no
        )
        assert (
            artists_snapshot.read(updates.ARTISTS.name, first_part=1).count()
            == batch_no
        )
    assert_same_rows(
        updates.read_current_artists(artists_snapshot),
        artists_table(updates.read_merged_catalogue(catalogue_snapshot)),
    )

    matched_df = updates.STORED_TRACKS.look_up(
        initial_snapshot, make_partitioned_df(spark, track_id=[track.track_id])
    )
    assert not set(matched_df.inputFiles()) & set(tracks.inputFiles())
    assert re.search(
        r"PartitionFilters: \[.*bucket#\w+ = \d",
        matched_df._jdf.queryExecution().toString(),
    )
