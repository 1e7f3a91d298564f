"""Test that streaming queries match their batch equivalents despite out-of-order input and mid-run failures."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import awkward
from tests.building import append_rows, make_stored_track, update
from tests.comparing import assert_matches_duckdb, assert_same_rows
from trackmill.jobs.updates import REJECTED_UPDATES
from trackmill.queries import get_duckdb_sql, streams
from trackmill.queries.publishing import PUBLISH_ARTISTS_TABLE_SQL
from trackmill.schema import TRACK_COLUMNS, TRACK_UPDATES
from trackmill.sources.tables import stream_parquet
from trackmill.sources.warehouse import Draft, Snapshot
from trackmill.streaming import aggregates, duplicates
from trackmill.streaming.running import (
    STATE_STORE_PROVIDER_KEY,
    run_available_now,
    read_appended,
)

STORED_TRACKS = awkward.make_stored_rows(300, seed=11)
FEEDS = {
    "catalogue_tracks": STORED_TRACKS,
    "track_updates": awkward.make_update_rows(80, seed=12),
    "track_files": awkward.make_file_rows(seed=13),
}


def crash(*_):
    raise ConnectionError("made-up outage")


def crash_after_writing(patch) -> None:
    """Inject a failure after the micro-batch is fully written but before it is committed, so Spark replays it."""
    foreach_batch = DataStreamWriter.foreachBatch
    patch.setattr(
        DataStreamWriter,
        "foreachBatch",
        lambda self, write_batch: foreach_batch(
            self, lambda *args: crash(write_batch(*args))
        ),
    )


def crash_before_publishing(patch) -> None:
    patch.setattr(Draft, "publish", crash)


@pytest.mark.parametrize(
    ("query", "feed", "sabotage"),
    [
        (streams.stream_ingest_files, "track_files", crash_after_writing),
        (streams.stream_clean_updates, "track_updates", crash_after_writing),
        (streams.stream_latest_tracks, "track_updates", crash_after_writing),
        (streams.stream_daily_quality, "track_updates", crash_after_writing),
        (streams.stream_top_artists, "catalogue_tracks", crash_after_writing),
        (streams.stream_genre_year_popularity, "track_updates", crash_after_writing),
        (
            streams.stream_genre_year_popularity,
            "track_updates",
            crash_before_publishing,
        ),
    ],
)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, location, monkeypatch, query, feed, sabotage
):
    data_dir, rows = str(tmp_path), FEEDS[feed]
    if feed != "catalogue_tracks":
        append_rows(tmp_path, "catalogue_tracks", STORED_TRACKS)
    append_rows(tmp_path, feed, rows[0::3])
    assert_matches_duckdb(
        query(spark, data_dir, location), get_duckdb_sql(query), data_dir
    )

    append_rows(tmp_path, feed, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        sabotage(patch)
        query(spark, data_dir, location)

    append_rows(tmp_path, feed, rows[2::3])
    assert_matches_duckdb(
        query(spark, data_dir, location), get_duckdb_sql(query), data_dir
    )
    if query is streams.stream_top_artists:
        artists = aggregates.LIVE_ARTISTS.read(Snapshot(spark, location))
        assert_matches_duckdb(artists, PUBLISH_ARTISTS_TABLE_SQL, data_dir)


def test_top_artists_match_duckdb_as_rankings_change(
    spark, tmp_path, location, monkeypatch
):
    monkeypatch.setattr(aggregates, "RUNNERS_UP", 2)
    batches = [
        {f"Artist {score}": score for score in range(60, 80)} | {"Unscored": None},
        {"Newcomer": 100, "Artist 79": 0, "Artist 60": 90},
        {f"Artist {score}": 0 for score in range(72, 79)},
    ]
    for popularity_by_artist in batches:
        tracks = [
            make_stored_track(artist_name=name, popularity=score)
            for name, score in popularity_by_artist.items()
        ]
        append_rows(tmp_path, "catalogue_tracks", tracks * 5)
        top_artists = streams.stream_top_artists(spark, str(tmp_path), location)
        assert_matches_duckdb(
            top_artists, streams.STREAM_TOP_ARTISTS_SQL, str(tmp_path)
        )


def test_deduplicates_across_batches_and_restarts(spark, tmp_path, location):
    def run_one_file_per_batch() -> None:
        stream_df = stream_parquet(
            spark, f"{tmp_path}/track_updates.parquet", TRACK_UPDATES, batch_bytes=1
        )
        run_available_now(duplicates.append_distinct_tracks(stream_df, location))

    append_rows(
        tmp_path,
        "track_updates",
        [update(1, energy=0.0)] * 50 + [update(2, label=None)],
    )
    append_rows(
        tmp_path, "track_updates", [update(3, energy=-0.0), update(4, label="")]
    )
    run_one_file_per_batch()
    append_rows(
        tmp_path,
        "track_updates",
        [update(5, hour=9000, label=None), update(6, label="", country=None)],
    )
    run_one_file_per_batch()
    assert_same_rows(
        duplicates.read_distinct_tracks(spark, location).select(
            "energy", "label", "country"
        ),
        [
            (0.0, "Tern Records", "Norvale"),
            (0.5, None, "Norvale"),
            (0.5, "", "Norvale"),
            (0.5, "", None),
        ],
    )


@pytest.mark.parametrize("chosen", [None, "HDFSBacked"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tmp_path, location, chosen
):
    session = spark.newSession()
    if chosen:
        session.conf.set(
            STATE_STORE_PROVIDER_KEY,
            f"org.apache.spark.sql.execution.streaming.state.{chosen}StateStoreProvider",
        )
    append_rows(tmp_path, "track_updates", [update(1)])
    streams.stream_drop_duplicates(session, str(tmp_path), location)
    assert (
        f"{chosen or 'RocksDB'}StateStoreProvider"
        in Path(location, "_checkpoint/offsets/0").read_text()
    )


def test_hot_key_duplicates_are_reduced_before_shuffle(spark):
    skewed_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "IF(id % 100 = 0, id, -1) AS key"
    )
    counts = dict(
        duplicates.deduplicate_within_batches(skewed_df, "key")
        .groupBy("key")
        .count()
        .collect()
    )
    assert 1 <= counts.pop(-1) <= 20
    assert counts == dict.fromkeys(range(0, 100_000, 100), 1)


def test_late_arriving_file_with_old_mtime_is_read(spark, tmp_path, location):
    updates_dir = tmp_path / "track_updates.parquet"
    append_rows(tmp_path, "track_updates", [update(1, track_id="recent")])
    streams.stream_latest_tracks(spark, str(tmp_path), location)
    append_rows(tmp_path, "track_updates", [update(2, track_id="held up")])
    one_month_ago = time.time() - 30 * 86_400
    os.utime(updates_dir / "part-1.parquet", (one_month_ago, one_month_ago))
    latest_tracks = streams.stream_latest_tracks(spark, str(tmp_path), location)
    assert_same_rows(latest_tracks.select("track_id"), [("recent",), ("held up",)])


def test_invalid_updates_are_quarantined_once(spark, tmp_path):
    append_rows(tmp_path, "catalogue_tracks", STORED_TRACKS)
    cleaned_path = str(tmp_path / "cleaned")
    latest_path = str(tmp_path / "latest")
    for _ in range(2):
        sparse_update = update(3, **dict.fromkeys(TRACK_COLUMNS[8:]))
        append_rows(
            tmp_path,
            "track_updates",
            [update(1), update(2, track_id=None), sparse_update],
        )
        streams.stream_clean_updates(spark, str(tmp_path), cleaned_path)
        streams.stream_latest_tracks(spark, str(tmp_path), latest_path)
    assert_same_rows(
        read_appended(spark, cleaned_path, "sparse_updates").select("update_id"), [(3,)]
    )
    assert_same_rows(
        REJECTED_UPDATES.read(Snapshot(spark, latest_path)).select("update_id"),
        [(2,), (3,)],
    )
