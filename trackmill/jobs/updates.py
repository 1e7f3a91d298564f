"""Incrementally apply batches of track updates to a copy of the catalogue or to its aggregates.

An update takes effect only if it is newer than the applied version, and each batch is published
atomically. Batches can therefore arrive out of order, and replaying one after an interruption is
idempotent. Each batch writes only the rows it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.skew import filter_by_keys
from trackmill.operators.totals import TotalsSpec
from trackmill.operators.versions import get_latest_versions, filter_newer_versions
from trackmill.plans.cleaning import add_features
from trackmill.plans.tables import ARTIST_TOTALS, artists_from_totals
from trackmill.plans.updates import (
    VERSION_ORDER,
    to_catalogue_schema,
    rejected_updates,
    latest_accepted_updates,
)
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.keyed_table import KeyedTable
from trackmill.sources.lookup_table import LookupTable
from trackmill.sources.warehouse import Draft, Snapshot, publish
from trackmill.workspace import run_concurrently, materialize, releasing_tables

REJECTED_UPDATES = KeyedTable(
    "rejected_updates", key="update_id", order=["received_at"]
)
APPLIED_VERSIONS = KeyedTable("applied_versions", key="track_id", order=VERSION_ORDER)
CATALOGUE_CHANGES = KeyedTable("catalogue_changes", key="track_id", order=VERSION_ORDER)
ARTISTS = KeyedTable("artist_totals", key="artist_name", order=["release"])
STORED_TRACKS = LookupTable("stored_tracks", key="track_id")

# Compact the change table into the base table once it exceeds this fraction of the base table's size.
FOLD_SHARE = 0.25


def quarantine_rejected_updates(draft: Draft, updates: DataFrame) -> None:
    """Upsert a batch's rejected messages into the `rejected_updates` table."""
    REJECTED_UPDATES.upsert(draft, rejected_updates(updates))


def init_catalogue_base(tracks: DataFrame, location: str) -> Snapshot:
    """Publish `catalogue_base`, the base table for `merge_updates`, with null version columns."""
    unversioned = tracks.selectExpr(
        *TRACK_COLUMNS, "bigint(NULL) AS update_id", "timestamp(NULL) AS changed_at"
    )
    return publish(location, catalogue_base=unversioned)


def merge_updates(updates: DataFrame, location: str) -> Snapshot:
    """Upsert each track's latest accepted update into the change table read by `read_merged_catalogue`."""
    spark = updates.sparkSession
    change_table = CATALOGUE_CHANGES.name
    with Draft(spark, location) as draft:
        if sum(draft.part_sizes(change_table)) > FOLD_SHARE * sum(
            draft.part_sizes("catalogue_base")
        ):
            draft.replace("catalogue_base", read_merged_catalogue(draft))
            draft.replace(change_table, draft.read(change_table).limit(0))
        run_concurrently(
            spark,
            lambda: CATALOGUE_CHANGES.upsert(
                draft, to_catalogue_schema(latest_accepted_updates(updates))
            ),
            lambda: quarantine_rejected_updates(draft, updates),
        )
    return Snapshot(spark, location)


def read_merged_catalogue(snapshot: Snapshot) -> DataFrame:
    """Read the catalogue, replacing all rows of each updated track with its latest version and adding new tracks."""
    base = snapshot.read("catalogue_base")
    if CATALOGUE_CHANGES.name not in snapshot:
        return base
    changes = snapshot.read(CATALOGUE_CHANGES.name)
    changed_keys = changes.select("track_id").distinct()
    # A change may be older than a version already compacted into the base table.
    base_versions = filter_by_keys(base.filter("update_id IS NOT NULL"), changed_keys)
    latest = get_latest_versions(
        base_versions.unionByName(changes), "track_id", VERSION_ORDER
    )
    return filter_by_keys(base, changed_keys, "left_anti").unionByName(latest)


def init_totals(draft: Draft, tracks: DataFrame, spec: TotalsSpec) -> DataFrame:
    """Compute the initial totals, storing their input columns by track ID so the catalogue is never rescanned."""
    return spec.of(STORED_TRACKS.write(draft, tracks.select("track_id", *spec.inputs)))


def record_changes(draft: Draft, updates: DataFrame, spec: TotalsSpec) -> DataFrame:
    """Record a batch and return the added (`sign` 1) and replaced (`sign` -1) rows. Call `init_totals` first."""
    columns = ["track_id", *spec.inputs]
    latest = add_features(to_catalogue_schema(latest_accepted_updates(updates))).select(
        *columns, *VERSION_ORDER
    )
    applied = (
        APPLIED_VERSIONS.look_up(draft, updates)
        if APPLIED_VERSIONS.name in draft
        else latest.limit(0)
    )
    added, _ = run_concurrently(
        draft.spark,
        lambda: APPLIED_VERSIONS.upsert(
            draft, filter_newer_versions(latest, applied, "track_id", VERSION_ORDER)
        ),
        lambda: quarantine_rejected_updates(draft, updates),
    )
    stored_rows = STORED_TRACKS.look_up(
        draft, added.select("track_id").join(applied, "track_id", "left_anti")
    )
    previous_versions = applied.select(*columns).join(added, "track_id", "left_semi")
    replaced = stored_rows.unionByName(previous_versions)
    return added.selectExpr(*spec.inputs, "1 AS sign").union(
        replaced.selectExpr(*spec.inputs, "-1 AS sign")
    )


def init_artists_table(tracks: DataFrame, location: str) -> Snapshot:
    """Publish the initial artist totals at a new location, for `update_artists` and `read_current_artists`."""
    with Draft(tracks.sparkSession, location) as draft:
        if APPLIED_VERSIONS.name in draft:
            raise ValueError(
                f"Updates were already applied at {location}; start at a new location."
            )
        draft.replace(
            ARTISTS.name,
            init_totals(draft, tracks, ARTIST_TOTALS).withColumn("release", F.lit(0)),
        )
    return Snapshot(tracks.sparkSession, location)


def update_artists(updates: DataFrame, location: str) -> Snapshot:
    """Apply a batch of updates to the artist totals read by `read_current_artists`.

    Only changed tracks are aggregated and only affected artists are written, regardless of table size.
    """
    with Draft(updates.sparkSession, location) as draft, releasing_tables():
        changes = materialize(record_changes(draft, updates, ARTIST_TOTALS), "changes")
        previous_totals = ARTISTS.look_up(draft, changes).drop("release")
        updated_totals = ARTIST_TOTALS.after(
            previous_totals, changes, keep_emptied=True
        )
        ARTISTS.upsert(draft, updated_totals.withColumn("release", F.lit(draft.number)))
    return Snapshot(updates.sparkSession, location)


def read_current_artists(snapshot: Snapshot) -> DataFrame:
    """Read the artists table maintained by `update_artists`, excluding tombstones (rows with no tracks)."""
    return artists_from_totals(ARTISTS.read(snapshot).filter("row_count > 0"))
