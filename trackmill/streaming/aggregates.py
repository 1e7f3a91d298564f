"""Incremental maintenance of published aggregates as tracks are inserted or updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trackmill.functions.exact import HALF_AWAY
from trackmill.jobs.updates import record_changes, init_totals
from trackmill.operators.totals import TotalsSpec, mean_from_totals
from trackmill.operators.versions import get_latest_versions
from trackmill.plans.artists import ranking_key, top_artists
from trackmill.plans.reporting import REPORT_DECIMALS, REPORT_YEARS, Range
from trackmill.plans.tables import artists_table
from trackmill.sources.keyed_table import KeyedTable
from trackmill.sources.warehouse import Draft
from trackmill.streaming.running import create_checkpointed_writer

LIVE_ARTISTS = KeyedTable("live_artists", key="artist_name", order=["track_count"])
GENRE_YEAR_TOTALS = TotalsSpec(by=["release_year", "genre"], means=["popularity"])

# Number of extra artists ranked beyond the top N, as replacements for any that drop out.
RUNNERS_UP = 1000


def maintain_top_artists(
    tracks: DataFrame, location: str, n: int = 10
) -> DataStreamWriter:
    """Incrementally update the artists table (`LIVE_ARTISTS`) and `top_artists` as tracks are added.

    The state store holds each artist's running totals, and each batch writes only the changed artists.
    The input is append-only, so an artist's row with the highest track count is the latest version.
    """

    def write_batch(changed_artists: DataFrame, _batch_id: int) -> None:
        with Draft(changed_artists.sparkSession, location) as draft:
            leaders = _update_leaders(
                draft, LIVE_ARTISTS.upsert(draft, changed_artists), n
            )
            draft.replace("top_artists", leaders.filter(F.col("place") <= n))

    return create_checkpointed_writer(
        artists_table(tracks), location, "update"
    ).foreachBatch(write_batch)


def maintain_genre_year_popularity(
    updates: DataFrame, tracks: DataFrame, location: str, years: Range = REPORT_YEARS
) -> DataStreamWriter:
    """Incrementally update `genre_year_popularity` from a feed of upserts to the stored `tracks`.

    Each batch subtracts the superseded versions from their group totals and adds the new ones.
    `tracks` is read only by the first batch at this location.
    """
    avg_popularity = mean_from_totals(
        "popularity", REPORT_DECIMALS["popularity"], HALF_AWAY
    ).alias("avg_popularity")

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        with Draft(tracks.sparkSession, location) as draft:
            prev_totals = (
                draft.read("totals")
                if "totals" in draft
                else init_totals(draft, tracks, GENRE_YEAR_TOTALS)
            )
            changes = record_changes(draft, batch, GENRE_YEAR_TOTALS)
            totals = draft.replace(
                "totals", GENRE_YEAR_TOTALS.after(prev_totals, changes)
            )
            in_range = totals.filter(F.col("release_year").between(*years))
            report = in_range.select(
                "release_year",
                "genre",
                F.col("row_count").alias("track_count"),
                avg_popularity,
            )
            draft.replace("genre_year_popularity", report)

    return create_checkpointed_writer(updates, location).foreachBatch(write_batch)


def _update_leaders(draft: Draft, changed_artists: DataFrame, n: int) -> DataFrame:
    """Write `leaders`, an exact prefix of the full ranking, usually without scanning the artists table.

    Unchanged artists outside `leaders` still rank below the previous last leader, so the ranking is
    exact up to that cutoff. Falls back to ranking all artists only if fewer than `n` meet the cutoff.
    """
    if "leaders" in draft:
        prev_leaders = draft.read("leaders").drop("place")
        merged = get_latest_versions(
            prev_leaders.unionByName(changed_artists),
            LIVE_ARTISTS.key,
            LIVE_ARTISTS.order,
        )
        within_cutoff = merged.filter(
            ranking_key() <= prev_leaders.select(F.max(ranking_key())).scalar()
        )
        leaders = draft.replace("leaders", top_artists(within_cutoff, n + RUNNERS_UP))
        if leaders.count() >= n:
            return leaders
    return draft.replace(
        "leaders", top_artists(LIVE_ARTISTS.read(draft), n + RUNNERS_UP)
    )
