"""Artist rankings, comparisons and lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.sql import string_array_literal
from trackmill.operators.ranking import most_frequent, rank_selected_groups, top_n
from trackmill.operators.sketches import frequent_values
from trackmill.operators.skew import salted_join
from trackmill.plans.cells import unrounded_means
from trackmill.plans.reporting import track_count
from trackmill.schema import PREDICTORS, UNIT_INTERVAL_FEATURES
from trackmill.workspace import create_constant_table, materialize

# Minimum track counts for an artist to appear in a popularity ranking and to count as prolific.
MIN_RANKED_TRACKS = 5
MIN_PROLIFIC_TRACKS = 10


def ranking_key() -> Column:
    """Return the sort key for the artists table: rounded popularity descending, nulls last, then name."""
    return F.expr("struct(avg_popularity IS NULL, -avg_popularity, artist_name)")


def top_artists(
    artists: DataFrame, n: int = 10, min_tracks: int = MIN_RANKED_TRACKS
) -> DataFrame:
    """Return the top `n` rows of the artists table by its already rounded mean popularity."""
    return top_n(artists.filter(F.col("track_count") >= min_tracks), n, [ranking_key()])


def top_artists_unrounded(
    tracks: DataFrame, n: int = 10, min_tracks: int = MIN_RANKED_TRACKS
) -> DataFrame:
    """Return the top `n` artists by unrounded mean popularity, which breaks some ties in `top_artists`."""
    artists = tracks.groupBy("artist_name").agg(
        F.expr("avg(popularity) AS avg_pop"), F.expr("count(*) AS tracks")
    )
    return top_n(
        artists.dropna().filter(F.col("tracks") >= min_tracks),
        n,
        [F.desc("avg_pop"), "artist_name"],
    )


def most_prolific_artists(tracks: DataFrame, n: int = 15) -> DataFrame:
    """Return the `n` artists with the most tracks."""
    return most_frequent(tracks, "artist_name", n, "track_count")


def approx_prolific_artists(tracks: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return artists with over `min_share` of all tracks. May include false positives above half that share."""
    return frequent_values(tracks, "artist_name", min_share).withColumnRenamed(
        "estimate", "track_estimate"
    )


def artist_popularity_stats(tracks: DataFrame) -> DataFrame:
    """Return each artist's popularity count, mean and stddev, and cohort ('prolific', 'one_track' or 'other')."""
    stats = (
        tracks.dropna(subset="artist_name")
        .groupBy("artist_name")
        .agg(
            F.expr("count(popularity) AS track_count"),
            F.expr("avg(popularity) AS avg_pop"),
            F.expr("coalesce(stddev(popularity), 0) AS std_pop"),
        )
    )
    cohort = f"CASE WHEN track_count >= {MIN_PROLIFIC_TRACKS} THEN 'prolific' WHEN track_count = 1 THEN 'one_track' END"
    return stats.selectExpr("*", f"coalesce({cohort}, 'other') AS cohort")


def artist_consistency(tracks: DataFrame) -> DataFrame:
    """Return `artist_popularity_stats` with each artist's cohort size. The three cohort sizes are broadcast."""
    artists = materialize(artist_popularity_stats(tracks), "artist-spreads")
    cohort_sizes = artists.groupBy("cohort").agg(F.expr("count(*) AS cohort_size"))
    return artists.join(F.broadcast(cohort_sizes), "cohort").select(
        *artists.columns, "cohort_size"
    )


def most_consistent_artists(tracks: DataFrame, n: int = 10) -> DataFrame:
    """Return the prolific artists with the lowest popularity stddev. Values equal to nine decimals are ties."""
    prolific = (
        artist_popularity_stats(tracks).filter("cohort = 'prolific'").drop("cohort")
    )
    return top_n(prolific, n, [F.round("std_pop", 9), "artist_name"])


def artist_pages(tracks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return track and genre counts and mean scores per request and artist. Unknown artists get zero counts."""
    summaries = tracks.groupBy("artist_name").agg(
        track_count(),
        F.count_distinct("genre").alias("genre_count"),
        *unrounded_means(tracks, "popularity", *UNIT_INTERVAL_FEATURES),
    )
    pages = salted_join(_requested_names(requests), summaries, ["artist_name"], "left")
    return pages.fillna(0, ["track_count", "genre_count"])


def compare_artists(tracks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return both artists' means for each two-artist request, with one row per feature."""
    features = ("popularity", *PREDICTORS)
    means = tracks.groupBy("artist_name").agg(
        F.array(*map(F.avg, features)).alias("means")
    )
    joined = salted_join(
        _requested_names(requests.dropna(subset="second_artist")),
        means,
        ["artist_name"],
        "left",
    )
    pairs = joined.groupBy("request_id").agg(
        F.min_by("means", "slot").alias("first_means"),
        F.max_by("means", "slot").alias("second_means"),
    )
    return pairs.selectExpr(
        "*", f"posexplode({string_array_literal(features)}) AS (no, feature)"
    ).selectExpr(
        "request_id",
        "feature",
        "first_means[no] AS first_mean",
        "second_means[no] AS second_mean",
    )


def artist_tracks(tracks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all tracks of each requested artist, ranked by popularity. Ties share a rank."""
    detail_columns = (
        "track_name",
        "genre",
        "release_year",
        "popularity",
        "danceability",
        "energy",
    )
    projected = tracks.select("artist_name", *detail_columns)
    ranked = rank_selected_groups(
        projected, _requested_names(requests), "artist_name", "popularity"
    )
    return ranked.select("artist_name", "place", *detail_columns)


def build_single_request(
    tracks: DataFrame, first: str, second: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build the arguments for one request, as in `compare_artists(*build_single_request(...))`.

    The artist name filter is pushed down to the scan.
    """
    ddl = "request_id bigint, first_artist string, second_artist string"
    request = create_constant_table(tracks.sparkSession, [(1, first, second)], ddl)
    return (
        tracks.filter(
            F.col("artist_name").isin(first, first if second is None else second)
        ),
        request,
    )


def _requested_names(requests: DataFrame) -> DataFrame:
    """Unpivot requests to one row per artist: `request_id`, `slot` (1 or 2) and `artist_name`."""
    names = requests.selectExpr(
        "request_id",
        "stack(2, 1, first_artist, 2, second_artist) AS (slot, artist_name)",
    )
    return names.dropna(subset="artist_name")
