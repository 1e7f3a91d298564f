"""Summary metrics for the catalogue overview."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.exact import HALF_EVEN, exact_mean
from trackmill.functions.features import LEVELS, level_order
from trackmill.operators.ranking import number_rows, sort_and_number
from trackmill.plans.artists import top_artists_unrounded
from trackmill.plans.cells import count_tracks
from trackmill.plans.reporting import track_count
from trackmill.workspace import create_constant_table, settle


def overview_metrics(tracks: DataFrame) -> DataFrame:
    """Return one row: track and genre counts, year range, mean popularity, largest genre and most popular artist."""
    genre_counts = tracks.dropna(subset="genre").groupBy("genre").count()
    genre_stats = genre_counts.selectExpr(
        "struct(count(*) AS number, min_by(genre, struct(-count, genre)) AS largest)"
    )
    top_artist = top_artists_unrounded(tracks, n=1, min_tracks=1).select("artist_name")
    totals = tracks.agg(
        track_count(),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        exact_mean("popularity", 1, HALF_EVEN).alias("avg_popularity"),
    )
    return totals.withColumns(
        {"genres": genre_stats.scalar(), "top_artist": top_artist.scalar()}
    ).selectExpr(
        "track_count",
        "genres.number AS genre_count",
        "first_year",
        "last_year",
        "avg_popularity",
        "genres.largest AS top_genre",
        "top_artist",
    )


def selector_values(tracks: DataFrame) -> DataFrame:
    """Return the distinct genres and artist names, each list numbered in code point order."""
    options = (
        tracks.unpivot([], ["genre", "artist_name"], "selector", "option_text")
        .dropna()
        .distinct()
    )
    return sort_and_number(options, ["option_text"], by=["selector"]).select(
        "selector", "place", "option_text"
    )


def category_shares(tracks: DataFrame) -> DataFrame:
    """Return track counts and shares by genre, by popularity tier and by energy level.

    All tiers are always included, ordered from Low to High; other categories are ranked by descending count.
    """
    dimensions = ["genre", "popularity_tier", "energy_level"]
    group_counts = tracks.groupBy(*dimensions).agg(count_tracks(tracks).alias("count"))
    unpivoted = group_counts.unpivot(
        "count", dimensions, "dimension", "category"
    ).dropna()
    tiers = create_constant_table(
        tracks.sparkSession,
        [("popularity_tier", tier) for tier in LEVELS],
        "dimension string, category string",
    )
    categories = unpivoted.unionByName(tiers, allowMissingColumns=True).groupBy(
        "dimension", "category"
    )
    counts = settle(categories.agg(F.expr("sum(count) AS track_count")), "categories")
    totals = counts.groupBy("dimension").agg(F.expr("sum(track_count) AS total"))
    tier_order = F.when(
        F.col("dimension") == "popularity_tier", level_order("category")
    )
    ranked = number_rows(
        counts, [tier_order, F.desc("track_count"), "category"], ["dimension"], "int"
    )
    return ranked.join(F.broadcast(totals), "dimension").selectExpr(
        "dimension", "category", "place", "track_count", "track_count / total AS share"
    )
