"""Track search by artist name substring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.exact import round_half_away
from trackmill.functions.text import contains_pattern, lower_ascii
from trackmill.operators.ranking import rank_by_counting
from trackmill.operators.skew import salted_join
from trackmill.plans.reporting import REPORT_DECIMALS
from trackmill.schema import AUDIO_FEATURES
from trackmill.workspace import create_constant_table, materialize, materialize_if_small

MAX_SEARCHES_PER_SCAN = 64
GRAM_LENGTH = 4

_SHOWN = (
    "artist_name",
    "track_name",
    "album_name",
    "genre",
    "release_year",
    "duration_min",
    "popularity",
    "popularity_tier",
    *AUDIO_FEATURES,
    "stream_count",
    "explicit",
)


def search_artists(tracks: DataFrame, searches: DataFrame) -> DataFrame:
    """For each `search_id`, return the tracks whose artist name contains `search_text`, ranked by popularity.

    Matching is case-insensitive for ASCII only. '%' matches any sequence of characters and '_' matches one. Small
    batches of searches are evaluated during the scan without shuffling tracks; larger ones join an n-gram index.
    """
    longest_literal = "array_max(transform(split(text, '[%_]'), piece -> struct(length(piece), piece AS piece))).piece"
    searches = (
        searches.dropna(subset="search_text")
        .select("search_id", lower_ascii(F.col("search_text")).alias("text"))
        .select(
            "search_id",
            contains_pattern(F.col("text")).alias("pattern"),
            F.expr(longest_literal).alias("piece"),
        )
    )
    small_batch = materialize_if_small(searches, MAX_SEARCHES_PER_SCAN)
    projected = tracks.select(*_SHOWN)
    matches = (
        _match_by_index(projected, searches)
        if small_batch is None
        else _match_by_scan(projected, small_batch)
    )
    rounded = {
        name: round_half_away(name, REPORT_DECIMALS[name]) for name in AUDIO_FEATURES
    }
    return (
        rank_by_counting(matches, "search_id", "popularity")
        .withColumns(rounded | {"explicit": F.col("explicit").cast("int")})
        .select("search_id", "place", *_SHOWN)
    )


def search_artist(tracks: DataFrame, text: str) -> DataFrame:
    """Run `search_artists` for a single search string, most popular track first."""
    search = create_constant_table(
        tracks.sparkSession, [(0, text)], "search_id bigint, search_text string"
    )
    return search_artists(tracks, search).drop("search_id").orderBy("place")


def _match_by_scan(tracks: DataFrame, searches: DataFrame) -> DataFrame:
    name = F.col("name")

    def matches(pattern: str, literal: str) -> Column:
        """Check the longest literal substring first, which is much cheaper than a wildcard match."""
        return (
            name.contains(literal)
            if pattern == f"%{literal}%"
            else name.contains(literal) & name.like(pattern)
        )

    match_ids = (
        F.when(matches(pattern, literal), search_id)
        for search_id, pattern, literal in searches.collect()
    )
    normalized = tracks.withColumn("name", lower_ascii(F.col("artist_name")))
    return normalized.withColumn(
        "search_id", F.explode(F.array(*match_ids).cast("array<bigint>"))
    ).dropna(subset="search_id")


def _match_by_index(tracks: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each search to artist name n-grams on the prefix of its longest literal, then filter with LIKE."""
    keyed_searches = searches.selectExpr(
        "search_id", "pattern", f"left(piece, {GRAM_LENGTH}) AS gram"
    )
    ngrams = f"""
        array_distinct(flatten(transform(
            sequence(1, length(name) + 1),
            start -> transform(sequence(0, {GRAM_LENGTH}), size -> substr(name, start, size))
        )))
    """
    names = (
        tracks.select("artist_name")
        .distinct()
        .withColumn("name", lower_ascii(F.col("artist_name")))
    )
    candidates = salted_join(
        names.selectExpr("*", f"explode({ngrams}) AS gram"), keyed_searches, ["gram"]
    )
    matches = materialize(
        candidates.filter("name LIKE pattern").select("artist_name", "search_id"),
        "search-hits",
    )
    return salted_join(tracks, matches, ["artist_name"])
