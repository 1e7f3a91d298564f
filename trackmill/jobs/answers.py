"""Ten predefined catalogue queries that run against the tables published by a refresh."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trackmill.plans import artists, genres, popularity, search, trends
from trackmill.sources.warehouse import Snapshot


def _artist_search(tracks: DataFrame, text: str) -> DataFrame:
    return search.search_artist(tracks, text).selectExpr("1L AS search_id", "*")


QUESTIONS: dict[str, Callable[..., DataFrame]] = {
    "top_artists": artists.top_artists,
    "genre_profile": genres.genre_profile,
    "tier_distribution": popularity.tier_distribution,
    "yearly_trends": trends.yearly_trends,
    "top_danceable": popularity.top_danceable,
    "genre_comparison": genres.genre_comparison,
    "artist_search": _artist_search,
    "genre_year_popularity": trends.genre_year_popularity,
    "duration_buckets": popularity.duration_buckets,
    "explicit_comparison": popularity.explicit_comparison,
}


def answer(release: Snapshot, name: str, **parameters: object) -> DataFrame:
    """Run the named read-only query from `QUESTIONS`, passing `parameters` to its plan.

    `top_artists` reads the pre-aggregated artists table, so it does not scan tracks.
    """
    return QUESTIONS[name](
        release.read("artists" if name == "top_artists" else "tracks"), **parameters
    )
