"""Queries that compare genres."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.plans import genres
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_catalogue, read_table

_PROFILES = f"""(
    SELECT genre, count(*) AS track_count,
        {duck.means(popularity=2, danceability=3, energy=3, loudness=2, instrumentalness=3, tempo=1, duration_min=2)}
    FROM {duck.CATALOGUE} GROUP BY genre)
"""


def genre_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres by mean popularity, including their mean audio features and duration."""
    return genres.genre_comparison(read_catalogue(spark, data_dir))


GENRE_COMPARISON_SQL = f"""
    SELECT (row_number() OVER (ORDER BY avg_popularity DESC NULLS LAST, genre))::INT AS place, * FROM {_PROFILES}
"""


def genre_profile(spark: SparkSession, data_dir: str, genre: str = "Pop") -> DataFrame:
    """Return the mean popularity, audio features and duration for one genre."""
    return genres.genre_profile(read_catalogue(spark, data_dir), genre)


GENRE_PROFILE_SQL = f"SELECT * FROM {_PROFILES} WHERE genre = 'Pop'"


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genres with the highest mean popularity."""
    return genres.top_genres(read_catalogue(spark, data_dir))


TOP_GENRES_SQL = duck.first(
    10,
    "avg_popularity DESC, genre",
    """(SELECT genre, sum(popularity) / count(*) AS avg_popularity
        FROM catalogue_tracks WHERE popularity IS NOT NULL GROUP BY genre)""",
)


def keep_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalogue to the top five genres by track count, as used in the genre charts."""
    tracks = read_table(spark, data_dir, "catalogue_tracks")
    return genres.keep_largest_genres(tracks).select(*tracks.columns)


KEEP_TOP_GENRES_SQL = f"SELECT * FROM {duck.STORED} WHERE genre IN (SELECT genre FROM {duck.LARGEST_GENRES})"
