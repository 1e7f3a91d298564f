"""Queries that rank, compare and look up artists."""

import string

from pyspark.sql import DataFrame, SparkSession

from trackmill.plans import artists
from trackmill.plans.search import search_artists
from trackmill.plans.tables import artists_table
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_catalogue, read_table


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular artists with at least five tracks from the artists table."""
    return artists.top_artists(artists_table(read_catalogue(spark, data_dir)))


TOP_ARTISTS_SQL = duck.first(
    10,
    "avg_popularity DESC NULLS LAST, artist_name",
    f"{duck.artists(duck.STORED)} WHERE track_count >= 5",
)


def top_artists_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists for the overview page, ranked by unrounded mean popularity."""
    return artists.top_artists_unrounded(read_catalogue(spark, data_dir))


TOP_ARTISTS_UNROUNDED_SQL = duck.first(
    10,
    "avg_pop DESC, artist_name",
    """(SELECT artist_name, sum(popularity) / count(popularity) AS avg_pop, count(*) AS tracks
        FROM catalogue_tracks GROUP BY artist_name HAVING tracks >= 5 AND avg_pop IS NOT NULL)""",
)


def most_prolific_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen artists with the most tracks."""
    return artists.most_prolific_artists(read_catalogue(spark, data_dir))


MOST_PROLIFIC_ARTISTS_SQL = duck.first(
    15,
    "track_count DESC, artist_name",
    "(SELECT artist_name, count(*) AS track_count FROM catalogue_tracks GROUP BY artist_name)",
)


def approx_prolific_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which artists are heavy hitters by track count, without shuffling artist names."""
    return artists.approx_prolific_artists(read_catalogue(spark, data_dir))


def _popularity_spread_sql(tracks: str) -> str:
    return f"""(
        SELECT artist_name, count(popularity) AS track_count, avg(popularity) AS avg_pop,
            coalesce(stddev(popularity), 0) AS std_pop
        FROM {tracks} GROUP BY artist_name)
    """


def artist_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's popularity mean and standard deviation, and cohort (prolific, one-track or other)."""
    return artists.artist_consistency(read_catalogue(spark, data_dir))


ARTIST_CONSISTENCY_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT *,
            CASE WHEN track_count >= 10 THEN 'prolific' WHEN track_count = 1 THEN 'one_track' ELSE 'other' END AS cohort
        FROM {_popularity_spread_sql("catalogue_tracks")})
"""


def most_consistent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten prolific artists with the lowest standard deviation of popularity."""
    return artists.most_consistent_artists(read_catalogue(spark, data_dir))


def most_consistent_artists_sql(tracks: str) -> str:
    return duck.first(
        10,
        "round(std_pop, 9), artist_name",
        f"{_popularity_spread_sql(tracks)} WHERE track_count >= 10",
    )


MOST_CONSISTENT_ARTISTS_SQL = most_consistent_artists_sql("catalogue_tracks")


def dashboard_artist_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist page for each request: track count, genre count and mean scores per requested artist."""
    return artists.artist_pages(
        read_catalogue(spark, data_dir), read_table(spark, data_dir, "artist_requests")
    )


DASHBOARD_ARTIST_PAGE_SQL = f"""
    SELECT * REPLACE (coalesce(track_count, 0) AS track_count, coalesce(genre_count, 0) AS genre_count)
    FROM (
        SELECT request_id, 1 AS slot, first_artist AS artist_name FROM artist_requests
        UNION ALL SELECT request_id, 2, second_artist FROM artist_requests WHERE second_artist IS NOT NULL)
    LEFT JOIN (
        SELECT artist_name, count(*) AS track_count, count(DISTINCT genre) AS genre_count,
            {duck.expand_template("avg(@) AS avg_@", ["popularity", "danceability", "energy", "instrumentalness"])}
        FROM {duck.STORED} GROUP BY artist_name) USING (artist_name)
"""


def artist_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature means for each request that names two artists."""
    return artists.compare_artists(
        read_catalogue(spark, data_dir), read_table(spark, data_dir, "artist_requests")
    )


ARTIST_HEAD_TO_HEAD_SQL = f"""
    WITH means AS (
        SELECT artist_name, feature, avg(value) AS mean
        FROM {duck.melt(duck.CATALOGUE, ["popularity", *duck.PREDICTORS])} GROUP BY artist_name, feature)
    SELECT request_id, wanted.feature, a.mean AS first_mean, b.mean AS second_mean
    FROM (SELECT *, unnest({["popularity", *duck.PREDICTORS]}) AS feature FROM artist_requests) AS wanted
    LEFT JOIN means AS a ON a.artist_name = first_artist AND a.feature = wanted.feature
    LEFT JOIN means AS b ON b.artist_name = second_artist AND b.feature = wanted.feature
    WHERE second_artist IS NOT NULL
"""


def artist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracks for each requested artist, ranked by popularity."""
    return artists.artist_tracks(
        read_catalogue(spark, data_dir), read_table(spark, data_dir, "artist_requests")
    )


ARTIST_TRACKS_SQL = f"""
    SELECT artist_name, rank() OVER (PARTITION BY artist_name ORDER BY popularity DESC NULLS LAST) AS place,
        track_name, genre, release_year, popularity, danceability, energy
    FROM {duck.CATALOGUE} WHERE artist_name IN (SELECT unnest([first_artist, second_artist]) FROM artist_requests)
"""


def artist_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return all tracks whose artist name contains the search text, ranked by popularity."""
    return search_artists(
        read_catalogue(spark, data_dir), read_table(spark, data_dir, "artist_searches")
    )


ARTIST_SEARCH_SQL = f"""
    SELECT search_id, rank() OVER (PARTITION BY search_id ORDER BY popularity DESC NULLS LAST) AS place,
        artist_name, track_name, album_name, genre, release_year, duration_min, popularity, popularity_tier,
        {duck.rounded("danceability", 3)} AS danceability, {duck.rounded("energy", 3)} AS energy,
        {duck.rounded("loudness", 2)} AS loudness, {duck.rounded("instrumentalness", 3)} AS instrumentalness,
        {duck.rounded("tempo", 1)} AS tempo, stream_count, explicit::INT AS explicit
    FROM {duck.CATALOGUE} JOIN artist_searches
        ON translate(artist_name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')
        LIKE '%' || translate(search_text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') || '%'
"""
