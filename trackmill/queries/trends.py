"""Queries for catalogue trends across the release years 2015 to 2025."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.plans import trends
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_catalogue

_RECENT_TRACKS_SQL = (
    f"(SELECT * FROM {duck.CATALOGUE} WHERE release_year BETWEEN 2015 AND 2025)"
)


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count and rounded mean scores per year."""
    return trends.yearly_trends(read_catalogue(spark, data_dir))


YEARLY_TRENDS_SQL = f"""
    SELECT release_year, count(*) AS track_count,
        {duck.means(popularity=2, danceability=3, energy=3, tempo=1, duration_min=2, instrumentalness=3)}
    FROM {_RECENT_TRACKS_SQL} GROUP BY release_year
"""


def dashboard_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean popularity (+/- one standard deviation) and audio feature means for the trends page."""
    return trends.popularity_band(read_catalogue(spark, data_dir))


DASHBOARD_TRENDS_SQL = f"""
    SELECT release_year, avg(popularity) AS avg_popularity, stddev(popularity) AS std_popularity,
        avg_popularity - std_popularity AS band_low, avg_popularity + std_popularity AS band_high,
        {duck.expand_template("avg(@) AS avg_@", duck.AUDIO_FEATURES)}
    FROM {_RECENT_TRACKS_SQL} GROUP BY release_year
"""


def seasonal_danceability_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean danceability to one row per year and one column per month."""
    return trends.seasonal_pivot(read_catalogue(spark, data_dir))


SEASONAL_DANCEABILITY_PIVOT_SQL = f"""
    SELECT release_year, {duck.expand_template('''avg(danceability) FILTER (month_name = '@') AS "@"''', list(trends.MONTHS))}
    FROM (SELECT *, lower(strftime(release_date, '%b')) AS month_name FROM {_RECENT_TRACKS_SQL}) GROUP BY release_year
"""


def genre_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks released per year in each of the five largest genres."""
    return trends.genre_volume(read_catalogue(spark, data_dir))


GENRE_VOLUME_SQL = f"""
    SELECT release_year, genre, count(*) AS track_count
    FROM {_RECENT_TRACKS_SQL} JOIN {duck.LARGEST_GENRES} USING (genre) GROUP BY release_year, genre
"""


def genre_volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot `genre_volume` to a year-by-genre table, filling missing counts with zero."""
    return trends.genre_volume_pivot(read_catalogue(spark, data_dir))


GENRE_VOLUME_PIVOT_SQL = f"""
    WITH largest AS {duck.LARGEST_GENRES}
    SELECT release_year, {duck.expand_template("(SELECT genre FROM largest WHERE place = @) AS genre_@", list("12345"))},
        {duck.expand_template("count(*) FILTER (place = @) + (SELECT 0 FROM largest WHERE place = @) AS count_@", list("12345"))}
    FROM {_RECENT_TRACKS_SQL} JOIN largest USING (genre) GROUP BY release_year
"""


def genre_year_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count and mean popularity per genre and year."""
    return trends.genre_year_popularity(read_catalogue(spark, data_dir))


def build_genre_year_popularity_sql(tracks: str) -> str:
    return f"""
        SELECT release_year, genre, count(*) AS track_count, {duck.means(popularity=2)}
        FROM {tracks} WHERE release_year BETWEEN 2015 AND 2025 GROUP BY release_year, genre
    """


GENRE_YEAR_POPULARITY_SQL = build_genre_year_popularity_sql(duck.CATALOGUE)


def genre_popularity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean popularity to a year-by-genre table for the five featured genres."""
    return trends.genre_popularity_pivot(read_catalogue(spark, data_dir))


GENRE_POPULARITY_PIVOT_SQL = f"""
    SELECT release_year,
        max(avg_popularity) FILTER (genre = 'Metal') AS metal,
        max(avg_popularity) FILTER (genre = 'Jazz') AS jazz,
        max(avg_popularity) FILTER (genre = 'Hip-Hop') AS hip_hop,
        max(avg_popularity) FILTER (genre = 'Pop') AS pop,
        max(avg_popularity) FILTER (genre = 'Rock') AS rock
    FROM ({GENRE_YEAR_POPULARITY_SQL}) GROUP BY release_year
"""


def genre_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's popularity trend slope and whether it is rising or declining."""
    return trends.genre_trend_slopes(read_catalogue(spark, data_dir))


def build_genre_trend_slopes_sql(tracks: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY slope, genre))::INT AS place, *, slope >= 0 AS is_rising
        FROM (
            SELECT genre, count(*)::INT AS year_count, round(regr_slope(avg_popularity, x), 9) + 0 AS slope
            FROM (
                SELECT *, row_number() OVER (PARTITION BY genre ORDER BY release_year) - 1 AS x
                FROM ({build_genre_year_popularity_sql(tracks)}) WHERE avg_popularity IS NOT NULL)
            GROUP BY genre HAVING count(*) >= 3)
    """


GENRE_TREND_SLOPES_SQL = build_genre_trend_slopes_sql(duck.CATALOGUE)


def genre_gap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity gap between the five largest genres and its year-over-year change."""
    return trends.genre_gap_by_year(read_catalogue(spark, data_dir))


GENRE_GAP_BY_YEAR_SQL = f"""
    SELECT *, round(gap - lag(gap) OVER (ORDER BY release_year), 2) + 0 AS gap_change
    FROM (
        SELECT release_year, first(genre ORDER BY avg_popularity DESC, genre) AS best_genre,
            first(genre ORDER BY avg_popularity, genre) AS worst_genre,
            round(max(avg_popularity) - min(avg_popularity), 2) AS gap
        FROM ({GENRE_YEAR_POPULARITY_SQL}) JOIN {duck.LARGEST_GENRES} USING (genre)
        WHERE avg_popularity IS NOT NULL GROUP BY release_year)
"""
