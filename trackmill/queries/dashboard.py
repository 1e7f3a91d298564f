"""Queries for the dashboard's overview and explorer pages."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.plans import explorer, overview
from trackmill.queries import duckdb_terms as duck
from trackmill.queries.popularity import build_feature_pairs_sql
from trackmill.sources.tables import read_catalogue, read_table

_MATCHING_TRACKS = f"""(
    SELECT * FROM {duck.CATALOGUE} JOIN explorer_settings
        ON release_year BETWEEN year_from AND year_to AND popularity BETWEEN popularity_from AND popularity_to
    WHERE coalesce(len(genres), 0) = 0 OR list_contains(genres, genre))
"""


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview metrics: track and genre counts, year range, mean popularity, top genre and top artist."""
    return overview.overview_metrics(read_catalogue(spark, data_dir))


DASHBOARD_OVERVIEW_SQL = f"""
    SELECT count(*) AS track_count, count(DISTINCT genre) AS genre_count,
        year(min(release_date))::INT AS first_year, year(max(release_date))::INT AS last_year,
        {duck.means(to_even=True, popularity=1)},
        (SELECT genre FROM catalogue_tracks GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS top_genre,
        (SELECT artist_name FROM catalogue_tracks WHERE popularity IS NOT NULL GROUP BY artist_name
            ORDER BY sum(popularity) / count(*) DESC, artist_name LIMIT 1) AS top_artist
    FROM catalogue_tracks
"""


def selector_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct genres and artists for the dashboard's selectors."""
    return overview.selector_values(read_catalogue(spark, data_dir))


SELECTOR_VALUES_SQL = """
    SELECT selector, row_number() OVER (PARTITION BY selector ORDER BY option_text) AS place, option_text
    FROM (
        SELECT 'genre' AS selector, genre AS option_text FROM catalogue_tracks
        UNION SELECT 'artist_name', artist_name FROM catalogue_tracks)
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track counts and shares by genre, popularity tier and energy level."""
    return overview.category_shares(read_catalogue(spark, data_dir))


CATEGORY_SHARES_SQL = f"""
    SELECT dimension, category,
        coalesce(tier_no, row_number() OVER (PARTITION BY dimension ORDER BY track_count DESC, category))::INT AS place,
        track_count, track_count / sum(track_count) OVER (PARTITION BY dimension) AS share
    FROM (
        SELECT feature AS dimension, value AS category, count(*) AS track_count
        FROM {duck.melt(duck.CATALOGUE, ["genre", "popularity_tier", "energy_level"], "VARCHAR")}
        WHERE value IS NOT NULL GROUP BY feature, value)
    FULL JOIN (
        SELECT 'popularity_tier' AS dimension, unnest(['Low', 'Medium', 'High']) AS category,
            unnest([1, 2, 3]) AS tier_no) USING (dimension, category)
"""


def filter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that match the explorer's default filter on genre, release year and popularity."""
    tracks = read_catalogue(spark, data_dir)
    return explorer.list_tracks(
        explorer.filter_tracks(tracks, explorer.default_genres(tracks))
    )


FILTER_TRACKS_SQL = f"""
    SELECT track_id, track_name, artist_name, genre, release_year, popularity, danceability, energy,
        count(*) OVER () AS match_count
    FROM {duck.CATALOGUE}
    WHERE genre IN (SELECT DISTINCT genre FROM catalogue_tracks ORDER BY genre LIMIT 5)
        AND release_year BETWEEN 2018 AND 2025 AND popularity BETWEEN 0 AND 100
"""


def dashboard_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved filter's match count and summary statistics for popularity and the audio features."""
    settings = read_table(spark, data_dir, "explorer_settings")
    return explorer.setting_summaries(read_catalogue(spark, data_dir), settings)


_SUMMARY_FEATURES = ["popularity", *duck.AUDIO_FEATURES]
_STAT_COLUMNS = ["std", "minimum", "q1", "median", "q3", "maximum"]
DASHBOARD_EXPLORER_SQL = f"""
    SELECT * REPLACE ({duck.expand_template(duck.rounded("round(@, 11)", 3, to_even=True) + " AS @", _STAT_COLUMNS)})
    FROM (
        SELECT setting_id, feature, count(genre) AS match_count, count(value) AS value_count,
            {duck.mean("value", 3, to_even=True)} AS mean, stddev(value) AS std, min(value) AS minimum,
            quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
            quantile_cont(value, 0.75) AS q3, max(value) AS maximum
        FROM (SELECT setting_id, unnest({_SUMMARY_FEATURES}) AS feature FROM explorer_settings)
        LEFT JOIN {duck.melt(_MATCHING_TRACKS, _SUMMARY_FEATURES)} USING (setting_id, feature)
        GROUP BY setting_id, feature)
"""


def explorer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation heatmap data for the tracks matching each saved filter."""
    settings = read_table(spark, data_dir, "explorer_settings")
    return explorer.setting_correlations(read_catalogue(spark, data_dir), settings)


_CORRELATION_FEATURES = ["popularity", *duck.PREDICTORS]
EXPLORER_CORRELATIONS_SQL = f"""
    SELECT * REPLACE ({duck.rounded("round(r, 11)", 2, to_even=True)} AS r)
    FROM (
        SELECT setting_id, feature_a, feature_b, {duck.pearson("a", "b")} AS r
        FROM (
            SELECT setting_id, feature_a, feature_b
            FROM explorer_settings, {duck.values_table("feature_a", _CORRELATION_FEATURES)}, {duck.values_table("feature_b", _CORRELATION_FEATURES)})
        LEFT JOIN {build_feature_pairs_sql(_MATCHING_TRACKS, _CORRELATION_FEATURES)} USING (setting_id, feature_a, feature_b)
        GROUP BY setting_id, feature_a, feature_b)
"""


def explorer_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 5,000 matching tracks for each saved filter's scatter plot."""
    settings = read_table(spark, data_dir, "explorer_settings")
    return explorer.setting_samples(read_catalogue(spark, data_dir), settings)
