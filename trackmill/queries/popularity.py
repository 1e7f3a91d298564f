"""Queries that relate track features to popularity."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.plans import popularity
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_catalogue

_TIERS = ["Low", "Medium", "High"]


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of tracks in each popularity tier."""
    return popularity.tier_distribution(read_catalogue(spark, data_dir))


TIER_DISTRIBUTION_SQL = f"""
    SELECT (row_number() OVER (ORDER BY list_position({_TIERS}, popularity_tier) NULLS FIRST))::INT AS place, *,
        {duck.rounded_ratio("100 * track_count", "sum(track_count) OVER ()", 2)} AS percentage
    FROM (SELECT popularity_tier, count(*) AS track_count FROM {duck.CATALOGUE} GROUP BY popularity_tier)
"""


def tier_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean danceability, energy and instrumentalness for each popularity tier."""
    return popularity.tier_feature_means(read_catalogue(spark, data_dir))


TIER_FEATURE_MEANS_SQL = f"""
    SELECT list_position({_TIERS}, popularity_tier) AS place, popularity_tier,
        {duck.expand_template("avg(@) AS avg_@", ["danceability", "energy", "instrumentalness"])}
    FROM {duck.values_table("popularity_tier", _TIERS)} LEFT JOIN {duck.CATALOGUE} USING (popularity_tier)
    GROUP BY popularity_tier
"""


def explicit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare explicit and clean tracks by mean popularity, danceability and energy."""
    return popularity.explicit_comparison(read_catalogue(spark, data_dir))


EXPLICIT_COMPARISON_SQL = f"""
    SELECT CASE WHEN explicit THEN 'Explicit' ELSE 'Clean' END AS content_type, count(*) AS track_count,
        {duck.means(popularity=2, danceability=3, energy=3)}
    FROM {duck.STORED} GROUP BY content_type
"""


def top_danceable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most danceable tracks with popularity above 50."""
    return popularity.top_danceable(read_catalogue(spark, data_dir))


TOP_DANCEABLE_SQL = duck.first(
    20,
    """danceability DESC NULLS LAST, track_id, track_name, artist_name, genre, energy NULLS FIRST, popularity,
        release_year NULLS FIRST""",
    f"""(SELECT track_id, track_name, artist_name, genre, {duck.rounded("danceability", 3)} AS danceability,
            {duck.rounded("energy", 3)} AS energy, popularity, release_year
        FROM {duck.CATALOGUE} WHERE popularity > 50)""",
)


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean popularity per duration bucket, flagging buckets within five percent of the highest mean."""
    return popularity.duration_buckets(read_catalogue(spark, data_dir))


def duration_buckets_sql(source: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY shortest NULLS FIRST))::INT AS place, * EXCLUDE (shortest),
            coalesce(100 * round(100 * avg_popularity) >= 95 * round(100 * max(avg_popularity) OVER ()), false)
                AS is_best
        FROM (
            SELECT CASE WHEN duration_min < 2 THEN '< 2 min'
                    WHEN duration_min < 6
                        THEN concat(floor(duration_min)::INT, '-', floor(duration_min)::INT + 1, ' min')
                    ELSE '6+ min' END AS duration_range,
                count(*) AS track_count, {duck.means(popularity=2)}, min(duration_min) AS shortest
            FROM {source} GROUP BY duration_range)
    """


DURATION_BUCKETS_SQL = duration_buckets_sql(duck.CATALOGUE)


def smoothed_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a moving average of popularity by track duration over the full catalogue."""
    return popularity.smoothed_duration_trend(read_catalogue(spark, data_dir))


SMOOTHED_DURATION_TREND_SQL = f"""
    WITH placed AS MATERIALIZED (
            SELECT row_number() OVER (ORDER BY duration_min, track_id, popularity) AS place,
                track_id, duration_min, popularity
            FROM {duck.CATALOGUE} WHERE duration_min IS NOT NULL AND popularity IS NOT NULL),
        stretched AS (SELECT count(*) AS n, unnest(range(-149, count(*) + 150)) AS spot FROM placed),
        folded AS (SELECT spot, n, (spot - 1 + 300 * n) % (2 * nullif(n, 0)) AS phase FROM stretched)
    SELECT placed.*, avg(popularity) OVER (ORDER BY spot ROWS BETWEEN 150 PRECEDING AND 149 FOLLOWING) AS smoothed
    FROM folded JOIN placed ON place = least(phase + 1, 2 * n - phase)
    QUALIFY spot = place
"""


def sampled_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 8,000 tracks for a scatter plot of popularity by duration, with their moving average."""
    return popularity.sampled_duration_trend(read_catalogue(spark, data_dir))


def popularity_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean audio features and duration for the high- and low-popularity cohorts."""
    return popularity.popularity_cohort_means(read_catalogue(spark, data_dir))


POPULARITY_COHORTS_SQL = f"""
    SELECT feature, avg(value) FILTER (popularity <= 33) AS low_mean, avg(value) FILTER (popularity >= 67) AS high_mean
    FROM {duck.values_table("feature", duck.PREDICTORS)}
    LEFT JOIN {duck.melt(duck.CATALOGUE, duck.PREDICTORS)} USING (feature)
    GROUP BY feature
"""


def sweet_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """For popular tracks, return how many are both danceable and energetic, and Q1 and Q3 of both features."""
    return popularity.sweet_spot(read_catalogue(spark, data_dir))


def build_sweet_spot_sql(source: str) -> str:
    return f"""
        SELECT count(*) AS cohort_count, count(*) FILTER (danceability > 0.5 AND energy > 0.4) AS sweet_count,
            100 * sweet_count / nullif(cohort_count, 0) AS sweet_pct,
            {duck.expand_template("quantile_cont(@, 0.25) AS @_q1, quantile_cont(@, 0.75) AS @_q3", ["danceability", "energy"])}
        FROM {source} WHERE popularity >= 67
    """


SWEET_SPOT_SQL = build_sweet_spot_sql(duck.STORED)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between popularity, the audio features, duration and streams."""
    return popularity.correlation_matrix(read_catalogue(spark, data_dir))


def build_feature_pairs_sql(source: str, features: list[str]) -> str:
    """Build SQL that explodes each row into one row per ordered feature pair, with the values as `a` and `b`."""
    feature_values = f"[{duck.expand_template('@::DOUBLE', features)}]"
    return f"""(
        SELECT *, unnest({features}) AS feature_b, unnest({feature_values}) AS b
        FROM (SELECT *, unnest({features}) AS feature_a, unnest({feature_values}) AS a FROM {source}))
    """


_CORRELATION_COLUMNS = ["popularity", *duck.PREDICTORS, "stream_millions"]
CORRELATION_MATRIX_SQL = f"""
    SELECT feature_a, feature_b, count(a + b) AS pair_count, {duck.pearson("a", "b")} AS r
    FROM (FROM {duck.values_table("feature_a", _CORRELATION_COLUMNS)}, {duck.values_table("feature_b", _CORRELATION_COLUMNS)})
    LEFT JOIN {build_feature_pairs_sql(duck.CATALOGUE, _CORRELATION_COLUMNS)} USING (feature_a, feature_b)
    WHERE list_position({_CORRELATION_COLUMNS}, feature_a) > list_position({_CORRELATION_COLUMNS}, feature_b)
    GROUP BY feature_a, feature_b
"""


def popularity_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the audio features and duration by their correlation with popularity."""
    return popularity.popularity_correlates(read_catalogue(spark, data_dir))


def build_popularity_correlates_sql(source: str) -> str:
    return f"""
        SELECT *, (row_number() OVER (ORDER BY r NULLS LAST, feature))::INT AS place,
            CASE WHEN r > 0 THEN (row_number() OVER (ORDER BY r DESC NULLS LAST, feature))::INT END AS positive_place
        FROM (
            SELECT feature, {duck.pearson("value", "popularity")} AS r
            FROM {duck.values_table("feature", duck.PREDICTORS)}
            LEFT JOIN {duck.melt(source, duck.PREDICTORS)} USING (feature)
            GROUP BY feature)
    """


POPULARITY_CORRELATES_SQL = build_popularity_correlates_sql(duck.CATALOGUE)
