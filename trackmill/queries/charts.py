"""Queries that return the data for distribution charts."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs.studies import write_outliers
from trackmill.plans import charts
from trackmill.queries import duckdb_terms as duck
from trackmill.queries.artists import ARTIST_CONSISTENCY_SQL
from trackmill.sources.tables import read_catalogue
from trackmill.workspace import create_scratch_folder

_BINNED_FEATURES = f"""(
    SELECT feature, value, CASE feature WHEN 'popularity' THEN 50 ELSE 60 END AS bins
    FROM {duck.melt(duck.CATALOGUE, ["popularity", "duration_min"])} WHERE value IS NOT NULL)
"""
_IN_BIN = "count(*) FILTER (value >= bin_low AND (value < bin_high OR is_last))"
_KERNEL_MEAN = "avg(exp(-0.5 * ((x - value) / h) ** 2) / (h * sqrt(2 * pi())))"


def _bins_sql(key: str) -> str:
    """Build SQL for the equal-width histogram bins of each group in the `points` table."""
    return f"""(
        SELECT {key}, bin_no::INT AS bin_no, bin_no = bins - 1 AS is_last,
            low + bin_no * ((high - low) / bins) AS bin_low,
            CASE WHEN is_last THEN high ELSE low + (bin_no + 1) * ((high - low) / bins) END AS bin_high
        FROM (
            SELECT {key}, bins, unnest(range(bins)) AS bin_no,
                min(value) - (min(value) = max(value))::INT / 2 AS low,
                max(value) + (min(value) = max(value))::INT / 2 AS high
            FROM points GROUP BY {key}, bins))
    """


def _grid_sql(group_keys: str, grid_size: int, cut: int) -> str:
    """Build SQL for the kernel density evaluation grid of each group in the `points` table."""
    return f"""(
        SELECT *, low - {cut} * h + point_no * (high - low + {2 * cut} * h) / {grid_size - 1} AS x
        FROM (
            SELECT {group_keys}, count(*) AS n, stddev(value) * count(*) ** -0.2 AS h, min(value) AS low,
                max(value) AS high, unnest(range({grid_size}))::INT AS point_no
            FROM points GROUP BY {group_keys} HAVING min(value) < max(value)))
    """


def _zero_if_negligible_sql(expr: str) -> str:
    return f"CASE WHEN {expr} < 1e-9 THEN 0 ELSE {expr} END"


def popularity_duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of popularity and track duration, with the mean and median of each."""
    return charts.feature_histograms(read_catalogue(spark, data_dir))


POPULARITY_DURATION_HISTOGRAMS_SQL = f"""
    WITH points AS MATERIALIZED {_BINNED_FEATURES}
    SELECT feature, bin_no, bin_low, bin_high, {_IN_BIN} AS track_count, avg(value) AS mean, median(value) AS median
    FROM {_bins_sql("feature")} JOIN points USING (feature) GROUP BY feature, bin_no, bin_low, bin_high
"""


def histogram_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a popularity histogram for each tier, using shared bin edges."""
    return charts.histogram_by_tier(read_catalogue(spark, data_dir))


HISTOGRAM_BY_TIER_SQL = f"""
    WITH points AS MATERIALIZED (
        SELECT 'all' AS series, popularity_tier, popularity::DOUBLE AS value, 50 AS bins
        FROM {duck.CATALOGUE} WHERE popularity_tier IS NOT NULL)
    SELECT popularity_tier, bin_no, bin_low, bin_high, {_IN_BIN} AS track_count
    FROM {_bins_sql("series")} JOIN points USING (series) GROUP BY popularity_tier, bin_no, bin_low, bin_high
"""


def artist_cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of popularity standard deviation for prolific artists and popularity for one-track artists."""
    return charts.artist_cohort_histograms(read_catalogue(spark, data_dir))


ARTIST_COHORT_HISTOGRAMS_SQL = f"""
    WITH points AS MATERIALIZED (
        SELECT cohort, CASE cohort WHEN 'prolific' THEN std_pop ELSE avg_pop END AS value, 30 AS bins
        FROM ({ARTIST_CONSISTENCY_SQL}) WHERE cohort != 'other')
    SELECT cohort, bin_no, bin_low, bin_high, {_IN_BIN} AS artist_count
    FROM {_bins_sql("cohort")} JOIN points USING (cohort) GROUP BY cohort, bin_no, bin_low, bin_high
"""


def audio_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return box plot statistics for the five audio features and write the outliers to a table."""
    return write_outliers(
        read_catalogue(spark, data_dir),
        output_dir or create_scratch_folder(spark, "boxes"),
    )


def _box_stats_sql(key: str) -> str:
    """Build SQL for the box plot statistics of each group in the `points` table."""
    return f"""(
        SELECT {key}, count(value) AS value_count, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
            max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
        FROM (
            SELECT *, value BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
            FROM points JOIN (
                SELECT {key}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                    quantile_cont(value, 0.75) AS q3
                FROM points GROUP BY {key}) USING ({key}))
        GROUP BY {key}, q1, median, q3)
    """


AUDIO_BOX_STATS_SQL = f"""
    WITH points AS MATERIALIZED (
        SELECT feature, value
        FROM {duck.values_table("feature", duck.AUDIO_FEATURES)} LEFT JOIN {duck.melt(duck.STORED, duck.AUDIO_FEATURES)} USING (feature))
    SELECT * FROM {_box_stats_sql("feature")}
"""


def histogram_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density curves to overlay on the popularity and track duration histograms."""
    return charts.histogram_curves(read_catalogue(spark, data_dir))


HISTOGRAM_DENSITY_CURVES_SQL = f"""
    WITH points AS MATERIALIZED {_BINNED_FEATURES}
    SELECT feature, point_no, x, {_zero_if_negligible_sql(f"{_KERNEL_MEAN} * max(n * (high - low) / bins)")} AS height
    FROM {_grid_sql("feature", 200, 0)} JOIN points USING (feature) GROUP BY feature, point_no, x
"""


def tier_feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density curves of four audio features per popularity tier, for the pair plot's diagonal."""
    return charts.tier_feature_densities(read_catalogue(spark, data_dir))


TIER_FEATURE_DENSITIES_SQL = f"""
    WITH points AS MATERIALIZED (
        SELECT feature, popularity_tier, value, count(*) OVER (PARTITION BY feature) AS total
        FROM {duck.melt(duck.CATALOGUE, ["danceability", "energy", "instrumentalness", "tempo"])}
        WHERE value IS NOT NULL AND popularity_tier IS NOT NULL)
    SELECT feature, popularity_tier, point_no, x, {_zero_if_negligible_sql(f"{_KERNEL_MEAN} * max(n / total)")} AS density
    FROM {_grid_sql("feature, popularity_tier", 200, 3)} JOIN points USING (feature, popularity_tier)
    GROUP BY feature, popularity_tier, point_no, x
"""


def genre_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity density and box plot statistics for each of the five largest genres."""
    return charts.genre_violins(read_catalogue(spark, data_dir))


GENRE_VIOLINS_SQL = f"""
    WITH points AS MATERIALIZED (
        SELECT genre, place, popularity::DOUBLE AS value
        FROM catalogue_tracks JOIN {duck.LARGEST_GENRES} USING (genre) WHERE popularity IS NOT NULL)
    SELECT * EXCLUDE (value_count, outlier_count)
    FROM (
        SELECT genre, place, point_no, x, {_zero_if_negligible_sql(_KERNEL_MEAN)} AS density
        FROM {_grid_sql("genre", 100, 2)} JOIN points USING (genre) GROUP BY genre, place, point_no, x)
    JOIN {_box_stats_sql("genre")} USING (genre)
"""


def dance_energy_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2D density grids of danceability and energy, one for popular and one for unpopular tracks."""
    return charts.dance_energy_density(read_catalogue(spark, data_dir))


def dance_energy_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight contour levels for each of the two danceability and energy density grids."""
    return charts.dance_energy_contours(read_catalogue(spark, data_dir))


def chart_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reproducible, fixed-size random samples for the four scatter plots."""
    return charts.chart_samples(read_catalogue(spark, data_dir))
