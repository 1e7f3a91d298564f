"""Analyses of how track features relate to popularity."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmill.functions.exact import HALF_AWAY, percentage, round_half_away
from trackmill.functions.features import (
    LEVELS,
    HIGH_POPULARITY_MIN,
    derived_columns,
    level_order,
    popularity_cohort,
)
from trackmill.operators.correlation import correlations
from trackmill.operators.quantiles import quantiles
from trackmill.operators.ranking import top_n
from trackmill.operators.series import tally
from trackmill.operators.smoothing import moving_mean
from trackmill.plans.cells import unrounded_means
from trackmill.plans.charts import CHART_SAMPLES, chart_samples
from trackmill.plans.reporting import rounded_means, track_count
from trackmill.schema import PREDICTORS, UNIT_INTERVAL_FEATURES
from trackmill.workspace import create_constant_table

# Duration bucket labels with their exclusive upper bounds in minutes, and the label of the catch-all bucket.
DURATION_RANGES = {"< 2 min": 2, "2-3 min": 3, "3-4 min": 4, "4-5 min": 5, "5-6 min": 6}
LONGEST_RANGE = "6+ min"

CORRELATED_FEATURES = ("popularity", *PREDICTORS, "stream_millions")


def tier_distribution(tracks: DataFrame) -> DataFrame:
    """Return the count and percentage of tracks per popularity tier. The null tier sorts first."""
    all_tiers = Window.partitionBy()
    share = percentage(
        F.col("track_count"), F.sum("track_count").over(all_tiers), 2, HALF_AWAY
    )
    row_number = F.row_number().over(all_tiers.orderBy(level_order("popularity_tier")))
    tier_counts = tracks.groupBy("popularity_tier").agg(track_count())
    return tier_counts.select(row_number.alias("place"), "*", share.alias("percentage"))


def tier_feature_means(
    tracks: DataFrame, features: Sequence[str] = UNIT_INTERVAL_FEATURES
) -> DataFrame:
    """Return the feature means for each of the three tiers, with nulls for an empty tier."""
    tiers = create_constant_table(
        tracks.sparkSession, enumerate(LEVELS, 1), "place int, popularity_tier string"
    )
    means = tracks.groupBy("popularity_tier").agg(*unrounded_means(tracks, *features))
    tier_means = tiers.join(means, "popularity_tier", "left").select(
        "place", *means.columns
    )
    return tier_means.orderBy("place").limit(len(LEVELS))


def explicit_comparison(tracks: DataFrame) -> DataFrame:
    """Compare explicit and clean tracks by count and rounded mean scores."""
    content_type = F.expr("IF(boolean(explicit), 'Explicit', 'Clean') AS content_type")
    return tracks.groupBy(content_type).agg(
        track_count(), *rounded_means("popularity", "danceability", "energy")
    )


def top_danceable(
    tracks: DataFrame, n: int = 20, popularity_above: int = 50
) -> DataFrame:
    """Return the top `n` tracks above the popularity threshold, ranked by danceability rounded to three decimals."""
    columns = (
        "track_id",
        "track_name",
        "artist_name",
        "genre",
        "danceability",
        "energy",
        "popularity",
        "release_year",
    )
    rounded = {name: round_half_away(name, 3) for name in ("danceability", "energy")}
    candidates = (
        tracks.filter(F.col("popularity") > popularity_above)
        .select(*columns)
        .withColumns(rounded)
    )
    return top_n(candidates, n, [F.desc("danceability"), *columns])


def duration_buckets(tracks: DataFrame, best_ratio: float = 0.95) -> DataFrame:
    """Return mean popularity per duration bucket, flagging buckets that reach `best_ratio` of the highest mean."""
    cases = " ".join(
        f"WHEN duration_min < {end} THEN '{label}'"
        for label, end in DURATION_RANGES.items()
    )
    buckets = tracks.groupBy(
        F.expr(f"CASE {cases} ELSE '{LONGEST_RANGE}' END AS duration_range")
    ).agg(
        track_count(),
        *rounded_means("popularity"),
        F.expr("min(duration_min) AS shortest"),
    )
    all_buckets = Window.partitionBy()
    mean = F.col("avg_popularity").try_cast("decimal(22, 2)")
    is_best = mean >= F.max(mean).over(all_buckets) * F.lit(Decimal(repr(best_ratio)))
    return buckets.select(
        F.row_number().over(all_buckets.orderBy("shortest")).alias("place"),
        "duration_range",
        "track_count",
        "avg_popularity",
        F.coalesce(is_best, F.lit(False)).alias("is_best"),
    )


def smoothed_duration_trend(tracks: DataFrame, frame: int = 300) -> DataFrame:
    """Compute a centred moving average of popularity over `frame` tracks, ordered by duration."""
    points = _duration_points(tracks)
    return moving_mean(
        points, ["duration_min", "track_id", "popularity"], "popularity", frame
    )


def sampled_duration_trend(
    tracks: DataFrame,
    size: int = CHART_SAMPLES["duration_scatter"][0],
    seed: int = CHART_SAMPLES["duration_scatter"][1],
    frame: int = 300,
    truncate: bool = False,
) -> DataFrame:
    """Compute `smoothed_duration_trend` on the same sample that `chart_samples` uses for the duration scatter plot.

    If `truncate` is set, the smoothed values are truncated to integers.
    """
    sample = chart_samples(tracks, {"duration_scatter": (size, seed)})
    trend = smoothed_duration_trend(
        sample.withColumn("duration_min", derived_columns()["duration_min"]), frame
    )
    return (
        trend.withColumn("smoothed", F.col("smoothed").cast("bigint"))
        if truncate
        else trend
    )


def popularity_cohort_means(
    tracks: DataFrame, features: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Return each feature's mean in the low and high popularity cohorts."""
    structs = ", ".join(
        f"struct('{name}', avg(IF(cohort = 'low', {name}, NULL)), avg(IF(cohort = 'high', {name}, NULL)))"
        for name in features
    )
    means = tracks.withColumn("cohort", popularity_cohort()).selectExpr(
        f"array({structs}) AS means"
    )
    return means.selectExpr("inline(means) AS (feature, low_mean, high_mean)")


def danceable_energetic_share(
    tracks: DataFrame, danceability_above: float = 0.5, energy_above: float = 0.4
) -> DataFrame:
    """Return one row: the popular track count, and the count and percentage of those above both thresholds."""
    above_thresholds = (F.col("danceability") > danceability_above) & (
        F.col("energy") > energy_above
    )
    counts = _filter_popular(tracks).agg(
        F.count("*").alias("cohort_count"),
        F.count_if(above_thresholds).alias("sweet_count"),
    )
    return counts.selectExpr(
        "*", "try_divide(100 * sweet_count, cohort_count) AS sweet_pct"
    )


def sweet_spot(tracks: DataFrame) -> DataFrame:
    """Return `danceable_energetic_share` with Q1 and Q3 of danceability and energy across all popular tracks."""
    features = ("danceability", "energy")
    quartiles = {"q1": 0.25, "q3": 0.75}
    feature_quartiles = quantiles(
        tally(_filter_popular(tracks), features), ["feature"], quartiles
    )
    quartiles_by_feature = {
        row.feature: row.asDict() for row in feature_quartiles.collect()
    }
    quartile_columns = {
        f"{feature}_{quartile}": F.lit(
            quartiles_by_feature.get(feature, {}).get(quartile)
        ).cast("double")
        for feature in features
        for quartile in quartiles
    }
    return danceable_energetic_share(tracks).withColumns(quartile_columns)


def correlation_matrix(
    tracks: DataFrame, features: Sequence[str] = CORRELATED_FEATURES
) -> DataFrame:
    """Return the lower triangle of the feature correlation matrix, one row per pair."""
    return correlations(
        tracks, [(a, b) for i, a in enumerate(features) for b in features[:i]]
    )


def popularity_correlates(
    tracks: DataFrame, features: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Rank features by ascending correlation with popularity, and the positive ones separately in descending order."""
    coefficients = correlations(
        tracks, [(name, "popularity") for name in features]
    ).selectExpr("feature_a AS feature", "r")
    return coefficients.selectExpr(
        "*",
        "row_number() OVER (ORDER BY r NULLS LAST, feature) AS place",
        "IF(r > 0, row_number() OVER (ORDER BY r DESC, feature), NULL) AS positive_place",
    ).orderBy("place")


def _filter_popular(tracks: DataFrame) -> DataFrame:
    return tracks.filter(F.col("popularity") >= HIGH_POPULARITY_MIN)


def _duration_points(tracks: DataFrame) -> DataFrame:
    return tracks.select("track_id", "duration_min", "popularity").dropna(
        subset=["duration_min", "popularity"]
    )
