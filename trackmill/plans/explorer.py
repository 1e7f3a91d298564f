"""Explorer queries: filter tracks by genre, year and popularity, then summarize the matches.

A table of saved filter settings is evaluated as a batch, in the same number of passes as a single setting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.exact import round_statistic
from trackmill.operators.correlation import correlations
from trackmill.operators.distributions import describe
from trackmill.operators.sampling import (
    count_by_fingerprint,
    draw_samples,
    fetch_sampled_rows,
)
from trackmill.operators.series import count_values, explode_features
from trackmill.operators.skew import join_lookup
from trackmill.plans.reporting import Range, filter_release_years
from trackmill.schema import AUDIO_FEATURES, PREDICTORS
from trackmill.workspace import materialize

# The explorer's default filter settings.
DEFAULT_GENRE_COUNT = 5
DEFAULT_YEARS: Range = (2018, 2025)
DEFAULT_POPULARITY: Range = (0, 100)
DEFAULT_AXES = ("danceability", "energy")

_FILTER_COLUMNS = ("genre", "release_year", "popularity")
_DISPLAY_COLUMNS = ("track_id", "track_name", "artist_name", *_FILTER_COLUMNS)


def default_genres(tracks: DataFrame) -> list[str]:
    """Return the first `DEFAULT_GENRE_COUNT` genres in code point order."""
    genres = (
        tracks.select("genre")
        .dropna()
        .distinct()
        .orderBy("genre")
        .limit(DEFAULT_GENRE_COUNT)
    )
    return [row.genre for row in genres.collect()]


def filter_tracks(
    tracks: DataFrame,
    genres: Sequence[str] = (),
    years: Range = DEFAULT_YEARS,
    popularity: Range = DEFAULT_POPULARITY,
) -> DataFrame:
    """Filter tracks with predicates pushed down to the scan. Empty `genres` means all genres; nulls never match."""
    in_range = filter_release_years(tracks, years).filter(
        F.col("popularity").between(*popularity)
    )
    return in_range.filter(F.col("genre").isin(*genres)) if genres else in_range


def list_tracks(
    matching: DataFrame, features: Sequence[str] = DEFAULT_AXES
) -> DataFrame:
    """Select the explorer's display columns and add the total match count to each row."""
    return matching.select(
        *_DISPLAY_COLUMNS,
        *features,
        matching.selectExpr("count(*)").scalar().alias("match_count"),
    )


def match_settings(tracks: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per track and matching setting, tagged with its `setting_id`.

    Each setting is exploded to one row per year so that it can be equi-joined to tracks on the year.
    The join key is clamped to 1900-2100, which bounds the number of exploded rows.
    """

    def year_key(year: str) -> str:
        return f"least(greatest({year}, 1900), 2100)"

    years = f"sequence({year_key('year_from')}, {year_key('year_to')})"
    settings_by_year = settings.selectExpr("*", f"explode({years}) AS year_key")
    keyed_tracks = tracks.filter("release_year IS NOT NULL").selectExpr(
        "*", f"{year_key('release_year')} AS year_key"
    )
    condition = """
        release_year BETWEEN year_from AND year_to
        AND popularity BETWEEN popularity_from AND popularity_to
        AND (genres IS NULL OR size(genres) = 0 OR array_contains(genres, genre))
    """
    return (
        join_lookup(keyed_tracks, settings_by_year, ["year_key"])
        .filter(condition)
        .selectExpr("setting_id", *tracks.columns)
    )


def setting_summaries(tracks: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the match count and summary statistics, rounded to three decimals, per setting and feature."""
    features = ("popularity", *AUDIO_FEATURES)
    keys = ["setting_id", "feature"]
    value_counts = materialize(
        count_values(match_settings(tracks, settings), features, by=["setting_id"]),
        "tally",
    )
    stats = describe(value_counts, keys, digits=3)
    summaries = explode_features(settings.select("setting_id"), features).join(
        stats, keys, "left"
    )
    # Popularity is non-null for every matching track, so the largest value count equals the match count.
    return summaries.fillna(0, "value_count").selectExpr(
        "setting_id",
        "feature",
        "max(value_count) OVER (PARTITION BY setting_id) AS match_count",
        *stats.columns[2:],
    )


def setting_correlations(tracks: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the full correlation matrix of each setting's matching tracks, rounded to two decimals."""
    features = ("popularity", *PREDICTORS)
    pairs = [(a, b) for a in features for b in features]
    coefficients = correlations(
        match_settings(tracks, settings), pairs, settings.select("setting_id")
    )
    return coefficients.select(
        "setting_id",
        "feature_a",
        "feature_b",
        round_statistic(F.col("r"), 2).alias("r"),
    )


def setting_samples(
    tracks: DataFrame,
    settings: DataFrame,
    size: int = 5000,
    seed: int = 42,
    features: Sequence[str] = DEFAULT_AXES,
) -> DataFrame:
    """Draw a reproducible random sample of each setting's matching tracks for a scatter plot of `features`."""
    projected = tracks.select(*_DISPLAY_COLUMNS, *dict.fromkeys(features))
    pools = match_settings(count_by_fingerprint(projected, _FILTER_COLUMNS), settings)
    sample_specs = (
        match_settings(tracks, settings)
        .groupBy("setting_id")
        .agg(
            F.count("*").alias("pool_size"),
            F.lit(size).alias("sample_size"),
            F.lit(seed).alias("seed"),
        )
    )
    sampled = fetch_sampled_rows(
        draw_samples(
            join_lookup(pools, sample_specs, ["setting_id"]), by=["setting_id"]
        ),
        projected,
    )
    return sampled.selectExpr(
        "setting_id", "draw_no", "pool_size AS match_count", *projected.columns
    ).drop("release_year")
