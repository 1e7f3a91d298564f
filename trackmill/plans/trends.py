"""Catalogue trends by release year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmill.functions.sql import alias_columns
from trackmill.functions.text import normalize_name
from trackmill.operators.ranking import number_rows
from trackmill.plans.cells import (
    count_tracks,
    feature_stddev,
    feature_mean,
    unrounded_means,
)
from trackmill.plans.genres import keep_largest_genres, largest_genres
from trackmill.plans.reporting import (
    REPORT_YEARS,
    Range,
    filter_release_years,
    rounded_means,
    track_count,
)
from trackmill.schema import AUDIO_FEATURES

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Default genres for the yearly popularity chart.
FEATURED_GENRES = ("Metal", "Jazz", "Hip-Hop", "Pop", "Rock")


def yearly_trends(tracks: DataFrame, years: Range = REPORT_YEARS) -> DataFrame:
    """Return the track count and rounded mean scores per year."""
    means = rounded_means(
        "popularity",
        "danceability",
        "energy",
        "tempo",
        "duration_min",
        "instrumentalness",
    )
    return _sort_by_year(
        filter_release_years(tracks, years)
        .groupBy("release_year")
        .agg(track_count(), *means),
        years,
    )


def popularity_band(
    tracks: DataFrame,
    years: Range = REPORT_YEARS,
    features: Sequence[str] = AUDIO_FEATURES,
) -> DataFrame:
    """Return yearly mean popularity with a band of one standard deviation either side, and each feature's mean."""
    by_year = filter_release_years(tracks, years).groupBy("release_year")
    mean = feature_mean(tracks, "popularity")
    stddev = feature_stddev(tracks, "popularity")
    yearly_stats = by_year.agg(
        mean.alias("avg_popularity"),
        stddev.alias("std_popularity"),
        (mean - stddev).alias("band_low"),
        (mean + stddev).alias("band_high"),
        *unrounded_means(tracks, *features),
    )
    return _sort_by_year(yearly_stats, years)


def seasonal_pivot(
    tracks: DataFrame, feature: str = "danceability", years: Range = REPORT_YEARS
) -> DataFrame:
    """Pivot a feature's mean to one row per year and one column per month. Months without values are null."""
    means = (
        feature_mean(tracks, feature, f"release_month = {month}").alias(name)
        for month, name in enumerate(MONTHS, 1)
    )
    return _sort_by_year(
        filter_release_years(tracks, years).groupBy("release_year").agg(*means), years
    )


def genre_volume(
    tracks: DataFrame, years: Range = REPORT_YEARS, k: int = 5
) -> DataFrame:
    """Count tracks per year in each of the `k` largest genres. Year-genre pairs without tracks are omitted."""
    return (
        filter_release_years(keep_largest_genres(tracks, k), years)
        .groupBy("release_year", "genre")
        .agg(track_count())
    )


def genre_volume_pivot(
    tracks: DataFrame, years: Range = REPORT_YEARS, k: int = 5
) -> DataFrame:
    """Pivot `genre_volume` to one row per year: `genre_1` to `genre_k`, largest first, and their counts.

    The columns are numbered rather than named after the genres, so the schema doesn't depend on the data.
    """
    genres = [row.genre for row in largest_genres(tracks, k).collect()]
    names, counts = {}, {}
    for rank, genre in enumerate(genres + [None] * (k - len(genres)), 1):
        names[f"genre_{rank}"] = F.lit(genre).cast("string")
        counts[f"count_{rank}"] = count_tracks(
            tracks, F.col("genre") == names[f"genre_{rank}"]
        )
    filtered = filter_release_years(tracks, years).filter(F.col("genre").isin(genres))
    return _sort_by_year(
        filtered.groupBy("release_year").agg(*alias_columns(names | counts)), years
    )


def genre_year_popularity(tracks: DataFrame, years: Range = REPORT_YEARS) -> DataFrame:
    """Return the track count and rounded mean popularity per year and genre."""
    by_year_and_genre = filter_release_years(tracks, years).groupBy(
        "release_year", "genre"
    )
    return by_year_and_genre.agg(track_count(), *rounded_means("popularity"))


def genre_popularity_pivot(
    tracks: DataFrame,
    genres: Sequence[str] = FEATURED_GENRES,
    years: Range = REPORT_YEARS,
) -> DataFrame:
    """Pivot `genre_year_popularity` by genre. Column names are normalized, so 'Hip-Hop' becomes `hip_hop`."""
    pivoted = (
        genre_year_popularity(tracks, years)
        .groupBy("release_year")
        .pivot("genre", list(genres))
    )
    column_names = (normalize_name(genre.replace("-", " ")) for genre in genres)
    return _sort_by_year(
        pivoted.max("avg_popularity").toDF("release_year", *column_names), years
    )


def genre_trend_slopes(
    tracks: DataFrame, years: Range = REPORT_YEARS, min_years: int = 3
) -> DataFrame:
    """Rank genres by the slope of their popularity trend, steepest decline first.

    The rounded yearly means are weighted equally and regressed on their consecutive row
    positions, so a year without tracks leaves no gap.
    """
    position = F.row_number().over(Window.partitionBy("genre").orderBy("release_year"))
    slopes = (
        genre_year_popularity(tracks, years)
        .dropna()
        .withColumn("position", position)
        .groupBy("genre")
        .agg(
            F.expr("int(count(*)) AS year_count"),
            F.expr("round(regr_slope(avg_popularity, position), 9) AS slope"),
        )
        .filter(F.col("year_count") >= min_years)
        .selectExpr("*", "slope >= 0 AS is_rising")
    )
    return number_rows(slopes, ["slope", "genre"], place_type="int")


def genre_gap_by_year(
    tracks: DataFrame, years: Range = REPORT_YEARS, k: int = 5
) -> DataFrame:
    """Return each year's most and least popular of the `k` largest genres, the gap between them and its change."""
    gaps = (
        genre_year_popularity(keep_largest_genres(tracks, k), years)
        .dropna()
        .groupBy("release_year")
        .agg(
            F.expr("min_by(genre, struct(-avg_popularity, genre)) AS best_genre"),
            F.expr("min_by(genre, struct(avg_popularity, genre)) AS worst_genre"),
            F.expr("round(max(avg_popularity) - min(avg_popularity), 2) AS gap"),
        )
    )
    change = F.col("gap") - F.lag("gap").over(Window.orderBy("release_year"))
    return _sort_by_year(gaps, years).withColumn("gap_change", F.round(change, 2))


def _sort_by_year(yearly_stats: DataFrame, years: Range) -> DataFrame:
    """Sort a table with one row per year. The limit drops no rows; it avoids sampling for range partitioning."""
    first_year, last_year = years
    return yearly_stats.orderBy("release_year").limit(
        max(last_year - first_year + 1, 0)
    )
