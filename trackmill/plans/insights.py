"""Five insights to support artist signing and playlist curation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.plans import artists, popularity, trends


def compute_insights(tracks: DataFrame) -> DataFrame:
    """Return all insights as rows of `insight`, `subject` and `amount`.

    Covers features correlated with popularity, genre trends, the share of popular tracks that are both
    danceable and energetic, the most consistent artists, and the best-performing duration ranges.
    """
    best_durations = popularity.duration_buckets(tracks).filter("is_best")
    insights = {
        "popularity_driver": popularity.popularity_correlates(tracks).select(
            "feature", "r"
        ),
        "genre_trend": trends.genre_trend_slopes(tracks).select("genre", "slope"),
        "sweet_spot": popularity.danceable_energetic_share(tracks).select(
            F.lit("percentage"), "sweet_pct"
        ),
        "consistent_artist": artists.most_consistent_artists(tracks).select(
            "artist_name", "std_pop"
        ),
        "best_duration": best_durations.select("duration_range", "avg_popularity"),
    }
    labelled = (df.select(F.lit(insight), "*") for insight, df in insights.items())
    return reduce(DataFrame.union, labelled).toDF("insight", "subject", "amount")
