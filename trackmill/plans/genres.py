"""Genre profiles, rankings and comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.ranking import number_rows, top_n
from trackmill.plans.cells import count_tracks, unrounded_means
from trackmill.plans.reporting import REPORT_DECIMALS, rounded_means, track_count


def genre_profile(tracks: DataFrame, genre: str) -> DataFrame:
    """Return mean popularity, audio features and duration for one genre (exact match). Empty if not found."""
    return _aggregate_profiles(tracks.filter(F.col("genre") == genre))


def genre_comparison(tracks: DataFrame) -> DataFrame:
    """Return the profile of every genre, ranked by descending mean popularity."""
    return number_rows(
        _aggregate_profiles(tracks),
        [F.desc("avg_popularity"), "genre"],
        place_type="int",
    )


def top_genres(tracks: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` genres by unrounded mean popularity, with no minimum track count."""
    means = tracks.groupBy("genre").agg(*unrounded_means(tracks, "popularity")).dropna()
    return top_n(means, n, [F.desc("avg_popularity"), "genre"])


def largest_genres(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Return `place` and `genre` for the top `k` genres by track count. The result is small enough to broadcast."""
    track_counts = (
        tracks.dropna(subset="genre")
        .groupBy("genre")
        .agg(count_tracks(tracks).alias("size"))
    )
    return top_n(track_counts, k, [F.desc("size"), "genre"]).select("place", "genre")


def keep_largest_genres(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Filter tracks to the `k` largest genres. Apply year filters afterwards so genres are ranked over all years."""
    return tracks.join(F.broadcast(largest_genres(tracks, k)), "genre", "left_semi")


def _aggregate_profiles(tracks: DataFrame) -> DataFrame:
    return tracks.groupBy("genre").agg(track_count(), *rounded_means(*REPORT_DECIMALS))
