"""Count, mean and standard deviation aggregates that work on either tracks or their rollup.

A cell is a rollup row with the partial aggregates of tracks that share a month, genre, popularity
tier and energy level. A multi-table report rolls up the catalogue once and passes the cells to
every plan that uses these aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.schema import AUDIO_FEATURES

ROLLUP_KEYS = (
    "release_year",
    "release_month",
    "genre",
    "popularity_tier",
    "energy_level",
)


def rollup_tracks(
    tracks: DataFrame,
    keys: Sequence[str] = ROLLUP_KEYS,
    features: Sequence[str] = ("popularity", *AUDIO_FEATURES),
) -> DataFrame:
    """Aggregate tracks into rollup cells. Each keeps its earliest release date so that year filters still work."""
    agg_exprs = ["count(*) AS cell_tracks", "min(release_date) AS release_date"]
    for feature in features:
        agg_exprs += (
            f"count({feature}) AS {feature}_count",
            f"sum(double({feature})) AS {feature}_sum",
            f"count({feature}) * var_pop({feature}) AS {feature}_scatter",
        )
    return tracks.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def count_tracks(tracks: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts tracks, optionally only those matching `condition`."""
    weight = F.col("cell_tracks") if _is_rollup(tracks) else F.lit(1)
    return F.sum(weight if condition is None else weight * condition.cast("int"))


def feature_mean(tracks: DataFrame, feature: str, condition: str = "true") -> Column:
    """Return an aggregate expression for a feature's mean over the tracks matching `condition`."""
    if not _is_rollup(tracks):
        return F.expr(f"avg(IF({condition}, {feature}, NULL))")
    return F.expr(
        f"try_divide(sum(IF({condition}, {feature}_sum, NULL)), sum(IF({condition}, {feature}_count, 0)))"
    )


def unrounded_means(tracks: DataFrame, *features: str) -> list[Column]:
    """Return an unrounded `avg_<feature>` aggregate expression for each feature."""
    return [
        feature_mean(tracks, feature).alias(f"avg_{feature}") for feature in features
    ]


def feature_stddev(tracks: DataFrame, feature: str) -> Column:
    """Return an aggregate expression for a feature's sample standard deviation."""
    if not _is_rollup(tracks):
        return F.stddev(feature)
    total = f"{feature}_sum"
    count = f"{feature}_count"
    ss_between = f"sum({total} * try_divide({total}, {count})) - sum({total}) * try_divide(sum({total}), sum({count}))"
    return F.expr(
        f"sqrt(try_divide(sum({feature}_scatter) + greatest({ss_between}, 0), sum({count}) - 1))"
    )


def _is_rollup(tracks: DataFrame) -> bool:
    return "cell_tracks" in tracks.columns
