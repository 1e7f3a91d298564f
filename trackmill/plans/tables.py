"""The three published tables: tracks, artists and genres."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trackmill.functions.exact import HALF_EVEN, exact_mean, exact_sum_as_double
from trackmill.operators.totals import TotalsSpec, mean_from_totals
from trackmill.schema import PUBLISHED_TRACK_COLUMNS

# Decimal places for each mean in the artists and genres tables.
ARTIST_DECIMALS = {"popularity": 2, "danceability": 3, "energy": 3}
GENRE_DECIMALS = {"popularity": 2, "danceability": 2, "energy": 2, "tempo": 2}

ARTIST_TOTALS = TotalsSpec(
    by=["artist_name"], means=list(ARTIST_DECIMALS), sums=["stream_count"]
)


def tracks_table(tracks: DataFrame) -> DataFrame:
    """Select the available published columns in order, casting the two flags to 0 or 1."""
    columns = [name for name in PUBLISHED_TRACK_COLUMNS if name in tracks.columns]
    flags = {
        name: F.col(name).cast("int")
        for name in ("is_danceable", "explicit")
        if name in columns
    }
    return tracks.withColumns(flags).selectExpr(*columns)


def artists_table(tracks: DataFrame) -> DataFrame:
    """Aggregate track count, mean scores and total streams per artist. Also supports streaming DataFrames."""
    is_double = dict(tracks.dtypes)["stream_count"] == "double"
    streams = F.zeroifnull(
        exact_sum_as_double("stream_count") if is_double else F.sum("stream_count")
    )
    return _group_by_non_null(tracks, "artist_name").agg(
        *_count_and_means(ARTIST_DECIMALS), streams.alias("total_streams")
    )


def artists_from_totals(totals: DataFrame) -> DataFrame:
    """Build the same result as `artists_table` from pre-aggregated `ARTIST_TOTALS`."""
    means = (
        mean_from_totals(name, digits, HALF_EVEN).alias(f"avg_{name}")
        for name, digits in ARTIST_DECIMALS.items()
    )
    return totals.select(
        "artist_name",
        F.expr("row_count AS track_count"),
        *means,
        F.expr("stream_count_sum AS total_streams"),
    )


def genres_table(tracks: DataFrame) -> DataFrame:
    """Aggregate track count and mean scores per genre."""
    return _group_by_non_null(tracks, "genre").agg(*_count_and_means(GENRE_DECIMALS))


def _group_by_non_null(tracks: DataFrame, key: str) -> GroupedData:
    return tracks.filter(F.col(key).isNotNull()).groupBy(key)


def _count_and_means(decimals: dict[str, int]) -> list[Column]:
    means = (
        exact_mean(name, digits, HALF_EVEN).alias(f"avg_{name}")
        for name, digits in decimals.items()
    )
    return [F.expr("count(*) AS track_count"), *means]
