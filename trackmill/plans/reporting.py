"""Shared reporting conventions: the year range and the rounding of means."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.exact import HALF_AWAY, exact_mean

Range = tuple[int, int]

REPORT_YEARS: Range = (2015, 2025)

# Decimal places for each column's mean.
REPORT_DECIMALS = {
    "popularity": 2,
    "danceability": 3,
    "energy": 3,
    "loudness": 2,
    "instrumentalness": 3,
    "tempo": 1,
    "duration_min": 2,
}


def filter_release_years(tracks: DataFrame, years: Range) -> DataFrame:
    """Filter tracks to an inclusive range of release years.

    The year filter enables partition pruning on a published table. The equivalent date filter is
    pushed down to the Parquet scan when the year is derived on read.
    """
    first_year, last_year = years
    filtered = tracks.filter(F.col("release_year").between(first_year, last_year))
    if MINYEAR <= first_year <= last_year <= MAXYEAR:
        return filtered.filter(
            f"release_date BETWEEN DATE '{first_year:04}-01-01' AND DATE '{last_year:04}-12-31'"
        )
    return filtered


def track_count() -> Column:
    return F.expr("count(*) AS track_count")


def rounded_means(*columns: str) -> list[Column]:
    """Build an `avg_<column>` aggregate for each column: the exact decimal mean, rounded half away from zero."""
    return [
        exact_mean(name, REPORT_DECIMALS[name], HALF_AWAY).alias(f"avg_{name}")
        for name in columns
    ]
