"""Exact-size random sampling that is deterministic for a given seed and dataset, regardless of row order.

Each row gets a random arrival time derived from a hash of its content, and the earliest rows are
sampled. Duplicate rows have the same hash, so they are counted first and assigned the successive
order statistics of that many independent arrival times.

Counting and sampling use only the hashes. The full rows are fetched afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted
from trackmill.operators.skew import filter_by_keys
from trackmill.workspace import settle


def count_by_fingerprint(df: DataFrame, pool_columns: Sequence[str] = ()) -> DataFrame:
    """Count the `copies` of each distinct row by `fingerprint`, keeping the columns that define its sampling pools."""
    return df.groupBy(_fingerprint(df), *map(quoted, pool_columns)).agg(
        F.expr("count(*) AS copies")
    )


def draw_samples(pools: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sample each group without replacement. Groups smaller than the sample size are returned in full.

    `pools` contains rows from `count_by_fingerprint`, each with its group's `pool_size`, `sample_size`
    and `seed`. Sampled rows get a 1-based `draw_no` and keep their `fingerprint` and `pool_size`.

    Only rows whose arrival time is within a cutoff (`deadline`) are sorted. On average,
    2 * `sample_size` + 200 rows qualify, so the probability of too few is below 1e-50. If that
    happens, the query fails.
    """
    fraction = F.expr("(2 * sample_size + 200) / greatest(pool_size, 1)")
    fingerprint_window = Window.partitionBy(*by, "fingerprint").orderBy("copy_no")
    candidates = (
        pools.withColumn(
            "deadline",
            F.when(fraction < 1, -F.log1p(-fraction)).otherwise(float("inf")),
        )
        .filter(_interarrival_time(F.lit(0).cast("bigint")) <= F.col("deadline"))
        .selectExpr(
            "*",
            "explode(sequence(0L, least(copies, greatest(sample_size, 1)) - 1)) AS copy_no",
        )
        .withColumn(
            "waited",
            F.sum(_interarrival_time(F.col("copy_no"))).over(fingerprint_window),
        )
        .filter("waited <= deadline")
    )
    pool_window = Window.partitionBy(*by)
    numbered_df = candidates.withColumns(
        {
            "draw_no": F.row_number().over(
                pool_window.orderBy("waited", "fingerprint")
            ),
            "is_enough": F.count("*").over(pool_window)
            >= F.least("sample_size", "pool_size"),
        }
    )
    samples = numbered_df.filter(
        "IF(is_enough, draw_no <= sample_size, raise_error('Too few rows met the deadline.'))"
    )
    return samples.select(*by, "draw_no", "pool_size", "fingerprint")


def fetch_sampled_rows(samples: DataFrame, df: DataFrame) -> DataFrame:
    """Join sampled fingerprints back to their full rows in `df`, the table passed to `count_by_fingerprint`."""
    samples = settle(samples, "draws")
    matched_df = filter_by_keys(
        df.select(_fingerprint(df), "*"), samples.select("fingerprint")
    )
    deduplicated_df = matched_df.groupBy("fingerprint").agg(
        F.min(F.struct(*map(quoted, df.columns))).alias("_row")
    )
    return samples.join(deduplicated_df, "fingerprint").select(
        "_row.*", *samples.drop("fingerprint").columns
    )


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows, or all rows if there are fewer, numbered by `draw_no`."""
    params = {
        "pool_size": F.lit(df.count()),
        "sample_size": F.lit(size),
        "seed": F.lit(seed),
    }
    return fetch_sampled_rows(
        draw_samples(count_by_fingerprint(df).withColumns(params), by=[]), df
    ).drop("pool_size")


def _fingerprint(df: DataFrame) -> Column:
    hash_args = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in df.columns
    )
    return F.expr(f"xxhash64({hash_args}) AS fingerprint")


def _interarrival_time(copy_no: Column) -> Column:
    """Return the time between successive copies of a row: exponential, with rate equal to the copies remaining."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("fingerprint", "seed", copy_no), 12) + 0.5
    ) / 2.0**52
    return -F.log1p(-uniform) / (F.col("copies") - copy_no)
