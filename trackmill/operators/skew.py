"""Lookup joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted
from trackmill.workspace import materialize_if_small, settle

ROWS_PER_SLICE = 250_000
MAX_HEAVY_KEYS = 100_000
PROBE_RATE = 0.001

# Size limit for broadcasting a key set, and the hash table overhead per key.
MAX_KEY_SET_BYTES = 128 * 2**20
BYTES_PER_ENTRY = 64


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets (`slices`) for each.

    Row counts are estimated from a sample, which is sufficient because they affect only partitioning,
    never results. The output is materialized and has at most `MAX_HEAVY_KEYS` rows.
    """
    sample_counts = rows.select(*keys).sample(PROBE_RATE, seed=0).groupBy(*keys).count()
    salt_count = F.ceil(F.col("count") / (PROBE_RATE * ROWS_PER_SLICE)).cast("int")
    skewed_keys = sample_counts.select(*keys, salt_count.alias("slices")).filter(
        "slices > 1"
    )
    materialized_df = materialize_if_small(
        skewed_keys.orderBy(F.desc("slices")).limit(MAX_HEAVY_KEYS), MAX_HEAVY_KEYS
    )
    return skewed_keys.limit(0) if materialized_df is None else materialized_df


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner, left, semi or anti join against a lookup table of any size with few rows per key.

    Rows with a skewed key are spread across its salt buckets, and its lookup rows are replicated to each.
    The salt is based on the input partition ID: unlike a hash it separates identical rows, and unlike
    a random number it is deterministic across task retries.
    """
    skewed_keys = find_skewed_keys(rows, keys)
    if skewed_keys.isEmpty():
        return _restore_column_order(rows, rows.join(lookup, list(keys), how))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        tagged_df = df.join(
            F.broadcast(skewed_keys.withColumnRenamed("slices", "_slices")),
            list(keys),
            "left",
        )
        return tagged_df.withColumn("_salt", F.expr(salt_expr)).drop("_slices")

    salted_rows = add_salt(rows, "spark_partition_id() % coalesce(_slices, 1)")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_slices, 1) - 1))"
    )
    return _restore_column_order(
        rows, salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small (the usual case) and using `salted_join` otherwise."""
    lookup = settle(lookup, "lookup")
    if not lookup.isLocal():
        return salted_join(rows, lookup, keys, how)
    return _restore_column_order(rows, rows.join(F.broadcast(lookup), list(keys), how))


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join against a single-column key table, which should have few duplicates and be cheap to read.

    The key table's size is measured first. Up to one or two million keys are broadcast, so daily changes
    can be matched against a table of any size without shuffling it. Larger key sets use `salted_join`.
    """
    (key,) = keys_df.columns
    (size_bytes,) = keys_df.selectExpr(
        f"sum(octet_length(string({quoted(key)})) + {BYTES_PER_ENTRY}L)"
    ).first()
    if (size_bytes or 0) > MAX_KEY_SET_BYTES:
        return salted_join(rows, keys_df, [key], how)
    return _restore_column_order(rows, rows.join(F.broadcast(keys_df), key, how))


def _restore_column_order(rows: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Restore the original column order, since joining by column name moves the join keys to the front."""
    column_order = list(dict.fromkeys([*rows.columns, *joined_df.columns]))
    return (
        joined_df
        if column_order == joined_df.columns
        else joined_df.selectExpr(*map(quoted, column_order))
    )
