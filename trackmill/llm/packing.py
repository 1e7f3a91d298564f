"""Pack tokenized documents into fixed-length training sequences with few splits and little padding.

Only documents longer than a sequence are split. A cutting-stock solver runs on the histogram of
chunk lengths to choose which lengths share a sequence, and the n-th chunk of each length is
assigned to the n-th slot of that length in the resulting patterns. The problem size depends only
on the sequence length, not on the corpus.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackmill.llm.bpe import ID_BYTES, token_count
from trackmill.llm.kernels.cutting_stock import (
    Pattern,
    solve_cutting_stock,
    assign_size_classes,
)
from trackmill.llm.tasks import materialize_compressed, temp_column_name
from trackmill.operators.ranking import sort_and_number
from trackmill.workspace import create_constant_table

# Allowed relative gap from the optimal sequence count. Rounding lengths up usually costs more.
OPTIMALITY_GAP = 5e-4


def chunk_documents(
    encoded_df: DataFrame, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Append `end_id` to each row's packed `ids` and split them into chunks of `capacity` plus a remainder.

    Returns one row per chunk, with its `ids`, `start` and `length` and the document's `doc_tokens`.
    Null or empty ids give one chunk containing only `end_id`. Other columns are preserved unless
    they share an output column's name.
    """
    ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))
    return (
        encoded_df.withColumn("ids", ids)
        .withColumn("doc_tokens", token_count("ids"))
        .withColumn("start", F.explode(starts))
        .withColumn(
            "ids",
            F.substring(
                "ids", (F.col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
            ),
        )
        .withColumn("length", token_count("ids"))
    )


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int = 4096,
    max_size_classes: int = 512,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`, filling each sequence from 0 without gaps.

    Requires `length` (0 to `capacity`) and `start`; other columns are passed through. For planning,
    rare lengths are rounded up to leave at most `max_size_classes` distinct sizes; frequent lengths
    stay exact. Chunks are ranked by length, then id (nulls first) and start. Duplicate rows are all packed.
    Existing output columns are overwritten, and empty input gives no sequences.
    """
    chunk_key = temp_column_name()
    materialized_df = materialize_compressed(
        chunks_df.withColumn(chunk_key, F.monotonically_increasing_id()), "pieces"
    )
    valid_length = F.when(
        F.col("length").between(0, capacity), F.greatest("length", F.lit(1))
    )
    required_size = F.coalesce(
        valid_length, F.raise_error(f"A piece's length must be from 0 to {capacity}.")
    )
    lengths_df = materialized_df.select(
        chunk_key,
        F.col(id_column).alias("document"),
        "start",
        "length",
        required_size.alias("room"),
    )

    histogram = dict(lengths_df.groupBy("room").count().collect())
    size_by_length = assign_size_classes(histogram, max_size_classes)
    demand = Counter()
    for length, count in histogram.items():
        demand[size_by_length[length]] += count
    size_classes_df = create_constant_table(
        chunks_df.sparkSession, size_by_length.items(), "room long, size long"
    )
    slots_df = _slots(
        chunks_df.sparkSession, solve_cutting_stock(demand, capacity, OPTIMALITY_GAP)
    )

    sized_df = lengths_df.join(F.broadcast(size_classes_df), "room").drop("room")
    ranked_df = sort_and_number(
        sized_df, [F.desc("length"), "document", "start"], by=["size"]
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "place")
    assignments_df = (
        ranked_df.join(F.broadcast(slots_df), "size")
        .filter("place BETWEEN first_place AND last_place")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (place - first_place) % repeats")
        )
        .select(
            chunk_key,
            "sequence_id",
            (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
        )
    )
    return (
        materialized_df.drop("sequence_id", "offset")
        .join(assignments_df, chunk_key)
        .drop(chunk_key)
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity`, `n_tokens` and the chunk `offsets`."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Return one row per pattern and size, mapping a range of chunk ranks to a range of sequence ids."""
    rows, assigned, num_sequences = [], Counter(), 0
    for sizes, repeats in patterns:
        for size, num_slots in Counter(sizes).items():
            rows.append(
                (
                    size,
                    assigned[size] + 1,
                    assigned[size] + num_slots * repeats,
                    num_sequences,
                    repeats,
                )
            )
            assigned[size] += num_slots * repeats
        num_sequences += repeats
    schema = "size long, first_place long, last_place long, first_sequence long, repeats long"
    return create_constant_table(spark, rows, schema)
