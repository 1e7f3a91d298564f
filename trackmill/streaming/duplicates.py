"""Streaming deduplication of messages and track rows, keeping the first occurrence."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType

from trackmill.schema import RAW_TRACKS, TRACK_COLUMNS
from trackmill.streaming.running import create_checkpointed_writer


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key over the lifetime of the stream. Only the keys are stored in state."""
    return deduplicate_within_batches(stream, key).dropDuplicates([key])


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Unlike the batch version, streaming `dropDuplicates` shuffles every duplicate to its key's task.
    Running this map-side step first reduces the rows for a hot key by a factor of thousands.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return rows.mapInArrow(keep_first_per_key, rows.schema)


def append_distinct_tracks(updates: DataFrame, location: str) -> DataStreamWriter:
    """Append rows deduplicated on the track columns, regardless of which message carried them.

    Rows are keyed by their SHA-256 digest, so each state key is 32 bytes regardless of row size.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    normalized_columns = (
        F.col(f.name) + 0 if f.dataType == DoubleType() else F.col(f.name)
        for f in RAW_TRACKS
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*normalized_columns)), 256))
    distinct = deduplicate_stream(
        updates.select(*TRACK_COLUMNS, digest.alias("digest")), "digest"
    ).drop("digest")
    return (
        create_checkpointed_writer(distinct, location)
        .format("parquet")
        .option("path", f"{location}/distinct_tracks")
    )


def read_distinct_tracks(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(RAW_TRACKS).parquet(f"{location}/distinct_tracks")
