"""Helpers for running streaming queries and writing micro-batches idempotently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_checkpointed_writer(
    stream: DataFrame, location: str, output_mode: str = "append"
) -> DataStreamWriter:
    """Create a stream writer that checkpoints its progress and state alongside its output.

    State grows with every distinct key, so it belongs on disk rather than on the heap. The state
    store is set to RocksDB unless the session already configures one.
    """
    for key, value in _ROCKSDB_STATE_CONFIG.items():
        if stream.sparkSession.conf.get(key, None) is None:
            stream.sparkSession.conf.set(key, value)
    return stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{location}/_checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_batch(rows: DataFrame, location: str, name: str, batch_id: int) -> None:
    """Append a batch to a plain Parquet table as its own partition, which is overwritten on replay."""
    rows.write.mode("overwrite").parquet(f"{location}/{name}/batch_id={batch_id}")


def read_appended(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read all rows written to a table by `append_batch`."""
    return spark.read.parquet(f"{location}/{name}").drop("batch_id")
