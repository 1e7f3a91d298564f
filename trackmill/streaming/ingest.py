"""Streaming ingestion of delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trackmill.functions.missing import missing_cells
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources import deliveries
from trackmill.streaming.running import (
    append_batch,
    read_appended,
    create_checkpointed_writer,
)
from trackmill.workspace import run_concurrently, compact_for_write


def ingest_files(files: DataFrame, location: str) -> DataStreamWriter:
    """Append each file's records to `raw_tracks` or `rejected_records`, then log the file in `loaded_files`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append = partial(append_batch, location=location, batch_id=batch_id)
        run_concurrently(
            batch.sparkSession,
            lambda: append(
                deliveries.select_accepted_records(deliveries.parse_files(batch)),
                name="raw_tracks",
            ),
            lambda: append(
                compact_for_write(deliveries.find_overlong_records(batch)),
                name="rejected_records",
            ),
        )
        append(batch.drop("csv_text"), name="loaded_files")

    return create_checkpointed_writer(files, location).foreachBatch(write_batch)


def summarize_ingestion(spark: SparkSession, location: str) -> DataFrame:
    """Count accepted records, rejected records and missing cells per loaded file, from the output tables."""
    read = partial(read_appended, spark, location)
    zero, one = F.lit(0), F.lit(1)
    counts = (
        read("loaded_files")
        .select("file_id", zero, zero, zero)
        .union(
            read("raw_tracks").select(
                "file_id", one, zero, missing_cells(TRACK_COLUMNS)
            )
        )
        .union(read("rejected_records").select("file_id", zero, one, zero))
    )
    metrics = ("accepted_count", "rejected_count", "missing_cells")
    return (
        counts.toDF("file_id", *metrics)
        .groupBy("file_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
