"""Streaming jobs for the update feed: cleaning, upserting latest versions, and monitoring data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trackmill.functions.dates import MICROS_PER_DAY, utc_date
from trackmill.functions.missing import is_sparse, missing_cells
from trackmill.functions.sql import alias_columns
from trackmill.jobs.updates import quarantine_rejected_updates
from trackmill.operators.cleaning import column_medians
from trackmill.plans.cleaning import apply_row_cleaning
from trackmill.plans.quality import has_invalid_date
from trackmill.plans.updates import VERSION_ORDER, latest_accepted_updates
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.keyed_table import KeyedTable
from trackmill.sources.warehouse import Draft, publish
from trackmill.streaming.duplicates import deduplicate_stream
from trackmill.streaming.running import append_batch, create_checkpointed_writer
from trackmill.workspace import cached, run_concurrently

LATEST_TRACKS = KeyedTable("latest_tracks", key="track_id", order=VERSION_ORDER)


def clean_updates(
    updates: DataFrame, catalogue: DataFrame, location: str
) -> DataStreamWriter:
    """Deduplicate messages and append them to `cleaned_updates`, or to `sparse_updates` if nearly empty.

    Missing values are imputed with medians from the stored catalogue rather than the batch, so the
    result doesn't depend on batch boundaries. A missing `explicit` defaults to false.
    """
    medians = column_medians(catalogue.selectExpr(*TRACK_COLUMNS).drop("explicit"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            is_sparse_row = is_sparse(TRACK_COLUMNS)
            cleaned = apply_row_cleaning(
                batch.filter(~is_sparse_row).selectExpr("update_id", *TRACK_COLUMNS),
                medians,
            )
            append_batch(cleaned, location, "cleaned_updates", batch_id)
            append_batch(
                batch.filter(is_sparse_row), location, "sparse_updates", batch_id
            )

    return create_checkpointed_writer(
        deduplicate_stream(updates, "update_id"), location
    ).foreachBatch(write_batch)


def upsert_latest_tracks(updates: DataFrame, location: str) -> DataStreamWriter:
    """Upsert each track's latest version into `LATEST_TRACKS`, and quarantine rejected messages."""

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        with Draft(batch.sparkSession, location) as draft:
            run_concurrently(
                draft.spark,
                lambda: LATEST_TRACKS.upsert(draft, latest_accepted_updates(batch)),
                lambda: quarantine_rejected_updates(draft, batch),
            )

    return create_checkpointed_writer(updates, location).foreachBatch(write_batch)


def maintain_daily_quality(updates: DataFrame, location: str) -> DataStreamWriter:
    """Maintain `daily_quality`: message counts and data quality metrics per UTC change date.

    A late message updates the metrics for its event date, not its arrival date.
    """
    metrics = {
        "late_count": F.expr(
            f"unix_micros(received_at) - unix_micros(changed_at) > {MICROS_PER_DAY}"
        ).cast("int"),
        "sparse_count": is_sparse(TRACK_COLUMNS).cast("int"),
        "bad_date_count": has_invalid_date().cast("int"),
        "missing_cells": missing_cells(TRACK_COLUMNS),
    }
    change_day = utc_date(F.coalesce("changed_at", "received_at")).alias("change_day")
    messages = deduplicate_stream(
        updates.select("update_id", change_day, *alias_columns(metrics)), "update_id"
    )
    # Raw deliveries get a null update_id in the union, which distinguishes them from deduplicated messages.
    daily_metrics = (
        messages.unionByName(updates.select(change_day), allowMissingColumns=True)
        .groupBy("change_day")
        .agg(
            F.expr("count(update_id) AS message_count"),
            F.expr("count_if(update_id IS NULL) - count(update_id) AS repeat_count"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics),
        )
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        publish(location, daily_quality=batch.repartition(1))

    return create_checkpointed_writer(daily_metrics, location, "complete").foreachBatch(
        write_batch
    )
