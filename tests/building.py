"""Builders for small test tables. All names, titles and labels in the tests are fictional."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from trackmill.operators.cleaning import nan_as_null
from trackmill.plans.cleaning import add_features
from trackmill.sources.tables import TABLES

NAN = float("nan")
INF = float("inf")
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def make_raw_track(**overrides) -> dict:
    return {
        "track_id": "t1",
        "track_name": "Paper Lantern",
        "artist_name": "Velmora",
        "album_name": "Low Tide",
        "release_date": "2020-06-15",
        "genre": "Pop",
        "duration_ms": 180_000,
        "popularity": 50,
        "danceability": 0.5,
        "energy": 0.5,
        "key": 5,
        "loudness": -10.0,
        "mode": 1,
        "instrumentalness": 0.1,
        "tempo": 120.0,
        "stream_count": 1_000_000,
        "country": "Norvale",
        "explicit": 0,
        "label": "Tern Records",
    } | overrides


def make_stored_track(**overrides) -> dict:
    return make_raw_track(release_date=date(2020, 6, 15), explicit=False) | overrides


def update(update_id: int, hour: int | None = 0, **overrides) -> dict:
    """Build an update message with `changed_at` set to `hour` hours after `NEW_YEAR`."""
    changed_at = None if hour is None else NEW_YEAR + timedelta(hours=hour)
    return (
        make_raw_track(
            update_id=update_id,
            changed_at=changed_at,
            received_at=changed_at or NEW_YEAR,
        )
        | overrides
    )


def make_file_row(file_id: int, csv_text: str) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "received_at": NEW_YEAR,
        "csv_text": csv_text,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build an input DataFrame as the table's reader would return it, with NaN converted to null."""
    return nan_as_null(
        spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])
    )


def catalogue(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return add_features(make_input_df(spark, "catalogue_tracks", rows))


def make_partitioned_df(
    spark: SparkSession, **columns: list | np.ndarray | pa.Array
) -> DataFrame:
    """Build a multi-partition DataFrame from the given columns."""
    return spark.createDataFrame(pa.table(columns)).repartition(4)


def append_rows(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
