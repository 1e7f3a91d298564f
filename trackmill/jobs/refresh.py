"""Full refresh of the cleaned CSV export and the tracks, artists and genres tables from a raw load."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trackmill.functions.dates import ISO_DATE
from trackmill.plans.cleaning import (
    INFER_FORMAT,
    clean_loads,
    clean_parsed,
    clean_tracks,
)
from trackmill.plans.tables import artists_table, genres_table, tracks_table
from trackmill.sources import deliveries
from trackmill.sources.csv_files import read_cleaned_csv, write_cleaned_csv
from trackmill.sources.warehouse import Draft, Snapshot
from trackmill.workspace import run_concurrently, compact_for_write, releasing_tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """The number of cleaned rows published by a refresh and the path of each output."""

    rows_processed: int
    outputs: dict[str, str]


def export_folder(location: str) -> str:
    """Return the path of the cleaned CSV export. The path is fixed because downstream tools read it."""
    return f"{location.rstrip('/')}/cleaned_csv"


def write_tracks(draft: Draft, tracks: DataFrame) -> DataFrame:
    """Write the tracks table, partitioned by release year because most reports filter on it."""
    return draft.replace("tracks", tracks_table(tracks), partition_by=["release_year"])


@releasing_tables()
def refresh(
    raw: DataFrame, location: str, date_format: str = ISO_DATE
) -> RefreshReport:
    """Clean a raw load and replace all outputs. The tables are published atomically once all are written.

    `date_format` is a Spark date pattern, or 'guess' to infer the pattern that matches the most rows.
    """
    return _publish(Draft(raw.sparkSession, location), clean_tracks(raw, date_format))


@releasing_tables()
def refresh_from_records(
    parsed: DataFrame, location: str, date_format: str = ISO_DATE
) -> RefreshReport:
    """Refresh from parsed CSV records. Records with more fields than their header go to `rejected_records`."""
    draft = Draft(parsed.sparkSession, location)
    cleaned, rejected = clean_parsed(parsed, date_format)
    draft.replace("rejected_records", compact_for_write(rejected))
    return _publish(draft, cleaned)


def refresh_from_files(
    files: DataFrame, location: str, date_format: str = ISO_DATE
) -> RefreshReport:
    """Parse a DataFrame of incoming CSV files and run `refresh_from_records`."""
    return refresh_from_records(deliveries.parse_files(files), location, date_format)


@releasing_tables()
def refresh_from_loads(
    loads: DataFrame, location: str, date_format: str = INFER_FORMAT
) -> RefreshReport:
    """Refresh from multiple source loads, cleaning each `load_id` independently and publishing them together."""
    return _publish(
        Draft(loads.sparkSession, location), clean_loads(loads, date_format)
    )


def _publish(draft: Draft, cleaned: DataFrame) -> RefreshReport:
    tracks = write_tracks(draft, cleaned)
    export_path = export_folder(draft.location)
    rows_processed, *_ = run_concurrently(
        draft.spark,
        tracks.count,
        lambda: draft.replace("artists", artists_table(tracks)),
        lambda: draft.replace("genres", genres_table(tracks)),
    )
    # The export is overwritten in place, so write it only after all table writes and checks succeed.
    draft.check_current()
    write_cleaned_csv(cleaned, export_path)
    draft.publish()
    outputs = {"cleaned_csv": export_path} | {
        name: draft.folders(name)[0] for name in draft.written
    }
    logger.info("Refreshed %d tracks into %s", rows_processed, outputs)
    return RefreshReport(rows_processed, outputs)


def reconcile(spark: SparkSession, location: str) -> DataFrame:
    """Read back the four outputs and return their counts. Consistent outputs have the same `tracks_covered`."""
    snapshot = Snapshot(spark, location)
    outputs = {"cleaned_csv": read_cleaned_csv(spark, export_folder(location))}
    outputs |= {name: snapshot.read(name) for name in ("tracks", "artists", "genres")}
    metrics = (
        table.selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"{len(table.columns)} AS column_count",
            f"coalesce(sum({'track_count' if 'track_count' in table.columns else 1}), 0) AS tracks_covered",
        )
        for name, table in outputs.items()
    )
    return reduce(DataFrame.union, metrics)
