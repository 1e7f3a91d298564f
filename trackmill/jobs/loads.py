"""Ingestion jobs that parse a new load, quarantine invalid rows and clean the data."""

from pyspark.sql import DataFrame

from trackmill.jobs.refresh import export_folder
from trackmill.plans import quality
from trackmill.plans.cleaning import clean_load
from trackmill.sources import deliveries
from trackmill.sources.csv_files import write_cleaned_csv
from trackmill.sources.warehouse import Snapshot, publish
from trackmill.workspace import run_concurrently, compact_for_write


def load_files(files: DataFrame, location: str) -> Snapshot:
    """Parse incoming CSV files and publish the `raw_tracks` and `rejected_records` tables."""
    return publish(
        location,
        raw_tracks=deliveries.select_accepted_records(deliveries.parse_files(files)),
        rejected_records=compact_for_write(deliveries.find_overlong_records(files)),
    )


def validate_load(raw: DataFrame, location: str) -> Snapshot:
    """Split a load into `passed` and `quarantine` tables. Quarantined rows include their `failed_rules`."""
    validated = quality.with_failed_rules(raw)
    return publish(
        location,
        passed=validated.filter("failed_rules = ''").drop("failed_rules"),
        quarantine=compact_for_write(validated.filter("failed_rules != ''")),
    )


def clean_and_audit(raw: DataFrame, location: str) -> DataFrame:
    """Clean a load, overwrite the CSV export and return an audit of each cleaning step."""
    cleaned_load = clean_load(raw)
    audit, _ = run_concurrently(
        raw.sparkSession,
        lambda: quality.cleaning_audit(cleaned_load),
        lambda: write_cleaned_csv(cleaned_load.tracks, export_folder(location)),
    )
    return audit


def clean_with_approx_medians(
    raw: DataFrame, location: str, rank_error: float = 0.001
) -> DataFrame:
    """Publish `cleaned_tracks`, imputed with approximate medians to reduce scans, and return the imputation report."""
    cleaned_load = clean_load(raw, rank_error=rank_error)
    publish(location, cleaned_tracks=cleaned_load.tracks)
    return quality.fill_report(cleaned_load)
