"""Validation and deduplication for the update feed, where each message is a full new version of a track."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.missing import is_sparse
from trackmill.operators.cleaning import fill_text
from trackmill.operators.versions import get_latest_versions
from trackmill.plans.cleaning import coerce_types
from trackmill.schema import TRACK_COLUMNS

# Versions are ordered by event time, regardless of arrival order; `update_id` breaks ties.
VERSION_ORDER = ("changed_at", "update_id")


def is_rejected() -> Column:
    """Check whether a message has a null `track_id` or too many missing values."""
    return F.col("track_id").isNull() | is_sparse(TRACK_COLUMNS)


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the rejected messages, deduplicated."""
    return updates.filter(is_rejected()).distinct()


def latest_accepted_updates(updates: DataFrame) -> DataFrame:
    """Return the latest accepted version of each track, without cleaning its values."""
    accepted = updates.filter(~is_rejected()).selectExpr(
        "update_id", "changed_at", *TRACK_COLUMNS
    )
    return get_latest_versions(accepted, "track_id", VERSION_ORDER)


def to_catalogue_schema(versions: DataFrame) -> DataFrame:
    """Convert versions to the stored catalogue schema: fill missing text and cast the date and flag columns."""
    return versions.transform(fill_text).transform(coerce_types)
