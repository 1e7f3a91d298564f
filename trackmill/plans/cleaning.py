"""Transform a raw load into cleaned tracks."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.dates import ISO_DATE, parse_date
from trackmill.functions.features import derived_columns
from trackmill.functions.missing import is_sparse
from trackmill.functions.sql import string_array_literal
from trackmill.operators import cleaning
from trackmill.operators.quantiles import quantiles
from trackmill.operators.series import melt
from trackmill.operators.skew import join_lookup
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.deliveries import rejected_records
from trackmill.workspace import materialize

# Categorical columns, including those encoded as numbers.
NOMINAL_COLUMNS = ("genre", "country", "label", "key", "mode")

# Sentinel for `date_format`: infer the format that parses the most dates in the load.
INFER_FORMAT = "guess"

# Candidate formats for inference; M and d are not zero-padded. Earlier formats win ties, so month-first is preferred.
DATE_FORMATS = (
    *(
        sep.join(order)
        for order in (("yyyy", "MM", "dd"), ("MM", "dd", "yyyy"), ("dd", "MM", "yyyy"))
        for sep in "-/."
    ),
    "yyyyMMdd",
    "MMddyyyy",
    "ddMMyyyy",
    *(
        sep.join(order)
        for order in (("yyyy", "M", "d"), ("M", "d", "yyyy"), ("d", "M", "yyyy"))
        for sep in "-/."
    ),
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM",
    "yyyy",
)


def coerce_types(tracks: DataFrame, date_format: str | Column = ISO_DATE) -> DataFrame:
    """Cast `release_date` to a date (null if unparseable) and `explicit` to a boolean (false if missing).

    If `date_format` is a column, it specifies one of the `DATE_FORMATS` for each row.
    """
    casts = {"release_date": _parse_release_date(date_format)}
    if "explicit" in tracks.columns:
        casts["explicit"] = F.expr("try_cast(explicit AS BOOLEAN) IS TRUE")
    return cleaning.mark_nominal(tracks.withColumns(casts), NOMINAL_COLUMNS)


def add_features(tracks: DataFrame) -> DataFrame:
    """Append the seven derived columns."""
    return tracks.withColumns(derived_columns())


def apply_row_cleaning(
    rows: DataFrame,
    fill_values: Mapping[str, float | None],
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Apply the row-level cleaning steps. They are stateless, so they also work on streaming DataFrames."""
    return (
        rows.transform(cleaning.fill_numbers, fill_values)
        .transform(cleaning.fill_text)
        .transform(coerce_types, date_format)
        .transform(add_features)
    )


@dataclass(frozen=True)
class CleanedLoad:
    """A load at each cleaning stage, for audits that compare the stages."""

    raw: DataFrame
    kept: DataFrame
    fills: Mapping[str, float | None]
    tracks: DataFrame


def clean_load(
    raw: DataFrame, date_format: str = ISO_DATE, rank_error: float | None = None
) -> CleanedLoad:
    """Drop duplicate and sparse rows, impute missing values, coerce types and derive features.

    Numeric columns are imputed with their median (exact unless `rank_error` is set) and string columns
    with 'Unknown'. Rows that become identical only after imputation are all retained. The deduplicated
    rows are materialized once, so the only full-row shuffle is not repeated for the medians or each output.
    """
    raw = raw.transform(cleaning.normalize_names).transform(cleaning.nan_as_null)
    deduplicated = raw.transform(cleaning.drop_sparse_rows).transform(
        cleaning.drop_duplicate_rows
    )
    valid_rows = materialize(deduplicated, "kept-rows")
    fill_values = cleaning.column_medians(valid_rows, rank_error)
    date_format = infer_date_format(raw) if date_format == INFER_FORMAT else date_format
    return CleanedLoad(
        raw,
        valid_rows,
        fill_values,
        apply_row_cleaning(valid_rows, fill_values, date_format),
    )


def clean_tracks(raw: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Return the cleaned tracks from `clean_load`: the raw columns followed by the derived columns."""
    return clean_load(raw, date_format).tracks


def clean_parsed(
    parsed: DataFrame, date_format: str = ISO_DATE
) -> tuple[DataFrame, DataFrame]:
    """Split parsed CSV records into cleaned tracks and rejected records. Rejected records include a `copies` count.

    Rejected and valid records are materialized in the same table, so the files are parsed
    only once and nothing is cached.
    """
    rejection_info = F.when(
        F.col("rejected_fields").isNotNull(),
        F.struct(*parsed.drop(*TRACK_COLUMNS).columns),
    )
    deduplicated = parsed.groupBy(*TRACK_COLUMNS, rejection_info.alias("rejected")).agg(
        F.count("*").alias("copies")
    )
    rows = materialize(
        deduplicated.withColumn(
            "is_kept", F.isnull("rejected") & ~is_sparse(TRACK_COLUMNS)
        ),
        "kept-rows",
    )
    valid_rows = rows.filter("is_kept").select(*TRACK_COLUMNS)
    if date_format == INFER_FORMAT:
        date_format = infer_date_format(
            rows.filter("rejected IS NULL"), weight="copies"
        )
    rejected = rows.filter("rejected IS NOT NULL").select("rejected.*", "copies")
    return apply_row_cleaning(
        valid_rows, cleaning.column_medians(valid_rows), date_format
    ), rejected_records(rejected)


def clean_loads(loads: DataFrame, date_format: str = INFER_FORMAT) -> DataFrame:
    """Clean each `load_id` independently, as `clean_tracks` would, in the same number of passes as a single load.

    Conventions vary by source, so medians and the date format are determined per load.
    """
    loads = cleaning.nan_as_null(loads.select("load_id", *TRACK_COLUMNS))
    valid_rows = materialize(
        loads.filter(~is_sparse(TRACK_COLUMNS)).distinct(), "kept-rows"
    )
    numeric_columns = cleaning.numeric_columns(valid_rows.drop("load_id"))
    medians = quantiles(
        melt(valid_rows, numeric_columns, by=["load_id"]),
        ["load_id", "feature_no"],
        {"median": 0.5},
    )
    fill_values = medians.groupBy("load_id").agg(
        F.expr("map_from_entries(collect_list((feature_no, median))) AS fills")
    )
    imputed = join_lookup(valid_rows, fill_values, ["load_id"], "left").withColumns(
        {
            name: F.expr(f"coalesce(double(`{name}`), fills[{index}])")
            for index, name in enumerate(numeric_columns)
        }
    )
    if date_format == INFER_FORMAT:
        imputed = join_lookup(
            imputed, infer_date_formats(loads, by=["load_id"]), ["load_id"]
        )
        date_format = F.col("date_format")
    return add_features(
        coerce_types(cleaning.fill_text(imputed), date_format).select(*TRACK_COLUMNS)
    )


def infer_date_formats(
    raw: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Infer the `date_format` that parses the most release dates per group. Each distinct string is tested once."""
    date_counts = raw.groupBy(*by, "release_date").agg(
        F.sum(weight or F.lit(1)).alias("rows")
    )
    match_counts = (
        F.sum(F.when(_parse_release_date(fmt).isNotNull(), F.col("rows")))
        for fmt in DATE_FORMATS
    )
    best_format = f"element_at({string_array_literal(DATE_FORMATS)}, int(coalesce(array_position(votes, array_max(votes)), 1)))"
    return (
        date_counts.groupBy(*by)
        .agg(F.array(*match_counts).alias("votes"))
        .selectExpr(*by, f"{best_format} AS date_format")
    )


def infer_date_format(raw: DataFrame, weight: str | None = None) -> str:
    """Infer the format that parses the most release dates across the entire load."""
    return infer_date_formats(raw, weight=weight).first().date_format


def parse_inferred_dates(raw: DataFrame) -> DataFrame:
    """Return each track's raw date string, the load's inferred format and the parsed date (null on mismatch)."""
    date_format = infer_date_format(raw)
    return raw.select(
        "track_id",
        F.col("release_date").alias("release_date_text"),
        F.lit(date_format).alias("date_format"),
        _parse_release_date(date_format).alias("release_date"),
    )


def _parse_release_date(date_format: str | Column) -> Column:
    """Parse `release_date`. For formats in `DATE_FORMATS`, the string must match the pattern exactly."""
    if isinstance(date_format, Column):
        return F.coalesce(
            *(
                F.when(date_format == fmt, _parse_release_date(fmt))
                for fmt in DATE_FORMATS
            )
        )
    if date_format == ISO_DATE or date_format not in DATE_FORMATS:
        return parse_date("release_date", date_format)
    digit_patterns = {1: "[1-9][0-9]?", 2: "[0-9]{2}", 4: "[0-9]{4}"}
    pattern = re.sub(
        r"([A-Za-z])\1*",
        lambda match: digit_patterns[len(match[0])],
        re.escape(date_format),
    )
    return F.when(
        F.col("release_date").rlike(rf"\A{pattern}\z"),
        parse_date("release_date", date_format),
    )
