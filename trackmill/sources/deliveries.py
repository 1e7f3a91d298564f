"""Parsing of delivered CSV files, stored one per row in a table with `file_id` and `csv_text` columns.

Column names and order vary by sender, so each file is parsed using its own header, which Spark's
CSV source does not support. Fields may be double-quoted and span lines. Empty lines are
skipped, short records are padded, and records with more fields than their header are rejected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from trackmill.functions import csv_text
from trackmill.functions.sql import string_array_literal
from trackmill.functions.text import normalized_name
from trackmill.schema import RAW_TRACKS, TRACK_COLUMNS
from trackmill.workspace import has_large_input

RECORDS_PER_SLICE = 500
LARGE_FILE_BYTES = 16 * 2**20


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 files (up to 2 GB each), one row per file. `file_id` is a hash of the path."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "xxhash64(path) AS file_id",
            "_metadata.file_name AS file_name",
            "modificationTime AS received_at",
            "string(content) AS csv_text",
        )
    )


def headers(files: DataFrame) -> DataFrame:
    """Return each file's original header fields (`raw_names`) and normalized column names (`names`)."""
    fields = F.coalesce(csv_text.split_fields(F.col("header")), F.array())
    return (
        files.select("file_id", csv_text.first_record("csv_text").alias("header"))
        .select("file_id", fields.alias("raw_names"))
        .withColumn("names", F.transform("raw_names", normalized_name))
    )


def split_files_into_records(files: DataFrame) -> DataFrame:
    """Return one row per record with `file_id`, 1-based `record_no`, string `fields` and `is_accepted`.

    `positions` holds the 0-based index of the first field matching each track column, or -1 if absent.
    Large files are split into slices of records and repartitioned before field parsing to spread
    the work across all tasks. Other files are parsed without a shuffle, unless the total input
    is too small to provide enough parallelism that way.
    """
    if has_large_input(files):
        is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
        slices = _slices(files.filter(is_large)).repartition("file_id", "slice_no")
        slices = slices.union(_slices(files.filter(~is_large)))
    else:
        slices = _slices(files).repartition("file_id", "slice_no")
    names = F.transform(csv_text.split_fields(F.col("header")), normalized_name)
    positions = f"transform({string_array_literal(TRACK_COLUMNS)}, name -> int(array_position(names, name)) - 1)"
    return (
        slices.withColumn("names", names)
        .withColumns({"width": F.size("names"), "positions": F.expr(positions)})
        .select(
            "*",
            F.posexplode(F.transform("records", csv_text.split_fields)).alias(
                "offset", "fields"
            ),
        )
        .selectExpr(
            "file_id",
            _record_number_expr(),
            "fields",
            "positions",
            "size(fields) <= width AS is_accepted",
        )
    )


def count_accepted_records(files: DataFrame) -> DataFrame:
    """Return the `count` of records with no extra fields in each file, without a shuffle."""
    field_counts = F.transform(
        csv_text.split_records("csv_text"),
        lambda record: F.size(csv_text.split_fields(record)),
    )
    return files.select("file_id", field_counts.alias("widths")).selectExpr(
        "file_id",
        "greatest(size(filter(widths, width -> width <= widths[0])) - 1, 0) AS count",
    )


def cast_track_columns(
    rows: DataFrame, missing_tokens: Sequence[str] = csv_text.MISSING_TOKENS
) -> DataFrame:
    """Replace the `cells` string array with the 19 typed track columns. Unparseable values become null.

    Each parser runs over an array because per-column expressions generate a method too large for the JVM to compile.
    """
    raw = (
        rows.withColumn(
            "cells",
            F.transform(
                "cells", lambda cell: csv_text.missing_as_null(cell, missing_tokens)
            ),
        )
        .selectExpr(
            "*", *(f"cells[{i}] AS `{name}`" for i, name in enumerate(TRACK_COLUMNS))
        )
        .drop("cells")
    )
    long_columns = [field.name for field in RAW_TRACKS if field.dataType == LongType()]
    double_columns = [
        field.name for field in RAW_TRACKS if field.dataType == DoubleType()
    ]
    parsed_arrays = {
        "wholes": F.transform(F.array(*long_columns), csv_text.parse_bigint),
        "decimals": F.transform(F.array(*double_columns), csv_text.parse_double),
    }
    numeric_exprs = {
        name: F.expr(f"wholes[{i}]") for i, name in enumerate(long_columns)
    }
    numeric_exprs |= {
        name: F.expr(f"decimals[{i}]") for i, name in enumerate(double_columns)
    }
    numeric_exprs["explicit"] = F.coalesce(
        numeric_exprs["explicit"], csv_text.parse_boolean_as_int(F.col("explicit"))
    )
    return (
        raw.withColumns(parsed_arrays).withColumns(numeric_exprs).drop(*parsed_arrays)
    )


def parse_files(
    files: DataFrame, missing_tokens: Sequence[str] = csv_text.MISSING_TOKENS
) -> DataFrame:
    """Parse all records into typed columns, for use with `select_accepted_records` and `rejected_records`."""
    records = split_files_into_records(files).selectExpr(
        "file_id",
        "record_no",
        "IF(is_accepted, NULL, fields) AS rejected_fields",
        "transform(positions, position -> get(fields, position)) AS cells",
    )
    return cast_track_columns(records, missing_tokens)


def select_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the source metadata and 19 track columns of records with no extra fields."""
    return parsed.filter("rejected_fields IS NULL").drop("rejected_fields")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the source metadata and raw `fields` of records with more fields than their header."""
    rejected = parsed.filter("rejected_fields IS NOT NULL").drop(*TRACK_COLUMNS)
    return rejected.withColumnRenamed("rejected_fields", "fields")


def find_overlong_records(files: DataFrame) -> DataFrame:
    """Find the same rows as `rejected_records` in a separate lightweight scan, to avoid persisting parsed data.

    Requires no shuffle or casting, and splits a record only if it has enough commas to contain extra fields.
    """
    comma_count = F.octet_length("record") - F.octet_length(
        F.replace("record", F.lit(","))
    )
    return (
        _slices(files)
        .withColumn("width", F.size(csv_text.split_fields(F.col("header"))))
        .selectExpr(
            "file_id", "slice_no", "width", "posexplode(records) AS (offset, record)"
        )
        .filter(comma_count >= F.col("width"))
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .filter("size(fields) > width")
        .selectExpr("file_id", _record_number_expr(), "fields")
    )


def _record_number_expr() -> str:
    return f"slice_no * {RECORDS_PER_SLICE}L + offset + 1 AS record_no"


def _slices(files: DataFrame) -> DataFrame:
    starts_expr = f"sequence(2, greatest(size(lines), 2), {RECORDS_PER_SLICE})"
    slices_expr = (
        f"transform({starts_expr}, start -> slice(lines, start, {RECORDS_PER_SLICE}))"
    )
    return (
        files.select("file_id", csv_text.split_records("csv_text").alias("lines"))
        # Extract the header first. Doing so in the same select as posexplode would copy all lines into every slice.
        .withColumn("header", F.get("lines", 0)).selectExpr(
            "file_id", "header", f"posexplode({slices_expr}) AS (slice_no, records)"
        )
    )
