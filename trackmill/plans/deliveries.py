"""Validate and profile delivered CSV files before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions import csv_text
from trackmill.functions.sql import string_array_literal
from trackmill.operators.profiling import preview_rows
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources import deliveries
from trackmill.workspace import materialize


def header_check(files: DataFrame) -> DataFrame:
    """Return each header field with its column name and `status`, plus any track columns missing from the file.

    A field's status is 'empty', 'repeated', 'known' or 'unknown'. Missing columns are 'absent', with `field_no` 0.
    """
    expected_columns = string_array_literal(TRACK_COLUMNS)
    return deliveries.headers(files).selectExpr(
        "file_id",
        f"""inline(concat(
            transform(names, (name, i) -> named_struct(
                'field_no', i + 1, 'raw_name', raw_names[i], 'column_name', name,
                'status', CASE
                    WHEN name = '' THEN 'empty'
                    WHEN array_position(names, name) <= i THEN 'repeated'
                    WHEN array_contains({expected_columns}, name) THEN 'known'
                    ELSE 'unknown'
                END)),
            transform(array_except({expected_columns}, names), name -> named_struct(
                'field_no', 0, 'raw_name', string(NULL), 'column_name', name, 'status', 'absent'))
        ))""",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the non-null value count and narrowest compatible type for each file and header field."""
    fields = deliveries.headers(files).selectExpr(
        "file_id", "posexplode(names) AS (position, column_name)"
    )
    types = (
        deliveries.split_files_into_records(files)
        .filter("is_accepted")
        .selectExpr("file_id", "posexplode_outer(fields) AS (position, value)")
        .withColumn("value", csv_text.missing_as_null(F.col("value")))
        .groupBy(
            "file_id",
            "position",
            csv_text.infer_field_type(F.col("value")).alias("kind"),
        )
        .agg(F.count("value").alias("value_count"))
        .groupBy("file_id", "position")
        .agg(
            F.sum("value_count").alias("value_count"),
            csv_text.common_type("kind").alias("inferred_type"),
        )
    )
    return fields.join(types, ["file_id", "position"], "left").selectExpr(
        "file_id",
        "position + 1 AS field_no",
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "coalesce(inferred_type, 'empty') AS inferred_type",
    )


def preview_records(files: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last `n` accepted records of a load, ordered by file and record number.

    Records are counted without being shuffled. Only the first and last `n` files with accepted records
    are shuffled and parsed into typed columns.
    """
    counts = materialize(
        deliveries.count_accepted_records(files), "record-counts"
    ).filter("count > 0")
    head_and_tail = (
        counts.orderBy("file_id")
        .limit(n)
        .union(counts.orderBy(F.desc("file_id")).limit(n))
    )
    preview_files = files.filter(
        F.col("file_id").isin([row.file_id for row in head_and_tail.collect()])
    )
    records = deliveries.select_accepted_records(deliveries.parse_files(preview_files))
    record_count = counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    return preview_rows(records, ["file_id", "record_no"], n, record_count)
