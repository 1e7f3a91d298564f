"""CSV I/O for raw loads and cleaned track exports. Supports any file size but only a limited number of layouts."""

import csv
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackmill.functions import csv_text
from trackmill.functions.features import LEVELS
from trackmill.functions.sql import text_literal
from trackmill.functions.text import normalize_name
from trackmill.schema import CLEANED_TRACKS, TRACK_COLUMNS
from trackmill.sources.deliveries import cast_track_columns

# Standard CSV: a header row, quotes escaped by doubling, backslashes and surrounding whitespace preserved.
# charToEscapeQuoteEscaping defaults to NUL, which would make the reader drop NUL characters from the data.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MAX_LAYOUTS = 64


def parse_raw_csv(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = csv_text.MISSING_TOKENS,
) -> DataFrame:
    """Parse all raw records with their `file_name`, for use with `select_accepted_records` and `rejected_records`.

    Each file is parsed using its own header. Unknown columns are ignored and missing columns are null.
    """
    raw = _read_as_strings(spark, path)
    cells = F.array(
        *(
            name if name in raw.columns else F.lit(None).cast("string")
            for name in TRACK_COLUMNS
        )
    )
    return cast_track_columns(
        raw.select("`csv record`.*", cells.alias("cells")), missing_tokens
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = csv_text.MISSING_TOKENS,
) -> DataFrame:
    """Return the 19 typed track columns from `parse_raw_csv`. A record with extra fields fails the job."""
    parsed = parse_raw_csv(spark, path, missing_tokens)
    return parsed.filter(
        _assert_record_fits_header(F.struct("file_name", "rejected_fields"))
    ).select(*TRACK_COLUMNS)


def read_csv_with_inferred_schema(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = csv_text.MISSING_TOKENS,
) -> DataFrame:
    """Read arbitrary CSV data, inferring each column's narrowest type. A record with extra fields fails the job."""
    raw = (
        _read_as_strings(spark, path)
        .filter(_assert_record_fits_header(F.col("csv record")))
        .drop("csv record")
    )
    columns = {
        name: csv_text.missing_as_null(F.col(name), missing_tokens)
        for name in raw.columns
    }
    field_types = raw.withColumns(
        {name: csv_text.infer_field_type(column) for name, column in columns.items()}
    )
    types = dict(
        zip(
            columns,
            field_types.agg(*map(csv_text.common_type, columns)).first(),
            strict=True,
        )
    )
    return raw.withColumns(
        {
            name: column.cast("double" if types[name] == "empty" else types[name])
            for name, column in columns.items()
        }
    )


def write_cleaned_csv(tracks: DataFrame, path: str) -> None:
    """Write the tracks as CSV files with headers, overwriting `path`."""
    tracks.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_cleaned_csv(
    spark: SparkSession, path: str, schema: StructType = CLEANED_TRACKS
) -> DataFrame:
    """Read an export using `schema`. Empty strings, and tiers or levels other than Low/Medium/High, become null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True
    )
    tracks = reader.options(mode="FAILFAST", enforceSchema=False).csv(path)
    return tracks.withColumns(
        {
            name: F.when(F.col(name).isin(*LEVELS), F.col(name))
            for name in ("popularity_tier", "energy_level")
        }
    )


def _read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings with normalized column names.

    An extra `csv record` struct holds the `file_name` and any `rejected_fields`.

    An initial parallel line scan finds each file's header and detects multiline fields.
    Only files with multiline fields must be read by a single task.
    """
    line = F.col("value")
    # IDs increase within a task, and a single task reads a file's first block from the start.
    lines = spark.read.text(path).select(
        line, "_metadata.*", F.monotonically_increasing_id().alias("serial")
    )
    files = (
        lines.filter(F.trim(line) != "")
        .groupBy("file_path")
        .agg(
            F.min_by(
                line, F.when(F.col("file_block_start") == 0, F.col("serial"))
            ).alias("header"),
            F.bool_or(csv_text.ends_inside_quotes(line)).alias("multi_line"),
        )
    )
    layouts = (
        files.groupBy("header", "multi_line")
        .agg(F.collect_list("file_path"))
        .take(MAX_LAYOUTS + 1)
    )
    if not 1 <= len(layouts) <= MAX_LAYOUTS:
        raise ValueError(
            f"{path} must hold from 1 to {MAX_LAYOUTS} kinds of header. Read more as deliveries."
        )
    layout_dfs = (_read_layout(spark, path, *layout) for layout in sorted(layouts))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layout_dfs)


def _read_layout(
    spark: SparkSession, path: str, header: str, multi_line: bool, files: list[str]
) -> DataFrame:
    try:
        (raw_names,) = csv.reader([header], strict=True)
    except csv.Error as error:
        raise ValueError(
            f"The header of {files[0]} is not one line of CSV. Read the file as a delivery."
        ) from error
    fields = {}
    for position, raw_name in enumerate(raw_names):
        name = normalize_name(raw_name) or f"c{position}"
        fields[f"{name}_{position}" if name in fields else name] = f"field{position}"
    # Spark populates the corrupt record column only when a record has too few or too many fields.
    ddl = ", ".join(
        [
            *(f"field{position} string" for position in range(len(raw_names))),
            "misfit string",
        ]
    )
    rows = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, columnNameOfCorruptRecord="misfit"
    ).csv(path, ddl)
    layout_rows = rows.filter(
        f"_metadata.file_path IN ({', '.join(map(text_literal, files))})"
    )
    # The generator forces all fields to be parsed. With column pruning, Spark would miss malformed records.
    parsed = layout_rows.selectExpr("_metadata.file_name", "inline(array(struct(*)))")
    malformed = csv_text.split_fields(F.btrim("misfit", F.lit("\r\n")))
    record = F.struct(
        "file_name",
        F.when(F.size(malformed) > len(raw_names), malformed).alias("rejected_fields"),
    )
    return parsed.select(
        record.alias("csv record"),
        *(F.col(field).alias(name) for name, field in fields.items()),
    )


def _assert_record_fits_header(record: Column) -> Column:
    fields = record["rejected_fields"]
    error_message = F.concat(
        record["file_name"],
        F.lit(" has more fields than its header in "),
        fields.cast("string"),
    )
    return F.when(fields.isNull(), True).otherwise(F.raise_error(error_message))
