"""Queries on the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.jobs.loads import load_files
from trackmill.plans import deliveries
from trackmill.queries import duckdb_terms as duck
from trackmill.sources.tables import read_table
from trackmill.workspace import create_scratch_folder

_LINES_CTE = r"""
    lines AS (
        SELECT file_id, line_no - 1 AS record_no,
            list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            ) AS fields
        FROM track_files,
            unnest(regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'))
                WITH ORDINALITY AS split(line, line_no)),
    headers AS (
        SELECT file_id, fields AS raw_names, list_transform(fields, lambda field: regexp_replace(
            regexp_replace(lower(regexp_replace(field, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g'),
            '[^a-z0-9_]', '', 'g')) AS names
        FROM lines WHERE record_no = 0),
    accepted AS (
        SELECT file_id, record_no, names, list_transform(fields, lambda field: CASE WHEN field NOT IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan',
            '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN field END) AS fields
        FROM lines JOIN headers USING (file_id) WHERE record_no > 0 AND len(fields) <= len(names))
"""
_NUMBER_PATTERN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _cast_column_sql(name: str) -> str:
    numeric_expr = f"CASE WHEN regexp_full_match(trim({name}), {_NUMBER_PATTERN}) THEN trim({name}) END"
    integer_expr = f"CASE WHEN ({numeric_expr})::DOUBLE % 1 = 0 THEN try_cast({numeric_expr} AS BIGINT) END"
    if name == "explicit":
        return f"CASE lower(trim(explicit)) WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE {integer_expr} END AS explicit"
    return (
        name
        if name in duck.TEXT_COLUMNS
        else f"{f'({numeric_expr})::DOUBLE' if name in duck.AUDIO_FEATURES else integer_expr} AS {name}"
    )


def read_track_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each delivered file into typed tracks using its own header, rejecting records with too many fields."""
    output_path = output_dir or create_scratch_folder(spark, "load")
    return load_files(read_table(spark, data_dir, "track_files"), output_path).read(
        "raw_tracks"
    )


READ_TRACK_FILES_SQL = f"""
    WITH {_LINES_CTE}
    SELECT file_id, record_no, {", ".join(map(_cast_column_sql, duck.TRACK_COLUMNS))}
    FROM (SELECT file_id, record_no, {duck.expand_template("fields[list_position(names, '@')] AS @", duck.TRACK_COLUMNS)} FROM accepted)
"""
RECORD_COUNTS_SQL = f"WITH {_LINES_CTE} SELECT file_id, max(record_no) AS record_count FROM lines GROUP BY file_id"


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the expected track columns to detect upstream schema drift."""
    return deliveries.header_check(read_table(spark, data_dir, "track_files"))


HEADER_CHECK_SQL = f"""
    WITH {_LINES_CTE}, expected AS {duck.values_table("name", duck.TRACK_COLUMNS)}
    SELECT file_id, field_no::INT AS field_no, raw_names[field_no] AS raw_name, column_name,
        CASE WHEN column_name = '' THEN 'empty'
            WHEN list_position(names, column_name) < field_no THEN 'repeated'
            WHEN column_name IN (FROM expected) THEN 'known' ELSE 'unknown' END AS status
    FROM headers, unnest(names) WITH ORDINALITY AS field(column_name, field_no)
    UNION ALL
    SELECT file_id, 0, NULL, name, 'absent'
    FROM track_files LEFT JOIN headers USING (file_id), expected WHERE NOT coalesce(list_contains(names, name), false)
"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to help detect type mismatches."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "track_files"))


INFER_COLUMN_TYPES_SQL = f"""
    WITH {_LINES_CTE},
    cells AS (
        SELECT file_id, field_no, trim(field) AS value
        FROM accepted, unnest(fields) WITH ORDINALITY AS cell(field, field_no)),
    named AS (
        SELECT file_id, field_no, column_name
        FROM headers, unnest(names) WITH ORDINALITY AS field(column_name, field_no))
    SELECT file_id, field_no::INT AS field_no, column_name, count(value) AS value_count,
        CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+'))
                AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, {_NUMBER_PATTERN})) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
    FROM named LEFT JOIN cells USING (file_id, field_no) GROUP BY file_id, field_no, column_name
"""


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five delivered records, for inspection before cleaning."""
    return deliveries.preview_records(read_table(spark, data_dir, "track_files"))


PREVIEW_RECORDS_SQL = f"""
    WITH records AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY file_id, record_no) - 1 AS row_no, * FROM ({READ_TRACK_FILES_SQL}))
    (SELECT 'head' AS side, * FROM records ORDER BY row_no LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM records ORDER BY row_no DESC LIMIT 5)
"""
