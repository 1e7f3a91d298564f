"""Column expressions for CSV parsing and type inference."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted

# Field values that are treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All repetitions are possessive, so fields of any length match without backtracking.
# A quote opens a quoted section only at the start of a field; elsewhere it is a literal character.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = (
    rf'(?:\A\x{{FEFF}})?+((?:[^"\r\n]++|(?<![^,\n\x{{FEFF}}]){_QUOTED}|"|\r(?!\n))++)'
)
_FIELD = rf",((?:{_QUOTED})?+[^,]*+)"
_OPEN_QUOTE = rf'\A(?:[^"]++|(?<![^,]){_QUOTED}|(?<=[^,])")*+"'

_INTEGER = r"\A *+[+-]?\d++ *+\z"
_WHOLE_NUMBER = r"\A *+[+-]?\d++(?:\.0*+)? *+\z"
_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_BOOLEAN = r"(?i)\A *+(?:true|false) *+\z"


def split_records(column: str) -> Column:
    """Split file content into non-empty records, header first, stripping the BOM and line terminators."""
    return F.regexp_extract_all(column, F.lit(_RECORD), 1)


def first_record(column: str) -> Column:
    """Return the header record, or null if the file has no records."""
    return F.nullif(F.regexp_extract(column, _RECORD, 1), F.lit(""))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, making it a multiline record."""
    return line.contains('"') & line.rlike(_OPEN_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, r'\A"|"\z', "")
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def missing_as_null(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace a field with null if it is empty or exactly matches one of `tokens`."""
    return F.when(~field.isin("", *tokens), field)


def parse_double(field: Column) -> Column:
    """Parse a decimal number as a double, ignoring surrounding spaces. Return null for invalid input."""
    return F.when(field.rlike(_DECIMAL), field.try_cast("double"))


def parse_bigint(field: Column) -> Column:
    """Parse an integral value such as '57', '57.0' or '5.7e1' as a bigint. Return null if invalid or out of range."""
    significant_digits = F.length(
        F.btrim(F.regexp_replace(field, "[eE].*|[^0-9]", ""), F.lit("0"))
    )
    fits_decimal = (significant_digits <= 19) & F.abs(field.try_cast("double")).between(
        1, 1e19
    )
    decimal_value = field.try_cast("decimal(38, 18)")
    return (
        F.when(
            field.rlike(_WHOLE_NUMBER),
            F.substring_index(field, ".", 1).try_cast("bigint"),
        )
        .when(~field.rlike(_DECIMAL), None)
        .when(significant_digits == 0, 0)
        .when(fits_decimal & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


def parse_boolean_as_int(field: Column) -> Column:
    """Parse 'true' as 1 and 'false' as 0, case-insensitively. Return null for any other value."""
    return F.when(field.rlike(_BOOLEAN), field.try_cast("boolean").cast("bigint"))


def infer_field_type(field: Column) -> Column:
    """Return the first matching type of 'bigint', 'double', 'boolean' and 'string', or null for a null field."""
    return (
        F.when(field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull(), "bigint")
        .when(field.rlike(_DECIMAL), "double")
        .when(field.rlike(_BOOLEAN), "boolean")
        .when(field.isNotNull(), "string")
    )


def common_type(column: str) -> Column:
    """Aggregate `infer_field_type` results into their common type, or 'empty' if there are no non-null values."""
    field_type = quoted(column)
    return F.expr(f"""
        CASE count({field_type})
            WHEN 0 THEN 'empty'
            WHEN count_if({field_type} = 'bigint') THEN 'bigint'
            WHEN count_if({field_type} IN ('bigint', 'double')) THEN 'double'
            WHEN count_if({field_type} = 'boolean') THEN 'boolean'
            ELSE 'string'
        END
    """)
