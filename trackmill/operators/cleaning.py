"""Data cleaning steps. Each takes and returns a DataFrame, so they can be chained with `transform`."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from trackmill.functions.missing import is_sparse
from trackmill.functions.sql import double_literal, quoted, text_literal
from trackmill.functions.text import normalize_name
from trackmill.operators.quantiles import column_quantiles
from trackmill.schema import UNKNOWN


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding categorical codes marked by `mark_nominal`."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and not field.metadata.get("nominal")
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def mark_nominal(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark `columns` as categorical, with no meaningful mean or median. Missing columns are ignored."""
    for name in columns:
        if name in df.columns:
            df = df.withMetadata(name, {"nominal": True})
    return df


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename columns to lowercase with underscores. Raises ValueError if a new name is empty or duplicated."""
    names = [normalize_name(header) for header in df.columns]
    counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(df.columns, names, strict=True)
        if not name or counts[name] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"These headers give an empty or repeated column name: {invalid_headers}"
        )
    return df.toDF(*names)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns. Each task deduplicates its own partition before the shuffle."""
    return df.distinct()


def drop_sparse_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which fewer than half of the columns (rounded down) are populated."""
    return df.filter(~is_sparse(df.columns))


def column_medians(
    df: DataFrame, rank_error: float | None = None
) -> dict[str, float | None]:
    """Return each numeric column's median, or None if it has no values. Exact unless `rank_error` is given."""
    columns = numeric_columns(df)
    if not columns:
        return {}
    median_rows = column_quantiles(
        df, columns, {"median": 0.5}, rank_error=rank_error
    ).collect()
    return dict.fromkeys(columns) | {row.feature: row.median for row in median_rows}


def fill_numbers(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls with the per-column values in `fills`, casting to double because they may be fractional."""

    def build_fill_expr(name: str, fill: float | None) -> str:
        return f"coalesce(double({quoted(name)}), {'NULL' if fill is None else double_literal(fill)})"

    return df.withColumns(
        {name: F.expr(build_fill_expr(name, fill)) for name, fill in fills.items()}
    )


def fill_medians(df: DataFrame) -> DataFrame:
    """Fill nulls in every numeric column with its exact median."""
    return fill_numbers(df, column_medians(df))


def fill_text(df: DataFrame, fill: str = UNKNOWN) -> DataFrame:
    """Fill nulls in every string column with `fill`."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce({quoted(name)}, {text_literal(fill)})")
            for name in text_columns(df)
        }
    )
