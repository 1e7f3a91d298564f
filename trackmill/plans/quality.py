"""Data quality checks and cleaning audit reports for a load."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trackmill.functions.dates import parse_date
from trackmill.functions.features import LEVELS
from trackmill.functions.missing import is_sparse, missing_cells
from trackmill.functions.sql import quoted
from trackmill.operators.profiling import profile_rows
from trackmill.plans.cleaning import CleanedLoad
from trackmill.schema import TRACK_COLUMNS
from trackmill.workspace import run_concurrently, create_constant_table

# Valid value range for each column, with inclusive bounds.
VALID_RANGES = {
    "duration_ms": (0, float("inf")),
    "popularity": (0, 100),
    "danceability": (0, 1),
    "energy": (0, 1),
    "instrumentalness": (0, 1),
    "tempo": (50, 200),
}

_COLUMN_LEVEL_PAIRS = [
    (column, label)
    for column in ("popularity_tier", "energy_level")
    for label in LEVELS
]


def has_invalid_date() -> Column:
    """Check whether `release_date` is non-null but not a valid yyyy-MM-dd date."""
    return F.col("release_date").isNotNull() & parse_date("release_date").isNull()


def with_failed_rules(raw: DataFrame) -> DataFrame:
    """Add `failed_rules`, a comma-separated list of failed validation rules. A null alone fails no rule."""
    failures = {
        "sparse": is_sparse(TRACK_COLUMNS),
        "release_date": has_invalid_date(),
        **{
            name: ~F.col(name).between(*bounds) for name, bounds in VALID_RANGES.items()
        },
    }
    return raw.withColumn(
        "failed_rules",
        F.concat_ws(",", *(F.when(fails, rule) for rule, fails in failures.items())),
    )


def cleaning_audit(load: CleanedLoad) -> DataFrame:
    """Return audit metrics for each cleaning step, as rows of `step`, `column_name`, `metric` and `amount`."""
    spark = load.raw.sparkSession
    label_count_exprs = (
        f"count_if({column} = '{label}')" for column, label in _COLUMN_LEVEL_PAIRS
    )
    (
        raw_count,
        sparse_count,
        null_counts,
        (cleaned_count, null_date_count, *label_counts),
    ) = run_concurrently(
        spark,
        load.raw.count,
        _distinct_sparse_rows(load).count,
        lambda: _null_counts(load.kept),
        load.tracks.selectExpr(
            "count(*)", "count_if(release_date IS NULL)", *label_count_exprs
        ).first,
    )
    nonzero_null_counts = {
        column: count for column, count in null_counts.asDict().items() if count
    }
    rows = [
        ("load", "*", "rows", raw_count),
        ("deduplicate", "*", "rows_removed", raw_count - sparse_count - cleaned_count),
        ("drop_sparse", "*", "rows_removed", sparse_count),
        *(
            ("fill", column, "nulls_found", count)
            for column, count in nonzero_null_counts.items()
        ),
        *(
            ("fill", column, "median", fill)
            for column, fill in load.fills.items()
            if column in nonzero_null_counts
        ),
        ("types", "release_date", "nulls_left", null_date_count),
        (
            "derive",
            "*",
            "columns_added",
            len(load.tracks.columns) - len(load.raw.columns),
        ),
        *(
            ("derive", *level, count)
            for level, count in zip(_COLUMN_LEVEL_PAIRS, label_counts, strict=True)
        ),
        ("finish", "*", "rows", cleaned_count),
    ]
    return create_constant_table(
        spark, rows, "step string, column_name string, metric string, amount double"
    )


def fill_report(load: CleanedLoad) -> DataFrame:
    """Return the non-null count, null count and imputed value for each numeric column of the retained rows."""
    row_count = load.kept.count()
    null_counts = _null_counts(load.kept.select(*load.fills))
    rows = [
        (name, row_count - null_counts[name], null_counts[name], fill)
        for name, fill in load.fills.items()
    ]
    return create_constant_table(
        load.raw.sparkSession,
        rows,
        "column_name string, value_count bigint, missing_count bigint, fill_value double",
    )


def quality_report(load: CleanedLoad) -> DataFrame:
    """Profile the load before and after cleaning: rows, columns, missing cells, duplicate rows and date type."""
    # Cleaning has already deduplicated the raw rows, apart from the few sparse ones.
    distinct_count = (
        load.kept.unionByName(_distinct_sparse_rows(load))
        .selectExpr("count(*)")
        .scalar()
    )
    raw_profile = load.raw.agg(
        F.count("*").alias("row_count"),
        F.lit(len(load.raw.columns)).alias("column_count"),
        F.zeroifnull(F.sum(missing_cells(load.raw.columns))).alias("missing_cells"),
    ).withColumn("duplicate_rows", F.col("row_count") - distinct_count)

    def label_profile(stage: str, table: DataFrame, profile: DataFrame) -> DataFrame:
        date_type = F.lit(dict(table.dtypes)["release_date"]).alias("release_date_type")
        return profile.select(
            F.lit(stage).alias("stage"), *raw_profile.columns, date_type
        )

    return label_profile("raw", load.raw, raw_profile).union(
        label_profile("cleaned", load.tracks, profile_rows(load.tracks))
    )


def _distinct_sparse_rows(load: CleanedLoad) -> DataFrame:
    return load.raw.filter(is_sparse(load.raw.columns)).distinct()


def _null_counts(df: DataFrame) -> Row:
    return df.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in map(quoted, df.columns))
    ).first()
