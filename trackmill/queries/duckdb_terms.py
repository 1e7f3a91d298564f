"""SQL fragments for the DuckDB reference queries defined alongside the Spark queries.

The reference queries specify the expected results, favouring simplicity over scalability, and
share no logic with the Spark code. The tests run both and compare the results.
"""

# Track columns, grouped by type and role.
TRACK_COLUMNS = (
    "track_id track_name artist_name album_name release_date genre duration_ms popularity danceability energy"
    " key loudness mode instrumentalness tempo stream_count country explicit label"
).split()
TEXT_COLUMNS = "track_id track_name artist_name album_name release_date genre country label".split()
NUMERIC_COLUMNS = [name for name in TRACK_COLUMNS if name not in TEXT_COLUMNS]
AUDIO_FEATURES = "danceability energy loudness instrumentalness tempo".split()
PREDICTORS = [*AUDIO_FEATURES, "duration_min"]


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def to_decimal(expr: str) -> str:
    """Build SQL that casts a double to DECIMAL via its shortest string representation."""
    return f"({expr})::VARCHAR::DECIMAL(32, 18)"


def rounded_ratio(
    numerator: str, denominator: str, digits: int, to_even: bool = False
) -> str:
    """Build SQL that rounds a ratio of integers in integer arithmetic, half away from zero or half to even."""
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    adjusted_numerator = f"(2 * abs({numerator})::HUGEINT * {10**digits} + {divisor})"
    tie_correction = (
        f"({adjusted_numerator} % (4 * {divisor}) = 2 * {divisor})::INT"
        if to_even
        else "0"
    )
    return f"((sign({numerator}) * ({adjusted_numerator} // (2 * {divisor}) - {tie_correction}))::DOUBLE / {10**digits})"


def _to_scaled_integer(expr: str) -> str:
    return f"replace({to_decimal(expr)}::VARCHAR, '.', '')::HUGEINT"


def rounded(expr: str, digits: int, to_even: bool = False, divisor: int = 1) -> str:
    """Build SQL that rounds `expr / divisor` using exact decimal arithmetic."""
    return rounded_ratio(
        _to_scaled_integer(expr), str(divisor * 10**18), digits, to_even
    )


def mean(column: str, digits: int, to_even: bool = False) -> str:
    """Build SQL for a column's rounded mean using exact decimal arithmetic."""
    return rounded_ratio(
        f"sum({_to_scaled_integer(column)})",
        f"count({column})::HUGEINT * {10**18}",
        digits,
        to_even,
    )


def means(to_even: bool = False, **digits_by_column: int) -> str:
    return ", ".join(
        f"{mean(name, digits, to_even)} AS avg_{name}"
        for name, digits in digits_by_column.items()
    )


def pearson(a: str, b: str) -> str:
    """Build SQL for the Pearson correlation of two columns, or null if either is constant over the non-null pairs."""
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN min({a}) {non_null_filter} < max({a}) {non_null_filter} AND min({b}) {non_null_filter} < max({b}) {non_null_filter} THEN corr({a}, {b}) END"


def read_table(table_name: str) -> str:
    """Build SQL that reads a table of tracks, replacing NaN with null."""
    return f"""(SELECT * REPLACE ({expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", AUDIO_FEATURES)}) FROM {table_name})"""


def melt(source: str, columns: list[str], value_type: str = "DOUBLE") -> str:
    """Build SQL that unpivots `columns` into (`feature`, `value`) rows, keeping the source columns."""
    names = expand_template("'@'", columns)
    values = expand_template(f"@::{value_type}", columns)
    return f"(SELECT *, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM {source})"


def values_table(column: str, values: list[str]) -> str:
    """Build SQL for an inline table with a single string column."""
    return f"""(SELECT unnest([{expand_template("'@'", values)}]) AS {column})"""


def _level_case(
    column: str, lower_bound: float, low_max: float, medium_max: float, high_max: float
) -> str:
    return f"""CASE WHEN {column} <= {lower_bound} THEN NULL WHEN {column} <= {low_max} THEN 'Low'
        WHEN {column} <= {medium_max} THEN 'Medium' WHEN {column} <= {high_max} THEN 'High' END"""


def with_derived_columns(source: str) -> str:
    """Build SQL that adds the seven derived columns to the tracks in `source`."""
    return f"""(
        SELECT *, year(release_date)::INT AS release_year, month(release_date)::INT AS release_month,
            {rounded("duration_ms", 2, True, 60_000)} AS duration_min,
            {_level_case("popularity", -1, 33, 66, 100)} AS popularity_tier,
            {_level_case("energy", -0.01, 0.33, 0.66, 1)} AS energy_level,
            coalesce(danceability > 0.6, false) AS is_danceable,
            {rounded("stream_count", 2, True, 1_000_000)} AS stream_millions
        FROM {source})"""


def medians(source: str) -> str:
    """Build SQL for a single row with each numeric column's median, using exact decimal arithmetic."""
    middle_values_sum = f"{to_decimal('quantile_disc(@, 0.5)')} + {to_decimal('-quantile_disc(-@, 0.5)')}"
    return f"(SELECT {expand_template(f'(({middle_values_sum}) * 0.5)::VARCHAR::DOUBLE AS @', NUMERIC_COLUMNS)} FROM {source})"


def to_tracks_table(source: str) -> str:
    """Build SQL that projects `source`, which must include the derived columns, to the tracks table schema."""
    return f"""
        SELECT track_id, track_name, artist_name, album_name, release_date, release_year, release_month, genre,
            duration_ms, duration_min, popularity, popularity_tier, danceability,
            is_danceable::INT AS is_danceable, energy, energy_level, key, loudness, mode, instrumentalness,
            tempo, stream_count, stream_millions, country, explicit::INT AS explicit, label
        FROM {source}"""


def artists(source: str) -> str:
    """Build SQL that aggregates the tracks in `source` into the artists table."""
    return f"""(
        SELECT artist_name, count(*) AS track_count, {means(True, popularity=2, danceability=3, energy=3)},
            coalesce(sum(stream_count), 0)::BIGINT AS total_streams
        FROM {source} GROUP BY artist_name)"""


def first(n: int, order: str, source: str) -> str:
    """Build SQL for the top `n` rows by `order`, with the row number in a leading `place` column."""
    return f"SELECT (row_number() OVER (ORDER BY {order}))::INT AS place, * FROM {source} ORDER BY place LIMIT {n}"


NON_NULL_COUNT = f"({expand_template('(@ IS NOT NULL)::INT', TRACK_COLUMNS, ' + ')})"
PARSED_RELEASE_DATE = """CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
    THEN try_cast(release_date AS DATE) END"""
IMPUTED_TEXT_COLUMNS = expand_template(
    "coalesce(@, 'Unknown') AS @",
    [name for name in TEXT_COLUMNS if name != "release_date"],
)

RAW = read_table("raw_tracks")
UPDATES = read_table("track_updates")
STORED = read_table("catalogue_tracks")
CATALOGUE = with_derived_columns(STORED)
_GENRE_SIZES = "(SELECT genre, count(*) AS n FROM catalogue_tracks GROUP BY genre)"
LARGEST_GENRES = f"({first(5, 'n DESC, genre', _GENRE_SIZES)})"


def cleaned(source: str) -> str:
    """Build SQL that cleans the raw tracks in `source` and adds the derived columns."""
    measure_columns = [name for name in NUMERIC_COLUMNS if name != "explicit"]
    return with_derived_columns(f"""(
        WITH kept AS MATERIALIZED (SELECT DISTINCT {expand_template("@", TRACK_COLUMNS)} FROM {source} WHERE {NON_NULL_COUNT} >= 9),
            fills AS MATERIALIZED {medians("kept")}
        SELECT * REPLACE (
            {IMPUTED_TEXT_COLUMNS}, {PARSED_RELEASE_DATE} AS release_date,
            {expand_template("coalesce(@, (SELECT @ FROM fills)) AS @", measure_columns)},
            coalesce(explicit, (SELECT explicit FROM fills), 0) != 0 AS explicit)
        FROM kept)""")
