"""Date functions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackmill.functions.sql import quoted

ISO_DATE = "yyyy-MM-dd"
MICROS_PER_DAY = 86_400_000_000


def parse_date(column: str, date_format: str = ISO_DATE) -> Column:
    """Parse a date that exactly matches `date_format`. Return null for invalid dates, including year 0."""
    date_text = F.col(quoted(column))
    if date_format == ISO_DATE:
        return F.when(
            date_text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), date_text.try_cast("date")
        )
    parsed = F.try_to_date(date_text, date_format)
    return F.when(F.year(parsed) >= 1, parsed)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )
