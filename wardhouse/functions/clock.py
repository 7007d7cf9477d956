"""Date and time helpers: UTC dates, minute truncation and integer date keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def truncate_to_minute(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of the minute."""
    return expr(f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 60) * 60)")


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return expr(
        f"date_from_unix_date(floor(unix_seconds({timestamp_col}) / (24 * 60 * 60)))"
    )


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def year_and_month(date_col: str) -> tuple[Column, Column]:
    """Extract `year` and `month` grouping columns from a date."""
    return expr(f"year({date_col}) AS year"), expr(f"month({date_col}) AS month")
