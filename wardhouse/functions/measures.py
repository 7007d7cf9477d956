"""Measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(12,2)"
REVENUE_TYPE = "decimal(22,2)"


def percentage(numerator: str, denominator: str) -> Column:
    """Compute a percentage from two counts, rounded half up to two decimals.

    Returns null if `denominator` is 0.
    """
    unrounded = f"try_divide(CAST({numerator} AS decimal(19,0)) * 100, {denominator})"
    return expr(f"CAST(round({unrounded}, 2) AS decimal(5,2))")
