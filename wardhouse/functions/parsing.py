"""Strict string parsers that return null on invalid input instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, try_to_date

MAX_PRECISION = 38

_MANTISSA = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _MANTISSA + r" *+\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE]([+-]?[0-9]++) *+\z"
_ZERO_MANTISSA = r"^[^1-9eE]*+[eE]"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_number(column: str, precision: int = MAX_PRECISION, scale: int = 0) -> Column:
    """Parse an ASCII decimal with optional sign, fraction, exponent and surrounding spaces.

    Values are rounded half away from zero. Returns null for invalid input and for values that
    overflow the precision.
    """
    # Casting expands the exponent digit by digit, so a single `1e-999999999` would stall the task.
    exponent = f"try_cast(regexp_extract({column}, r'{_SCIENTIFIC_NUMBER}') AS double)"
    max_exponent = f"(length({column}) + {MAX_PRECISION})"
    return expr(f"""try_cast(
            CASE WHEN {column} RLIKE r'{_PLAIN_NUMBER}' THEN {column}
                 WHEN {exponent} IS NULL THEN NULL
                 WHEN {column} RLIKE r'{_ZERO_MANTISSA}' OR {exponent} < -{max_exponent} THEN '0'
                 WHEN {exponent} <= {max_exponent} THEN {column}
            END AS decimal({precision},{scale}))""")


def parse_date(column: str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid year-month-day date, falling back to the first match in `other_formats`.

    The regex is needed because a plain cast also accepts a year alone, padding and trailing text.
    """
    parsed = expr(
        f"CASE WHEN {column} RLIKE r'{_DATE_PATTERN}' THEN try_cast({column} AS date) END"
    )
    for date_format in other_formats:
        parsed = coalesce(parsed, try_to_date(column, date_format))
    return parsed
