"""Column expressions that read the text fields of raw play and catalog rows.

All of them are built-in Spark expressions (regular-expression guards plus
``try_cast``), so they run inside whole-stage code generation and never raise
on bad input: text that does not have the expected form becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listener ids: digits only, leading zeros and surrounding spaces allowed.
USER_ID_PATTERN = r"^ *([0-9]+) *$"
# Play times: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS', optional fraction of up to 6 digits.
LISTEN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Decimal numbers as text: optional sign, digits with an optional fraction, surrounding spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
# Empty text or text of spaces only.
BLANK_PATTERN = r"^ *$"
# Whole numbers as text, surrounding spaces allowed.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_DIGITS = "0123456789"
# Shapes of readable play times once every digit is replaced by 'D'.
LISTEN_TIME_SHAPES = tuple(
    f"DDDD-DD-DD{sep}DD:DD:DD" + (f".{'D' * n}" if n else "")
    for sep in (" ", "T") for n in range(0, 7))


def _shape(c: Column) -> Column:
    """The text with every digit replaced by 'D' (a cheap character-class check)."""
    return F.translate(c, _DIGITS, "D" * len(_DIGITS))


def parse_user_id(c: str | Column) -> Column:
    """Listener id text to bigint; NULL unless the text is digits (spaces around allowed).

    Same rule as ``USER_ID_PATTERN``, checked without a regular expression:
    the text may hold only digits and spaces, and the trimmed text must cast.
    """
    c = _col(c)
    return F.when(F.translate(c, _DIGITS + " ", "") == "", F.trim(c).try_cast("bigint"))


def parse_listen_time(c: str | Column) -> Column:
    """Play time text to a timestamp (session zone, which the jobs pin to UTC).

    Only 'YYYY-MM-DD HH:MM:SS' with a space or 'T' and an optional fraction of
    up to six digits is read; the fraction is kept. Anything else, including
    impossible calendar values, gives NULL. The form is checked by the text's
    shape (``LISTEN_TIME_PATTERN`` as a set lookup), then cast.
    """
    c = _col(c)
    return F.when(_shape(c).isin(*LISTEN_TIME_SHAPES), c.try_cast("timestamp"))


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (spaces around allowed)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: str | Column) -> Column:
    """The number in decimal text as a double, NULL for any other text."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def integer_value(c: str | Column) -> Column:
    """The number in whole-number text as an int, NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def duration_ms_value(c: str | Column = "duration_ms") -> Column:
    """Track length in milliseconds under the job's rule.

    A missing or blank length counts as 0, a decimal number is read, and any
    other text ('n/a', '3:45') is NULL so that it drops out of sums.
    """
    c = _col(c)
    return (F.when(c.isNull() | c.rlike(BLANK_PATTERN), F.lit(0.0))
            .otherwise(decimal_value(c)))


def duration_seconds(c: str | Column = "duration_ms") -> Column:
    """Track length in seconds under the job's rule (missing or blank length is 0)."""
    return duration_ms_value(c) / F.lit(1000.0)


def duration_seconds_nullable(c: str | Column = "duration_ms") -> Column:
    """Track length in seconds under the notebook's rule: anything but a number is NULL."""
    return decimal_value(c) / F.lit(1000.0)


def header_names(c: str | Column = "header_line") -> Column:
    """The column names of a CSV header line, split on commas without trimming."""
    return F.split(_col(c), ",", -1)
