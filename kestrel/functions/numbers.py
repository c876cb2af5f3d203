"""Strict text-to-number parsing as Column expressions.

Spark's casts are lenient: they trim white space and accept forms such as
``1e5``, ``NaN`` or ``1.5d``. The typed tables of this library accept only
plain decimal text, so every cast is guarded by a full-match pattern first and
anything else becomes null (or fails the job, for required fields).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign, then digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional sign and digits (range not checked)."""
    return _col(c).rlike(INTEGER_TEXT)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number."""
    return _col(c).rlike(DECIMAL_TEXT)


def to_long(c: Column | str) -> Column:
    """Decimal integer text to bigint; anything else, or a value beyond 64 bits, is null."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def to_int(c: Column | str) -> Column:
    """Decimal integer text to int; anything else, or a value beyond 32 bits, is null."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def to_double(c: Column | str) -> Column:
    """Plain decimal text to double; ``4`` is 4.0, anything else is null."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def required(value: Column, source: Column, message: str) -> Column:
    """``value``, or a job failure naming ``source`` when ``value`` is null.

    Raising through ``raise_error`` makes the failure independent of the
    session's ANSI setting.
    """
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(source.cast("string"), F.lit("null"))))
    )
