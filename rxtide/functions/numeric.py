"""Lenient and strict number parsing for text measures, and rounding helpers.

Landed claims carry every measure as text with dirt such as ``' 12 '``,
``'12.0'``, ``'1e3'``, ``'1,234'``, ``'$5'`` or ``'n/a'``. Plain, decimal and
exponent forms parse; everything else is NULL. Integers round half away from
zero (``'12.5'`` gives 13), which is what a cast through an exact decimal does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain, decimal or exponent number with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# What a BIGINT holds for certain, so it needs no exact decimal on the way.
SHORT_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}$"
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with leading and trailing white space removed."""
    return F.trim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def lenient_double(c) -> Column:
    """DOUBLE from number text; NULL for anything that is not a number."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def lenient_long(c) -> Column:
    """BIGINT from number text, rounding half away from zero; NULL otherwise."""
    t = trimmed(c)
    return (F.when(t.rlike(SHORT_INTEGER_PATTERN), t.try_cast("bigint"))
            .when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,0)").try_cast("bigint")))


def strict_int(c, what: str) -> Column:
    """INT from integer text; any other value fails the query that evaluates it."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "),
                               F.coalesce(_col(c).cast("string"), F.lit("NULL")))).cast("int"))


def round_half_away(c, scale: int) -> Column:
    """Round half away from zero (SQL ``round``)."""
    return F.round(_col(c), scale)


def round_half_even(c, scale: int) -> Column:
    """Round half to even (the rounding of Python and NumPy reports)."""
    return F.bround(_col(c), scale)
