"""Parsing numbers out of listing text.

Prices, percentages and counts arrive as text such as ``₹1,39,900`` or ``64%``.
``numeric_text`` deletes every character but ASCII digits and dots and keeps the
rest only when it is a plain unsigned number; the decimal and integer parsers
then cast it.  Ratings are cast leniently instead: the trimmed text must already
be a number.  All functions are pure Column expressions (no UDFs), never raise,
and give NULL for NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What is left after stripping must be digits, optionally a dot and more digits.
CLEAN_NUMBER = r"^([0-9]+(?:\.[0-9]+)?)$"
# The same, capturing only the digits before the dot.
CLEAN_WHOLE = r"^([0-9]+)(?:\.[0-9]+)?$"
# A decimal literal with optional surrounding white space: sign, digits, fraction, exponent.
PADDED_DECIMAL = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(c: Column, pattern: str) -> Column:
    """The pattern's first group, or NULL when it does not match (or ``c`` is NULL)."""
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def numeric_text(c: str | Column) -> Column:
    """The digits-and-dot remainder of ``c`` when it is a clean number, else NULL."""
    return _extract(F.regexp_replace(_col(c), r"[^0-9.]", ""), CLEAN_NUMBER)


def parse_decimal_text(c: str | Column, data_type: str = "decimal(18,2)") -> Column:
    """Symbols deleted, then cast to ``data_type`` (half-up rounding, NULL on overflow)."""
    return numeric_text(c).try_cast(data_type)


def parse_int_text(c: str | Column, data_type: str = "int") -> Column:
    """Symbols deleted, then the digits before the dot as an integer; NULL on overflow."""
    return _extract(F.regexp_replace(_col(c), r"[^0-9.]", ""), CLEAN_WHOLE).try_cast(data_type)


# A literal whose digits are all zeros, whatever its exponent.
ZERO_LITERAL = r"^[+-]?0+(\.0+)?([eE][+-]?[0-9]+)?$"


def lenient_decimal(c: str | Column, data_type: str = "decimal(9,6)") -> Column:
    """Trimmed text cast to ``data_type`` if it is a decimal literal, else NULL.

    An all-zero literal is 0 whatever its exponent (Spark's cast reports
    ``0e40`` as an overflow).
    """
    literal = _extract(_col(c), PADDED_DECIMAL)
    return F.when(literal.rlike(ZERO_LITERAL), F.lit(0).cast(data_type)).otherwise(literal.try_cast(data_type))
