"""Typing of spreadsheet cell text ("bronze typing").

Workbook cells arrive as text: integers (``35``), the same codes written as floats (``35.0``),
decimals (``12.8205``), blanks, and the text ``NaN`` for missing values. These helpers give
each cell its column type with JVM-side expressions only, so typing stays inside whole-stage
code generation and never raises under ANSI mode:

* a cell is *missing* when it is NULL, or its trimmed text is empty or exactly ``NaN``;
* integer columns take the decimal value truncated toward zero; text that is not a decimal
  number, or lies outside the type's range, gives NULL;
* double columns take the decimal value;
* text columns keep the cell unchanged unless it is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An integral number: as above, but any fraction is made of zeros only.
INTEGRAL_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Cell text without leading and trailing spaces (SQL ``trim``)."""
    return F.trim(_col(c))


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL, blank, or the text ``NaN`` (spaces around it allowed)."""
    t = trimmed(c)
    return _col(c).isNull() | (t == F.lit("")) | (t == F.lit("NaN"))


def is_decimal(c: Column | str) -> Column:
    """True when the trimmed cell text is a plain decimal number."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def to_integral(c: Column | str, type_name: str = "bigint") -> Column:
    """Decimal text truncated toward zero, as ``int`` or ``bigint``; NULL if not a number or out of range.

    Text without a decimal point is cast directly; text with one is first checked against the
    decimal pattern and then cut at the point, so no rounding of a long fraction can carry into the
    integer part and no value passes through a floating-point type. Casting text that is not a
    number is expensive in Spark (the failure is an exception per cell), so the common non-numeric
    cells (``35.0``, ``NaN``, blanks) never reach a failing cast.
    """
    t = trimmed(c)
    point = F.instr(t, ".")
    plain = F.when((t != F.lit("")) & (t != F.lit("NaN")), t.try_cast(type_name))
    dotted = F.when(t.rlike(DECIMAL_PATTERN), F.substring_index(t, ".", 1).try_cast(type_name))
    return F.when(point == 0, plain).otherwise(dotted)


def to_double(c: Column | str) -> Column:
    """Decimal text as double; NULL if not a plain decimal number (``NaN`` and ``1e5`` included)."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_text(c: Column | str) -> Column:
    """The cell text unchanged, or NULL if the cell is missing."""
    return F.when(~is_missing(c), _col(c))


def typed_cell(c: Column | str, type_name: str) -> Column:
    """Type one cell by its column type: ``string``, ``int``, ``bigint`` or ``double``."""
    if type_name == "string":
        return to_text(c)
    if type_name in ("int", "bigint"):
        return to_integral(c, type_name)
    if type_name == "double":
        return to_double(c)
    raise ValueError(f"unsupported cell type {type_name!r}")
