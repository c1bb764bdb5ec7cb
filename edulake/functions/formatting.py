"""Rounding and display formatting of report numbers, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places the way NumPy and pandas do: scale in double precision,
    round half to even, scale back. ``F.round`` (half up) and ``F.bround`` (on the decimal
    value) both differ from this on binary ties such as 1.015."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def format_count(c: Column | str, sep: str = ",") -> Column:
    """Integer text with a separator between groups of three digits: ``1,234`` or ``1.234``."""
    text = F.format_number(_col(c), 0)
    return text if sep == "," else F.translate(text, ",", sep)


def format_percent(c: Column | str, fraction: bool = False) -> Column:
    """Two-decimal percent text such as ``12.34%``, rounded from the double's exact value.

    ``fraction=True`` takes a share between 0 and 1 and multiplies it by 100 first.
    ``format_number`` rounds the exact binary value half to even, unlike ``format_string``.
    """
    v = _col(c) * F.lit(100.0) if fraction else _col(c)
    return F.when(v.isNotNull(), F.concat(F.regexp_replace(F.format_number(v, 2), ",", ""), F.lit("%")))
