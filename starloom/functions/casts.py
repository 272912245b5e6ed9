"""Lenient numeric casts that never fail under ANSI mode.

Raw batch files carry numbers either as doubles (binary SAS files) or as
text (CSV samples, e.g. ``'20566.0'``).  A plain ``CAST('20566.0' AS INT)``
throws under ANSI mode and ``try_cast`` returns NULL, so text goes through
a regular expression that isolates the integer part first.  Everything is a
native Catalyst expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Optional blanks, optional sign, digits, optional '.' followed by digits,
# optional blanks.  Group 1 is the integer part that survives the cast.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


# Exclusive double bounds whose truncation still fits the integer type:
# int: -2**31 - 1 and 2**31; bigint: the double just below -2**63, and 2**63.
_DOUBLE_BOUNDS = {
    "int": (-2147483649.0, 2147483648.0),
    "bigint": (-9223372036854777856.0, 9223372036854775808.0),
}


def _lenient(col: Column | str, source_type: DataType | None, target: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(source_type, StringType):
        # One regular-expression evaluation per value: no match gives '',
        # and try_cast('') is NULL, as is an integer part out of range.
        return F.regexp_extract(c, INTEGER_TEXT, 1).try_cast(target)
    if isinstance(source_type, (DoubleType, FloatType)):
        # Truncate toward zero; NULL for NaN, infinities and values whose
        # integer part is outside the target range.  The guard keeps the
        # cast on its fast path (no overflow handling per row).
        lo, hi = _DOUBLE_BOUNDS[target]
        ok = ~F.isnan(c) & (c > F.lit(lo)) & (c < F.lit(hi))
        return F.when(ok, c.cast(target))
    return c.try_cast(target)


def lenient_int(col: Column | str, source_type: DataType | None = StringType()) -> Column:
    """Integer value of a double or numeric text column, NULL when not an int.

    ``'20566.0'``, ``' 20566 '`` and ``20566.7`` give 20566; ``'-1.9'`` gives
    -1; ``'1e3'``, ``'12d'``, ``'.5'``, ``''``, ``'NaN'`` and NaN give NULL, as
    does anything outside the 32-bit range.
    """
    return _lenient(col, source_type, "int")


def lenient_long(col: Column | str, source_type: DataType | None = StringType()) -> Column:
    """As :func:`lenient_int` but to a 64-bit integer."""
    return _lenient(col, source_type, "bigint")


def int_text(col: Column | str) -> Column:
    """Integer column as plain decimal text (no padding, no fraction)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
