"""Typed parsing of delivered text.  Bad text becomes NULL; nothing throws.

ANSI mode stays on: every cast here is a ``try_cast`` behind a pattern check,
so ``'120 +'``, ``'N/A'`` or ``'1e400'`` give NULL instead of an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.text import utrim

# Plain amount: optional sign, digits, optional point with digits.
_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Finite decimal number: optional sign, digits, optional fraction, optional exponent.
_NUMBER = r"^[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?$"
# Integer text.
_INTEGER = r"^[+-]?[0-9]+$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_money(c: Column | str, strip: str = "$,", precision: int = 12, scale: int = 2) -> Column:
    """Money text -> decimal(precision, scale), rounded half up; NULL when unparsable or too large.

    ``strip`` lists the characters removed before parsing (currency signs, thousands separators).
    """
    t = F.regexp_replace(utrim(c), "[" + "".join("\\" + ch for ch in strip) + "]", "")
    return F.when(t.rlike(_AMOUNT), t.try_cast(f"decimal({precision},{scale})"))


def parse_truncated_int(c: Column | str) -> Column:
    """Finite number text (',' removed) truncated toward zero to int; NULL when bad or out of range.

    ``try_cast`` from double to int truncates and gives NULL for infinity and
    values outside the int range, so no separate range test is needed.
    """
    t = F.regexp_replace(utrim(c), ",", "")
    return F.when(t.rlike(_NUMBER), t.try_cast("double").try_cast("int"))


def parse_int_strict(c: Column | str) -> Column:
    """Integer text (trimmed, no separators) -> int; NULL otherwise."""
    t = utrim(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))
