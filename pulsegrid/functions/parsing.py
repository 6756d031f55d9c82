"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only time layout the jobs accept, e.g. 2026-03-02 00:00:03.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_white(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def trim_spaces_tabs(c) -> Column:
    """Remove surrounding spaces and tabs only, as agents pad their clock text."""
    return F.btrim(col_of(c), F.lit(" \t"))


def parse_decimal(c) -> Column:
    """Trimmed text read as a finite decimal number, else NULL.

    ``' 89.63 '`` gives 89.63; ``'n/a'``, ``'NaN'``, ``'89,63'``, ``'1e400'``
    and Java-style suffixes such as ``'1.5d'`` give NULL.
    """
    text = trim_white(c)
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(_INF))
    return F.when(ok, value)


def parse_single(c) -> Column:
    """``parse_decimal`` narrowed to single precision (FLOAT)."""
    return parse_decimal(c).cast("float")


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def parse_epoch_second(c) -> Column:
    """Text read exactly as ``yyyy-MM-dd HH:mm:ss`` in UTC, as epoch seconds.

    Anything else (single-digit fields, padding, fractions, impossible dates
    such as February 30) gives NULL.  The UTC offset is appended explicitly, so
    the result does not depend on the session time zone.
    """
    stamped = F.concat(col_of(c), F.lit(" +0000"))
    return F.unix_seconds(F.try_to_timestamp(stamped, F.lit(TIME_FORMAT + " Z")))


def stamp_date(date_text: str, clock) -> Column:
    """Publishing date, a space, then the clock text without surrounding spaces and tabs.

    A NULL clock gives a NULL stamp; malformed clock text is kept as written.
    There is no rollover at midnight: the date is fixed for the whole run.
    """
    return F.concat(F.lit(f"{date_text} "), trim_spaces_tabs(clock))


def floor_to(c, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``c`` (rounds toward minus infinity)."""
    c = col_of(c)
    return c - F.pmod(c, F.lit(step).cast("long"))
