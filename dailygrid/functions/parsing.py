"""Strict typing of raw CSV text.

Spark's casts are lenient: ``'1d'`` casts to a double, ``'2025'`` to a date and
seconds of 60 roll over into the next minute.  Each parser here first checks the
exact text form with a regular expression and then converts with a ``try_``
function, so a value is either typed or flagged bad; nothing throws and nothing
is silently coerced.  Every parser returns ``(value, bad)``: the typed column
(NULL when bad) and a boolean column that is true exactly for rejected text.

All work stays in JVM expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each pattern ends with \z, since $ would also match before a final newline.
# Integers: optional spaces around an optional sign and ASCII digits; leading zeros allowed.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Prices: optional sign, digits with an optional fraction or exponent.
# No spaces, underscores, nan or inf.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Order dates: exactly YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Timestamps: YYYY-MM-DDTHH:MM:SS, an optional fraction of up to six digits and an
# optional Z or +HH:MM / -HH:MM offset; no offset means UTC.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.[0-9]{1,6})?(Z|([+-])([0-9]{2}):([0-9]{2}))?\z"
)


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> tuple[Column, Column]:
    """64-bit integer from text such as ``'7'``, ``'007'``, ``'+7'`` or ``' 7 '``."""
    raw = _text(c)
    value = F.when(raw.rlike(INTEGER_PATTERN), F.trim(raw).try_cast("bigint"))
    # The pattern admits any number of digits; overflow leaves the value NULL.
    return value, value.isNull()


def strict_double(c: Column | str) -> tuple[Column, Column]:
    """Finite double from decimal text; ``nan``, ``inf``, ``1_000`` and empty are bad."""
    raw = _text(c)
    parsed = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    # A huge exponent parses to infinity, which no price can be.
    value = F.when(F.abs(parsed) < F.lit(float("inf")), parsed)
    return value, value.isNull()


def strict_date(c: Column | str) -> tuple[Column, Column]:
    """Calendar date from exactly ``YYYY-MM-DD``; impossible days are bad."""
    raw = _text(c)
    value = F.when(raw.rlike(DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))
    return value, value.isNull()


def strict_utc_timestamp(c: Column | str) -> tuple[Column, Column]:
    """UTC wall-clock ``timestamp_ntz`` from ISO text with an optional offset.

    Empty text means unknown and gives NULL without being bad.  An offset is
    applied, so ``10:00:00+01:00`` and ``09:00:00Z`` are the same instant.  The
    result does not depend on the session time zone.
    """
    raw = _text(c)

    def part(i: int) -> Column:
        return F.regexp_extract(raw, TIMESTAMP_PATTERN, i)

    matches = raw.rlike(TIMESTAMP_PATTERN)
    seconds = F.concat(part(6), F.when(part(7) == "", F.lit(".0")).otherwise(part(7)))
    wall_clock = F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds.cast("decimal(8,6)"),
    )
    offset_ok = (part(8).isin("", "Z")) | (
        (part(10).cast("int") <= 18) & (part(11).cast("int") <= 59)
    )
    offset_minutes = F.when(part(9) == "", F.lit(0)).otherwise(
        (part(10).cast("int") * 60 + part(11).cast("int"))
        * F.when(part(9) == "-", F.lit(-1)).otherwise(F.lit(1))
    )
    # Seconds of 60 would roll over into the next minute, so they are rejected here.
    valid = matches & (part(6).cast("int") < 60) & offset_ok & wall_clock.isNotNull()
    value = F.when(valid, F.timestamp_add("MINUTE", -offset_minutes, wall_clock))
    bad = (raw != "") & ~F.coalesce(valid, F.lit(False))
    return value, bad
