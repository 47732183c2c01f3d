"""Column expressions that turn stored source values into document values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfill.schemas import DEFAULT_ZONE

# A zero-padded wall-clock time at the start of a value; anything after the
# 19th character (a fraction, a zone suffix) is ignored.
WALL_CLOCK_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
WALL_CLOCK_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"
ZERO_DATE = "0000-00-00"

# An optional sign and ASCII digits, with nothing before or after; \z rather
# than $ so that a trailing newline does not match.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Render a value as text, keeping NULL (ids become decimal strings)."""
    return _col(c).cast("string")


def is_missing(c: Column | str) -> Column:
    """True when a text value is NULL or the empty string (no trimming)."""
    c = _col(c)
    return c.isNull() | (c == "")


def text_epoch_millis(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text at ``zone`` to epoch milliseconds.

    NULL, '' and zero dates give 0. Otherwise the first 19 characters must be
    a real, zero-padded time; later characters are ignored. Anything else
    (impossible dates, a ``T`` separator, a date alone, unpadded fields,
    leading spaces) gives NULL, which callers treat as a bad time.
    """
    c = _col(c)
    head = F.substring(c, 1, 19)
    # Parse the wall clock as if it were UTC, then move it from ``zone`` to
    # UTC; ``zone`` may be an offset (+08:00) or a region (Asia/Shanghai).
    as_utc = F.try_to_timestamp(F.concat(head, F.lit("+00:00")), F.lit(WALL_CLOCK_PATTERN))
    return (
        F.when(is_missing(c) | c.startswith(ZERO_DATE), F.lit(0).cast("long"))
        .when(head.rlike(WALL_CLOCK_PREFIX), F.unix_millis(F.to_utc_timestamp(as_utc, F.lit(zone))))
    )


def wall_clock_millis(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch milliseconds of a zone-less timestamp read at ``zone``.

    The time is truncated to the whole second and NULL gives 0. The session
    time zone has no effect.
    """
    c = _col(c)
    instant = F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.second(c).cast("decimal(8,6)"), F.lit(zone))
    return F.coalesce(F.unix_millis(instant), F.lit(0).cast("long"))


def epoch_millis(c: Column | str, dtype: T.DataType, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch milliseconds of a stored time of any supported type.

    A zone-aware timestamp is first turned back into its wall clock in the
    session zone (how a reader that is not asked for zone-less times made
    it), then read at ``zone`` like a zone-less one.
    """
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        if isinstance(dtype, T.TimestampType):
            c = _col(c).cast(T.TimestampNTZType())
        return wall_clock_millis(c, zone)
    if isinstance(dtype, T.StringType):
        return text_epoch_millis(c, zone)
    raise TypeError(f"unsupported time type {dtype.simpleString()}")


def strict_long(c: Column | str, dtype: T.DataType = T.StringType()) -> Column:
    """A 64-bit integer from integer text; NULL for anything else.

    Accepts an optional sign and ASCII digits (leading zeros allowed) that fit
    in 64 bits. Spaces, newlines, decimals, exponents and overflow give NULL;
    nothing is rounded or rescaled. Integral columns pass through.
    """
    c = _col(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if not isinstance(dtype, T.StringType):
        raise TypeError(f"unsupported amount type {dtype.simpleString()}")
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def json_body(fields: Iterable[str]) -> Column:
    """A JSON object of the given fields in alphabetical order.

    NULL fields are left out, numbers stay JSON numbers and text is escaped
    the standard way.
    """
    return F.to_json(F.struct(*[F.col(f) for f in sorted(fields)]))


def json_object(fields: Iterable[str]) -> Column:
    """A JSON object of the given fields in the order given."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))
