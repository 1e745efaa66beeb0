"""Scalar column functions for raw snapshot text: numbers, times and identities.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair
# space (U+2000-U+200A), line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number with optional sign, fraction and exponent: 12, -3.5, .5, 1e3, 8.497e-05.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO-8601 date and time with optional fraction and optional Z or +-HH:MM offset.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def normalize_identity(c: Column | str, lower: bool = True) -> Column:
    """Trimmed, and lower-cased unless ``lower`` is False (names keep their case)."""
    trimmed = trim_unicode(c)
    return F.lower(trimmed) if lower else trimmed


def number_from_trimmed(trimmed: Column | str) -> Column:
    """A DOUBLE from already trimmed text when it is a decimal number, else NULL.

    NULL, empty text, ``n/a``, ``NaN``, ``1d`` and ``Infinity`` never match the pattern,
    so no NaN reaches the output.
    """
    t = _col(trimmed)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def parse_number(c: Column | str) -> Column:
    """Parse a measure: trimmed decimal text becomes a DOUBLE, anything else NULL."""
    return number_from_trimmed(trim_unicode(c))


def parse_integer(c: Column | str) -> Column:
    """Parse as a number, then floor to BIGINT (``12.0`` gives 12)."""
    return F.floor(parse_number(c)).cast("bigint")


def parse_measure(name: str, c: Column | str | None = None) -> Column:
    """Parse the measure ``name`` from text, with the type the contract gives it."""
    from tidewater.schema import INTEGER_MEASURES

    source = _col(c if c is not None else name)
    return parse_integer(source) if name in INTEGER_MEASURES else parse_number(source)


def parse_event_time(c: Column | str) -> Column:
    """Parse an ISO-8601 date-time to a UTC instant; zoneless text is read as UTC.

    Junk, a bare time of day and NULL give NULL. The session time zone must be UTC.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp"))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """UTC calendar parts of a timestamp; ``week`` is the ISO-8601 week number."""
    t = _col(ts)
    return {
        "date": F.to_date(t),
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "week": F.weekofyear(t),
        "quarter": F.quarter(t),
    }


def clean_column_name(c: Column | str) -> Column:
    """Lower-case a record key and turn each space into ``_``; camelCase is not split."""
    return F.replace(F.lower(_col(c)), F.lit(" "), F.lit("_"))


def date_prefix(d: Column | str) -> Column:
    """Zero-padded ``YYYY/MM/DD`` storage prefix of a date."""
    return F.date_format(_col(d), "yyyy/MM/dd")


def date_from_prefix(path: Column | str) -> Column:
    """The date a ``YYYY/MM/DD/...`` storage path names; NULL when it names none."""
    head = F.substring(_col(path), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_timestamp(head, F.lit("yyyy/MM/dd")).cast("date"))
