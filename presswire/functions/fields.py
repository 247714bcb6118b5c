"""Column expressions that turn one raw text field into a typed value.

Every converter maps the empty string to null and any malformed value to
null rather than failing the job, so one bad field never loses a record.
They are plain Catalyst expressions (regex checks plus ``try_cast``), so
they run inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only: ' 12', '1.5' and '1e3' are rejected. \z, unlike $,
# does not match before a final line break.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal with optional sign, point and exponent, or NaN / Infinity with an
# optional sign; surrounding ASCII white space is allowed.
_DOUBLE_TEXT = (
    r"^[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    r"[ \t\n\x0B\f\r]*$"
)
# Exactly eight digits, read as yyyyMMdd.
_DATE_TEXT = r"^[0-9]{8}\z"


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def to_long(c: Column) -> Column:
    """64-bit integer from sign-and-digits text; out-of-range values are null."""
    c = _nonempty(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def to_int(c: Column) -> Column:
    """32-bit integer from sign-and-digits text; out-of-range values are null."""
    c = _nonempty(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def to_double(c: Column) -> Column:
    """Double from decimal or scientific text, NaN or Infinity; 'inf', '3,5' are null."""
    c = _nonempty(c)
    return F.when(c.rlike(_DOUBLE_TEXT), c.try_cast("double"))


def to_date(c: Column) -> Column:
    """Date from exactly eight digits ``yyyyMMdd``; impossible dates are null."""
    c = _nonempty(c)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyyMMdd"))


def to_boolean(c: Column) -> Column:
    """True only for '1'; any other non-empty text (even 'true') is false."""
    c = _nonempty(c)
    return F.when(c.isNotNull(), c == F.lit("1"))


def to_string(c: Column) -> Column:
    """Verbatim text with no trimming or unquoting; empty is null."""
    return _nonempty(c)


CONVERTERS = {
    "bigint": to_long,
    "int": to_int,
    "double": to_double,
    "date": to_date,
    "boolean": to_boolean,
    "string": to_string,
}


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return; a second one stays."""
    return F.regexp_replace(c, r"\r\z", "")
