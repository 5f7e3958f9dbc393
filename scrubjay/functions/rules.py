"""The account store's validation rules and normalisers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.  Each follows SQL three-valued
logic: a rule applied to NULL gives NULL unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid e-mail: local part, '@', domain, '.', a top-level domain of two or
# more letters.  The whole value must match; Java's '$' would also match
# before a final newline, so the pattern ends with '\z'.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# A valid phone number: an optional leading '+' and 10 to 15 ASCII digits.
PHONE_PATTERN = r"^\+?[0-9]{10,15}\z"

# The white space that runs collapse to one space: space, tab, newline,
# vertical tab, form feed and carriage return (not the no-break space).
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Birth dates before this day are taken as impossible.
EARLIEST_BIRTH_DATE = dt.date(1900, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """NULL, or empty once leading and trailing spaces (U+0020) are removed.

    Never NULL itself.  A tab-only value is not blank.
    """
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def invalid_email(c: str | Column) -> Column:
    """The stored e-mail does not match the pattern; NULL for NULL."""
    return ~_col(c).rlike(EMAIL_PATTERN)


def invalid_phone(c: str | Column) -> Column:
    """The stored phone number does not match the pattern; NULL for NULL."""
    return ~_col(c).rlike(PHONE_PATTERN)


def as_date(value: dt.date | str | Column | None) -> Column:
    """A run date as a column: today when None."""
    if value is None:
        value = dt.date.today()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp(value: dt.datetime | str | Column | None) -> Column:
    """A run time as a session-zone timestamp column: now when None."""
    if value is None:
        value = dt.datetime.now()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp")


def bad_birth_date(c: str | Column, as_of: dt.date | str | Column | None = None) -> Column:
    """The date lies after ``as_of`` or before 1900-01-01; NULL for NULL."""
    c = _col(c)
    return (c > as_date(as_of)) | (c < F.lit(EARLIEST_BIRTH_DATE))


def lower_trim(c: str | Column) -> Column:
    """Lower-cased after removing leading and trailing spaces."""
    return F.lower(F.trim(_col(c)))


def collapse_whitespace(c: str | Column) -> Column:
    """Each white-space run becomes one space, then outer spaces go."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def trim_to_null(c: str | Column) -> Column:
    """Trimmed of spaces; NULL when nothing is left."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def digits_only(c: str | Column) -> Column:
    """The ASCII digits of the value, in order."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def digits_and_plus(c: str | Column) -> Column:
    """The ASCII digits and '+' signs of the value, in order."""
    return F.regexp_replace(_col(c), r"[^0-9+]", "")
