"""Validation rules and value normalisers as Spark ``Column`` expressions."""

from scrubjay.functions.rules import (
    EMAIL_PATTERN,
    PHONE_PATTERN,
    bad_birth_date,
    blank,
    collapse_whitespace,
    invalid_email,
    invalid_phone,
    lower_trim,
    trim_to_null,
)

__all__ = [
    "EMAIL_PATTERN", "PHONE_PATTERN", "bad_birth_date", "blank", "collapse_whitespace",
    "invalid_email", "invalid_phone", "lower_trim", "trim_to_null",
]
