"""Helpers for formatting, validating and normalizing string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to at least ``width`` digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    return F.when(number < 10**width, F.lpad(digits, width, "0")).otherwise(digits)


def first_character(value: Column) -> Column:
    """Return the first character, as a cast to a one-character type would: ``1`` for 12, ``-`` for -3."""
    return F.substring(value.cast("string"), 1, 1)


def exceeds_length(text: Column, limit: int) -> Column:
    """Check whether text is longer than ``limit`` code points, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > limit


def truncate_trailing_spaces(text: Column, limit: int) -> Column:
    """Truncate text to ``limit`` code points if that removes only spaces; otherwise return it unchanged."""
    return F.when(exceeds_length(text, limit), text).otherwise(
        F.substring(text, 1, limit)
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name, collapse runs of spaces and tabs to a single space, and trim it."""
    trimmed = F.trim(F.regexp_replace(name, r"[ \t\xA0]+", " "))
    # Without an explicit collation, lower() depends on the system locale.
    return F.collate(F.lower(F.collate(trimmed, "UNICODE")), "UTF8_BINARY")
