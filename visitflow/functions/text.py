"""Strict string predicates and parsers. Input is not trimmed or case-folded unless stated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER_PATTERN = r"\A *(-?[0-9]{1,12})(?:\.[0-9]+)? *\z"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_missing(text: Column) -> Column:
    """Return whether the string is null or empty. Whitespace does not count as missing."""
    return text.isNull() | (text == "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def count_from_text(text: Column) -> Column:
    """Parse a count from a string, truncating toward zero: 0 if missing, null if invalid."""
    integer_part = F.regexp_extract(text, _PLAIN_NUMBER_PATTERN, 1).try_cast("bigint")
    return F.when(is_missing(text), 0).otherwise(integer_part)


def day_from_text(text: Column) -> Column:
    """Parse a YYYY-MM-DD date; null for other formats and invalid dates."""
    return F.when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))
