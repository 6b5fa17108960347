"""ICD-10 code patterns, and normalizers that mirror how source databases compare codes."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitflow.functions.text import is_full_match

# Undotted ICD-10 codes: I10 to I15 and E10 to E14, each with up to two further digits.
HYPERTENSION_PATTERN = "I1[0-5][0-9]{0,2}"
DIABETES_PATTERN = "E1[0-4][0-9]{0,2}"
CHRONIC_PATTERN = f"{HYPERTENSION_PATTERN}|{DIABETES_PATTERN}"
VALID_CODE_PATTERN = "[A-Z][0-9]{2,4}"


def any_code_matches(codes: Column, pattern: str) -> Column:
    """Return whether any code in the array fully matches ``pattern``."""
    return F.exists(codes, lambda code: is_full_match(code, pattern))


def fold_code(code: Column) -> Column:
    """Uppercase ASCII letters and right-trim, like a case-insensitive PAD SPACE collation."""
    return F.rtrim(F.translate(code, ascii_lowercase, ascii_uppercase))


def clean_code(code: Column) -> Column:
    """Uppercase the code and keep only ASCII letters and digits; null if none remain."""
    return F.nullif(F.regexp_replace(fold_code(code), "[^A-Z0-9]", ""), F.lit(""))


CODE_NORMALIZERS: dict[str, Callable[[Column], Column]] = {
    "exact": lambda code: code,
    "folded": fold_code,
    "cleaned": clean_code,
}
