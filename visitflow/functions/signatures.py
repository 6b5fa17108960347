"""Canonical representations of a visit's drugs and diagnoses.

Visits are compared as sorted arrays or their digests, so a delimiter inside a code cannot cause a
false match between different visits. The string formats are for display only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_drug_totals(drug_totals: Column) -> Column:
    """Format sorted (icode, total) entries as ``icode:total|icode:total``; null if empty."""
    entries = F.transform(
        drug_totals,
        lambda drug: F.concat(drug["icode"], F.lit(":"), drug["total"].cast("string")),
    )
    return F.when(F.size(drug_totals) > 0, F.array_join(entries, "|"))


def format_drug_codes(icodes: Column) -> Column:
    """Format sorted drug codes as ``icode|icode``; null if empty."""
    return F.when(F.size(icodes) > 0, F.array_join(icodes, "|"))


def format_diagnosis_codes(codes: Column) -> Column:
    """Format sorted diagnosis codes as ``code, code``; null if empty."""
    return F.when(F.size(codes) > 0, F.array_join(codes, ", "))


def set_digest(items: Column) -> Column:
    """Return the SHA-256 digest of a sorted array, or null if empty so that it never matches.

    A visit number shared by many patients can accumulate thousands of codes. Hashing avoids copying
    them to each of its baskets.
    """
    return F.when(F.size(items) > 0, F.unhex(F.sha2(F.to_json(items), 256)))


def digests_equal(left: Column | str, right: Column | str) -> Column:
    """Return whether two :func:`set_digest` results are non-null and equal. Never null."""
    return F.equal_null(left, right) & F.isnotnull(left)


def equal_and_nonempty(left: Column, right: Column) -> Column:
    """Return whether two arrays are equal and non-empty. Never null."""
    return F.coalesce((left == right) & (F.size(left) > 0), F.lit(False))
