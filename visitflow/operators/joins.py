"""A lookup join compatible with Spark's adaptive skew join optimization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size that has at most a few rows per key.

    Null keys match each other, so drop them from the lookup where null means "unknown".

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A plain join to an aggregate reuses the aggregate's partitioning instead, leaving
    the hot key in a single task. Null-safe join keys are hashed differently from grouping keys,
    which forces a shuffle of the already aggregated lookup and enables the split. No join hints are
    used: Spark broadcasts the lookup only if it is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    # Lead with a hash: sorting compares 8-byte prefixes, which rarely differ for serial string IDs.
    common_dtypes = set(df.dtypes) & set(lookup.dtypes)
    if string_keys := [key for key in keys if (key, "string") in common_dtypes]:
        predicates.insert(
            0,
            F.xxhash64(*string_keys)
            == F.xxhash64(*(aliases[key] for key in string_keys)),
        )
    if condition is not None:
        predicates.append(condition)
    return df.join(lookup.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )
