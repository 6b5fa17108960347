"""Strict parsing of external JSON. Values keep their JSON type, so "3" is never a number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_strict_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into a variant column; null unless the text is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own MD5 digest as a sentinel. The sentinel is parsed as
    the second element only if there is no trailing content.

    Duplicate keys are allowed, with the last value taking precedence, if the session uses the
    library's ``RUNTIME_SETTINGS``. Input beyond the parser's limits is also invalid: numbers over
    1,000 digits, keys over 50,000 characters, nesting 1,000 levels deep, and strings over
    20 million characters.
    """
    text = F.col(input_col)
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "string") == sentinel
    # The generator stops the optimizer from inlining the parse into every filter and projection.
    return (
        df.withColumn("_sealed", F.explode_outer(F.array(wrapped)))
        .withColumn(output_col, F.when(is_valid, member(F.col("_sealed"), "$[0]")))
        .drop("_sealed")
    )


def member(value: Column, path: str) -> Column:
    """Extract the variant at a path such as ``$.data.count``, or null. Keys are case-sensitive."""
    return F.try_variant_get(value, path, "variant")


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array; null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_absent(value: Column) -> Column:
    """Return whether a field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """Return the unescaped text of a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def integer_value(value: Column) -> Column:
    """Return the value of a JSON integer literal that fits in 64 bits; null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def truncated_number(value: Column) -> Column:
    """Truncate a JSON number toward zero; null for other values or on 64-bit overflow."""
    is_castable = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(is_castable, value.try_cast("bigint"))
