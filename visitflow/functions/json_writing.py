"""Serialize rows to JSON. Null fields are included and non-ASCII characters are not escaped."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, TimestampNTZType

_ISO_SECONDS_LENGTH = len("2026-01-01T00:00:00")
_ISO_MICROSECONDS_LENGTH = len("2026-01-01T00:00:00.000000")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as ISO 8601, with six fractional digits only if nonzero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        F.length(text) > _ISO_SECONDS_LENGTH,
        F.rpad(text, _ISO_MICROSECONDS_LENGTH, "0"),
    ).otherwise(text)


def json_safe(field: StructField) -> Column:
    """Prepare a column for JSON output: 30 rather than 30.0000, and ISO 8601 timestamps."""
    value = F.col(field.name)
    if isinstance(field.dataType, DecimalType):
        value = value.cast("variant")
    elif isinstance(field.dataType, TimestampNTZType):
        value = format_iso_timestamp(value)
    return value.alias(field.name)


def json_object(members: Sequence[Column | str]) -> Column:
    """Serialize columns as a compact JSON object, with fields in the given order."""
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def indented_json_object(names: Sequence[str]) -> Column:
    """Serialize scalar columns as an object, one field per line, indented as an array element."""
    lines = [
        F.concat(F.lit(f"    {json.dumps(name)}: "), _json_scalar(name))
        for name in names
    ]
    return F.concat(F.lit("  {\n"), F.concat_ws(",\n", *lines), F.lit("\n  }"))


def json_array_agg(element: Column, position: Column, indented: bool = False) -> Column:
    """Aggregate serialized JSON values into one array, ordered by ascending ``position``."""
    entry = F.struct(position.alias("position"), element.alias("element"))
    elements = F.sort_array(F.collect_list(entry))["element"]
    newline = "\n" if indented else ""
    array_json = F.concat(
        F.lit(f"[{newline}"),
        F.array_join(elements, f",{newline}"),
        F.lit(f"{newline}]"),
    )
    return F.when(F.count(position) > 0, array_json).otherwise("[]")


def _json_scalar(name: str) -> Column:
    array_json = F.to_json(F.array(name))
    return F.substring(array_json, F.lit(2), F.length(array_json) - 2)
