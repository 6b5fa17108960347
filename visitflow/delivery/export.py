"""Export table rows as JSON Lines for systems that cannot read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.functions.json_writing import json_object, json_safe
from visitflow.operators.frames import spread
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize, new_temp_path

EXPORTED_FIELDS = ("hn", "vn", "vstdate", "icode", "qty", "unitprice", "loaded_at")


def export_json_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all billing line items as JSON Lines to ``target``, which must not already exist.

    Dates and timestamps are ISO strings, decimals have no trailing zeros and null fields are kept.
    """
    line_items = spread(open_tables(spark, source)["opitemrece"])
    row_json = json_object(
        [json_safe(line_items.schema[name]) for name in EXPORTED_FIELDS]
    )
    exported = materialize(line_items.select("line_id", row_json.alias("json_line")))
    exported.select("json_line").write.text(
        target or new_temp_path(spark, "json_lines")
    )
    return exported
