"""Explicit schemas for all input tables. Schema inference is never used.

``hn`` is the patient number, ``vn`` the visit number and ``hcode`` the facility code. Codes are
strings to preserve leading zeros, and timestamps are local wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMAS: dict[str, dict[str, str]] = {
    # Outpatient visits.
    "ovst": {
        "visit_id": "bigint",
        "hcode": "string",
        "hn": "string",
        "vn": "string",
        "vstdate": "timestamp_ntz",
        "ovstist": "string",
        "complaint": "string",
        "loaded_at": "timestamp_ntz",
    },
    # Later corrections and cancellations of visits.
    "ovst_edits": {
        "edit_id": "bigint",
        "visit_id": "bigint",
        "edit_kind": "string",
        "hcode": "string",
        "vstdate": "timestamp_ntz",
        "ovstist": "string",
        "edited_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    # Billing line items.
    "opitemrece": {
        "line_id": "bigint",
        "hcode": "string",
        "hn": "string",
        "vn": "string",
        "vstdate": "date",
        "icode": "string",
        "qty": "decimal(18,4)",
        "unitprice": "decimal(12,2)",
        "loaded_at": "timestamp_ntz",
    },
    # Visit diagnoses.
    "ovstdiag": {
        "diag_id": "bigint",
        "hcode": "string",
        "vn": "string",
        "icd10": "string",
        "diagtype": "string",
        "loaded_at": "timestamp_ntz",
    },
    # Procedures performed during visits.
    "doctor_operation": {
        "operation_id": "bigint",
        "hcode": "string",
        "vn": "string",
        "oper_code": "string",
        "loaded_at": "timestamp_ntz",
    },
    # Mapping from local visit-type codes to national codes.
    "ovstist": {"ovstist": "string", "type_name": "string", "export_code": "string"},
    # Lookup table of drug items.
    "drugitems": {"icode": "string", "drug_name": "string", "strength": "string"},
    # The facility that owns the database.
    "opdconfig": {"hospitalcode": "string", "hospitalname": "string"},
    # The receiver's facility registry.
    "hospital": {
        "hospcode": "string",
        "hospname": "string",
        "hosptype": "string",
        "province": "string",
        "district": "string",
        "parent_hospcode": "string",
    },
    # Loosely typed rows that senders submit for delivery.
    "report_rows": {
        "row_id": "bigint",
        "batch_id": "bigint",
        "hoscode": "string",
        "visit_date": "string",
        "visit_type_2": "string",
        "visit_type_3": "string",
        "visit_type_5": "string",
        "remark": "string",
    },
    # The receiver's log of POST request bodies.
    "api_requests": {
        "request_id": "bigint",
        "report_name": "string",
        "received_at": "timestamp_ntz",
        "request_body": "string",
    },
    # The senders' logs of delivery attempts.
    "post_receipts": {
        "receipt_id": "bigint",
        "sender_id": "bigint",
        "hoscode": "string",
        "report_name": "string",
        "sent_at": "timestamp_ntz",
        "status_code": "int",
        "response_body": "string",
    },
}

# Row id column per clinical table. Delivery is at-least-once; rows with the same id are duplicates.
ROW_ID_COLUMNS = {
    "ovst": "visit_id",
    "opitemrece": "line_id",
    "ovstdiag": "diag_id",
    "doctor_operation": "operation_id",
}

# Columns read by the two reports. A source database only needs to provide these.
REPORT_COLUMNS = {
    "ovst": ("hcode", "vstdate", "ovstist"),
    "ovstist": ("ovstist", "export_code"),
    "opdconfig": ("hospitalcode",),
    "opitemrece": ("hn", "vn", "vstdate", "icode", "qty"),
    "drugitems": ("icode",),
    "ovstdiag": ("vn", "icd10"),
    "doctor_operation": ("vn",),
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns present in ``df``, with their declared names and types.

    Missing columns are not added, so only the jobs that need them fail.
    """
    columns = {name.lower(): name for name in df.columns}
    declared = [
        (name, dtype) for name, dtype in SCHEMAS[table].items() if name in columns
    ]
    return df.select(
        *(F.col(columns[name]).cast(dtype).alias(name) for name, dtype in declared)
    )
