"""Record schemas shared by senders and the receiver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# National visit-type codes: appointment, inbound referral and telemedicine.
COUNTED_CODES = ("2", "3", "5")
TELEMEDICINE_CODE = "5"

# Field names of a posted record: the key fields, then each report's count fields.
REPORT_KEY = ("hoscode", "visit_date")
VISIT_TYPE_COUNTS = ("visit_type_2", "visit_type_3", "visit_type_5")
REPEAT_COUNT = "count_case_dx_rx_same_prev_vst"
TELEMEDICINE_COUNT = f"visit_type_{TELEMEDICINE_CODE}"


@dataclass(frozen=True)
class Report:
    """Record schema and delivery options for a report.

    A ``strict`` report fails if the receiver rejects it or returns a non-JSON response. A
    non-strict report fails only on connection errors.
    """

    name: str
    counts: tuple[str, ...]
    strict: bool = True
    newest_first: bool = False
    indented_preview: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return (*REPORT_KEY, *self.counts)

    def total(self) -> Column:
        """Return the sum of a record's count columns."""
        return F.expr(" + ".join(self.counts))

    def order(self) -> list[Column]:
        """Return the sort order for sending records. Counts break ties between duplicate keys."""
        date_order = F.desc("visit_date") if self.newest_first else F.asc("visit_date")
        return [F.asc("hoscode"), date_order, *map(F.asc, self.counts)]


VISIT_TYPE = Report("visit_type", VISIT_TYPE_COUNTS)
REMED = Report(
    "remed", (REPEAT_COUNT,), strict=False, newest_first=True, indented_preview=True
)
REPORTS = (VISIT_TYPE, REMED)
