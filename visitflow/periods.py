"""Reporting calendar: date periods, lookback ranges and the twice-daily run schedule."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# The visit-type report restates every day from this date onward.
REPORTING_START = date(2026, 3, 23)
# The repeat-medication report restates this many days, including today.
RESTATED_DAYS = 15
# Both reports are scheduled daily at these local times.
RUN_TIMES = (time(7, 30), time(16, 0))
TIME_ZONE = "Asia/Bangkok"

# Default date range for the analyses, fixed so that results are reproducible.
HISTORY_START = date(2025, 8, 1)
ANALYSIS_DAY = date(2026, 5, 2)

Clock = Callable[[], datetime]


def real_clock() -> datetime:
    return datetime.now(UTC)


def local_now(time_zone: str = TIME_ZONE, clock: Clock = real_clock) -> datetime:
    """Return the naive time in ``time_zone``, ignoring the system zone. Naive clocks are UTC."""
    now = clock()
    now = now if now.tzinfo else now.replace(tzinfo=UTC)
    return now.astimezone(ZoneInfo(time_zone)).replace(tzinfo=None)


def local_today(time_zone: str = TIME_ZONE, clock: Clock = real_clock) -> date:
    return local_now(time_zone, clock).date()


def analysis_day() -> date:
    """Return the fixed analysis date, for reproducible results."""
    return ANALYSIS_DAY


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. A ``None`` bound is open-ended."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def trailing(cls, last: date, days: int = RESTATED_DAYS) -> Period:
        """Return the period of ``days`` days ending on ``last``."""
        if days < 1:
            raise ValueError(f"a trailing period needs at least one day, not {days}")
        return cls(last - timedelta(days - 1), last)

    @property
    def length(self) -> int:
        """The number of days, or 0 if the period ends before it starts."""
        if self.first is None or self.last is None:
            raise ValueError("this needs a period with both a first and a last day")
        return max((self.last - self.first).days + 1, 0)

    def extended_back(self, days: int) -> Period:
        """Return a copy of the period that starts ``days`` days earlier."""
        return Period(self.first and self.first - timedelta(days), self.last)

    def contains(self, column: str) -> Column:
        """Test whether a date or timestamp column falls in the period. Nulls evaluate to false.

        The column is not cast, so the predicate can be pushed down to Parquet and JDBC scans.
        """
        value = F.col(column)
        predicate = value.isNotNull()
        if self.first is not None:
            predicate &= value >= date_literal(self.first)
        if self.last is not None:
            predicate &= value < F.date_add(date_literal(self.last), 1)
        return predicate

    def days(self) -> Column:
        """Return the period's dates as an array column, in ascending order."""
        if self.length == 0:
            return F.array().cast("array<date>")
        return F.sequence(date_literal(self.first), date_literal(self.last))

    def run_moments(self) -> list[datetime]:
        """Return the timestamp of every scheduled run in the period, in ascending order."""
        days = [self.first + timedelta(offset) for offset in range(self.length)]
        return [
            datetime.combine(day, run_time) for day in days for run_time in RUN_TIMES
        ]


@dataclass(frozen=True)
class Lookback:
    """Inclusive bounds on the days between a visit and the prior visit it is compared with."""

    min_gap: int = 20
    max_gap: int = 100

    def __post_init__(self) -> None:
        if not 1 <= self.min_gap <= self.max_gap:
            raise ValueError(f"a look-back needs 1 <= min_gap <= max_gap, not {self}")


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the system time zone."""
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal that is independent of the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def combine_date_time(day: Column, clock: time) -> Column:
    """Combine the date column ``day`` and the time of day ``clock`` into a ``TIMESTAMP_NTZ``."""
    return day.cast("timestamp_ntz") + F.expr(
        f"INTERVAL '{clock.isoformat()}' HOUR TO SECOND"
    )


ALL_DATES = Period()
HISTORY = Period(HISTORY_START, ANALYSIS_DAY)
REPORTED_PERIOD = Period(REPORTING_START, ANALYSIS_DAY)
RESTATED_PERIOD = Period.trailing(ANALYSIS_DAY)
DEFAULT_LOOKBACK = Lookback()
