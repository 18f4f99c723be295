"""The business calendar: half-open date ranges, quarters and today's date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import col

BUSINESS_ZONE = "America/Los_Angeles"


def business_today() -> date:
    """Return today's date in the business time zone, regardless of where the job runs."""
    return datetime.now(ZoneInfo(BUSINESS_ZONE)).date()


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"a period must end after it starts: {self}")

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def quarter(cls, year: int, number: int) -> Period:
        """Return calendar quarter ``number`` (1 to 4) of ``year``."""
        if not 1 <= number <= 4:
            raise ValueError(f"a year has quarters 1 to 4, not {number}")
        return cls(
            date(year, 3 * number - 2, 1),
            date(year + number // 4, 3 * number % 12 + 1, 1),
        )

    @classmethod
    def quarter_of(cls, day: date) -> Period:
        """Return the calendar quarter containing ``day``."""
        return cls.quarter(day.year, (day.month + 2) // 3)

    @classmethod
    def spanning(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period covering all of ``periods``."""
        boundaries = [day for period in periods for day in (period.start, period.end)]
        return cls(min(boundaries), max(boundaries))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period such as ``2023Q4`` or ``2023-10-01..2024-01-01``."""
        if ".." in text:
            start, end = text.split("..")
            return cls(date.fromisoformat(start), date.fromisoformat(end))
        year, number = text.upper().split("Q")
        return cls.quarter(int(year), int(number))

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def shifted(self, days: int) -> Period:
        """Return a period of the same length, shifted forward by ``days``."""
        return Period(
            self.start + timedelta(days=days), self.end + timedelta(days=days)
        )

    def quarters(self) -> list[Period]:
        """Return the calendar quarters that overlap this period, oldest first."""
        overlapping = [Period.quarter_of(self.start)]
        while overlapping[-1].end < self.end:
            overlapping.append(Period.quarter_of(overlapping[-1].end))
        return overlapping

    def contains(self, column: str) -> Column:
        """Check whether a date or timestamp column is in the period; allows predicate pushdown."""
        return (col(column) >= self.start) & (col(column) < self.end)
