"""Parameters and default business rules for drawback runs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from recoup.periods import Period, business_today

# Stock first sold domestically must be exported within this many days of receipt.
MAX_DAYS_TO_EXPORT = 365

# Calendar years covered by the eligible exports table, including the year being claimed.
EXPORT_WINDOW_YEARS = 3

# Stock received before this date can't be matched to an import entry.
FIRST_RECEIPT = date(2014, 5, 1)


@dataclass(frozen=True)
class ClaimTerms:
    """Export eligibility rules and constant claim fields. The window defaults to the pull's."""

    export_window: Period | None = None
    max_days: int = MAX_DAYS_TO_EXPORT
    first_receipt: date = FIRST_RECEIPT
    carrier: str = "Air"
    unit: str = "PCS"


@dataclass(frozen=True)
class Destinations:
    """Include or exclude filter on destination countries. Null destinations never match."""

    codes: tuple[str, ...]
    excluded: bool

    @classmethod
    def only(cls, *codes: str) -> Destinations:
        return cls(codes, excluded=False)

    @classmethod
    def excluding(cls, *codes: str) -> Destinations:
        return cls(codes, excluded=True)

    @classmethod
    def parse(cls, text: str) -> Destinations:
        """Parse a string such as ``only:CA,MX`` or ``except:CA,MX``."""
        mode, _, codes = text.partition(":")
        if mode not in ("only", "except"):
            raise ValueError(
                f"destinations begin with 'only:' or 'except:', unlike {text!r}"
            )
        return cls(tuple(filter(None, codes.split(","))), excluded=mode == "except")

    def __str__(self) -> str:
        return f"{'except' if self.excluded else 'only'}:{','.join(sorted(self.codes))}"

    def admit(self, column: str = "destination") -> Column:
        is_listed = col(column).isin(*self.codes)
        return col(column).isNotNull() & (~is_listed if self.excluded else is_listed)


# Canada, Chile and Mexico are filed separately. Puerto Rico matches both filters: its claims go
# in the general filing when possible, and in the special filing otherwise.
GENERAL_DESTINATIONS = Destinations.excluding("CA", "CL", "MX")
SPECIAL_DESTINATIONS = Destinations.only("CA", "CL", "MX", "PR")


@dataclass(frozen=True)
class Scope:
    """Filter on exports by period and destination."""

    period: Period
    destinations: Destinations

    @classmethod
    def parse(cls, text: str) -> Scope:
        """Parse a string such as ``2020-01-01..2023-07-01@only:CA,MX``."""
        period, _, destinations = text.partition("@")
        return cls(Period.parse(period), Destinations.parse(destinations))

    def __str__(self) -> str:
        return f"{self.period}@{self.destinations}"

    def admit(self) -> Column:
        return self.period.contains("exportdate") & self.destinations.admit()


@dataclass(frozen=True)
class Pull:
    """Parameters of one run: the export quarter, the pull date and the destinations to load.

    A catch-up pull also loads the scopes in its ``backlog``.
    """

    quarter: Period
    pull_date: date = field(default_factory=business_today)
    destinations: Destinations = GENERAL_DESTINATIONS
    backlog: tuple[Scope, ...] = ()

    @classmethod
    def parse(cls, text: str) -> Pull:
        """Parse ``2023Q4``, ``2023Q4@2024-05-01`` or ``2023Q4@2024-05-01@except:CA,MX``."""
        parts = text.split("@", 2)
        parsers = (Period.parse, date.fromisoformat, Destinations.parse)
        return cls(*[parser(part) for parser, part in zip(parsers, parts)])

    def __str__(self) -> str:
        return f"{self.quarter}@{self.pull_date}@{self.destinations}"

    @property
    def scopes(self) -> tuple[Scope, ...]:
        return (Scope(self.quarter, self.destinations), *self.backlog)

    @property
    def span(self) -> Period:
        return Period.spanning(scope.period for scope in self.scopes)

    @property
    def export_window(self) -> Period:
        """Date range of the eligible exports. Only those in the pull's scopes are claimed."""
        first_year = self.quarter.last_day.year - EXPORT_WINDOW_YEARS + 1
        return Period(min(date(first_year, 1, 1), self.span.start), self.span.end)
