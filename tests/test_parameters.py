"""Tests for Period, Destinations and Pull."""

from __future__ import annotations

from datetime import UTC, date, datetime
from unittest.mock import patch

import pytest

from recoup.periods import Period
from recoup.plans.drawback.parameters import GENERAL_DESTINATIONS, Destinations, Pull
from tests.support.tables import create_df


def test_fourth_quarter_has_exclusive_end_in_next_year():
    assert Period.parse("2023q4") == Period(date(2023, 10, 1), date(2024, 1, 1))
    assert Period.quarter_of(date(2024, 3, 31)).last_day == date(2024, 3, 31)


def test_period_lists_overlapping_quarters():
    quarters = Period.parse("2023-09-30..2024-01-01").quarters()
    assert quarters == [Period.quarter(2023, 3), Period.quarter(2023, 4)]
    assert Period.spanning(quarters) == Period.parse("2023-07-01..2024-01-01")


@pytest.mark.parametrize("text", ["2023Q5", "2023", "2023-02-01..2023-02-01"])
def test_invalid_periods_are_rejected(text):
    with pytest.raises(ValueError):
        Period.parse(text)


def test_pull_round_trips_through_string():
    pull = Pull(
        Period.quarter(2023, 1), date(2023, 8, 30), Destinations.only("CA", "MX")
    )
    assert Pull.parse(str(pull)) == pull == Pull.parse("2023Q1@2023-08-30@only:CA,MX")
    assert Pull.parse("2023Q1@2023-08-30").destinations == GENERAL_DESTINATIONS
    with pytest.raises(ValueError):
        Pull.parse("2023Q1@2023-08-30@CA,MX")


def test_pull_date_defaults_to_today_in_los_angeles():
    now_utc = datetime(2024, 5, 2, 6, 59, tzinfo=UTC)
    with patch("recoup.periods.datetime") as mock_datetime:
        mock_datetime.now = now_utc.astimezone
        assert Pull(Period.quarter(2023, 4)).pull_date == date(2024, 5, 1)


def test_pull_export_window_spans_three_years():
    assert Pull.parse("2023Q4").export_window == Period.parse("2021-01-01..2024-01-01")


@pytest.mark.parametrize(
    ("text", "admitted"),
    [
        ("only:CA", {"CA"}),
        ("except:CA", {"ca"}),
        ("only:", set()),
        ("except:", {"CA", "ca"}),
    ],
)
def test_destination_filter_always_excludes_nulls(spark, text, admitted):
    claims = create_df(spark, "destination string", [("CA",), ("ca",), (None,)])
    assert {
        row[0] for row in claims.where(Destinations.parse(text).admit()).collect()
    } == admitted
