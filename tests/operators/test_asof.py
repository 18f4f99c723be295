"""Test the as-of join against a brute-force scan of the time series."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

from recoup.operators.asof import asof_join
from tests.support.comparing import to_multiset
from tests.support.tables import create_df


def test_matches_latest_entry_on_or_before_each_date(spark, either_plan):
    rng = random.Random(0)
    days = [date(1969, 10, 1) + timedelta(days=offset) for offset in range(200)]
    effective_dates = {
        "daily": days[20:90],
        "sparse": rng.sample(days, 4),
        "once": [days[92]],
    }
    series = [
        (key, day, rng.random())
        for key, dates in effective_dates.items()
        for day in dates
    ]
    rows = [
        (key, day)
        for key in (*effective_dates, "other", None)
        for day in (*days, date.max, None)
    ]

    def get_effective_entry(key, day):
        candidates = [
            entry[1:] for entry in series if entry[0] == key and day and entry[1] <= day
        ]
        return max(candidates, default=(None, None))

    invalid_entries = [("once", None, 1.0), (None, days[0], 1.0)]
    joined_df = asof_join(
        create_df(spark, "k string, day date", rows),
        create_df(spark, "k string, since date, rate double", series + invalid_entries),
        "k",
        "day",
        "since",
    )
    assert to_multiset(joined_df) == Counter(
        (*row, *get_effective_entry(*row)) for row in rows
    )
