from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from tests.builders import make_df, collect_dicts
from tillhouse import Clock
from tillhouse.functions.columns import named
from tillhouse.plans.defaults import CLOCK


@pytest.mark.parametrize(
    "name, first, last",
    [
        ("today", date(2024, 7, 17), date(2024, 7, 17)),
        ("yesterday", date(2024, 7, 16), date(2024, 7, 16)),
        ("this_week", date(2024, 7, 15), date(2024, 7, 17)),
        ("last_week", date(2024, 7, 8), date(2024, 7, 14)),
        ("this_month", date(2024, 7, 1), date(2024, 7, 17)),
        ("last_month", date(2024, 6, 1), date(2024, 6, 30)),
    ],
)
def test_named_periods_follow_the_local_calendar(name, first, last):
    assert CLOCK.period(name) == CLOCK.dates(first, last)


def test_period_end_is_capped_at_as_of_time():
    assert CLOCK.dates(
        date(2024, 7, 1), date(2025, 1, 1)
    ).stop == CLOCK.as_of + timedelta(microseconds=1)


def test_month_end_handles_year_boundary_and_leap_year():
    assert Clock(datetime(2024, 1, 1, 1, tzinfo=UTC)).month_end == date(2023, 12, 31)
    assert Clock(datetime(2024, 2, 10, tzinfo=UTC)).month_end == date(2024, 2, 29)


def test_invalid_arguments_raise_value_error():
    with pytest.raises(ValueError, match="offset"):
        Clock(datetime(2024, 7, 17))
    with pytest.raises(ValueError, match="unknown period"):
        CLOCK.period("fortnight")
    with pytest.raises(ValueError, match="ends before"):
        CLOCK.dates(date(2024, 7, 2), date(2024, 7, 1))


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Kolkata"])
def test_local_time_matches_python_across_dst_transitions(zone):
    clock = Clock(CLOCK.as_of, zone)
    boundary_days = (
        datetime(2018, 2, 17, tzinfo=UTC),
        datetime(2018, 11, 3, tzinfo=UTC),
        datetime(1969, 12, 31, tzinfo=UTC),
    )
    timestamps = make_df(
        "at timestamp",
        [
            (day + timedelta(minutes=47 * step),)
            for day in boundary_days
            for step in range(60)
        ],
    )
    local_columns = named(
        day=clock.local_date("at"),
        hour=clock.local_hour("at"),
        minute=clock.local_minute("at"),
    )
    for row in collect_dicts(timestamps.select("at", *local_columns)):
        local_time = row["at"].astimezone(ZoneInfo(zone))
        assert (row["day"], row["hour"], row["minute"]) == (
            local_time.date(),
            local_time.hour,
            60 * local_time.hour + local_time.minute,
        )
