"""The moment a report is made for, and the periods measured from it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofweek,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    trunc,
    unix_micros,
    unix_seconds,
)

from tillhouse.functions.numbers import integer_divide

DEFAULT_ZONE = "America/Sao_Paulo"
NAMED_PERIODS = (
    "today",
    "yesterday",
    "this_week",
    "last_week",
    "this_month",
    "last_month",
)

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
MICROSECOND = timedelta(microseconds=1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# A number of rolling days, one of NAMED_PERIODS, or a first and last local date.
PeriodSpec = int | str | tuple[date, date]


@dataclass(frozen=True)
class Period:
    """The instants from ``start`` up to but excluding ``stop``; no start means all history."""

    start: datetime | None
    stop: datetime

    def holds(self, column: str = "created_at") -> Column:
        """A predicate with literal bounds, which Parquet scans can use to skip row groups."""
        instant = col(column)
        return (
            instant < self.stop
            if self.start is None
            else (instant >= self.start) & (instant < self.stop)
        )


@dataclass(frozen=True)
class Clock:
    """The instant ``as_of`` that stands for "now", and the zone in which the stores trade.

    No period reaches beyond ``as_of``, and nothing here depends on the session's time zone.
    """

    as_of: datetime
    zone: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a UTC offset")
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone {self.zone!r}") from None
        object.__setattr__(self, "as_of", self.as_of.astimezone(UTC))

    @classmethod
    def now(cls, zone: str = DEFAULT_ZONE) -> Clock:
        """A clock stopped at the present moment."""
        return cls(datetime.now(UTC), zone)

    @property
    def today(self) -> date:
        return self.as_of.astimezone(ZoneInfo(self.zone)).date()

    @property
    def week_start(self) -> date:
        return self.today - self.today.weekday() * DAY

    @property
    def month_start(self) -> date:
        return self.today.replace(day=1)

    @property
    def month_end(self) -> date:
        return (self.month_start + 31 * DAY).replace(day=1) - DAY

    def days_ago(self, days: int) -> datetime:
        """The instant ``days`` times 24 hours before ``as_of``."""
        return self.as_of - days * DAY

    def midnight(self, day: date) -> datetime:
        """The instant at which a local date begins."""
        return datetime.combine(day, time(), ZoneInfo(self.zone)).astimezone(UTC)

    def all_time(self) -> Period:
        """Everything up to and including ``as_of``."""
        return Period(None, self.as_of + MICROSECOND)

    def rolling(self, days: int) -> Period:
        """The last ``days`` times 24 hours, both ends included."""
        return Period(self.days_ago(days), self.as_of + MICROSECOND)

    def dates(self, first: date, last: date) -> Period:
        """The local dates ``first`` to ``last``, as far as they have passed."""
        if first > last:
            raise ValueError(f"the range {first} to {last} ends before it starts")
        return Period(
            self.midnight(first),
            min(self.midnight(last + DAY), self.as_of + MICROSECOND),
        )

    def last_dates(self, count: int) -> Period:
        """The last ``count`` local dates, today included."""
        return self.dates(self.today - (count - 1) * DAY, self.today)

    def period(self, spec: PeriodSpec) -> Period:
        """Resolve a number of rolling days, a period name or a pair of dates."""
        if isinstance(spec, int):
            return self.rolling(spec)
        if not isinstance(spec, str):
            return self.dates(*spec)
        ranges = {
            "today": (self.today, self.today),
            "yesterday": (self.today - DAY, self.today - DAY),
            "this_week": (self.week_start, self.today),
            "last_week": (self.week_start - WEEK, self.week_start - DAY),
            "this_month": (self.month_start, self.today),
            "last_month": (
                (self.month_start - DAY).replace(day=1),
                self.month_start - DAY,
            ),
        }
        if spec not in ranges:
            raise ValueError(
                f"unknown period {spec!r}; choose from {', '.join(NAMED_PERIODS)}"
            )
        return self.dates(*ranges[spec])

    def whole_days_since(self, instant: Column | str) -> Column:
        """Whole 24-hour days from ``instant`` to ``as_of``."""
        return integer_divide(
            unix_micros(lit(self.as_of)) - unix_micros(instant), MICROS_PER_DAY
        ).cast("int")

    def local_seconds(self, instant: Column | str) -> Column:
        """Wall-clock seconds since 1970-01-01 00:00 local time."""
        return unix_seconds(from_utc_timestamp(instant, self.zone))

    def local_date(self, instant: Column | str = "created_at") -> Column:
        """The date on the stores' calendar."""
        return utc_date(from_utc_timestamp(instant, self.zone))

    def local_week(self, instant: Column | str = "created_at") -> Column:
        """The Monday of the local week."""
        return trunc(self.local_date(instant), "week")

    def local_month(self, instant: Column | str = "created_at") -> Column:
        """The first day of the local month."""
        return trunc(self.local_date(instant), "month")

    def local_hour(self, instant: Column | str = "created_at") -> Column:
        """The hour of the local day, 0 to 23."""
        return integer_divide(
            pmod(self.local_seconds(instant), SECONDS_PER_DAY), SECONDS_PER_HOUR
        ).cast("int")

    def local_minute(self, instant: Column | str = "created_at") -> Column:
        """The minute of the local day, 0 to 1439."""
        return integer_divide(
            pmod(self.local_seconds(instant), SECONDS_PER_DAY), 60
        ).cast("int")


def utc_date(instant: Column | str) -> Column:
    """The date of an instant in UTC. A plain cast would use the session's zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def weekday_from_sunday(day: Column | str) -> Column:
    """The weekday as reports number it: 0 is Sunday."""
    return dayofweek(day) - 1
