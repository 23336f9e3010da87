"""Argument validation for the plans, run before any processing starts."""

from __future__ import annotations

from collections.abc import Collection

from tillhouse.clock import Clock, Period, PeriodSpec

DAYS_PER_MONTH = 30
MAX_MONTHS = 1_200


def validate_range(name: str, value: int, min_value: int, max_value: int) -> int:
    """Return ``value``, raising ``ValueError`` if it is outside the inclusive bounds."""
    if not min_value <= value <= max_value:
        raise ValueError(f"{name} must be from {min_value} to {max_value}, not {value}")
    return value


def validate_choice(name: str, value: str, options: Collection[str]) -> str:
    """Return ``value``, raising ``ValueError`` if it is not one of ``options``."""
    if value not in options:
        raise ValueError(f"{name} must be one of {', '.join(options)}, not {value!r}")
    return value


def resolve_report_period(clock: Clock, spec: PeriodSpec, min_days: int) -> Period:
    """Resolve a period spec. A rolling day count must be between ``min_days`` and 365."""
    return clock.period(
        validate_range("days", spec, min_days, 365) if isinstance(spec, int) else spec
    )


def last_months_period(clock: Clock, months: int) -> Period:
    """Return a rolling period covering the last ``months`` months, at 30 days per month."""
    return clock.rolling(
        DAYS_PER_MONTH * validate_range("months", months, 1, MAX_MONTHS)
    )
