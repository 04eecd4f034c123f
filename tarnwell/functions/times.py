"""Timestamp, duration and calendar utilities.

All timestamps are ``timestamp_ntz`` values in UTC, and dates are treated as midnight. No expression
here uses a timezone-aware timestamp, so results do not depend on the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    floor,
    hour,
    lit,
    minute,
    trunc,
    unix_date,
)

from tarnwell.errors import InvalidSetting

DEFAULT_WINDOWS = ("14d", "30d", "90d")

Instant = str | date | datetime

_SHIFT_PATTERN = re.compile(r"[+-]?[0-9]{1,5}d")
_WINDOW_PATTERN = re.compile(r"[1-9][0-9]{0,4}d")


@dataclass(frozen=True, order=True)
class TimeWindow:
    """The lookback window ``as_of - days <= t < as_of``.

    The end is exclusive so that an event cannot leak into its own features.
    """

    days: int

    @property
    def label(self) -> str:
        return f"{self.days}d"

    @property
    def length(self) -> timedelta:
        return timedelta(days=self.days)

    @property
    def interval(self) -> Column:
        return lit(self.length)

    @property
    def flag(self) -> str:
        """Name of the column indicating whether an event falls within this window."""
        return f"in_{self.label}"


Windows = Sequence[str | TimeWindow]


def parse_window(window: str | TimeWindow) -> TimeWindow:
    """Read a positive number of days such as ``14d``."""
    if isinstance(window, TimeWindow):
        return window
    if not (isinstance(window, str) and _WINDOW_PATTERN.fullmatch(window)):
        raise InvalidSetting(
            f"a window is a positive number of days like '14d', not {window!r}"
        )
    return TimeWindow(int(window[:-1]))


def parse_windows(windows: Windows) -> list[TimeWindow]:
    """Parse a non-empty list of distinct windows, preserving their order."""
    parsed = [parse_window(window) for window in windows]
    if not parsed or len(set(parsed)) < len(parsed):
        raise InvalidSetting(f"expected one or more different windows, not {windows!r}")
    return parsed


def parse_shift(shift: str) -> timedelta:
    """Parse a signed day offset such as ``-5d``."""
    if not (isinstance(shift, str) and _SHIFT_PATTERN.fullmatch(shift)):
        raise InvalidSetting(
            f"a shift is a signed number of days like '-5d', not {shift!r}"
        )
    return timedelta(days=int(shift[:-1]))


def parse_instant(value: Instant) -> datetime:
    """Convert an ISO string, date or datetime to a naive datetime in UTC."""
    try:
        parsed = datetime.fromisoformat(str(value))
    except ValueError:
        raise InvalidSetting(f"expected an ISO date or time, not {value!r}") from None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def shift_instant(value: Instant, shift: str) -> datetime:
    return parse_instant(value) + parse_shift(shift)


def time_literal(value: Instant) -> Column:
    return expr(_timestamp_sql(value))


def timestamp_array(values: Sequence[Instant]) -> Column:
    return expr(f"array({', '.join(map(_timestamp_sql, values))})")


def _timestamp_sql(value: Instant) -> str:
    return f"TIMESTAMP_NTZ '{parse_instant(value).isoformat()}'"


def in_range(timestamp: Column, start: Instant, end: Instant) -> Column:
    """Return ``start <= timestamp < end`` in a form that supports predicate pushdown."""
    return (timestamp >= time_literal(start)) & (timestamp < time_literal(end))


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def epoch_days(timestamp: Column) -> Column:
    """Return days since the Unix epoch, rounded down."""
    return unix_date(timestamp.cast("date"))


def epoch_hours(timestamp: Column) -> Column:
    """Return hours since the Unix epoch, rounded down."""
    return epoch_days(timestamp).cast("bigint") * 24 + hour(timestamp)


def epoch_minutes(timestamp: Column) -> Column:
    """Return minutes since the Unix epoch, rounded down."""
    return epoch_hours(timestamp) * 60 + minute(timestamp)


@dataclass(frozen=True)
class Calendar:
    """Evenly spaced midnight timestamps from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime
    step: timedelta

    @classmethod
    def between(cls, first: Instant, last: Instant, every: str = "1d") -> Calendar:
        start = parse_instant(first)
        end = parse_instant(last)
        step = parse_window(every).length
        if start.time() != time.min or end < start:
            raise InvalidSetting(
                f"expected a date and a later one, not {first!r} and {last!r}"
            )
        return cls(start, end - (end - start) % step, step)

    @property
    def times(self) -> list[datetime]:
        num_steps = (self.last - self.first) // self.step
        return [self.first + index * self.step for index in range(num_steps + 1)]

    def index_at(self, timestamp: Column) -> Column:
        """Return the number of steps from ``first`` to ``timestamp``, rounded down."""
        elapsed_days = datediff(
            timestamp.cast("date"), time_literal(self.first).cast("date")
        )
        return floor(elapsed_days / self.step.days).cast("int")

    def time_at(self, index: Column) -> Column:
        first_day = time_literal(self.first).cast("date")
        return date_add(first_day, index * self.step.days).cast("timestamp_ntz")
