from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarnwell import Calendar
from tarnwell.errors import InvalidSetting
from tarnwell.functions.times import (
    parse_instant,
    parse_shift,
    parse_windows,
    shift_instant,
)


@pytest.mark.parametrize(
    "text", ["", "14", "d", "0d", "-5d", "1.5d", "14D", " 14d", "14d\n", "2w", 14]
)
def test_parse_windows_rejects_malformed_input(text):
    with pytest.raises(InvalidSetting):
        parse_windows([text])


@pytest.mark.parametrize("windows", [[], ["14d", "14d"], "14d"])
def test_parse_windows_requires_non_empty_list_without_duplicates(windows):
    with pytest.raises(InvalidSetting):
        parse_windows(windows)


@pytest.mark.parametrize("text", ["", "5", "--5d", "-5h", "-d", None])
def test_parse_shift_rejects_malformed_input(text):
    with pytest.raises(InvalidSetting):
        parse_shift(text)


def test_shift_instant_applies_signed_day_offsets():
    assert shift_instant("2022-01-01", "-0d") == datetime(2022, 1, 1)
    assert shift_instant(date(2022, 1, 1), "-5d") == datetime(2021, 12, 27)
    assert shift_instant("2022-01-01 06:00", "+2d") == datetime(2022, 1, 3, 6)


def test_parse_instant_normalizes_to_utc_and_rejects_invalid_dates():
    assert parse_instant("2022-01-01T01:00:00+01:00") == datetime(2022, 1, 1)
    with pytest.raises(InvalidSetting):
        parse_instant("2022-02-30")


@given(st.integers(0, 400), st.integers(1, 40))
def test_calendar_includes_every_step_in_range(span_days, step_days):
    start = datetime(2021, 1, 1)
    calendar = Calendar.between(
        start, start + timedelta(days=span_days), f"{step_days}d"
    )
    assert calendar.times == [
        start + timedelta(days=day) for day in range(0, span_days + 1, step_days)
    ]
    assert calendar.last == calendar.times[-1]


@pytest.mark.parametrize("first", ["2022-01-02", "2021-12-01 12:00"])
def test_calendar_rejects_reversed_range_or_non_midnight_start(first):
    with pytest.raises(InvalidSetting):
        Calendar.between(first, "2022-01-01")
