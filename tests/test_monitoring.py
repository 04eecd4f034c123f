"""Tests for monitoring reports on constant, all-null and non-finite features."""

import math
from datetime import date

import pytest

from tarnwell.monitoring.associations import pairwise_correlation, feature_target_auc
from tarnwell.monitoring.distributions import (
    approx_deciles,
    monthly_profile,
    population_stability,
)
from tests.comparison import assert_rows, at
from tests.samples import PERSON, SPINE_SCHEMA

OLD, NOW = at("2021-12-01"), at("2022-01-01")


@pytest.fixture
def history(frame):
    values = [0.0, -0.0, 3.0, math.nan, -math.inf, None]
    rows = [
        (f"p{n}", timestamp, x, n, 0.1, None)
        for n, x in enumerate(values)
        for timestamp in (OLD, NOW)
    ]
    return frame(
        rows, f"{SPINE_SCHEMA}, x double, n int, constant double, empty bigint"
    )


def test_monthly_profile(history):
    profile = monthly_profile(history, PERSON).filter("month_start = '2022-01-01'")
    expected = [
        (date(2022, 1, 1), "x", 6, 1, 2, 2, 0.0, 3.0, 1.0, math.sqrt(3)),
        (date(2022, 1, 1), "empty", 6, 6, 0, 0, None, None, None, None),
    ]
    assert_rows(profile.filter("feature IN ('x', 'empty')"), expected)


def test_deciles_include_all_null_feature(history):
    deciles = approx_deciles(history, PERSON).filter("feature = 'empty'")
    assert_rows(deciles, [("empty", decile, 0, None) for decile in range(1, 10)])


def test_identical_snapshots_have_no_drift(history):
    expected = [
        ("x", 3, 3, 0.0),
        ("n", 6, 6, 0.0),
        ("constant", 6, 6, 0.0),
        ("empty", 0, 0, None),
    ]
    assert_rows(population_stability(history, PERSON, OLD, NOW), expected)


def test_correlation_uses_pairwise_complete_rows(history):
    expected = [
        ("constant", "empty", 0, None),
        ("constant", "n", 12, None),
        ("constant", "x", 6, None),
        ("empty", "n", 0, None),
        ("empty", "x", 0, None),
        ("n", "x", 6, math.sqrt(3) / 2),
    ]
    assert_rows(pairwise_correlation(history, PERSON), expected)


def test_auc_counts_ties_as_half(history, frame):
    targets = [("p0", OLD, "buy"), ("p0", OLD, "buy"), ("p1", at("2021-12-31"), "late")]
    result = feature_target_auc(
        history, frame(targets, f"{SPINE_SCHEMA}, target_id string"), PERSON, OLD, "30d"
    )
    expected_buy = [
        ("x", 1, 2, 0.25),
        ("n", 1, 5, 0.0),
        ("constant", 1, 5, 0.5),
        ("empty", 0, 0, None),
    ]
    expected_late = [
        ("late", name, 0, positives + negatives, None)
        for name, positives, negatives, _ in expected_buy
    ]
    assert_rows(result, [("buy", *row) for row in expected_buy] + expected_late)
