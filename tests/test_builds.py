from dataclasses import replace
from datetime import date, timedelta

import pytest

from tarnwell import (
    Calendar,
    Feature,
    FeatureStore,
    FileDataset,
    TableDataset,
    TableSchema,
    by_month,
    transformation,
)
from tarnwell.errors import SchemaViolation
from tarnwell.plans.incremental import DecayingScore, MonthlyLoad
from tests.comparison import assert_rows, at
from tests.samples import (
    EVENTS_SCHEMA,
    PERSON,
    TOTAL,
    events_in_window,
    known,
    random_events,
)

DAY_1, DAY_2 = at("2022-01-01"), at("2022-01-02")
WEEK = ["7d"]


def doubled(run):
    return run.stored().selectExpr(*run.entity.key, "2 * sum_7d AS doubled")


def test_monthly_load_resumes_from_last_completed_month(lake, frame):
    schema = "k int, arrived timestamp_ntz, v string"
    table = lake.table("silver.rows", TableSchema(schema, ["k"], [by_month("arrived")]))
    load = MonthlyLoad(table, "arrived", lake.path("progress"))
    rows = [
        (1, at("2021-01-31 23:59"), "a"),
        (1, at("2021-02-01"), None),
        (2, at("2021-02-02"), "b"),
    ]
    assert load.run(frame(rows, schema)) == [date(2021, 1, 1), date(2021, 2, 1)]

    rows += [(2, at("2021-02-20"), "c"), (3, at("2021-04-01"), "d")] * 2
    with pytest.raises(SchemaViolation):
        load.run(frame([*rows, (None, at("2021-04-01"), "no key")], schema))
    assert_rows(table.read(), [rows[1], rows[3]])
    assert load.run(frame(rows, schema)) == [date(2021, 2, 1), date(2021, 4, 1)]
    assert_rows(table.read(), [rows[1], rows[3], rows[4]])


@pytest.mark.parametrize("stops", [[], [0, 3]])
def test_decaying_score_is_consistent_across_full_and_incremental_runs(
    lake, frame, stops
):
    events = random_events(1, count=60) + [("refund", at("2021-11-05"), -9)]
    calendar = Calendar.between("2021-11-04", "2021-11-25", "3d")
    expected = []
    for key in known({event[0] for event in events}):
        score = None
        for as_of in calendar.times:
            amounts = [event[2] for event in events_in_window(events, key, as_of, 3)]
            if amounts or score is not None:
                score = max(0.0, (score or 0) / 2 + sum(known(amounts)))
                expected.append((key, as_of, sum(known(amounts)), score))

    scorer = DecayingScore(FeatureStore(lake, PERSON), TOTAL, Feature("score"), 0.5)
    for last in [calendar.first + timedelta(days=3 * stop) for stop in stops] + [
        calendar.last
    ] * 2:
        scorer.advance(
            frame(events, EVENTS_SCHEMA),
            "event_time",
            "amount",
            replace(calendar, last=last),
        )
    assert_rows(scorer.store.read(), expected)


def test_transformations_run_once_and_unpersist_cached_results(lake, frame):
    source = FileDataset("csv", lake.path("numbers"), "n int")
    outputs = []
    source.save(lake, frame([(1,), (2,)], "n int"))

    @transformation(source, cache=True)
    def scale_numbers(df):
        outputs.append(df.selectExpr("n * 10 AS n"))
        return outputs[-1]

    @transformation(
        scale_numbers, transformation(scale_numbers)(lambda df: df.filter("n > 10"))
    )
    def union_branches(left_df, right_df):
        assert left_df.storageLevel.useMemory
        return left_df.union(right_df)

    sinks = [
        FileDataset("json", lake.path("out"), "n int"),
        TableDataset("gold.by_name"),
        TableDataset("gold.by_path", in_catalog=False),
    ]
    union_branches.run(lake, *sinks)
    assert len(outputs) == 1 and not outputs[0].storageLevel.useMemory
    for sink in sinks:
        assert_rows(sink.load(lake), [(10,), (20,), (20,)])
