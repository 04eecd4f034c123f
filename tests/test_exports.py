"""Export tests. All addresses and credentials are synthetic."""

import hashlib
import json
import math
from pathlib import Path

import pytest
from tarnwell.errors import InvalidSetting
from tarnwell.exports.audiences import audience_members, deliver, build_upload_requests
from tarnwell.exports.configured import ExportConfig, run_export, export_requests
from tarnwell.sources.files import FILE_FORMATS
from tests.comparison import assert_rows, at
from tests.samples import PERSON, SPINE_SCHEMA

OLD = at("2021-12-01")
NOW = at("2022-01-01 02:30:00.000001")
HISTORY_SCHEMA = f"{SPINE_SCHEMA}, x double, n bigint, text string"
ROWS = [
    ("a", OLD, 1.0, 1, "old"),
    ("a", NOW, math.inf, 2, ""),
    ("b", OLD, 0.25, None, None),
]


def document(**overrides):
    return json.dumps({"columns": {"x": "value"}, "sink": "csv", **overrides})


@pytest.mark.parametrize(
    "text",
    [
        *(None, "", "[]", '{"columns": {"x": "a'),
        *(
            document(columns=columns)
            for columns in ({}, ["x"], {"x": ""}, {"x": 1}, {"x": "id"})
        ),
        *(
            document(columns=columns)
            for columns in ({"x": "a", "n": "a"}, {"text": "a"})
        ),
        *(document(sink=sink) for sink in ("fax", None, ["csv"])),
        *(
            document(filter=predicates)
            for predicates in ({}, "x > 1", [1], [{"feature": "x", "op": "<"}])
        ),
        document(filter=[{"feature": "x", "op": "<=", "value": 1}]),
        document(filter=[{"feature": ["x"], "op": "<", "value": 1}]),
        *(
            document(filter=[{"feature": "x", "op": "<", "value": v}])
            for v in ("1", True, math.nan)
        ),
    ],
)
def test_rejects_invalid_export_configs(text):
    with pytest.raises(InvalidSetting):
        ExportConfig.parse(text, PERSON, ["x", "n"])


@pytest.mark.parametrize("sink", FILE_FORMATS)
@pytest.mark.parametrize("aliases", [('a.b, "c" `é`', " value "), ("ID", "Id")])
def test_every_sink_preserves_distinct_aliases(frame, tmp_path, sink, aliases):
    config_json = document(columns=dict(zip(["x", "n"], aliases)), sink=sink)
    exported_df = run_export(
        config_json, frame(ROWS[:2], HISTORY_SCHEMA), PERSON, str(tmp_path / "out")
    )
    assert_rows(exported_df, [("a", aliases[0], None), ("a", aliases[1], 2.0)])


def test_reports_invalid_requests_and_runs_valid_ones(spark, frame, tmp_path):
    config_json = document(filter=[{"feature": "x", "op": "<", "value": 10**30}])
    requests_df = frame(
        [("../*", config_json), ("broken", "{")], "export_name string, config string"
    )
    exported_df = export_requests(
        requests_df, frame(ROWS, HISTORY_SCHEMA), PERSON, str(tmp_path / "out")
    )
    assert_rows(exported_df, [("../*", "b", "value", 0.25)])
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert (
        spark.read.json(str(tmp_path / "out" / "refused")).first().export_name
        == "broken"
    )


def test_audience_upload_deduplicates_opted_in_emails_and_limits_batch_size(
    frame, tmp_path
):
    contacts = [(f"p{n:03}", f" P{n}@Example.org ", True) for n in range(200)]
    contacts += [
        ("twin", "p0@example.org", True),
        ("blank", " ", True),
        ("nameless", None, True),
    ]
    contacts += [
        ("declined", "no@example.org", False),
        ("unasked", "unasked@example.org", None),
    ]
    history_df = frame(
        [(key, NOW, 1.0, n, None) for n, (key, _, _) in enumerate(contacts)],
        HISTORY_SCHEMA,
    )
    filtered_config = document(filter=[{"feature": "n", "op": "<", "value": 2}])
    raw_configs = {'["all"]': document(columns={"n": "rank"}), "few": filtered_config}
    configs = {
        name: ExportConfig.parse(text, PERSON, ["x", "n"])
        for name, text in raw_configs.items()
    }
    contacts_df = frame(contacts, "id string, email string, consent boolean")
    assert audience_members({}, history_df, contacts_df, PERSON).isEmpty()
    requests_df = build_upload_requests(
        audience_members(configs, history_df, contacts_df, PERSON), 5
    )

    for _ in range(2):
        deliver(
            requests_df,
            lambda request_id, body: Path(tmp_path, request_id).write_text(body),
            2,
        )
    bodies = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert max(len(body["members"]) for body in bodies) == 5
    received = [
        (body["audience"], *member.values())
        for body in bodies
        for member in body["members"]
    ]
    hashes = [
        hashlib.sha256(f"p{n}@example.org".encode()).hexdigest() for n in range(200)
    ]
    expected = [
        ('["all"]', digest, {"rank": float(n)}) for n, digest in enumerate(hashes)
    ]
    assert_rows(
        received, expected + [("few", digest, {"value": 1.0}) for digest in hashes[:2]]
    )
