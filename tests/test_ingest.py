"""Log stamping, routing, rejects and decoding on made-up receipts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.builders import app_logs, json_parses
from tidemart.functions import is_json_object, json_object
from tidemart.operators import ingest


def test_stamp_replaces_client_ts_and_routes(spark):
    logs = app_logs(spark, [
        (1, "2024-01-15 10:00:00", {"mid": "m1", "ts": 5, "evid": "coupon", "itemid": 41}),
        (2, "2024-01-15 10:00:01", {"type": "startup", "mid": "m1", "vs": "1.0"}),
        (3, "2024-01-15 10:00:02", {"type": "Startup", "mid": "m2"}),
        (3, "2024-01-15 10:00:02", {"type": "Startup", "mid": "m2"}),
        (4, "2024-01-15 10:00:03", {"type": None, "mid": "m3"}),
    ])
    rows = {r.recv_id: r for r in ingest.log_collect(logs).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    first = json.loads(rows[1].value)
    assert first["ts"] == rows[1].ts == 1705312800000
    assert first["itemid"] == 41 and first["evid"] == "coupon"
    assert [rows[i].topic for i in (1, 2, 3, 4)] == ["event", "startup", "event", "event"]
    assert str(rows[1].log_date) == "2024-01-15"


def test_rejects_every_line_that_is_not_one_object(spark):
    bad = ['', '{"type": "st', 'log=%7B%22type%22', '[{"a": 1}]', '"text"', '42',
           '{"a": 1} trailing', 'null', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},{"b":2}',
           '{"a":1}],{"b":2}', '{"a":1}},{"b":2}', '{"a":1}],[{}', '{"a":1},"b":{}', '{"a":[1]} ] {}']
    good = ['  {"mid": "m"}\n', '{"mid": "\\u00e7a", "ids": [[{}], {"a": []}]}']
    logs = app_logs(spark, [(i, "2024-01-15 10:00:00", t) for i, t in enumerate(bad + good)])
    rejected = {r.recv_id for r in ingest.log_rejects(logs).collect()}
    routed = {r.recv_id for r in ingest.log_collect(logs).collect()}
    assert rejected == set(range(len(bad)))
    assert routed == {len(bad), len(bad) + 1}


def test_numbers_and_strings_decode_to_the_same_text(spark):
    logs = app_logs(spark, [
        (1, "2024-01-15 23:59:59", {"type": "event", "mid": "m", "itemid": 41, "pgid": "7"}),
        (2, "2024-01-16 00:00:00", {"type": "event", "mid": "m", "itemid": "41", "uid": None}),
    ])
    rows = {r.recv_id: r for r in ingest.event_decode(logs).collect()}
    assert rows[1].itemid == rows[2].itemid == "41"
    assert rows[1].pgid == "7" and rows[2].uid is None
    assert (rows[1].log_hour, str(rows[1].log_date)) == ("23", "2024-01-15")
    assert (rows[2].log_hour, str(rows[2].log_date)) == ("00", "2024-01-16")


def test_object_check_agrees_with_the_parsed_object(spark):
    # Made-up bodies: whole objects, broken ones, and texts with more than one value.
    texts = ['{"a": 1}', ' {"a": [1, 2]}\n', '{}', '{"a": "]"}', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}',
             '{"a": 1}, null, {"b": 2}', '{"a": 1}}', '{"a": 1', '[{"a": 1}]', '{"a": 1}], {"b": 2}', '"a"', "null", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "line STRING")
    found = rows.select("line", is_json_object(F.col("line")).alias("is"), json_object(F.col("line")).isNotNull().alias("has"))
    assert {r.line: r["is"] for r in found.collect()} == {text: i < 4 for i, text in enumerate(texts)}
    assert found.where("is != has").count() == 0


def test_a_type_written_with_escapes_is_a_startup(spark):
    logs = app_logs(spark, [
        (1, "2024-01-15 10:00:00", r'{"type":"\u0073tartup","mid":"m1"}'),
        (2, "2024-01-15 10:00:00", {"type": "event", "mid": "startup"}),
    ])
    assert [r.recv_id for r in ingest.startup_decode(logs).collect()] == [1]
    assert [r.recv_id for r in ingest.event_decode(logs).collect()] == [2]


def test_filters_on_fields_do_not_parse_a_line_again(spark):
    received = ingest.receive_logs(app_logs(spark, [(1, "2024-01-15 10:00:00", {"mid": "m1", "evid": "coupon"})]))
    # Once for the type that routes a line, and once for all its fields.
    assert json_parses(ingest.event_rows(received).where("mid IS NOT NULL AND evid IS NOT NULL")) == 2
