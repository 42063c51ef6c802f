"""The Kafka adapters turn topic records into the landed tables' columns.

Records are built in the shape the Kafka source gives (value, partition,
offset, timestamp); all of them are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from tests.builders import at
from tidemart.operators import changes, ingest
from tidemart.sources.kafka import OFFSET_BITS, PARTITION_BITS, app_logs_from_topic, change_log_from_topic

RECORDS = "value STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def test_log_records_become_receipts(spark):
    records = spark.createDataFrame([
        ('{"type":"startup","mid":"m1"}', 0, 5, at("2024-01-15 10:00:00")),
        ('{"type":"event","mid":"m1","evid":"coupon"}', 3, 5, at("2024-01-15 10:00:01")),
    ], RECORDS)
    logs = app_logs_from_topic(records)
    assert logs.columns == ["recv_id", "recv_time", "collector", "line"]
    ids = sorted(r.recv_id for r in logs.collect())
    assert ids == [5, (3 << OFFSET_BITS) + 5]
    topics = {r.recv_id: r.topic for r in ingest.log_collect(logs).collect()}
    assert topics == {5: "startup", (3 << OFFSET_BITS) + 5: "event"}


@pytest.mark.parametrize("partition, offset", [(1 << PARTITION_BITS, 0), (0, 1 << OFFSET_BITS)])
def test_coordinates_without_room_in_a_receipt_id_fail(spark, partition, offset):
    records = spark.createDataFrame([("{}", partition, offset, at("2024-01-15 10:00:00"))], RECORDS)
    with pytest.raises(Exception, match="too large for a receipt id"):
        app_logs_from_topic(records).collect()


def test_change_records_become_envelopes(spark):
    envelope = {
        "change_seq": 9, "arrival_time": "2024-01-15T09:00:00Z", "entry_type": "ROWDATA",
        "database": "shopdb", "table_name": "user_info", "op": "UPDATE",
        "commit_time": "2024-01-15T09:00:00Z",
        "data": [json.dumps({"id": "u1", "user_level": "2"})], "old": None,
    }
    records = spark.createDataFrame([(json.dumps(envelope), 0, 1, at("2024-01-15 09:00:01"))], RECORDS)
    log = change_log_from_topic(records)
    users = changes.user_snapshot(changes.route_changes(log)).collect()
    assert [(u.id, u.user_level, u.change_seq) for u in users] == [("u1", "2", 9)]
