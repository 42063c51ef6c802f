"""Topics: consumers read only what was published, and every message is accounted for."""

from __future__ import annotations

import os
from collections import Counter

from tests.builders import app_logs, change_log, line, order, user
from tests.conftest import data_dir
from tests.oracle import normalise
from tidemart.operators import changes, ingest, topics
from tidemart.plans import changes as change_plans
from tidemart.plans import ingest as ingest_plans
from tidemart.plans.topics import TopicStore, topic_reconcile
from tidemart.sources import stream_table
from tidemart.streaming import ChangeRouteJob, LogCollectJob, run_until_done

LOGS = [
    (1, "2024-01-15 10:00:00", {"type": "startup", "mid": "d1"}),
    (1, "2024-01-15 10:00:00", {"type": "startup", "mid": "d1"}),
    (2, "2024-01-15 23:59:59", {"type": "event", "mid": "d1", "evid": "coupon"}),
    (3, "2024-01-16 00:00:00", "not json"),
]
CHANGES = [
    (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_info", "INSERT",
     [order("o1"), order("o1", amount="9"), order("o2", amount="x"), "{", None]),
    (2, "2024-01-16 09:00:00", "ROWDATA", "shopdb", "order_info", "INSERT", [order("o1", amount="7")]),
    (2, "2024-01-16 09:00:00", "ROWDATA", "shopdb", "order_info", "INSERT", [order("o1", amount="7")]),
    (3, "2024-01-16 09:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("l1", "o1"), line("l2", None)]),
    (4, "2024-01-16 09:00:00", "ROWDATA", "shopdb", "user_info", "UPDATE", [user("u1"), user(None)]),
]
# topic, day, published, rejected, superseded, stored
EXPECTED = {
    ("startup", "2024-01-15", 1, 0, 0, 1), ("event", "2024-01-15", 1, 0, 0, 1),
    ("new_order", "2024-01-15", 5, 3, 2, 0), ("new_order", "2024-01-16", 1, 0, 0, 1),
    ("order_detail", "2024-01-16", 2, 1, 0, 1), ("user_info", "2024-01-16", 2, 1, 0, 1),
}


def counted(rows) -> set:
    return {(r.topic, str(r.day), r.published, r.rejected, r.superseded, r.stored) for r in rows}


def test_messages_end_in_one_state(spark, tmp_path):
    folder = str(tmp_path)
    app_logs(spark, LOGS).write.parquet(f"{folder}/app_logs.parquet")
    change_log(spark, CHANGES).write.parquet(f"{folder}/change_log.parquet")
    assert counted(topic_reconcile(spark, folder, f"{folder}/out").collect()) == EXPECTED
    refused = spark.read.parquet(f"{folder}/out/rejects/new_order").collect()
    assert {(r.change_seq, r.pos, r.reason) for r in refused} == {
        (1, 2, "bad_total_amount"), (1, 3, "not_json"), (1, 4, "not_json")}


def test_topics_written_by_the_streams_are_consumed_alike(spark, tmp_path):
    app_logs(spark, LOGS).coalesce(1).write.parquet(f"{tmp_path}/logs")
    change_log(spark, CHANGES).coalesce(1).write.parquet(f"{tmp_path}/changes")
    collect, route = LogCollectJob(f"{tmp_path}/collect"), ChangeRouteJob(f"{tmp_path}/route")
    run_until_done(collect.start(stream_table(spark, f"{tmp_path}/logs", "app_logs")))
    run_until_done(route.start(stream_table(spark, f"{tmp_path}/changes", "change_log")))
    store = TopicStore(spark, f"{tmp_path}/out")
    store.publish(topics.log_messages(collect.messages(spark)))
    store.publish(topics.change_messages(route.messages(spark)))
    rows = [r for topic in topics.TOPICS for r in topics.reconcile(store.consume(topic)).collect()]
    assert counted(rows) == EXPECTED
    assert all(r.lost == 0 for r in rows)


def test_a_message_missing_from_the_table_is_lost(spark, tmp_path):
    store = TopicStore(spark, str(tmp_path))
    store.publish(topics.log_messages(ingest.log_collect(app_logs(spark, LOGS))))
    messages = store.messages("startup")
    table, _ = topics.consume(messages, "startup")
    assert [r.state for r in topics.message_states(messages, table.limit(0), None).collect()] == ["lost"]


def test_tables_equal_the_direct_queries(spark, tmp_path):
    folder = data_dir("odd")
    ledger = topic_reconcile(spark, folder, str(tmp_path)).collect()
    assert all(r.published == r.rejected + r.superseded + r.stored for r in ledger)
    direct = {
        "startup": ingest_plans.startup_decode, "event": ingest_plans.event_decode,
        "new_order": change_plans.order_cleanse, "order_detail": change_plans.order_line_decode,
        "user_info": change_plans.user_snapshot,
    }
    for topic, query in direct.items():
        expected = query(spark, folder)
        table = spark.read.parquet(os.path.join(tmp_path, "tables", topic)).select(*expected.columns)
        assert Counter(normalise(table.collect())) == Counter(normalise(expected.collect())), topic
        assert table.count() == sum(r.stored for r in ledger if r.topic == topic)


def test_a_consumer_reads_only_its_topic(spark, tmp_path):
    store = TopicStore(spark, str(tmp_path))
    store.publish(topics.change_messages(changes.change_route(change_log(spark, CHANGES))))
    files = store.messages("user_info").inputFiles()
    plan = store.messages("user_info")._jdf.queryExecution().executedPlan().toString()
    assert files and "PartitionFilters: [isnotnull(topic" in plan
