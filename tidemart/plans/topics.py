"""Publish messages to their topics, consume the topics, and account for every message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import changes, ingest, topics
from tidemart.plans.changes import LINES_SQL, ORDERS_SQL, USERS_SQL
from tidemart.plans.ingest import RECEIVED_SQL
from tidemart.sinks import write_partitioned
from tidemart.sinks.scratch import Scratch
from tidemart.sources import APP_LOGS, CHANGE_LOG, read_table


class TopicStore:
    """Topic outputs under a folder, with the tables and rejects of their consumers.

    ``messages/topic=<topic>`` holds what was published, ``tables/<topic>`` what
    the topic's consumer keeps and ``rejects/<topic>`` what it cannot use.
    Publishing or consuming a topic again replaces its output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def publish(self, messages: DataFrame) -> None:
        """Write each message to its topic's output."""
        write_partitioned(messages.select(*topics.MESSAGE_COLUMNS), f"{self.root}/messages", ["topic"])

    def messages(self, topic: str) -> DataFrame:
        """What was published to one topic; only its files are read."""
        stored = self.spark.read.schema(topics.MESSAGE_SCHEMA).parquet(f"{self.root}/messages")
        return stored.where(stored.topic == topic)

    def _save(self, rows: DataFrame, kind: str, topic: str) -> DataFrame:
        path = f"{self.root}/{kind}/{topic}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def consume(self, topic: str) -> DataFrame:
        """Run one topic's consumer; returns the state of each of its messages."""
        messages = self.messages(topic)
        table, rejects = topics.consume(messages, topic)
        table = self._save(table, "tables", topic)
        if rejects is not None:
            rejects = self._save(rejects, "rejects", topic)
        return topics.message_states(messages, table, rejects)


def topic_reconcile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Messages published to each topic per day, and what their consumers made of them.

    Topics, tables and rejects stay below ``out``, by default a folder of its
    own in the shared work folder. A message that a consumer lost would count in
    ``published`` and in no other column.
    """
    store = TopicStore(spark, out or Scratch(spark).folder)
    store.publish(topics.log_messages(ingest.log_collect(read_table(spark, data_dir, APP_LOGS))))
    store.publish(topics.change_messages(changes.change_route(read_table(spark, data_dir, CHANGE_LOG))))
    first, *others = [topics.reconcile(store.consume(topic)) for topic in topics.TOPICS]
    for other in others:
        first = first.unionByName(other)
    return first.select("topic", "day", "published", "rejected", "superseded", "stored")


# Reference SQL (DuckDB).
TOPIC_RECONCILE_SQL = "WITH " + RECEIVED_SQL + "," + ORDERS_SQL + "," + LINES_SQL + "," + USERS_SQL + """,
changed AS (
  SELECT 'new_order' AS topic, change_seq, pos, id, reason IS NOT NULL AS rejected FROM order_checked
  UNION ALL SELECT 'order_detail', change_seq, pos, id, reason IS NOT NULL FROM line_checked
  UNION ALL SELECT 'user_info', change_seq, pos, json_extract_string(obj, '$.id'),
                   obj IS NULL OR json_extract_string(obj, '$.id') IS NULL
            FROM messages WHERE topic = 'user_info'
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY topic, rejected, id ORDER BY change_seq DESC, pos DESC) AS place
  FROM changed
),
told AS (
  SELECT topic, log_date AS day, false AS rejected, 1 AS place FROM routed
  UNION ALL
  SELECT p.topic, CAST(m.arrival_time AS DATE), p.rejected, p.place
  FROM placed p JOIN messages m USING (topic, change_seq, pos)
)
SELECT topic, day, count(*) AS published, count(*) FILTER (rejected) AS rejected,
       count(*) FILTER (NOT rejected AND place > 1) AS superseded,
       count(*) FILTER (NOT rejected AND place = 1) AS stored
FROM told GROUP BY topic, day"""
