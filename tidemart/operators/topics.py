"""Messages on their topics, the consumers that read them, and a ledger of both.

Producers publish to one output per topic. Every message has the same form,
whatever its topic: ``seq`` and ``pos`` name it (a receipt, or an after-image
within an envelope), ``sent`` is its event time and ``value`` its text. A
consumer reads one topic and nothing else. It gives the topic's table, one row
per id with the message that the row came from, and the messages it rejects.

The ledger looks every published message up in what the consumers wrote. It is
``stored`` if a row came from it, ``superseded`` if its id's row came from a
later message, ``rejected`` if the rejects list it, and ``lost`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemart.functions import utc_date_of_ms
from tidemart.operators import changes, ingest

LOG_TOPICS = [ingest.STARTUP_TOPIC, ingest.EVENT_TOPIC]
CHANGE_TOPICS = [changes.NEW_ORDER, changes.ORDER_DETAIL, changes.USER_INFO]
TOPICS = LOG_TOPICS + CHANGE_TOPICS

MESSAGE_SCHEMA = "seq BIGINT, pos INT, sent TIMESTAMP, value STRING, topic STRING"
MESSAGE_COLUMNS = ["seq", "pos", "sent", "value", "topic"]
STATES = ["stored", "superseded", "rejected", "lost"]

TABLES = {
    changes.NEW_ORDER: (changes.kept_orders, changes.order_rejects),
    changes.ORDER_DETAIL: (changes.kept_lines, changes.order_line_rejects),
    changes.USER_INFO: (changes.kept_users, changes.user_rejects),
}


def log_messages(collected: DataFrame) -> DataFrame:
    """Messages of stamped and routed logs."""
    return collected.select(
        F.col("recv_id").alias("seq"), F.lit(0).alias("pos"), F.timestamp_millis("ts").alias("sent"),
        "value", "topic")


def change_messages(routed: DataFrame) -> DataFrame:
    """Messages of routed row changes."""
    return routed.select(
        F.col("change_seq").alias("seq"), "pos", F.col("arrival_time").alias("sent"), "value", "topic")


def consume(messages: DataFrame, topic: str) -> tuple[DataFrame, DataFrame | None]:
    """The table and the rejects of one topic's messages; log topics have no rejects."""
    if topic in LOG_TOPICS:
        ts = F.unix_millis("sent")
        received = messages.select(
            F.col("seq").alias("recv_id"), "topic", ts.alias("ts"), utc_date_of_ms(ts).alias("log_date"), "value")
        return ingest.decode_messages(received, topic), None
    table, rejects = TABLES[topic]
    routed = messages.select(
        F.col("seq").alias("change_seq"), "pos", "topic", F.col("sent").alias("arrival_time"), "value")
    return table(routed), rejects(routed)


def message_states(messages: DataFrame, table: DataFrame, rejects: DataFrame | None) -> DataFrame:
    """``topic``, ``seq``, ``pos``, ``day`` (UTC) and ``state`` of one topic's messages."""
    told = messages.select("topic", "seq", "pos", utc_date_of_ms(F.unix_millis("sent")).alias("day"), "value")
    if rejects is None:
        held = table.select(F.col("recv_id").alias("seq"), F.lit(True).alias("held"))
        return told.drop("value").join(held, "seq", "left").select(
            "topic", "seq", "pos", "day", F.when(F.col("held"), "stored").otherwise("lost").alias("state"))
    named = told.withColumn("id", F.from_json("value", "id STRING")["id"]).drop("value")
    refused = rejects.select(F.col("change_seq").alias("seq"), "pos", F.lit(True).alias("refused"))
    kept = table.select("id", F.struct(*changes.VERSION).alias("kept"))
    own = F.struct(F.col("seq").alias("change_seq"), "pos")
    state = (
        F.when(F.col("refused"), "rejected").when(F.col("kept") == own, "stored")
        .when(F.col("kept") > own, "superseded").otherwise("lost")
    )
    return named.join(refused, ["seq", "pos"], "left").join(kept, "id", "left").select(
        "topic", "seq", "pos", "day", state.alias("state"))


def reconcile(states: DataFrame) -> DataFrame:
    """Messages of each topic and day, in all and by state."""
    counts = [F.count_if(F.col("state") == F.lit(state)).alias(state) for state in STATES]
    return states.groupBy("topic", "day").agg(F.count("*").alias("published"), *counts)
