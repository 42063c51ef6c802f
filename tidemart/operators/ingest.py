"""Ingest of client app logs: receive stamp, topic routing, rejects, decode.

A received post is one row of ``app_logs``. Rows sharing ``recv_id`` are copies
of one receipt (a repeated delivery); a client retry has its own ``recv_id``.
The body is parsed once into a VARIANT (``obj``); everything downstream reads
fields from it.

Operators that are insensitive to copies (first-seen picks, distinct counts)
use the undeduplicated rows and skip a shuffle; operators that list receipts
drop the copies on ``recv_id`` after narrowing to the columns they need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions import (
    epoch_ms,
    is_json_object,
    json_object,
    parsed_once,
    stamped_message,
    utc_date_of_ms,
    utc_hour_of_ms,
)

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"

# Keys of a start-up log and of an action log, in output order.
STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "vs", "type"]
EVENT_FIELDS = [
    "mid", "uid", "appid", "area", "os", "ch", "evid", "pgid", "npgid", "itemid", "type",
]

STARTUP_COLUMNS = ["recv_id", *STARTUP_FIELDS, "ts", "log_date", "log_hour"]
# Every key either kind of log is decoded by, read as text in one JSON pass.
LOG_KEYS = list(dict.fromkeys([*STARTUP_FIELDS, *EVENT_FIELDS]))
LOG_FIELDS_SCHEMA = ", ".join(f"`{key}` STRING" for key in LOG_KEYS)
EVENT_COLUMNS = ["recv_id", *EVENT_FIELDS, "ts", "log_date", "log_hour"]


def receive_window(app_logs: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Keep receipts with a UTC receive date in ``[start, end]``.

    The bounds are plain comparisons on ``recv_time``, so Parquet row groups
    outside them are skipped at the scan.
    """
    if start is not None:
        lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
        app_logs = app_logs.where(F.col("recv_time") >= F.lit(lo))
    if end is not None:
        hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        app_logs = app_logs.where(F.col("recv_time") < F.lit(hi))
    return app_logs


def route_topic(is_object: Column, log_type: Column) -> Column:
    """'startup' when key ``type`` holds exactly the string "startup"; else
    'event', including a missing, null or differently cased type. Null for a
    body that is not one JSON object."""
    return F.when(~is_object, F.lit(None)).when(
        F.coalesce(log_type == F.lit(STARTUP_TOPIC), F.lit(False)),
        F.lit(STARTUP_TOPIC),
    ).otherwise(F.lit(EVENT_TOPIC))


def log_fields(text: Column) -> Column:
    """The decoded keys of a log body as a struct of text.

    ``from_json`` with string fields reads a JSON string as is and any other
    value as its JSON text (41 gives '41'), so page and item ids sent as
    numbers or strings decode alike. Catalyst prunes the struct to the keys a
    query uses.
    """
    return F.from_json(text, LOG_FIELDS_SCHEMA)


def may_say(text: Column, word: str) -> Column:
    """False only when no string in a JSON text can be ``word``: the text neither
    holds it nor has a backslash that could begin an escaped letter."""
    return text.contains(word) | text.contains("\\")


def receive_logs(app_logs: DataFrame) -> DataFrame:
    """Parse and stamp every received row, copies included.

    Adds ``obj`` (VARIANT, null when the line is not one JSON object),
    ``fields`` (the decoded keys), ``ts`` (receive time in epoch ms, the log's
    event time), ``log_date`` (its UTC date) and ``topic``.
    """
    obj = json_object(F.col("line"))
    ts = epoch_ms(F.col("recv_time"))
    return app_logs.select(
        "recv_id",
        "recv_time",
        "line",
        obj.alias("obj"),
        log_fields(F.col("line")).alias("fields"),
        ts.alias("ts"),
        utc_date_of_ms(ts).alias("log_date"),
    ).withColumn("topic", route_topic(
        is_json_object(F.col("line")),
        F.when(may_say(F.col("line"), STARTUP_TOPIC), F.col("fields.type"))))


def log_collect(app_logs: DataFrame) -> DataFrame:
    """Stamp every receipt with its receive time and route it to a topic.

    One row per routable ``recv_id``: ``value`` is the body with key ``ts`` set
    to the receive time in epoch ms, every other key kept.
    """
    receipts = app_logs.select("recv_id", "recv_time", "line").dropDuplicates(["recv_id"])
    return stamp_receipts(receipts)


def stamp_receipts(receipts: DataFrame) -> DataFrame:
    """Routable rows of already deduplicated receipts, stamped."""
    received = receive_logs(receipts).where(F.col("obj").isNotNull())
    return received.select(
        "recv_id",
        "topic",
        "ts",
        "log_date",
        stamped_message(F.col("obj"), F.col("ts")).alias("value"),
    )


def log_rejects(app_logs: DataFrame) -> DataFrame:
    """Receipts whose line is not exactly one JSON object, once per ``recv_id``."""
    received = receive_logs(app_logs).where(F.col("obj").isNull())
    return received.select("recv_id", "recv_time", "line").dropDuplicates(["recv_id"])


def _decode(received: DataFrame, topic: str, fields: list[str], keep=()) -> DataFrame:
    rows = received.where(F.col("topic") == F.lit(topic))
    if topic == STARTUP_TOPIC and "line" in received.columns:
        rows = received.where(may_say(F.col("line"), topic)).where(F.col("topic") == F.lit(topic))
    return rows.select(
        *keep, "recv_id", "ts", "log_date", parsed_once(F.col("fields")).alias("fields"),
    ).select(
        *keep,
        "recv_id",
        *[F.col(f"fields.{key}").alias(key) for key in fields],
        "ts",
        "log_date",
        utc_hour_of_ms(F.col("ts")).alias("log_hour"),
    )


def startup_rows(received: DataFrame, keep=()) -> DataFrame:
    """Decoded start-ups of ``receive_logs`` output, copies still included.
    ``keep`` names extra columns to carry, such as the event-time column a
    stream's watermark is defined on."""
    return _decode(received, STARTUP_TOPIC, STARTUP_FIELDS, keep)


def event_rows(received: DataFrame, keep=()) -> DataFrame:
    """Decoded actions of ``receive_logs`` output, copies still included."""
    return _decode(received, EVENT_TOPIC, EVENT_FIELDS, keep)


def startup_decode(app_logs: DataFrame) -> DataFrame:
    """Typed start-up rows, one per ``recv_id``, with log date and hour."""
    return startup_rows(receive_logs(app_logs)).dropDuplicates(["recv_id"])


def event_decode(app_logs: DataFrame) -> DataFrame:
    """Typed action rows, one per ``recv_id``; page and item ids as text."""
    return event_rows(receive_logs(app_logs)).dropDuplicates(["recv_id"])


def decode_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Decode routed messages (``recv_id, topic, ts, log_date, value``) as a
    topic consumer would, for one topic."""
    fields = STARTUP_FIELDS if topic == STARTUP_TOPIC else EVENT_FIELDS
    parsed = messages.withColumn("fields", log_fields(F.col("value")))
    return _decode(parsed, topic, fields)
