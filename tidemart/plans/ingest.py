"""Log ingest queries: stamping and routing, rejects, decoded start-ups and actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import ingest
from tidemart.sources import APP_LOGS, read_table


def log_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routable receipt stamped with its receive time, with its topic and day."""
    return ingest.log_collect(read_table(spark, data_dir, APP_LOGS))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose line is not one JSON object."""
    return ingest.log_rejects(read_table(spark, data_dir, APP_LOGS))


def startup_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed start-up rows with log date and hour."""
    return ingest.startup_decode(read_table(spark, data_dir, APP_LOGS))


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action rows with page and item ids as text."""
    return ingest.event_decode(read_table(spark, data_dir, APP_LOGS))


# Reference SQL (DuckDB). A receipt is routable when its line is a JSON object;
# ts is the receive time in epoch ms, truncated, and dates and hours are UTC.
RECEIVED_SQL = """
received AS (
  SELECT DISTINCT recv_id, recv_time, line,
         coalesce(try(json_valid(line) AND json_type(line) = 'OBJECT'), false) AS is_object,
         epoch_us(recv_time) // 1000 AS ts,
         DATE '1970-01-01' + CAST((epoch_us(recv_time) // 1000) // 86400000 AS INTEGER) AS log_date,
         lpad(CAST(((epoch_us(recv_time) // 1000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS log_hour
  FROM app_logs
),
routed AS (
  SELECT *, CASE WHEN json_extract_string(obj, '$.type') = 'startup' THEN 'startup'
                 ELSE 'event' END AS topic
  FROM (SELECT *, CASE WHEN is_object THEN line END AS obj FROM received) WHERE is_object
)"""

STARTUPS_SQL = RECEIVED_SQL + """,
startups AS (
  SELECT recv_id,
         json_extract_string(obj, '$.mid') AS mid, json_extract_string(obj, '$.uid') AS uid,
         json_extract_string(obj, '$.appid') AS appid, json_extract_string(obj, '$.area') AS area,
         json_extract_string(obj, '$.os') AS os, json_extract_string(obj, '$.ch') AS ch,
         json_extract_string(obj, '$.vs') AS vs, json_extract_string(obj, '$.type') AS type,
         ts, log_date, log_hour
  FROM routed WHERE topic = 'startup'
)"""

EVENTS_SQL = RECEIVED_SQL + """,
events AS (
  SELECT recv_id,
         json_extract_string(obj, '$.mid') AS mid, json_extract_string(obj, '$.uid') AS uid,
         json_extract_string(obj, '$.appid') AS appid, json_extract_string(obj, '$.area') AS area,
         json_extract_string(obj, '$.os') AS os, json_extract_string(obj, '$.ch') AS ch,
         json_extract_string(obj, '$.evid') AS evid, json_extract_string(obj, '$.pgid') AS pgid,
         json_extract_string(obj, '$.npgid') AS npgid, json_extract_string(obj, '$.itemid') AS itemid,
         json_extract_string(obj, '$.type') AS type,
         ts, log_date, log_hour
  FROM routed WHERE topic = 'event'
)"""

LOG_COLLECT_SQL = "WITH " + RECEIVED_SQL + """
SELECT recv_id, topic, ts, log_date,
       CAST(json_merge_patch(line, json_object('ts', ts)) AS VARCHAR) AS value
FROM routed"""

LOG_REJECTS_SQL = "WITH " + RECEIVED_SQL + """
SELECT recv_id, recv_time, line FROM received WHERE NOT is_object"""

STARTUP_DECODE_SQL = "WITH " + STARTUPS_SQL + "\nSELECT * FROM startups"

EVENT_DECODE_SQL = "WITH " + EVENTS_SQL + "\nSELECT * FROM events"
