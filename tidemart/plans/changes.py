"""Change-log queries: routing, order, line and user decoding, and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import changes
from tidemart.sinks import KeyedTable, store_by_date
from tidemart.sinks.scratch import Scratch
from tidemart.sources import CHANGE_LOG, read_table


def routed(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Routed messages with envelope copies still included."""
    return changes.route_changes(read_table(spark, data_dir, CHANGE_LOG), topics)


def change_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed row changes, one message per after-image."""
    return changes.change_route(read_table(spark, data_dir, CHANGE_LOG))


def order_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed orders, one per id."""
    return changes.order_cleanse(routed(spark, data_dir, [changes.NEW_ORDER]))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-order messages that fail decoding, with the reason."""
    return changes.order_rejects(routed(spark, data_dir, [changes.NEW_ORDER]))


def order_current(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every order as it is now: updates applied, deleted orders gone.

    The table is written by creation date below ``out``, with its rejects
    beside it, by default in a folder of its own in the shared work folder.
    """
    out = out or Scratch(spark).folder
    versions = changes.order_versions(read_table(spark, data_dir, CHANGE_LOG))
    changes.order_version_rejects(versions).write.mode("overwrite").parquet(f"{out}/rejects")
    return store_by_date(changes.current_orders(versions), f"{out}/orders", "create_date")


def order_line_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines, one per line id."""
    return changes.order_line_decode(routed(spark, data_dir, [changes.ORDER_DETAIL]))


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line messages that fail decoding, with the reason."""
    return changes.order_line_rejects(routed(spark, data_dir, [changes.ORDER_DETAIL]))


def user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of each user."""
    return changes.user_snapshot(routed(spark, data_dir, [changes.USER_INFO]))


def user_versions_table(path: str) -> KeyedTable:
    """The stored versions of all users, one per user and commit time."""
    text = {name: "string" for name in changes.USER_FIELDS}
    return KeyedTable(
        path=path, key=["id", "valid_from"], order=changes.VERSION,
        columns=[*changes.USER_FIELDS, "valid_from"], hidden=changes.VERSION,
        types={**text, "valid_from": "timestamp", "change_seq": "bigint", "pos": "int"})


def load_user_versions(table: KeyedTable, change_log: DataFrame, load: int) -> None:
    """Add the user changes of one numbered load; a load that is run again replaces itself."""
    table.write_batch(changes.dated_users(change_log), load)


def user_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every version of each user with the time range in which it held.

    Versions are stored under ``out``, by default a folder of its own in the
    shared work folder, and given their ranges when read, so that a change which
    arrives late takes its place in time.
    """
    table = user_versions_table(out or f"{Scratch(spark).folder}/user_versions")
    load_user_versions(table, read_table(spark, data_dir, CHANGE_LOG), 0)
    return changes.user_history(table.versions(spark))


# Reference SQL (DuckDB).
MESSAGES_SQL = """
envelopes AS (
  SELECT DISTINCT change_seq, arrival_time,
    CASE WHEN table_name = 'order_info' AND op = 'INSERT' THEN 'new_order'
         WHEN table_name = 'order_detail' AND op = 'INSERT' THEN 'order_detail'
         WHEN table_name = 'user_info' AND op IN ('INSERT', 'UPDATE') THEN 'user_info' END AS topic,
    data
  FROM change_log WHERE entry_type = 'ROWDATA' AND database = 'shopdb'
),
flat AS (
  SELECT change_seq, topic, arrival_time, data, unnest(range(len(data))) AS i
  FROM envelopes WHERE topic IS NOT NULL
),
messages AS (
  SELECT *, CASE WHEN is_object THEN value END AS obj
  FROM (SELECT change_seq, CAST(i AS INTEGER) AS pos, topic, arrival_time, data[i + 1] AS value,
               coalesce(try(json_valid(data[i + 1]) AND json_type(data[i + 1]) = 'OBJECT'), false) AS is_object
        FROM flat)
)"""

ORDERS_SQL = MESSAGES_SQL + """,
order_fields AS (
  SELECT change_seq, pos, arrival_time, value, is_object,
    json_extract_string(obj, '$.id') AS id, json_extract_string(obj, '$.province_id') AS province_id,
    json_extract_string(obj, '$.consignee') AS consignee,
    json_extract_string(obj, '$.order_comment') AS order_comment,
    json_extract_string(obj, '$.consignee_tel') AS consignee_tel,
    json_extract_string(obj, '$.order_status') AS order_status,
    json_extract_string(obj, '$.payment_way') AS payment_way,
    json_extract_string(obj, '$.user_id') AS user_id, json_extract_string(obj, '$.img_url') AS img_url,
    json_extract_string(obj, '$.total_amount') AS total_amount,
    json_extract_string(obj, '$.expire_time') AS expire_time,
    json_extract_string(obj, '$.delivery_address') AS delivery_address,
    json_extract_string(obj, '$.create_time') AS create_time,
    json_extract_string(obj, '$.operate_time') AS operate_time,
    json_extract_string(obj, '$.tracking_no') AS tracking_no,
    json_extract_string(obj, '$.parent_order_id') AS parent_order_id,
    json_extract_string(obj, '$.out_trade_no') AS out_trade_no,
    json_extract_string(obj, '$.trade_body') AS trade_body
  FROM messages WHERE topic = 'new_order'
),
order_checked AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN id IS NULL THEN 'null_id'
         WHEN NOT coalesce(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
              OR try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_create_time'
         WHEN NOT coalesce(regexp_full_match(total_amount, '[0-9]+(\\.[0-9]{1,2})?'), false)
              OR TRY_CAST(total_amount AS DECIMAL(16,2)) IS NULL THEN 'bad_total_amount'
    END AS reason
  FROM order_fields
),
kept_orders AS (
  SELECT id, arg_max(order_checked, (change_seq, pos)) AS r
  FROM order_checked WHERE reason IS NULL GROUP BY id
),
orders AS (
  SELECT id, r.province_id, r.consignee, r.order_comment,
    substring(r.consignee_tel, 1, 4) || '*********' AS consignee_tel,
    r.order_status, r.payment_way, r.user_id, r.img_url,
    CAST(r.total_amount AS DECIMAL(16,2)) AS total_amount, r.expire_time, r.delivery_address,
    r.create_time, r.operate_time, r.tracking_no, r.parent_order_id, r.out_trade_no, r.trade_body,
    CAST(substring(r.create_time, 1, 10) AS DATE) AS create_date, substring(r.create_time, 12, 2) AS create_hour,
    r.arrival_time AS arrival_time
  FROM kept_orders
)"""

LINES_SQL = """
line_fields AS (
  SELECT change_seq, pos, arrival_time, value, is_object,
    json_extract_string(obj, '$.id') AS id, json_extract_string(obj, '$.order_id') AS order_id,
    json_extract_string(obj, '$.sku_name') AS sku_name, json_extract_string(obj, '$.sku_id') AS sku_id,
    json_extract_string(obj, '$.order_price') AS order_price,
    json_extract_string(obj, '$.img_url') AS img_url, json_extract_string(obj, '$.sku_num') AS sku_num
  FROM messages WHERE topic = 'order_detail'
),
line_checked AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN id IS NULL OR order_id IS NULL THEN 'null_id'
         WHEN NOT coalesce(regexp_full_match(order_price, '[0-9]+(\\.[0-9]{1,2})?'), false)
              OR TRY_CAST(order_price AS DECIMAL(16,2)) IS NULL THEN 'bad_order_price'
         WHEN NOT coalesce(regexp_full_match(sku_num, '[0-9]+'), false)
              OR TRY_CAST(sku_num AS INTEGER) IS NULL THEN 'bad_sku_num'
    END AS reason
  FROM line_fields
),
kept_lines AS (
  SELECT id, arg_max(line_checked, (change_seq, pos)) AS r
  FROM line_checked WHERE reason IS NULL GROUP BY id
),
lines AS (
  SELECT id, r.order_id, r.sku_name, r.sku_id, CAST(r.order_price AS DECIMAL(16,2)) AS order_price,
         r.img_url, CAST(r.sku_num AS INTEGER) AS sku_num, r.arrival_time
  FROM kept_lines
)"""

USERS_SQL = """
user_fields AS (
  SELECT change_seq, pos,
    json_extract_string(obj, '$.id') AS id, json_extract_string(obj, '$.login_name') AS login_name,
    json_extract_string(obj, '$.user_level') AS user_level,
    json_extract_string(obj, '$.birthday') AS birthday, json_extract_string(obj, '$.gender') AS gender
  FROM messages WHERE topic = 'user_info' AND is_object
),
users AS (
  SELECT id, r.login_name, r.user_level, r.birthday, r.gender, r.change_seq
  FROM (SELECT id, arg_max(user_fields, (change_seq, pos)) AS r FROM user_fields
        WHERE id IS NOT NULL GROUP BY id)
)"""

CHANGE_ROUTE_SQL = "WITH " + MESSAGES_SQL + """
SELECT change_seq, pos, topic, arrival_time, value FROM messages"""

ORDER_CLEANSE_SQL = "WITH " + ORDERS_SQL + """
SELECT * EXCLUDE (arrival_time) FROM orders"""

ORDER_REJECTS_SQL = "WITH " + ORDERS_SQL + """
SELECT change_seq, pos, reason, value FROM order_checked WHERE reason IS NOT NULL"""

ORDER_LINE_DECODE_SQL = "WITH " + MESSAGES_SQL + "," + LINES_SQL + """
SELECT * FROM lines"""

ORDER_LINE_REJECTS_SQL = "WITH " + MESSAGES_SQL + "," + LINES_SQL + """
SELECT change_seq, pos, reason, value FROM line_checked WHERE reason IS NOT NULL"""

USER_SNAPSHOT_SQL = "WITH " + MESSAGES_SQL + "," + USERS_SQL + """
SELECT * FROM users"""

HISTORY_SQL = """
user_history AS (
  SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
         r.login_name AS login_name, r.user_level AS user_level, r.birthday AS birthday, r.gender AS gender
  FROM (SELECT id, commit_time AS valid_from, arg_max(user_fields, (change_seq, pos)) AS r
        FROM user_fields JOIN (SELECT DISTINCT change_seq, commit_time FROM change_log) USING (change_seq)
        WHERE id IS NOT NULL GROUP BY id, commit_time)
)"""

USER_HISTORY_SQL = "WITH " + MESSAGES_SQL + "," + USERS_SQL + "," + HISTORY_SQL + """
SELECT * FROM user_history"""

ORDER_CURRENT_SQL = """WITH images AS (
  SELECT DISTINCT change_seq, arrival_time,
         CASE WHEN op IN ('INSERT', 'UPDATE') THEN data WHEN op = 'DELETE' THEN old END AS list
  FROM change_log
  WHERE entry_type = 'ROWDATA' AND database = 'shopdb' AND table_name = 'order_info'
),
flat AS (SELECT *, unnest(range(len(list))) AS i FROM images),
messages AS (
  SELECT *, CASE WHEN is_object THEN value END AS obj
  FROM (SELECT change_seq, CAST(i AS INTEGER) AS pos, 'new_order' AS topic, arrival_time, list[i + 1] AS value,
               coalesce(try(json_valid(list[i + 1]) AND json_type(list[i + 1]) = 'OBJECT'), false) AS is_object
        FROM flat)
)""" + ORDERS_SQL.removeprefix(MESSAGES_SQL) + """,
versions AS (
  SELECT c.*, e.op, e.commit_time
  FROM order_checked c JOIN (SELECT DISTINCT change_seq, op, commit_time FROM change_log) e USING (change_seq)
  WHERE CASE WHEN op = 'DELETE' THEN is_object AND id IS NOT NULL ELSE reason IS NULL END
),
latest AS (
  SELECT unnest(r) FROM (
    SELECT arg_max(versions, (op <> 'INSERT', commit_time, change_seq, pos)) AS r FROM versions GROUP BY id)
)
SELECT * EXCLUDE (change_seq, pos, arrival_time, value, is_object, reason, op, commit_time)
         REPLACE (substring(consignee_tel, 1, 4) || '*********' AS consignee_tel,
                  CAST(total_amount AS DECIMAL(16,2)) AS total_amount),
       CAST(substring(create_time, 1, 10) AS DATE) AS create_date, substring(create_time, 12, 2) AS create_hour
FROM latest WHERE op <> 'DELETE'"""
