"""Database change envelopes: routing, flattening and decoding.

An envelope of ``change_log`` carries the table, the operation and the
after-images of the changed rows (``data``, one JSON object per row, every
value a string or null). Rows sharing ``change_seq`` are copies of one
envelope.

Routing keeps row changes of the shop database that a downstream job uses and
flattens each after-image into one message ``(change_seq, pos, topic,
arrival_time, value)``. The decoders validate messages, list rejects with the
first failing reason, and keep one row per id: the occurrence with the greatest
``(change_seq, pos)``. That pick is a maximum, so envelope copies cannot change
it and the decoders skip deduplicating envelopes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemart.functions import (
    decimal_text_ok,
    is_json_object,
    mask_prefix,
    parsed_once,
    plain_int_text_ok,
    valid_datetime_text,
)

ROUTED_ENTRY = "ROWDATA"
ROUTED_DATABASE = "shopdb"
# (table, operation) -> topic. Everything else is dropped: transaction
# markers, every DELETE, order updates and other tables.
ROUTES = {
    ("order_info", "INSERT"): "new_order",
    ("order_detail", "INSERT"): "order_detail",
    ("user_info", "INSERT"): "user_info",
    ("user_info", "UPDATE"): "user_info",
}
NEW_ORDER = "new_order"
ORDER_DETAIL = "order_detail"
USER_INFO = "user_info"
PAYMENT = "payment"

ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
    "trade_body",
]
ORDER_COLUMNS = [*ORDER_FIELDS, "create_date", "create_hour"]
LINE_FIELDS = ["id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"]
LINE_COLUMNS = [*LINE_FIELDS, "arrival_time"]
PAYMENT_FIELDS = ["id", "order_id", "total_amount"]
USER_FIELDS = ["id", "login_name", "user_level", "birthday", "gender"]
USER_COLUMNS = [*USER_FIELDS, "change_seq"]

MONEY = "decimal(16,2)"
VERSION = ["change_seq", "pos"]


def topic_of(table: Column, op: Column) -> Column:
    """The topic of a (table, operation) pair, or null when it is not routed."""
    branches = [((table == t) & (op == o), topic) for (t, o), topic in ROUTES.items()]
    first_cond, first_topic = branches[0]
    expr = F.when(first_cond, F.lit(first_topic))
    for cond, topic in branches[1:]:
        expr = expr.when(cond, F.lit(topic))
    return expr


def route_changes(change_log: DataFrame, topics: list[str] | None = None, keep=()) -> DataFrame:
    """Routed after-images, one message per element of ``data``, copies included.

    ``pos`` is the element's 0-based position; ``value`` its text unchanged,
    valid JSON or not. Before-images are ignored. ``topics`` narrows the
    output to some topics; their tables become a plain ``IN`` filter that
    reaches the Parquet scan. ``keep`` names extra envelope columns to carry.
    """
    if topics is not None:
        tables = sorted({t for (t, _o), topic in ROUTES.items() if topic in topics})
        change_log = change_log.where(F.col("table_name").isin(*tables))
    envelopes = change_log.where(
        (F.col("entry_type") == F.lit(ROUTED_ENTRY))
        & (F.col("database") == F.lit(ROUTED_DATABASE))
    ).select(
        *keep,
        "change_seq",
        "arrival_time",
        topic_of(F.col("table_name"), F.col("op")).alias("topic"),
        "data",
    ).where(F.col("topic").isNotNull())
    if topics is not None:
        envelopes = envelopes.where(F.col("topic").isin(*topics))
    return envelopes.select(
        *keep, "change_seq", "topic", "arrival_time", F.posexplode("data").alias("pos", "value")
    ).select(
        *keep, "change_seq", F.col("pos").cast("int").alias("pos"), "topic", "arrival_time", "value")


def change_route(change_log: DataFrame) -> DataFrame:
    """Routed messages, one per ``(change_seq, pos)``."""
    return route_changes(change_log).dropDuplicates(["change_seq", "pos"])


def _fields(routed: DataFrame, topic: str, fields: list[str], keep=()) -> DataFrame:
    """Messages of one topic with the object check and their keys as text.

    One ``from_json`` pass with string fields reads every key; the VARIANT
    parse only decides whether the value is exactly one JSON object. ``keep``
    names extra columns to carry through.
    """
    messages = routed.where(F.col("topic") == F.lit(topic))
    schema = ", ".join(f"`{key}` STRING" for key in fields)
    carried = [*keep, "change_seq", "pos", "arrival_time", "value"]
    parsed = messages.select(*carried, F.struct(
        is_json_object(F.col("value")).alias("is_object"),
        F.from_json(F.col("value"), schema).alias("f"),
    ).alias("v")).select(*carried, parsed_once(F.col("v")).alias("v"))
    return parsed.select(
        *keep, "change_seq", "pos", "arrival_time", "value", "v.is_object",
        *[F.when(F.col("v.is_object"), F.col(f"v.f.{key}")).alias(key) for key in fields],
    )


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    (fail, reason), *rest = checks
    expr = F.when(fail, F.lit(reason))
    for fail, reason in rest:
        expr = expr.when(fail, F.lit(reason))
    return expr


def _latest(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest (change_seq, pos)."""
    pick = F.max_by(F.struct(*columns), F.struct(*VERSION))
    return rows.groupBy(key).agg(pick.alias("row")).select("row.*")


def _rejects(checked: DataFrame) -> DataFrame:
    return (
        checked.where(F.col("reason").isNotNull())
        .select("change_seq", "pos", "reason", "value")
        .dropDuplicates(["change_seq", "pos"])
    )


# Orders -----------------------------------------------------------------------

def check_orders(routed: DataFrame, keep=()) -> DataFrame:
    """New-order messages with their fields and ``reason`` (null when accepted)."""
    rows = _fields(routed, NEW_ORDER, ORDER_FIELDS, keep)
    amount = F.col("total_amount").try_cast(MONEY)
    reason = _first_failure([
        (~F.col("is_object"), "not_json"),
        (F.col("id").isNull(), "null_id"),
        (~valid_datetime_text(F.col("create_time")), "bad_create_time"),
        (~decimal_text_ok(F.col("total_amount")) | amount.isNull(), "bad_total_amount"),
    ])
    return rows.withColumn("reason", reason)


def order_rejects(routed: DataFrame) -> DataFrame:
    """New-order messages that cannot be decoded, with the first failing reason."""
    return _rejects(check_orders(routed))


def kept_orders(routed: DataFrame) -> DataFrame:
    """Accepted orders, one per id, with the arrival time and version of the kept row."""
    accepted = check_orders(routed).where(F.col("reason").isNull())
    latest = _latest(accepted, "id", [*ORDER_FIELDS, *VERSION, "arrival_time"])
    return latest.select(*cleansed_columns(), *VERSION, "arrival_time")


def cleansed_columns() -> list[Column]:
    """The columns of the order table, from an accepted order's fields."""
    return [
        *[cleanse_order_field(c) for c in ORDER_FIELDS],
        F.to_date(F.substring("create_time", 1, 10)).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
    ]


def cleanse_order_field(name: str) -> Column:
    """Masked phone, decimal amount; every other field copied unchanged."""
    if name == "consignee_tel":
        return mask_prefix(F.col(name)).alias(name)
    if name == "total_amount":
        return F.col(name).cast(MONEY).alias(name)
    return F.col(name)


def order_cleanse(routed: DataFrame) -> DataFrame:
    """The cleansed order table: one row per order id."""
    return kept_orders(routed).select(*ORDER_COLUMNS)


def order_versions(change_log: DataFrame) -> DataFrame:
    """Inserts, updates and deletions of orders, decoded, with ``op`` and ``reason``.

    A deletion only needs an id, which its before-image gives.
    """
    envelopes = change_log.where(
        (F.col("entry_type") == F.lit(ROUTED_ENTRY)) & (F.col("database") == F.lit(ROUTED_DATABASE))
        & (F.col("table_name") == F.lit("order_info")))
    images = F.when(F.col("op").isin("INSERT", "UPDATE"), F.col("data")).when(
        F.col("op") == F.lit("DELETE"), F.col("old"))
    rows = envelopes.select(
        "change_seq", "arrival_time", "commit_time", "op", F.lit(NEW_ORDER).alias("topic"),
        F.posexplode(images).alias("pos", "value"))
    checked = check_orders(rows, keep=["op", "commit_time"])
    needs_id = F.col("reason").isin("not_json", "null_id")
    return checked.withColumn(
        "reason", F.when((F.col("op") != F.lit("DELETE")) | needs_id, F.col("reason")))


def order_version_rejects(versions: DataFrame) -> DataFrame:
    """Versions of orders that cannot be decoded, with the first failing reason."""
    return _rejects(versions)


def current_orders(versions: DataFrame) -> DataFrame:
    """The current row of every order that is not deleted.

    The latest commit wins, but an insert never replaces an update or a
    deletion. The pick is a maximum, so neither arrival order nor repeated
    deliveries can change it.
    """
    order = F.struct(F.col("op") != F.lit("INSERT"), "commit_time", *VERSION)
    latest = (
        versions.where(F.col("reason").isNull())
        .groupBy("id").agg(F.max_by(F.struct(*ORDER_FIELDS, "op"), order).alias("row"))
        .select("row.*")
    )
    return latest.where(F.col("op") != F.lit("DELETE")).select(*cleansed_columns())


# Payments ---------------------------------------------------------------------

def check_payments(change_log: DataFrame) -> DataFrame:
    """Inserted payments with their fields and ``reason`` (null when accepted)."""
    inserted = change_log.where(
        (F.col("entry_type") == F.lit(ROUTED_ENTRY)) & (F.col("database") == F.lit(ROUTED_DATABASE))
        & (F.col("table_name") == F.lit("payment_info")) & (F.col("op") == F.lit("INSERT")))
    messages = inserted.select(
        "change_seq", "arrival_time", F.lit(PAYMENT).alias("topic"),
        F.posexplode("data").alias("pos", "value"))
    amount = F.col("total_amount").try_cast(MONEY)
    reason = _first_failure([
        (~F.col("is_object"), "not_json"),
        (F.col("id").isNull() | F.col("order_id").isNull(), "null_id"),
        (~decimal_text_ok(F.col("total_amount")) | amount.isNull(), "bad_total_amount"),
    ])
    return _fields(messages, PAYMENT, PAYMENT_FIELDS).withColumn("reason", reason)


def payment_rejects(checked: DataFrame) -> DataFrame:
    """Payments that cannot be decoded, with the first failing reason."""
    return _rejects(checked)


def kept_payments(checked: DataFrame) -> DataFrame:
    """Accepted payments, one per id: the latest message of each."""
    latest = _latest(checked.where(F.col("reason").isNull()), "id", PAYMENT_FIELDS)
    return latest.withColumn("total_amount", F.col("total_amount").cast(MONEY))


# Order lines ------------------------------------------------------------------

def check_lines(routed: DataFrame) -> DataFrame:
    """Order-line messages with their fields and ``reason`` (null when accepted)."""
    rows = _fields(routed, ORDER_DETAIL, LINE_FIELDS)
    price = F.col("order_price").try_cast(MONEY)
    count = F.col("sku_num").try_cast("int")
    reason = _first_failure([
        (~F.col("is_object"), "not_json"),
        (F.col("id").isNull() | F.col("order_id").isNull(), "null_id"),
        (~decimal_text_ok(F.col("order_price")) | price.isNull(), "bad_order_price"),
        (~plain_int_text_ok(F.col("sku_num")) | count.isNull(), "bad_sku_num"),
    ])
    return rows.withColumn("reason", reason)


def order_line_rejects(routed: DataFrame) -> DataFrame:
    """Order-line messages that cannot be decoded, with the first failing reason."""
    return _rejects(check_lines(routed))


def kept_lines(routed: DataFrame) -> DataFrame:
    """Typed order lines, one per line id, with the version of the kept message."""
    accepted = check_lines(routed).where(F.col("reason").isNull())
    latest = _latest(accepted, "id", [*LINE_FIELDS, *VERSION, "arrival_time"])
    return latest.select(
        "id",
        "order_id",
        "sku_name",
        "sku_id",
        F.col("order_price").cast(MONEY).alias("order_price"),
        "img_url",
        F.col("sku_num").cast("int").alias("sku_num"),
        "arrival_time",
        *VERSION,
    )


def order_line_decode(routed: DataFrame) -> DataFrame:
    """Typed order lines, one per line id, with their envelope's arrival time."""
    return kept_lines(routed).drop(*VERSION)


# Users ------------------------------------------------------------------------

def check_users(routed: DataFrame, keep=()) -> DataFrame:
    """User messages with their fields and ``reason`` (null when usable)."""
    reason = _first_failure([(~F.col("is_object"), "not_json"), (F.col("id").isNull(), "null_id")])
    return _fields(routed, USER_INFO, USER_FIELDS, keep).withColumn("reason", reason)


def user_rejects(routed: DataFrame) -> DataFrame:
    """User messages that name no user, with the reason."""
    return _rejects(check_users(routed))


def user_versions(routed: DataFrame) -> DataFrame:
    """Usable user after-images (a JSON object with an id) and their version."""
    return check_users(routed).where(F.col("reason").isNull()).select(*USER_FIELDS, *VERSION)


def kept_users(routed: DataFrame) -> DataFrame:
    """The after-image of each user with the greatest version, and that version."""
    return _latest(user_versions(routed), "id", [*USER_FIELDS, *VERSION])


def user_snapshot(routed: DataFrame) -> DataFrame:
    """The current row of each user: the after-image with the greatest version.

    An update is a full after-image, so it replaces the whole row.
    """
    return kept_users(routed).select(*USER_COLUMNS)


def dated_users(change_log: DataFrame) -> DataFrame:
    """Usable user after-images, each with the commit time it holds from."""
    routed = route_changes(change_log, [USER_INFO], keep=["commit_time"])
    checked = check_users(routed, keep=["commit_time"]).where(F.col("reason").isNull())
    return checked.select(*USER_FIELDS, F.col("commit_time").alias("valid_from"), *VERSION)


def user_history(versions: DataFrame) -> DataFrame:
    """Every version of each user with the time range in which it held.

    A version ends where the user's next one begins; the last has no end. Of
    versions that begin together the latest change counts. One sort per user
    settles both: a version whose successor begins at the same time never held,
    which also drops repeated deliveries.
    """
    in_time = Window.partitionBy("id").orderBy("valid_from", *VERSION)
    ended = versions.withColumn("valid_to", F.lead("valid_from").over(in_time))
    held = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return ended.where(held).select(
        "id", "valid_from", "valid_to", *[name for name in USER_FIELDS if name != "id"])
