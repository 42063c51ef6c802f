"""Change routing, decoding, rejects and order amounts on made-up envelopes."""

from __future__ import annotations

import datetime as dt
import decimal

from tests.builders import change_log, json_parses, line, order, user
from tidemart.operators import changes, orders


def _log(spark):
    return change_log(spark, [
        (1, "2024-01-15 09:00:00", "TRANSACTIONBEGIN", "shopdb", None, None, None),
        (2, "2024-01-15 09:00:01", "ROWDATA", "shopdb", "order_info", "INSERT",
         [order("o1"), order("o2", amount="7")]),
        (2, "2024-01-15 09:00:01", "ROWDATA", "shopdb", "order_info", "INSERT",
         [order("o1"), order("o2", amount="7")]),
        (3, "2024-01-15 09:10:00", "ROWDATA", "shopdb", "order_info", "UPDATE", [order("o1")]),
        (4, "2024-01-15 09:11:00", "ROWDATA", "shopdb", "user_info", "UPDATE", [user("u1", level="2")]),
        (5, "2024-01-15 09:12:00", "ROWDATA", "shopdb", "user_info", "DELETE", [user("u1")]),
        (6, "2024-01-15 09:13:00", "ROWDATA", "shopdb_audit", "order_info", "INSERT", [order("o9")]),
        (7, "2024-01-15 09:14:00", "ROWDATA", "shopdb", "Order_Info", "INSERT", [order("o8")]),
        (8, "2024-01-15 09:15:00", "TRANSACTIONEND", "shopdb", None, None, None),
    ])


def test_routing_keeps_only_routed_row_changes_once(spark):
    routed = changes.change_route(_log(spark)).collect()
    got = sorted((r.change_seq, r.pos, r.topic) for r in routed)
    assert got == [(2, 0, "new_order"), (2, 1, "new_order"), (4, 0, "user_info")]


def test_order_checks_report_the_first_failing_reason(spark):
    log = change_log(spark, [
        (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_info", "INSERT", [
            order("ok", amount="12.50"),
            "{bad",
            order(None),
            order("t1", create_time="2024-01-15"),
            order("t2", create_time="2024/01/15 09:05:00"),
            order("t3", create_time="2024-02-30 09:05:00"),
            order("a1", amount=""),
            order("a2", amount="1,2593.28"),
            order("a3", amount=None),
            order("a4", amount="1.234"),
            order("both", create_time=None, amount=None),
        ]),
    ])
    routed = changes.route_changes(log)
    reasons = {r.pos: r.reason for r in changes.order_rejects(routed).collect()}
    assert reasons == {
        1: "not_json", 2: "null_id", 3: "bad_create_time", 4: "bad_create_time",
        5: "bad_create_time", 6: "bad_total_amount", 7: "bad_total_amount",
        8: "bad_total_amount", 9: "bad_total_amount", 10: "bad_create_time",
    }
    kept = changes.order_cleanse(routed).collect()
    assert [(r.id, r.total_amount, r.create_hour, str(r.create_date)) for r in kept] == [
        ("ok", decimal.Decimal("12.50"), "09", "2024-01-15")
    ]


def test_phone_mask_keeps_four_characters(spark):
    log = change_log(spark, [
        (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_info", "INSERT",
         [order("a", tel="13800001234"), order("b", tel="13"), order("c", tel=None)]),
    ])
    masked = {r.id: r.consignee_tel for r in changes.order_cleanse(changes.route_changes(log)).collect()}
    assert masked == {"a": "1380*********", "b": "13*********", "c": None}


def test_latest_version_wins_per_id(spark):
    log = change_log(spark, [
        (5, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "user_info", "UPDATE", [user("u", level="2")]),
        (3, "2024-01-15 09:05:00", "ROWDATA", "shopdb", "user_info", "INSERT", [user("u", level="1")]),
        (6, "2024-01-15 09:06:00", "ROWDATA", "shopdb", "user_info", "UPDATE",
         [user("v", level="1"), user("v", level="3")]),
    ])
    snapshot = {r.id: (r.user_level, r.change_seq) for r in changes.user_snapshot(changes.route_changes(log)).collect()}
    assert snapshot == {"u": ("2", 5), "v": ("3", 6)}


def test_line_checks(spark):
    log = change_log(spark, [
        (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT", [
            line("l1", "o1"), line("l2", None), line("l3", "o1", price=""),
            line("l4", "o1", num="two"), line("l5", "o1", num="-1"), "[1]",
        ]),
    ])
    routed = changes.route_changes(log)
    reasons = {r.pos: r.reason for r in changes.order_line_rejects(routed).collect()}
    assert reasons == {1: "null_id", 2: "bad_order_price", 3: "bad_sku_num", 4: "bad_sku_num", 5: "not_json"}
    lines = changes.order_line_decode(routed).collect()
    assert [(r.id, r.sku_num, r.order_price) for r in lines] == [("l1", 2, decimal.Decimal("5.00"))]


def test_amounts_of_an_empty_day(spark):
    log = change_log(spark, [
        (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_info", "INSERT", [order("o1")]),
    ])
    cleansed = changes.order_cleanse(changes.route_changes(log))
    empty = dt.date(2024, 3, 1)
    assert orders.amount_total(cleansed, empty).collect()[0].order_amount is None
    hours = orders.amount_hour_compare(spark, cleansed, empty).collect()
    assert len(hours) == 24 and all(r.today == 0 and r.yesterday == 0 for r in hours)
    day = dt.date(2024, 1, 15)
    hourly = orders.amount_hour_compare(spark, cleansed, day).collect()
    assert sum(r.today for r in hourly) == orders.amount_total(cleansed, day).collect()[0].order_amount


def test_filters_on_fields_do_not_parse_a_message_again(spark):
    routed = changes.route_changes(_log(spark))
    for checked in (changes.check_orders(routed), changes.check_lines(routed), changes.check_users(routed)):
        assert json_parses(checked.where("reason IS NULL")) == 1
