"""Small input tables built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tidemart.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def app_logs(spark, rows):
    """rows: (recv_id, 'YYYY-MM-DD HH:MM:SS', line) with line a str or a dict."""
    data = [
        (rid, at(when), "col-1", line if isinstance(line, str) else json.dumps(line))
        for rid, when, line in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["app_logs"])


def change_log(spark, rows):
    """rows: (change_seq, 'YYYY-MM-DD HH:MM:SS', entry_type, database, table, op, [dicts or str])."""
    data = []
    for seq, when, entry, db, table, op, images in rows:
        values = None if images is None else [
            v if isinstance(v, str) or v is None else json.dumps(v) for v in images
        ]
        data.append((seq, at(when), entry, db, table, op, at(when), values, None))
    return spark.createDataFrame(data, SCHEMAS["change_log"])


def order(oid, create_time="2024-01-15 09:05:00", amount="12.50", tel="13800001234", user="1",
          province="7", status="created"):
    return {
        "id": oid, "province_id": province, "consignee": "someone", "order_comment": "",
        "consignee_tel": tel, "order_status": status, "payment_way": "cod", "user_id": user,
        "img_url": None, "total_amount": amount, "expire_time": None, "delivery_address": "x",
        "create_time": create_time, "operate_time": None, "tracking_no": None,
        "parent_order_id": None, "out_trade_no": None, "trade_body": "t",
    }


def line(lid, oid, name="Smart Widget", price="5.00", num="2", sku="3"):
    return {"id": lid, "order_id": oid, "sku_name": name, "sku_id": sku, "order_price": price,
            "img_url": None, "sku_num": num}


def user(uid, level="1", birthday="2000-01-01", gender="M"):
    return {"id": uid, "login_name": f"u{uid}", "user_level": level, "birthday": birthday,
            "gender": gender}


def json_parses(df) -> int:
    """How many times the plan of ``df`` parses a row's JSON text into fields."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
