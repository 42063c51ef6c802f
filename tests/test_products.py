"""Funnel, products bought together, the product-name index and payments."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from tests.builders import change_log, order
from tidemart.operators import changes, payments, products, sales
from tidemart.operators.sales import SALE_COLUMNS
from tidemart.plans.products import SaleIndex

DAY = dt.date(2024, 1, 15)
SALE_SCHEMA = (
    "order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
    "sku_id string, sku_name string, sku_price decimal(16,2), sku_num int, dt date, province_id string")


def _sales(spark, rows):
    """rows: dicts of sale columns; the rest is null."""
    data = [tuple({"order_detail_id": str(i), "dt": DAY, **row}.get(c) for c in SALE_COLUMNS)
            for i, row in enumerate(rows)]
    return spark.createDataFrame(data, SALE_SCHEMA)


NAMES = ["Smart LAMP 3", "lamps, lamplight", "  Ärmel weiß  ", "智能手表 smart", "a", "ab abc abcd", "", "  ", None,
         "x" * 3000 + "lamp", "art smart art", "Mars tram"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    rows = [{"sku_name": name, "sku_id": str(i % 5) if i else None} for i, name in enumerate(NAMES * 2)]
    rows.append({"sku_name": "smart lamp", "dt": DAY + dt.timedelta(days=1)})
    sold = _sales(spark, rows)
    return sold, SaleIndex(spark, str(tmp_path_factory.mktemp("index"))).build(sold)


@pytest.mark.parametrize("keyword", [
    "lamp", "LAMP smart", "a", "bc", "art", "rt sm", "手表", "ärm", "nothing", "abcd ab", "smart Smart", "", None, "xxxxlamp"])
def test_stored_search_equals_a_scan(spark, index, keyword):
    sold, stored = index
    ids = lambda rows: sorted(r.order_detail_id for r in rows.select("order_detail_id").collect())
    enriched = sales.enrich(sold, spark.createDataFrame([], "id string, gender string, birthday string, user_level string"))
    assert ids(stored.search(DAY, keyword)) == ids(sales.search(enriched, DAY, keyword))


def test_suggestions_count_every_name_that_holds_the_word(index):
    sold, stored = index
    rows = [(r.dt, r.sku_name.lower(), r.sku_id) for r in sold.collect() if r.sku_name]
    expected = {}
    for day, term in {(day, term) for day, name, _ in rows for term in name.split()}:
        hits = [sku for d, name, sku in rows if d == day and term in name]
        expected[day, term] = (len(hits), len({sku for sku in hits if sku is not None}))
    assert {(r.dt, r.term): (r.total, r.products) for r in stored.suggest().collect()} == expected


def test_products_bought_together_equal_a_plain_count(spark):
    orders = {"o1": "abca", "o2": "ab", "o3": "c", "o4": "bd", "o5": "a"}
    rows = [{"order_id": o, "sku_id": s} for o, held in orders.items() for s in held]
    got = {(r.sku_id, r.with_sku_id): (r.orders, r.share, r.lift) for r in products.bought_together(
        products.order_products(_sales(spark, [*rows, {"order_id": "o5", "sku_id": None}]))).collect()}
    has = {s: {o for o, held in orders.items() if s in held} for s in "abcd"}
    expected = {
        (a, b): (len(has[a] & has[b]), len(has[a] & has[b]) / len(has[a]),
                 pytest.approx(len(has[a] & has[b]) * len(orders) / len(has[a]) / len(has[b])))
        for a, b in itertools.permutations("abcd", 2) if has[a] & has[b]}
    assert got == expected


def test_each_funnel_step_follows_the_one_before(spark):
    start = int(dt.datetime(2024, 1, 15, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    actions = [
        ("paid", "clickItem", 0), ("paid", "addCart", 0),
        ("early-cart", "addCart", -1), ("early-cart", "clickItem", 0),
        ("late-cart", "addCart", -1), ("late-cart", "clickItem", 0), ("late-cart", "addCart", 5000),
        ("no-click", "addCart", 0), ("unpaid", "clickItem", 0), ("unpaid", "clickItem", 9), ("unpaid", "addCart", 7),
        (None, "clickItem", 0), ("other", "CLICKITEM", 0),
    ]
    acted = spark.createDataFrame([(uid, "7", evid, start + after) for uid, evid, after in actions],
                                  "uid string, itemid string, evid string, ts bigint")
    sold = _sales(spark, [
        {"order_id": "p", "user_id": "paid", "sku_id": "7", "create_time": "2024-01-15 12:00:00"},
        {"order_id": "q", "user_id": "paid", "sku_id": "7", "create_time": "2024-01-15 12:00:09"},
        {"order_id": "u", "user_id": "unpaid", "sku_id": "7", "create_time": "2024-01-15 12:00:01"},
        {"order_id": "p", "user_id": "late-cart", "sku_id": "7", "create_time": "2024-01-15 12:00:04"},
        {"order_id": "p", "user_id": "early-cart", "sku_id": "7", "create_time": "2024-01-15 12:00:04"},
    ])
    paid = spark.createDataFrame([("p",), ("p",)], "order_id string")
    rows = products.purchase_funnel(products.funnel_actions(acted), sold, paid).collect()
    assert [tuple(r) for r in rows] == [(DAY, "7", 4, 3, 2, 1)]


def test_orders_against_their_payments(spark):
    def payment(pid, oid, amount="12.50"):
        return {"id": pid, "order_id": oid, "total_amount": amount}

    log = change_log(spark, [
        (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_info", "INSERT",
         [order(oid) for oid in ("equal", "twice", "unpaid", "fixed", "rejected")]),
        (2, "2024-01-15 09:00:01", "ROWDATA", "shopdb", "payment_info", "INSERT",
         [payment("1", "equal"), payment("2", "twice"), payment("3", "twice"), payment("4", "gone"),
          payment("5", "fixed", "1.00"), payment("6", "rejected", "much"), payment(None, "equal"),
          payment("7", None), "[1]", None]),
        (3, "2024-01-15 09:00:02", "ROWDATA", "shopdb", "payment_info", "INSERT", [payment("5", "fixed")]),
        (3, "2024-01-15 09:00:02", "ROWDATA", "shopdb", "payment_info", "INSERT", [payment("5", "fixed")]),
        (4, "2024-01-15 09:00:03", "ROWDATA", "shopdb", "payment_info", "UPDATE", [payment("8", "unpaid")]),
    ])
    checked = changes.check_payments(log)
    orders = changes.current_orders(changes.order_versions(log))
    got = {r.order_id: (r.finding, r.payments, str(r.paid_amount))
           for r in payments.reconcile(orders, changes.kept_payments(checked)).collect()}
    assert got == {
        "equal": ("equal", 1, "12.50"), "twice": ("differs", 2, "25.00"), "unpaid": ("no_payment", 0, "0.00"),
        "fixed": ("equal", 1, "12.50"), "rejected": ("no_payment", 0, "0.00"), "gone": ("no_order", 1, "12.50")}
    assert sorted(r.reason for r in changes.payment_rejects(checked).collect()) == [
        "bad_total_amount", "not_json", "not_json", "null_id", "null_id"]
