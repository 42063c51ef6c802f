"""The one-hour order/line join, enrichment, search, pages and shares."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.builders import change_log, line, order, user
from tidemart.operators import changes, sales


def _tables(spark, rows):
    routed = changes.route_changes(change_log(spark, rows))
    return changes.kept_orders(routed), changes.order_line_decode(routed), changes.user_snapshot(routed)


def test_window_is_inclusive_either_way(spark):
    orders, lines, _ = _tables(spark, [
        (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("before", "o")]),
        (2, "2024-01-15 10:00:00", "ROWDATA", "shopdb", "order_info", "INSERT", [order("o")]),
        (3, "2024-01-15 11:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("after", "o")]),
        (4, "2024-01-15 11:00:01", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("late", "o")]),
        (5, "2024-01-15 11:00:02", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("orphan", "x")]),
        (6, "2024-01-15 11:00:03", "ROWDATA", "shopdb", "order_info", "INSERT", [order("lonely")]),
    ])
    got = sorted(r.order_detail_id for r in sales.sale_detail(orders, lines).collect())
    assert got == ["after", "before"]
    misses = {(r.side, r.id): r.reason for r in sales.sale_join_misses(orders, lines).collect()}
    assert misses == {
        ("line", "late"): "outside_window", ("line", "orphan"): "no_order",
        ("order", "lonely"): "no_line",
    }
    pairs = sorted((r.order_id, r.order_detail_id, r.status) for r in sales.order_line_pairs(orders, lines).collect())
    assert ("lonely", None, "order_only") in pairs and ("x", "orphan", "line_only") in pairs


def test_each_pair_once_in_either_arrival_order(spark):
    orders, lines, _ = _tables(spark, [
        (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("l1", "o")]),
        (2, "2024-01-15 09:10:00", "ROWDATA", "shopdb", "order_info", "INSERT", [order("o")]),
        (2, "2024-01-15 09:10:00", "ROWDATA", "shopdb", "order_info", "INSERT", [order("o")]),
        (3, "2024-01-15 09:10:00", "ROWDATA", "shopdb", "order_detail", "INSERT",
         [line("l2", "o"), line("l3", "o")]),
    ])
    assert sorted(r.order_detail_id for r in sales.sale_detail(orders, lines).collect()) == ["l1", "l2", "l3"]


def test_enrichment_uses_the_current_user_and_keeps_unknown_buyers(spark):
    orders, lines, users = _tables(spark, [
        (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "user_info", "INSERT", [user("u1", level="1", birthday="2004-01-20")]),
        (2, "2024-01-15 09:00:01", "ROWDATA", "shopdb", "user_info", "UPDATE", [user("u1", level="2", birthday="2004-01-20")]),
        (3, "2024-01-15 09:00:02", "ROWDATA", "shopdb", "user_info", "INSERT", [user("u2", birthday="2004-01-21")]),
        (4, "2024-01-15 09:00:03", "ROWDATA", "shopdb", "user_info", "INSERT", [user("u3", birthday="0000-00-00")]),
        (5, "2024-01-15 09:00:04", "ROWDATA", "shopdb", "order_info", "INSERT", [
            order("a", user="u1"), order("b", user="u2"), order("c", user="nobody"), order("d", user="u3"),
        ]),
        (6, "2024-01-15 09:00:05", "ROWDATA", "shopdb", "order_detail", "INSERT", [
            line("la", "a"), line("lb", "b"), line("lc", "c"), line("ld", "d"),
        ]),
    ])
    rows = {r.order_detail_id: r for r in sales.enrich(sales.sale_detail(orders, lines), users).collect()}
    assert (rows["la"].user_level, rows["la"].user_age) == ("2", 20)
    assert rows["lb"].user_age == 19
    assert (rows["lc"].user_gender, rows["lc"].user_age, rows["lc"].user_level) == (None, None, None)
    assert rows["ld"].user_age is None and rows["ld"].user_gender == "M"


def _matches(spark, names_and_ages):
    rows = [
        (f"l{i}", "o", "s", f"2024-01-15 09:{i:02d}:00", "u", "1", name, None, 1,
         dt.date(2024, 1, 15), "7", gender, age, "1")
        for i, (name, age, gender) in enumerate(names_and_ages)
    ]
    schema = (
        "order_detail_id STRING, order_id STRING, order_status STRING, create_time STRING, "
        "user_id STRING, sku_id STRING, sku_name STRING, sku_price DECIMAL(16,2), sku_num INT, "
        "dt DATE, province_id STRING, user_gender STRING, user_age INT, user_level STRING"
    )
    return spark.createDataFrame(rows, schema)


def test_search_terms_ignore_case_order_and_repeats(spark):
    enriched = _matches(spark, [("Smart Phone Pro", 1, "M"), ("phone", 1, "M"), (None, 1, "M"),
                                ("SMARTPHONE", 1, "F")])
    day = dt.date(2024, 1, 15)

    def ids(keyword):
        return sorted(r.order_detail_id for r in sales.search(enriched, day, keyword).collect())

    assert ids("smart") == ids("SMART") == ["l0", "l3"]
    assert ids("phone  smart") == ids("smart phone smart") == ["l0", "l3"]
    assert ids("") == ids("   ") == ["l0", "l1", "l2", "l3"]
    assert ids("pro smart") == ["l0"]
    assert sales.search(enriched, dt.date(2024, 1, 16), "").count() == 0


def test_pages_partition_the_result(spark):
    enriched = _matches(spark, [(f"item {i}", 1, "M") for i in range(25)])
    matches = sales.search(enriched, dt.date(2024, 1, 15), "item")
    pages = [sales.search_page(matches, start, 10).collect() for start in (0, 10, 20, 30)]
    assert [len(p) for p in pages] == [10, 10, 5, 0]
    seen = [r.order_detail_id for p in pages for r in p]
    assert len(seen) == len(set(seen)) == 25
    assert [r.pos for p in pages for r in p] == list(range(25))


def test_ranked_pages_equal_sorted_ones_and_read_only_their_ranges(spark, tmp_path):
    enriched = _matches(spark, [(f"item {i}", 1, "M") for i in range(90)])
    matches = sales.search(enriched, dt.date(2024, 1, 15), "item")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows in one range
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    ranked = sales.RankedSearch(matches, str(tmp_path / "pages"))
    spark.conf.set(coalesce, before)
    for start in (0, 7, 40, 85, 90, 500):
        assert ranked.page(start, 10).collect() == sales.search_page(matches, start, 10).collect()
    # A page that begins with the second range reads nothing of the first.
    (first, rows), (second, _), *_ = ranked.counts
    plan = ranked.page(rows, 10)._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\]", plan).group(1)
    ranges = re.findall(r"\d+", re.sub(r"#\d+", "", filters))
    assert str(second) in ranges and str(first) not in ranges
    none = sales.RankedSearch(matches.where("false"), str(tmp_path / "none"))
    assert none.page(0, 10).count() == 0
    with pytest.raises(ValueError):
        ranked.page(-1, 10)


def test_age_bands_and_gender_shares(spark):
    enriched = _matches(spark, [("x", 19, "M"), ("x", 20, "F"), ("x", 29, ""), ("x", 30, None),
                                ("x", None, "M")])
    matches = sales.search(enriched, dt.date(2024, 1, 15), "")
    bands = {r.band: (r.n, r.share) for r in sales.age_shares(matches).collect()}
    assert {k: v[0] for k, v in bands.items()} == {"20岁以下": 1, "20-30岁": 2, "30岁以上": 1, "unknown": 1}
    assert abs(sum(v[1] for v in bands.values()) - 1.0) < 1e-12
    genders = {r.gender: r.n for r in sales.gender_shares(matches).collect()}
    assert genders == {"男": 2, "女": 1, "unknown": 2}
    none = sales.age_shares(sales.search(enriched, dt.date(2024, 1, 16), "")).collect()
    assert len(none) == 4 and all(r.n == 0 and r.share is None for r in none)
