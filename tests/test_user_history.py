"""Versions of users in time, and sales read with the buyer of that time."""

from __future__ import annotations

from tests.builders import change_log, line, order, user
from tidemart.operators import changes, sales
from tidemart.plans.changes import load_user_versions, user_versions_table


def _user_change(seq, when, row):
    return (seq, when, "ROWDATA", "shopdb", "user_info", "UPDATE", [row])


EARLY = _user_change(1, "2024-01-15 09:00:00", user("u", level="1"))
MIDDLE = _user_change(2, "2024-01-15 10:00:00", user("u", level="2"))
LATE = _user_change(3, "2024-01-15 11:00:00", user("u", level="3"))


def _history(rows):
    return sorted((r.id, r.user_level, r.valid_from.isoformat()[11:16], r.valid_to and r.valid_to.isoformat()[11:16])
                  for r in rows.collect())


def test_ranges_meet_and_the_latest_change_of_one_time_counts(spark):
    same_time = _user_change(4, "2024-01-15 10:00:00", user("u", level="4"))
    broken = _user_change(5, "2024-01-15 10:30:00", "{not json")
    nameless = _user_change(6, "2024-01-15 10:30:00", user(None))
    log = change_log(spark, [LATE, same_time, EARLY, MIDDLE, MIDDLE, same_time, broken, nameless])
    assert _history(changes.user_history(changes.dated_users(log))) == [
        ("u", "1", "09:00", "10:00"), ("u", "3", "11:00", None), ("u", "4", "10:00", "11:00")]


def test_a_late_change_takes_its_place_and_a_repeated_load_changes_nothing(spark, tmp_path):
    table = user_versions_table(str(tmp_path / "versions"))
    load_user_versions(table, change_log(spark, [EARLY, LATE]), 0)
    assert _history(changes.user_history(table.versions(spark))) == [
        ("u", "1", "09:00", "11:00"), ("u", "3", "11:00", None)]
    for load in (1, 1, 2):
        load_user_versions(table, change_log(spark, [MIDDLE]), load)
        assert _history(changes.user_history(table.versions(spark))) == [
            ("u", "1", "09:00", "10:00"), ("u", "2", "10:00", "11:00"), ("u", "3", "11:00", None)]


def test_sales_show_the_buyer_who_held_when_the_order_was_made(spark):
    made = {"first": "08:59:59", "start": "09:00:00", "end": "09:59:59", "next": "10:00:00", "open": "23:00:00"}
    orders = [order(name, create_time=f"2024-01-15 {time}", user="u") for name, time in made.items()]
    log = change_log(spark, [
        EARLY, MIDDLE,
        (7, "2024-01-15 12:00:00", "ROWDATA", "shopdb", "order_info", "INSERT",
         [*orders, order("stranger", user="x"), order("nobody", user=None)]),
        (8, "2024-01-15 12:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT",
         [line(f"l-{name}", name) for name in [*made, "stranger", "nobody"]]),
    ])
    routed = changes.route_changes(log)
    sold = sales.sale_detail(changes.kept_orders(routed), changes.order_line_decode(routed))
    history = changes.user_history(changes.dated_users(log))
    got = {r.order_id: r.user_level for r in sales.enrich_as_ordered(sold, history).collect()}
    assert got == {"first": None, "start": "1", "end": "1", "next": "2", "open": "2",
                   "stranger": None, "nobody": None}
