"""The late-row report against Spark's own figures and counts by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from tests.builders import app_logs, change_log, line, order
from tidemart.sources import stream_table
from tidemart.streaming import (
    ENTRIES, ChangeRouteJob, LateRowsJob, LogCollectJob, late_rows, run_until_done,
)


def startup(number: int, when: str, mid: str = "d1"):
    return number, when, {"type": "startup", "mid": mid}


def action(number: int, when: str):
    return number, when, {"type": "event", "mid": "d1", "evid": "coupon"}


LOGS = [
    [startup(1, "2024-01-10 10:00:00"), action(2, "2024-01-10 10:00:00")],
    [startup(3, "2024-01-20 10:00:00"), action(4, "2024-01-20 10:00:00")],
    # The watermark that this batch drops by is still that of the first one, 2024-01-08 10:00:00.
    [startup(5, "2024-01-09 10:00:00"), action(6, "2024-01-09 10:00:00"), startup(7, "2024-01-20 11:00:00")],
    # Now it is 2024-01-18 10:00:00. Ten late start-ups of one device are ten;
    # those of the 18th are not late, as their day is still open.
    [startup(10 + i, "2024-01-12 10:00:00") for i in range(10)]
    + [startup(30, "2024-01-18 09:00:00"), action(31, "2024-01-18 09:49:59"), action(32, "2024-01-18 09:55:00")],
]
SCHEMA = "job STRING, batch_id BIGINT, late_rows BIGINT"


def run(spark, folder, table, batches, build):
    for rows in batches:
        build(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        job = LateRowsJob(f"{folder}/late", ENTRIES[table])
        # Started anew for each file, so the report goes on after restarts.
        run_until_done(job.start(stream_table(spark, f"{folder}/in", table, 1)))
    return {(r.job, r.batch_id): r.late_rows for r in job.table(spark).collect()}


def test_late_logs_are_counted_one_by_one(spark, tmp_path):
    found = run(spark, str(tmp_path), "app_logs", LOGS, app_logs)
    assert [found["dau", b] for b in range(4)] == [0, 0, 0, 10]
    assert [found["alerts", b] for b in range(4)] == [0, 0, 0, 1]
    assert [found["log_collect", b] for b in range(4)] == [0, 0, 0, 13]
    collect = LogCollectJob(f"{tmp_path}/collect")
    progress = run_until_done(collect.start(stream_table(spark, f"{tmp_path}/in", "app_logs", 1)))
    spark_says = {r["batch_id"]: r["late_rows"] for r in late_rows("log_collect", progress)}
    assert {b: found["log_collect", b] for b in spark_says} == spark_says


def test_both_sides_of_the_sale_join(spark, tmp_path):
    def orders(seq, when):
        return seq, when, "ROWDATA", "shopdb", "order_info", "INSERT", [order(f"o{seq}")]

    def lines(seq, when):
        return seq, when, "ROWDATA", "shopdb", "order_detail", "INSERT", [line(f"l{seq}", "o1"), line(f"m{seq}", "o1")]

    batches = [
        [orders(1, "2024-01-10 10:00:00")],
        [orders(2, "2024-01-10 20:00:00"), lines(3, "2024-01-10 15:00:00")],
        [orders(4, "2024-01-10 12:00:00")],
        # The lines hold the watermark back at 13:00.
        [orders(5, "2024-01-10 12:30:00"), lines(6, "2024-01-10 12:30:00"), lines(7, "2024-01-10 14:00:00")],
    ]
    found = run(spark, str(tmp_path), "change_log", batches, change_log)
    assert [found["sale_detail", b] for b in range(4)] == [0, 0, 0, 3]
    route = ChangeRouteJob(f"{tmp_path}/route")
    progress = run_until_done(route.start(stream_table(spark, f"{tmp_path}/in", "change_log", 1)))
    spark_says = {r["batch_id"]: r["late_rows"] for r in late_rows("change_route", progress)}
    assert {b: found["change_route", b] for b in spark_says} == spark_says


def test_a_log_line_is_decoded_once_for_all_jobs(spark):
    rows = ENTRIES["app_logs"].rows(app_logs(spark, LOGS[0]))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TableScan") + plan.count("ExistingRDD") == 1 and "from_json" not in plan
