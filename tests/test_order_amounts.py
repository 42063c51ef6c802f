"""Order amounts kept by differences equal the sums over all current orders.

All rows are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import change_log, order
from tests.conftest import data_dir
from tests.oracle import assert_same, normalise
from tidemart.operators import changes
from tidemart.operators.orders import AMOUNT
from tidemart.plans.orders import ORDER_AMOUNT_LIVE_SQL
from tidemart.sources import stream_table
from tidemart.streaming import OrderAmountJob, run_until_done
from tidemart.streaming.amounts import decoded_versions


def change(seq, when, op, *images):
    row = [seq, when, "ROWDATA", "shopdb", "order_info", op, list(images)]
    return tuple(row)


BATCHES = [
    [change(1, "2024-01-15 09:00:00", "INSERT", order("a", amount="10.00"), order("b", amount="5.50")),
     change(1, "2024-01-15 09:00:00", "INSERT", order("a", amount="10.00"), order("b", amount="5.50"))],
    [change(3, "2024-01-15 11:00:00", "UPDATE", order("a", amount="12.00", status="paid"), order("c", amount="x")),
     change(4, "2024-01-15 11:30:00", "UPDATE", order("d", amount="1.00", status="paid"))],
    # Late: an older update of a, and the insert of d after its update.
    [change(2, "2024-01-15 10:00:00", "UPDATE", order("a", amount="99.00", status="late")),
     change(5, "2024-01-15 12:00:00", "INSERT", order("d", amount="1.00"))],
    [change(6, "2024-01-15 13:00:00", "UPDATE", order("b", "2024-01-16 00:00:00", "5.50"))],
]


def current(spark, rows):
    orders = changes.current_orders(changes.order_versions(change_log(spark, rows)))
    return orders.groupBy("create_date", "create_hour", "order_status").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast(AMOUNT).alias("order_amount"))


def test_figures_follow_every_change(spark, tmp_path):
    job, seen = OrderAmountJob(f"{tmp_path}/job"), []
    for rows in [*BATCHES, BATCHES[1]]:  # the last one is delivered again
        seen += rows
        change_log(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_until_done(job.start(stream_table(spark, f"{tmp_path}/in", "change_log", 1)))
        expected = current(spark, seen)
        found = job.table(spark).select(*expected.columns)
        assert Counter(normalise(found.collect())) == Counter(normalise(expected.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_current_orders_of_the_tables(spark, duck_views, tmp_path, folder):
    path = data_dir(folder)
    rows = spark.read.parquet(f"{path}/change_log.parquet")
    rows.repartitionByRange(4, "change_seq").write.parquet(f"{tmp_path}/in")
    job = OrderAmountJob(f"{tmp_path}/job")
    run_until_done(job.start(stream_table(spark, f"{tmp_path}/in", "change_log", 1)))
    assert_same(job.table(spark), duck_views(path), ORDER_AMOUNT_LIVE_SQL)


def test_only_rejects_keep_their_message(spark):
    log = change_log(spark, [change(1, "2024-01-15 09:00:00", "INSERT", order("a"), "broken")])
    assert {(r.reason, r.value) for r in decoded_versions(log).collect()} == {(None, None), ("not_json", "broken")}
