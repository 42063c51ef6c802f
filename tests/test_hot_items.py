"""The live top list equals its batch form across restarts, copies and disorder."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import app_logs
from tidemart.operators import ingest, products
from tidemart.sources import stream_table
from tidemart.streaming import HotItemsJob, run_until_done


def _click(recv_id, when, item, evid="clickItem", **more):
    return (recv_id, f"2024-01-15 {when}", {"type": "event", "evid": evid, "itemid": item, **more})


# Made up for the test; the last two batches only move time on.
BATCHES = [
    [_click(1, "10:00:00", "b"), _click(2, "10:04:59", "a", mid="m"), _click(3, "10:59:59", "b")],
    [_click(3, "10:59:59", "b"), _click(4, "10:20:00", "c"), _click(5, "10:20:00", "c"),
     _click(6, "10:20:00", None), _click(7, "10:20:00", "c", evid="addCart")],
    [_click(8, "23:00:00", "end", evid="heartbeat")],
    [_click(9, "23:30:00", "end", evid="heartbeat")],
]


def test_stream_equals_batch_after_a_restart(spark, tmp_path):
    landing = str(tmp_path / "logs")
    job = HotItemsJob(str(tmp_path / "job"), n=2, lateness="2 hours", state_partitions=2)
    for part in (BATCHES[:2], BATCHES[2:]):
        for rows in part:
            app_logs(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        run_until_done(job.start(stream_table(spark, landing, "app_logs", max_files_per_trigger=1)))
    got = sorted(tuple(r) for r in job.table(spark).collect())

    logs = app_logs(spark, [row for rows in BATCHES for row in rows]).dropDuplicates(["recv_id"])
    clicks = products.item_clicks(ingest.event_rows(ingest.receive_logs(logs), keep=["recv_time"]))
    assert got == sorted(tuple(r) for r in products.top_items(products.hourly_clicks(clicks), 2).collect())
    ten = [(rank, item, clicks) for start, _, rank, item, clicks in got if (start.hour, start.minute) == (10, 0)]
    assert ten == [(1, "b", 2), (2, "c", 2)]
    assert len({start for start, *_ in got}) == 23


def test_only_lines_that_could_hold_a_click_are_parsed(spark):
    """Made-up lines; an escaped letter can still spell a click."""
    lines = ['{"type":"event","evid":"clickItem","itemid":"a"}', '{"type":"event","evid":"click\\u0049tem","itemid":"b"}',
             '{"type":"event","evid":"addCart","itemid":"c"}', '{"type":"startup"}']
    logs = spark.createDataFrame(list(enumerate(lines)), "recv_id long, line string").withColumn(
        "recv_time", F.lit("2024-01-15 10:00:00").cast("timestamp"))
    possible = products.possible_clicks(logs)
    assert {row.recv_id for row in possible.collect()} == {0, 1}
    clicks = products.item_clicks(ingest.event_rows(ingest.receive_logs(possible), keep=["recv_time"]))
    assert {row.itemid for row in clicks.collect()} == {"a", "b"}
