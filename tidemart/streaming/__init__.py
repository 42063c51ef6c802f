"""Restartable Structured Streaming jobs of the shop analytics.

Every job reads a stream of input rows (Parquet files landing in a folder
here; Kafka topics with the same columns in a live deployment), keeps its
progress in a checkpoint folder, and writes through idempotent sinks, so a
restart from the checkpoint or a replayed micro-batch leaves its tables
unchanged.
"""

from tidemart.streaming.amounts import OrderAmountJob
from tidemart.streaming.jobs import (
    AlertJob,
    ChangeRouteJob,
    DauJob,
    LogCollectJob,
    OrderJob,
    SaleDetailJob,
    UserSnapshotJob,
    late_rows,
    run_until_done,
)
from tidemart.streaming.hot_items import HotItemsJob
from tidemart.streaming.lateness import ENTRIES, LateRowsJob

__all__ = [
    "AlertJob",
    "ChangeRouteJob",
    "DauJob",
    "ENTRIES",
    "HotItemsJob",
    "LateRowsJob",
    "LogCollectJob",
    "OrderAmountJob",
    "OrderJob",
    "SaleDetailJob",
    "UserSnapshotJob",
    "late_rows",
    "run_until_done",
]
