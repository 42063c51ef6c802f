"""The stream jobs.

Each job is a small class holding its output and checkpoint folders. ``start``
builds the streaming plan from a streaming DataFrame of input rows and starts
it; ``table`` reads the job's current output. Jobs share the batch operators:
the same code decodes, routes, validates and picks rows in both modes.

Event time is the receive time for app logs and the arrival time for change
envelopes. Jobs that upsert keyed tables take ``compact_every``: every that
many micro-batches the table is folded into a snapshot, so reads stay bounded. ``lateness`` is the watermark delay: rows older than the watermark
are dropped by stateful operators. ``late_rows`` gives Spark's own count of them,
taken after partial aggregation; ``LateRowsJob`` counts them one by one.
"""

from __future__ import annotations

import json
import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tidemart.operators import alerts, changes, ingest, sales
from tidemart.operators.activity import DAU_COLUMNS, DAU_KEY
from tidemart.sinks import KeyedTable, path_exists, write_partitioned

DEFAULT_LOG_LATENESS = "2 days"
DEFAULT_CHANGE_LATENESS = "2 hours"
# How long to wait for a finished query's progress reports before giving up with an error.
LISTENER_SECONDS = 60


def _start(
    stream: DataFrame,
    name: str,
    checkpoint: str,
    handler,
    output_mode: str = "append",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query.

    ``state_partitions`` sets the number of state partitions of a query's
    stateful operators. Spark fixes that number in the checkpoint at the first
    start, so size it to the cluster rather than to batch shuffles. The
    streaming query runs on a copy of the session taken at start, so the
    setting applies to this query only and is restored right after.
    """
    writer = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .foreachBatch(handler)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if not state_partitions:
        return writer.start()
    conf = stream.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


class _ProgressLog(StreamingQueryListener):
    """Keeps every progress report of one query; the query itself keeps only the last ones."""

    def __init__(self, query_id: str):
        self.query_id = query_id
        self.reports: list[dict] = []
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.id) == self.query_id:
            self.reports.append(json.loads(event.progress.json))

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.query_id:
            self.ended.set()


def run_until_done(query: StreamingQuery) -> list[dict]:
    """Wait for an ``availableNow`` query to finish; returns all its progress reports."""
    streams = SparkSession.active().streams
    log = _ProgressLog(query.id)
    streams.addListener(log)
    try:
        reports = list(map(_as_dict, query.recentProgress))  # of before the log began
        query.awaitTermination()
        # The query keeps its last reports; earlier ones can still be on their way to the log.
        for _ in range(LISTENER_SECONDS):
            every = [*reports, *log.reports, *map(_as_dict, query.recentProgress)]
            found = {int(report["batchId"]): report for report in every}
            if not found or len(found) == max(found) - min(found) + 1:
                return list(found.values())
            log.ended.wait(1)
        raise TimeoutError(f"progress reports of {query.name} are missing")
    finally:
        streams.removeListener(log)


def _as_dict(progress) -> dict:
    return json.loads(progress.json) if hasattr(progress, "json") else dict(progress)


def late_rows(job: str, progress: list) -> list[dict]:
    """Rows each stateful operator dropped behind the watermark, per micro-batch."""
    report = []
    for p in map(_as_dict, progress):
        for i, op in enumerate(p.get("stateOperators", [])):
            report.append({
                "job": job,
                "batch_id": int(p["batchId"]),
                "operator": f"{i}:{op.get('operatorName', 'stateful')}",
                "late_rows": int(op.get("numRowsDroppedByWatermark", 0)),
                "watermark": (p.get("eventTime") or {}).get("watermark"),
            })
    return report


# Log collection ---------------------------------------------------------------

@dataclass
class LogCollectJob:
    """Stamp and route received logs; archive stamped lines by day; quarantine
    lines that are not one JSON object."""

    root: str
    lateness: str = DEFAULT_LOG_LATENESS

    @property
    def messages_path(self) -> str:
        return os.path.join(self.root, "messages")

    @property
    def archive_path(self) -> str:
        return os.path.join(self.root, "archive")

    @property
    def rejects_path(self) -> str:
        return os.path.join(self.root, "rejects")

    def start(self, logs: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        receipts = (
            logs.withWatermark("recv_time", self.lateness)
            .dropDuplicatesWithinWatermark(["recv_id"])
        )

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            stamped = ingest.stamp_receipts(batch).withColumn("batch", F.lit(batch_id))
            write_partitioned(stamped, self.messages_path, ["topic", "batch"])
            write_partitioned(
                stamped.select("value", "log_date", "batch"), self.archive_path,
                ["log_date", "batch"], fmt="text",
            )
            rejects = ingest.log_rejects(batch).withColumn("batch", F.lit(batch_id))
            write_partitioned(rejects, self.rejects_path, ["batch"])
            batch.unpersist()

        return _start(receipts, "log_collect", os.path.join(self.root, "_checkpoint"), handle,
                      trigger=trigger)

    def messages(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.messages_path)
        return rows.select("recv_id", "topic", "ts", F.col("log_date").cast("date"), "value")


# Change routing ---------------------------------------------------------------

@dataclass
class ChangeRouteJob:
    """Route change envelopes and write one output per topic, skipping
    envelopes already delivered."""

    root: str
    lateness: str = DEFAULT_CHANGE_LATENESS

    @property
    def messages_path(self) -> str:
        return os.path.join(self.root, "messages")

    def start(self, change_log: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        envelopes = (
            change_log.withWatermark("arrival_time", self.lateness)
            .dropDuplicatesWithinWatermark(["change_seq"])
        )

        def handle(batch: DataFrame, batch_id: int) -> None:
            routed = changes.route_changes(batch).withColumn("batch", F.lit(batch_id))
            write_partitioned(routed, self.messages_path, ["topic", "batch"])

        return _start(envelopes, "change_route", os.path.join(self.root, "_checkpoint"), handle,
                      trigger=trigger)

    def messages(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.messages_path)
        return rows.select("change_seq", "pos", "topic", "arrival_time", "value")


# Daily active devices -------------------------------------------------------------

DAU_TYPES = {
    "mid": "string", "log_date": "date", "recv_id": "bigint", "uid": "string",
    "appid": "string", "area": "string", "os": "string", "ch": "string", "vs": "string",
    "type": "string", "ts": "bigint", "log_hour": "string", "startups": "bigint",
}


@dataclass
class DauJob:
    """Keep the daily-active-device table from the start-up stream.

    A streaming aggregation per device and UTC day keeps the earliest start-up
    (then smallest recv_id) and a running count; the watermark closes a day
    ``lateness`` after it ends and evicts its state. Update mode hands every
    changed device-day to the sink, which upserts it keyed on
    ``(mid, log_date)`` and partitioned by ``log_date``.

    Each micro-batch also reports how many start-ups it brought (``before``,
    counted by ``observe`` on the way in and read from the query progress) and
    how many of them were of device-days not seen before (``after``). A
    device-day is new in a batch when the earliest and latest micro-batch time
    among its rows are both the current one, which the state already knows,
    so the sink never reads the table back.
    """

    root: str
    lateness: str = DEFAULT_LOG_LATENESS
    state_partitions: int | None = None
    compact_every: int = 0

    INPUT_METRIC = "dau_batch_input"

    @property
    def table_def(self) -> KeyedTable:
        return KeyedTable(
            path=os.path.join(self.root, "dau"), key=DAU_KEY, order=["ts", "recv_id"],
            columns=DAU_COLUMNS, types=DAU_TYPES, latest=False, partition="log_date",
            hidden=["startups"],
        )

    @property
    def new_counts_path(self) -> str:
        return os.path.join(self.root, "batch_new_startups")

    @property
    def input_counts_path(self) -> str:
        return os.path.join(self.root, "batch_input_startups")

    def start(self, logs: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        rest = [c for c in DAU_COLUMNS if c not in DAU_KEY]
        firsts = (
            ingest.startup_rows(ingest.receive_logs(logs), keep=["recv_time"])
            .where(F.col("mid").isNotNull())
            .withWatermark("recv_time", self.lateness)
            .observe(self.INPUT_METRIC, F.count(F.lit(1)).alias("startups"))
            .withColumn("batch_time", F.current_timestamp())
        )
        aggregated = firsts.groupBy("mid", F.window("recv_time", "1 day").alias("day")).agg(
            F.min_by(F.struct(*rest, "log_date"), F.struct("ts", "recv_id")).alias("r"),
            F.count(F.lit(1)).alias("startups"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
        updated = aggregated.select(
            "mid", F.col("r.log_date").alias("log_date"),
            *[F.col(f"r.{c}").alias(c) for c in rest], "startups", "first_batch", "last_batch",
        )
        table = self.table_def
        counts_path = self.new_counts_path
        compact_every = self.compact_every

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            fresh = F.col("first_batch") == F.col("last_batch")
            counts = batch.agg(
                F.coalesce(F.sum(F.when(fresh, F.col("startups"))), F.lit(0)).cast("bigint").alias("after")
            ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "after")
            write_partitioned(counts.withColumn("batch", F.col("batch_id")), counts_path, ["batch"])
            table.write_batch(batch, batch_id, compact_every)
            batch.unpersist()

        return _start(updated, "dau", os.path.join(self.root, "_checkpoint"), handle,
                      output_mode="update", trigger=trigger, state_partitions=self.state_partitions)

    def save_progress(self, spark: SparkSession, progress: list) -> None:
        """Store each reported micro-batch's input count; a batch reported again
        replaces its row."""
        rows = []
        for p in map(_as_dict, progress):
            metric = (p.get("observedMetrics") or {}).get(self.INPUT_METRIC)
            if metric is not None:
                rows.append((int(p["batchId"]), int(metric["startups"])))
        if rows:
            counts = spark.createDataFrame(rows, "batch_id BIGINT, before BIGINT")
            write_partitioned(counts.withColumn("batch", F.col("batch_id")), self.input_counts_path, ["batch"])

    def table(self, spark: SparkSession) -> DataFrame:
        return self.table_def.read(spark).select(*DAU_COLUMNS)

    def batch_counts(self, spark: SparkSession) -> DataFrame:
        """Per micro-batch: start-ups in (``before``) and those of unseen device-days (``after``)."""
        before = spark.read.parquet(self.input_counts_path).select("batch_id", "before")
        after = spark.read.parquet(self.new_counts_path).select("batch_id", "after")
        return before.join(after, "batch_id", "left").select(
            "batch_id", "before", F.coalesce("after", F.lit(0)).cast("bigint").alias("after")
        )


# Orders and users -------------------------------------------------------------

ORDER_TYPES = {c: "string" for c in changes.ORDER_FIELDS} | {
    "total_amount": changes.MONEY, "create_date": "date", "create_hour": "string",
    "change_seq": "bigint", "pos": "int", "arrival_time": "timestamp",
}
REJECT_TYPES = {"change_seq": "bigint", "pos": "int", "reason": "string", "value": "string"}
USER_TYPES = {c: "string" for c in changes.USER_FIELDS} | {"change_seq": "bigint", "pos": "int"}


def order_table(root: str) -> KeyedTable:
    return KeyedTable(
        path=os.path.join(root, "orders"), key=["id"], order=["change_seq", "pos"],
        columns=changes.ORDER_COLUMNS, types=ORDER_TYPES, partition="create_date",
        hidden=["change_seq", "pos", "arrival_time"],
    )


def reject_table(path: str) -> KeyedTable:
    return KeyedTable(
        path=path, key=["change_seq", "pos"], order=["change_seq", "pos"],
        columns=["change_seq", "pos", "reason", "value"], types=REJECT_TYPES,
    )


def user_table(root: str) -> KeyedTable:
    return KeyedTable(
        path=os.path.join(root, "users"), key=["id"], order=["change_seq", "pos"],
        columns=changes.USER_COLUMNS, types=USER_TYPES, hidden=["pos"],
    )


@dataclass
class OrderJob:
    """Keep the cleansed order table from the change stream.

    Stateless: each micro-batch routes, validates and cleanses its new-order
    messages and upserts them keyed by order id (greatest change_seq, then
    pos, wins), partitioned by create_date; rejects go to a quarantine table.
    Replayed envelopes carry the same versions and change nothing.
    """

    root: str
    compact_every: int = 0

    def start(self, change_log: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        orders, rejects = order_table(self.root), reject_table(os.path.join(self.root, "rejects"))
        compact_every = self.compact_every

        def handle(batch: DataFrame, batch_id: int) -> None:
            routed = changes.route_changes(batch, [changes.NEW_ORDER]).persist()
            checked = changes.check_orders(routed)
            accepted = checked.where(F.col("reason").isNull())
            cleansed = accepted.select(
                *changes.cleansed_columns(), "change_seq", "pos", "arrival_time")
            orders.write_batch(cleansed, batch_id, compact_every)
            rejects.write_batch(checked.where(F.col("reason").isNotNull()), batch_id, compact_every)
            routed.unpersist()

        return _start(change_log, "orders", os.path.join(self.root, "_checkpoint"), handle,
                      trigger=trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        return order_table(self.root).read(spark).select(*changes.ORDER_COLUMNS)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return reject_table(os.path.join(self.root, "rejects")).read(spark)


@dataclass
class UserSnapshotJob:
    """Keep the current-user table from the change stream: each user's
    after-image with the greatest (change_seq, pos) wins, whatever the arrival
    order; replays change nothing."""

    root: str
    compact_every: int = 0

    def start(self, change_log: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        users = user_table(self.root)
        compact_every = self.compact_every

        def handle(batch: DataFrame, batch_id: int) -> None:
            versions = changes.user_versions(changes.route_changes(batch, [changes.USER_INFO]))
            users.write_batch(versions, batch_id, compact_every)

        return _start(change_log, "users", os.path.join(self.root, "_checkpoint"), handle,
                      trigger=trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        return user_table(self.root).read(spark).select(*changes.USER_COLUMNS)


# Coupon alerts ------------------------------------------------------------------

ALERT_TYPES = {
    "alert_id": "string", "mid": "string", "ts": "bigint", "uids": "array<string>",
    "item_ids": "array<string>", "events": "array<string>",
}


@dataclass
class AlertJob:
    """Detect coupon abuse on the action stream into an alert index.

    Two window aggregations are chained. The first summarises each device's
    actions in panes of five seconds. The second gathers closed panes in
    buckets: windows of twice the alert window (ten minutes) sliding by one
    alert window (five minutes). The bucket starting at ``b`` holds every pane
    that the alert windows starting in ``[b, b + 5 min)`` can contain, so a
    pane is kept in two buckets of state instead of sixty windows, and is
    added once, when it is complete. Append mode publishes a
    bucket only once the watermark has passed its end; by then every alert
    window it owns is closed too, so no event can still enter one and a late
    click still suppresses it. The sink turns each published bucket into its
    windows with the batch operators, flags them, and upserts the flagged
    ones into the index keyed by alert_id, where a smaller ts never replaces
    a larger one.
    """

    root: str
    lateness: str = DEFAULT_LOG_LATENESS
    min_accounts: int = alerts.MIN_ACCOUNTS
    window_ms: int = alerts.WINDOW_MS
    pane_ms: int = alerts.PANE_MS
    state_partitions: int | None = None
    compact_every: int = 0

    @property
    def index_def(self) -> KeyedTable:
        return KeyedTable(
            path=os.path.join(self.root, "alerts"), key=["alert_id"], order=["ts"],
            columns=alerts.ALERT_COLUMNS, types=ALERT_TYPES,
        )

    def start(self, logs: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        events = ingest.event_rows(ingest.receive_logs(logs), keep=["recv_time"])
        usable = events.where(F.col("mid").isNotNull() & F.col("evid").isNotNull())
        acts = usable.withWatermark("recv_time", self.lateness)
        buckets = alerts.buckets_by_time(acts, "recv_time", self.window_ms, self.pane_ms)
        index = self.index_def
        min_accounts, window_ms, pane_ms = self.min_accounts, self.window_ms, self.pane_ms
        compact_every = self.compact_every

        def handle(batch: DataFrame, batch_id: int) -> None:
            flagged = alerts.flag_buckets(batch, min_accounts, window_ms, pane_ms)
            index.write_batch(flagged, batch_id, compact_every)

        return _start(buckets, "alerts", os.path.join(self.root, "_checkpoint"), handle,
                      trigger=trigger, state_partitions=self.state_partitions)

    def table(self, spark: SparkSession) -> DataFrame:
        return self.index_def.read(spark)


# Sale detail ------------------------------------------------------------------------

SALE_TYPES = {
    "order_detail_id": "string", "order_id": "string", "order_status": "string",
    "create_time": "string", "user_id": "string", "sku_id": "string", "sku_name": "string",
    "sku_price": changes.MONEY, "sku_num": "int", "dt": "date", "province_id": "string",
    "user_gender": "string", "user_age": "int", "user_level": "string",
    "l_seq": "bigint", "l_pos": "int", "o_seq": "bigint", "o_pos": "int",
}
# Which line and which order message a pair was made of, the line's first.
PAIR_VERSION = ["l_seq", "l_pos", "o_seq", "o_pos"]
VERSION_TYPES = {"kind": "string", "id": "string", "change_seq": "bigint", "pos": "int"}


@dataclass
class SaleDetailJob:
    """Join the order and order-line streams within an hour of arrival and
    write sale detail, plain and enriched with the buyer.

    Both sides drop messages of envelopes delivered twice, carry a watermark
    on their arrival time, and meet in a stream-stream inner join on the order
    id bounded to +-1 hour, so join state is evicted once the watermark passes
    an hour beyond a row. Each micro-batch of pairs is enriched from the
    current user table (``users_root``, kept by ``UserSnapshotJob``) and
    upserted keyed by order_detail_id and dt, partitioned by dt; the plain rows
    are kept too, for re-enrichment once late users arrive.

    An order or line can be sent again later, outside the hour or with another
    counterpart, and then its older pairs no longer hold. The stream therefore
    also keeps the current version of every order and line, and the tables
    show only pairs whose two versions are both current.
    """

    root: str
    users_root: str
    lateness: str = DEFAULT_CHANGE_LATENESS
    seconds: int = sales.MATCH_SECONDS
    state_partitions: int | None = None
    compact_every: int = 0

    def _table(self, name: str, columns: list[str]) -> KeyedTable:
        return KeyedTable(
            path=os.path.join(self.root, name), key=["order_detail_id", "dt"],
            order=PAIR_VERSION, columns=columns, types=SALE_TYPES, partition="dt", hidden=PAIR_VERSION,
        )

    @property
    def versions_def(self) -> KeyedTable:
        return KeyedTable(
            path=os.path.join(self.root, "versions"), key=["kind", "id"], order=changes.VERSION,
            columns=list(VERSION_TYPES), types=VERSION_TYPES,
        )

    def _current(self, spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
        """Stored pairs of which neither side has a newer version."""
        pairs = self._table(name, columns).read(spark)
        versions = self.versions_def.read(spark)
        for kind, id_col, side in (("order", "order_id", "o"), ("line", "order_detail_id", "l")):
            now = versions.where(F.col("kind") == F.lit(kind)).select(
                F.col("id").alias(id_col), F.col("change_seq").alias(f"{side}_seq"),
                F.col("pos").alias(f"{side}_pos"))
            pairs = pairs.join(now, now.columns, "left_semi")
        return pairs.select(*columns)

    def start(self, change_log: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        spark = change_log.sparkSession
        accepted_orders = changes.check_orders(
            changes.route_changes(change_log, [changes.NEW_ORDER])).where(F.col("reason").isNull())
        accepted_lines = changes.check_lines(
            changes.route_changes(change_log, [changes.ORDER_DETAIL])).where(F.col("reason").isNull())
        orders = (
            accepted_orders.withWatermark("arrival_time", self.lateness)
            .dropDuplicatesWithinWatermark(["change_seq", "pos"])
            .select(
                F.col("id").alias("o_id"), "order_status", "create_time", "user_id", "province_id",
                F.to_date(F.substring("create_time", 1, 10)).alias("dt"),
                F.col("arrival_time").alias("o_arrival"),
                F.col("change_seq").alias("o_seq"), F.col("pos").alias("o_pos"),
            )
        )
        lines = (
            accepted_lines.withWatermark("arrival_time", self.lateness)
            .dropDuplicatesWithinWatermark(["change_seq", "pos"])
            .select(
                F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"),
                "sku_id", "sku_name", F.col("order_price").cast(changes.MONEY).alias("sku_price"),
                F.col("sku_num").cast("int").alias("sku_num"),
                F.col("arrival_time").alias("l_arrival"),
                F.col("change_seq").alias("l_seq"), F.col("pos").alias("l_pos"),
            )
        )
        cond = (F.col("l_order_id") == F.col("o_id")) & sales.within(
            F.col("l_arrival"), F.col("o_arrival"), self.seconds
        )
        pairs = lines.join(orders, cond, "inner").select(
            "order_detail_id", F.col("o_id").alias("order_id"), *sales.SALE_COLUMNS[2:], *PAIR_VERSION,
        )
        output = pairs
        for kind, messages in (("order", accepted_orders), ("line", accepted_lines)):
            seen = messages.select(F.lit(kind).alias("kind"), "id", *changes.VERSION)
            output = output.unionByName(seen, allowMissingColumns=True)
        versions = self.versions_def
        plain = self._table("sale_detail_plain", sales.SALE_COLUMNS)
        enriched = self._table("sale_detail", sales.ENRICHED_COLUMNS)
        users = user_table(self.users_root)
        compact_every = self.compact_every

        def handle(batch: DataFrame, batch_id: int) -> None:
            output = batch.persist()
            versions.write_batch(output.where("kind IS NOT NULL"), batch_id, compact_every)
            batch = output.where("kind IS NULL")
            plain.write_batch(batch, batch_id, compact_every)
            buyers = batch.select(F.col("user_id").alias("id")).distinct()
            known = users.read(spark, users.versions(spark).join(buyers, "id", "left_semi"))
            enriched_rows = sales.enrich(batch, known, keep=PAIR_VERSION)
            enriched.write_batch(enriched_rows, batch_id, compact_every)
            output.unpersist()

        return _start(output, "sale_detail", os.path.join(self.root, "_checkpoint"), handle,
                      trigger=trigger, state_partitions=self.state_partitions)

    def table(self, spark: SparkSession) -> DataFrame:
        return self._current(spark, "sale_detail", sales.ENRICHED_COLUMNS)

    def plain_table(self, spark: SparkSession) -> DataFrame:
        return self._current(spark, "sale_detail_plain", sales.SALE_COLUMNS)
