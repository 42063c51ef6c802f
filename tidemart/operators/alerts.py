"""Coupon-abuse alerts over sliding five-minute device windows.

A device window is ``[start, start + 300 s)`` with ``start`` a multiple of
5 s, so every action lies in 60 windows. A window is flagged when three or
more accounts claimed coupons in it and no item was clicked in it; one alert
per device and minute of the window end is kept, the latest window winning.

Batch plan. Window ``w`` (its first 5-second pane) needs the panes
``w .. w + 59``. Windows are bucketed by ``w div 60`` (five minutes of window
starts); an action in pane ``p`` is needed by at most two buckets,
``p div 60`` and ``(p - 59) div 60``. So each action is sent to those buckets
in one shuffle on ``(mid, bucket)``, about twice the input. The rest happens
inside each partition, keyed by ``(mid, bucket, ...)`` with no further
shuffle: actions become panes, a bucket's panes (at most 119) are gathered
into one array, and each of its windows is summarised from that array. A
bucket holds at most ten minutes of one device, no more than the window rows
it produces contain, so a hot shared device is spread over all its buckets. Repeated
deliveries of one receipt carry the same ``recv_id`` and collapse inside the
pane's set of actions, which saves a deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions import utc_date_of_ms
from tidemart.operators.components import connected_components
from tidemart.sinks.scratch import Scratch

PANE_MS = 5_000
WINDOW_MS = 300_000
COUPON = "coupon"
CLICK = "clickItem"
MIN_ACCOUNTS = 3
ALERT_COLUMNS = ["alert_id", "mid", "ts", "uids", "item_ids", "events"]
SUMMARY_COLUMNS = ["mid", "window_start", "window_end", "uids", "item_ids", "events", "clicked"]


def usable_actions(events: DataFrame) -> DataFrame:
    """Actions with a device and an action id: the input of every window."""
    return events.where(F.col("mid").isNotNull() & F.col("evid").isNotNull()).select(
        "recv_id", "mid", "uid", "evid", "itemid", "ts"
    )


def _coupon(value: Column) -> Column:
    return F.when(F.col("evid") == F.lit(COUPON), value)


def bucketed(actions: DataFrame, window_ms: int = WINDOW_MS, pane_ms: int = PANE_MS) -> DataFrame:
    """Actions with their pane, copied to each window bucket that needs them,
    and hash-partitioned on ``(mid, bucket)``."""
    span = window_ms // pane_ms
    pane = F.floor(F.col("ts") / F.lit(pane_ms))
    with_pane = actions.withColumn("pane", pane)
    buckets = F.array_distinct(
        F.array(F.floor(F.col("pane") / F.lit(span)), F.floor((F.col("pane") - F.lit(span - 1)) / F.lit(span)))
    )
    return with_pane.withColumn("bucket", F.explode(buckets)).repartition("mid", "bucket")


def _pane_summary() -> list[Column]:
    """A pane's coupon accounts and items, its actions (each receipt once, ordered
    by ts then evid), and whether an item was clicked."""
    acts = F.array_sort(F.collect_set(F.struct("ts", "evid", "recv_id")))
    return [
        F.collect_set(_coupon(F.col("uid"))).alias("uids"),
        F.collect_set(_coupon(F.col("itemid"))).alias("items"),
        F.transform(acts, lambda a: a["evid"]).alias("evids"),
        F.bool_or(F.col("evid") == F.lit(CLICK)).alias("clicked"),
    ]


def _gathered() -> Column:
    """The panes of a group as a sorted array."""
    return F.array_sort(F.collect_list(F.struct("pane", "uids", "items", "evids", "clicked"))).alias("panes")


def panes(bucketed_actions: DataFrame) -> DataFrame:
    """Actions summarised per device, bucket and pane."""
    return bucketed_actions.groupBy("mid", "bucket", "pane").agg(*_pane_summary())


def gather_buckets(pane_rows: DataFrame) -> DataFrame:
    """One row per ``(mid, bucket)`` with the bucket's panes as a sorted array.

    A bucket ``k`` of one device holds the panes ``60k .. 60k + 118`` its
    windows need, at most 119, and the rows are already partitioned on
    ``(mid, bucket)``, so this needs no shuffle.
    """
    return pane_rows.groupBy("mid", "bucket").agg(_gathered())


def buckets_by_time(
    actions: DataFrame, time_col: str, window_ms: int = WINDOW_MS, pane_ms: int = PANE_MS
) -> DataFrame:
    """The buckets of ``gather_buckets`` by two chained time windows.

    On a stream, the first step holds a device's actions of one open pane, and the
    second only the summaries of closed panes, each in the two buckets that need it.
    """
    closed = actions.groupBy("mid", F.window(time_col, f"{pane_ms} milliseconds").alias("w")).agg(*_pane_summary())
    length, step = f"{2 * window_ms} milliseconds", f"{window_ms} milliseconds"
    pane = F.floor(F.unix_millis("w.start") / F.lit(pane_ms))
    gathered = closed.withColumn("pane", pane).groupBy("mid", F.window("w", length, step).alias("b")).agg(_gathered())
    bucket = F.floor(F.unix_millis("b.start") / F.lit(window_ms))
    return gathered.select("mid", bucket.alias("bucket"), "panes")


def bucket_accounts(panes: Column) -> Column:
    """Distinct coupon accounts over all panes of a bucket."""
    return F.size(F.array_distinct(F.flatten(F.transform(panes, lambda p: p["uids"]))))


def window_runs(buckets: DataFrame, span: int) -> DataFrame:
    """Runs of successive windows that hold the same panes of a bucket.

    What a window of ``span`` panes holds changes only where a pane enters or
    leaves it, so a bucket has at most two runs more a pane, not one per window.
    ``first_pane`` and ``last_pane`` are the first and last window start of the
    run, ``held`` the panes in each of its windows; windows without any are absent.
    """
    first = F.col("bucket") * F.lit(span)
    end = first + F.lit(span)
    moves = F.flatten(F.transform("panes", lambda p: F.array(p["pane"] - F.lit(span - 1), p["pane"] + F.lit(1))))
    inner = F.filter(moves, lambda start: (start > first) & (start < end))
    starts = F.array_sort(F.array_distinct(F.concat(F.array(first), inner, F.array(end))))
    runs = buckets.select("mid", "panes", starts.alias("starts")).select(
        "mid", "panes", "starts", F.posexplode(F.slice("starts", F.lit(1), F.size("starts") - F.lit(1))).alias("i", "first_pane"))
    start = F.col("first_pane")
    return runs.select(
        "mid", "first_pane", (F.get("starts", F.col("i") + F.lit(1)) - F.lit(1)).alias("last_pane"),
        F.filter("panes", lambda p: (p["pane"] >= start) & (p["pane"] < start + F.lit(span))).alias("held"),
    ).where(F.size("held") > F.lit(0))


def windows_from_buckets(
    buckets: DataFrame, window_ms: int = WINDOW_MS, pane_ms: int = PANE_MS
) -> DataFrame:
    """Summarise every window start ``60k .. 60k + 59`` of a bucket that holds a
    pane, from the bucket's pane array, with higher-order functions. This
    replaces a hash aggregation over every (window, pane) pair by array work
    per bucket. Windows that hold the same panes are summarised once and become
    rows last, so a row never holds more than one window."""
    held = F.col("held")
    summaries = window_runs(buckets, window_ms // pane_ms).select(
        "mid", "first_pane", "last_pane",
        F.array_sort(F.array_distinct(F.flatten(F.transform(held, lambda p: p["uids"])))).alias("uids"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(held, lambda p: p["items"])))).alias("item_ids"),
        F.flatten(F.transform(held, lambda p: p["evids"])).alias("events"),
        F.exists(held, lambda p: p["clicked"]).alias("clicked"),
    )
    summary = ["uids", "item_ids", "events", "clicked"]
    start_ms = F.col("start") * F.lit(pane_ms)
    return summaries.select(
        "mid", *summary, F.explode(F.sequence("first_pane", "last_pane")).alias("start")
    ).select(
        "mid",
        F.timestamp_millis(start_ms).alias("window_start"),
        F.timestamp_millis(start_ms + F.lit(window_ms)).alias("window_end"),
        *summary,
    )


def device_window_summary(
    actions: DataFrame, window_ms: int = WINDOW_MS, pane_ms: int = PANE_MS
) -> DataFrame:
    """Every (device, window) holding at least one action, summarised."""
    buckets = gather_buckets(panes(bucketed(actions, window_ms, pane_ms)))
    return windows_from_buckets(buckets, window_ms, pane_ms)


def alert_id(mid: Column, ts_ms: Column) -> Column:
    """``mid`` + '_' + the minute of ``ts_ms`` (ts / 60000, truncated)."""
    minute = F.floor(ts_ms / F.lit(60_000)).cast("bigint")
    return F.concat(mid, F.lit("_"), minute.cast("string"))


def flag_windows(summary: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows with at least ``min_accounts`` coupon accounts and no click, as alerts."""
    flagged = summary.where((F.size("uids") >= F.lit(min_accounts)) & ~F.col("clicked"))
    ts = F.unix_millis(F.col("window_end"))
    return flagged.select(
        alert_id(F.col("mid"), ts).alias("alert_id"),
        "mid",
        ts.alias("ts"),
        "uids",
        "item_ids",
        "events",
    )


def coupon_alert_windows(
    actions: DataFrame,
    min_accounts: int = MIN_ACCOUNTS,
    window_ms: int = WINDOW_MS,
    pane_ms: int = PANE_MS,
) -> DataFrame:
    """Flagged device windows.

    A window can only reach ``min_accounts`` coupon accounts if its bucket
    does, so buckets with fewer are dropped before any window is built: a
    filter on rows already partitioned by ``(mid, bucket)``, with no join and
    no extra shuffle.
    """
    buckets = gather_buckets(panes(bucketed(actions, window_ms, pane_ms)))
    return flag_buckets(buckets, min_accounts, window_ms, pane_ms)


def flag_buckets(
    buckets: DataFrame,
    min_accounts: int = MIN_ACCOUNTS,
    window_ms: int = WINDOW_MS,
    pane_ms: int = PANE_MS,
) -> DataFrame:
    """Flagged windows of the buckets that have accounts enough for one."""
    candidates = buckets.where(bucket_accounts(F.col("panes")) >= F.lit(min_accounts))
    return flag_windows(windows_from_buckets(candidates, window_ms, pane_ms), min_accounts)


def latest_per_minute(alerts: DataFrame) -> DataFrame:
    """One alert per ``alert_id`` (device and minute): the one with the greatest ts."""
    pick = F.max_by(F.struct(*ALERT_COLUMNS), F.col("ts"))
    return alerts.groupBy("alert_id").agg(pick.alias("a")).select(
        *[F.col(f"a.{c}").alias(c) for c in ALERT_COLUMNS]
    )


def alert_devices_daily(alerts: DataFrame) -> DataFrame:
    """Per UTC day of the window end and device: its alerts and their accounts.

    A device has at most one alert a minute, so a day's group stays small.
    """
    accounts = F.array_sort(F.array_distinct(F.flatten(F.collect_list("uids"))))
    return (
        alerts.groupBy(utc_date_of_ms(F.col("ts")).alias("alert_date"), "mid")
        .agg(F.count(F.lit(1)).alias("alerts"), accounts.alias("uids"))
        .select("alert_date", "mid", "alerts", F.size("uids").cast("bigint").alias("accounts"), "uids")
    )


def account_rings(alerts: DataFrame, scratch: Scratch) -> DataFrame:
    """Accounts that alerts tie together through shared devices, over any chain.

    Each account gets its ring's smallest account and the numbers of accounts
    and devices in the ring. Marks keep an account and a device of the same
    name apart, and put accounts first, so the smallest member is an account.
    """
    account, device = "a", "d"
    ties = alerts.select(
        F.concat(F.lit(device), "mid").alias("device"), F.explode("uids").alias("uid")
    ).select(F.concat(F.lit(account), "uid").alias("account"), "device").distinct()
    members = scratch.save(connected_components(ties, scratch)).select(
        "component", F.substr("vertex", F.lit(2)).alias("uid"),
        F.col("vertex").startswith(account).alias("is_account"),
    )
    rings = members.groupBy("component").agg(
        F.count_if("is_account").alias("accounts"), F.count_if(~F.col("is_account")).alias("devices"))
    return members.where("is_account").join(rings, "component").select(
        "uid", F.substr("component", F.lit(2)).alias("ring"), "accounts", "devices")
