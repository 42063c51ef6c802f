"""Sale detail: orders joined to their lines, buyer enrichment, and the
dashboard's sale search, shares, grid and map.

Orders and lines arrive separately on the change log and may come in either
order. A sale-detail row pairs a line with its order when their arrival times
differ by at most an hour (inclusive), whichever came first. The join is an
equi-join on the order id with the time bound as an extra condition, the same
condition a stream-stream join uses to evict state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemart.functions import age_in_years, contains_all_terms, utc_ms_of_datetime
from tidemart.functions.time import MS_PER_HOUR
from tidemart.operators.running import with_running
from tidemart.sinks import write_partitioned

SALE_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
    "sku_name", "sku_price", "sku_num", "dt", "province_id",
]
BUYER_COLUMNS = ["user_gender", "user_age", "user_level"]
ENRICHED_COLUMNS = [*SALE_COLUMNS, *BUYER_COLUMNS]
MATCH_SECONDS = 3600
# The order of a search's pages; line ids are unique.
PAGE_ORDER = ["create_time", "order_detail_id"]

# Age bands and gender labels of the dashboard's charts.
AGE_BANDS = ["20岁以下", "20-30岁", "30岁以上", "unknown"]
GENDER_LABELS = {"M": "男", "F": "女"}
UNKNOWN = "unknown"


def within(line_time: Column, order_time: Column, seconds: int = MATCH_SECONDS) -> Column:
    """Line and order arrivals at most ``seconds`` apart, either way, inclusive."""
    gap = F.expr(f"INTERVAL {seconds} SECONDS")
    return (line_time >= order_time - gap) & (line_time <= order_time + gap)


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("id").alias("o_id"),
        "order_status",
        "create_time",
        "user_id",
        "province_id",
        F.col("create_date").alias("dt"),
        F.col("arrival_time").alias("o_arrival"),
    )


def _line_side(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("id").alias("order_detail_id"),
        F.col("order_id").alias("l_order_id"),
        "sku_id",
        "sku_name",
        F.col("order_price").alias("sku_price"),
        "sku_num",
        F.col("arrival_time").alias("l_arrival"),
    )


def sale_detail(orders: DataFrame, lines: DataFrame, seconds: int = MATCH_SECONDS) -> DataFrame:
    """One row per line whose order arrived within ``seconds`` of it.

    ``orders`` are kept orders with ``arrival_time``; ``lines`` decoded lines.
    """
    o, l = _order_side(orders), _line_side(lines)
    cond = (F.col("l_order_id") == F.col("o_id")) & within(
        F.col("l_arrival"), F.col("o_arrival"), seconds
    )
    joined = l.join(o, cond, "inner")
    return joined.select(
        "order_detail_id",
        F.col("o_id").alias("order_id"),
        *SALE_COLUMNS[2:],
    )


def order_line_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and lines matched on the order id with no time limit.

    Status 'both' per matched pair, 'order_only' for an order without lines,
    'line_only' for a line whose order id matches no order.
    """
    o = orders.select(F.col("id").alias("o_id"))
    l = lines.select(F.col("id").alias("l_id"), F.col("order_id").alias("l_order_id"))
    joined = o.join(l, F.col("o_id") == F.col("l_order_id"), "full_outer")
    status = (
        F.when(F.col("o_id").isNotNull() & F.col("l_id").isNotNull(), F.lit("both"))
        .when(F.col("o_id").isNotNull(), F.lit("order_only"))
        .otherwise(F.lit("line_only"))
    )
    return joined.select(
        F.coalesce(F.col("o_id"), F.col("l_order_id")).alias("order_id"),
        F.col("l_id").alias("order_detail_id"),
        status.alias("status"),
    )


def sale_join_misses(orders: DataFrame, lines: DataFrame, seconds: int = MATCH_SECONDS) -> DataFrame:
    """Orders and lines the timed join leaves unpaired, with the reason.

    Lines: 'no_order' when no order has their order id, else
    'outside_window'. Orders: 'no_line' when no line names them, else
    'outside_window'. One outer join serves both sides.
    """
    o = orders.select(F.col("id").alias("o_id"), F.col("arrival_time").alias("o_arrival"))
    l = lines.select(
        F.col("id").alias("l_id"), F.col("order_id").alias("l_order_id"),
        F.col("arrival_time").alias("l_arrival"),
    )
    joined = o.join(l, F.col("o_id") == F.col("l_order_id"), "full_outer").withColumn(
        "paired",
        F.coalesce(within(F.col("l_arrival"), F.col("o_arrival"), seconds), F.lit(False)),
    )
    line_misses = joined.where(F.col("l_id").isNotNull() & ~F.col("paired")).select(
        F.lit("line").alias("side"),
        F.col("l_id").alias("id"),
        F.col("l_order_id").alias("order_id"),
        F.when(F.col("o_id").isNull(), F.lit("no_order")).otherwise(F.lit("outside_window")).alias("reason"),
    )
    per_order = (
        joined.where(F.col("o_id").isNotNull())
        .groupBy("o_id")
        .agg(F.bool_or("paired").alias("paired"), F.count("l_id").alias("lines"))
        .where(~F.col("paired"))
    )
    order_misses = per_order.select(
        F.lit("order").alias("side"),
        F.col("o_id").alias("id"),
        F.col("o_id").alias("order_id"),
        F.when(F.col("lines") == 0, F.lit("no_line")).otherwise(F.lit("outside_window")).alias("reason"),
    )
    return line_misses.unionByName(order_misses)


def buyer_columns(users_prefix: str = "u_") -> list[Column]:
    """Gender, age and level of the buyer from joined user columns."""
    return [
        F.col(f"{users_prefix}gender").alias("user_gender"),
        age_in_years(F.col(f"{users_prefix}birthday"), F.col("dt")).alias("user_age"),
        F.col(f"{users_prefix}user_level").alias("user_level"),
    ]


def _user_side(users: DataFrame, *keep: str) -> DataFrame:
    return users.select(
        F.col("id").alias("u_id"),
        F.col("gender").alias("u_gender"),
        F.col("birthday").alias("u_birthday"),
        F.col("user_level").alias("u_user_level"),
        *keep,
    )


def _with_buyer(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Join the current user of each row's ``user_id``, if known."""
    u = _user_side(users)
    return rows.join(u, rows["user_id"] == F.col("u_id"), "left")


def enrich(sales: DataFrame, users: DataFrame, keep=()) -> DataFrame:
    """Add the buyer's gender, level and age (days to the sale date / 365,
    truncated). Every sale is kept; an unknown buyer gets nulls.

    The user table grows with the shop, so the join strategy is left to
    Catalyst and AQE: a broadcast only below the size threshold, otherwise a
    sort-merge join whose skewed partitions (heavy buyers) AQE splits.
    ``keep`` names extra sale columns to carry through.
    """
    return _with_buyer(sales, users).select(*SALE_COLUMNS, *buyer_columns(), *keep)


def enrich_as_ordered(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add the buyer as they were when the order was made.

    ``history`` holds each user's versions with ``valid_from`` and an exclusive
    ``valid_to``. They do not overlap, so a sale meets at most one; it gets
    nulls when none held.
    """
    made = F.timestamp_millis(utc_ms_of_datetime(F.col("create_time")))
    held = (F.col("valid_from") <= made) & (F.col("valid_to").isNull() | (F.col("valid_to") > made))
    u = _user_side(history, "valid_from", "valid_to")
    return sales.join(u, (F.col("user_id") == F.col("u_id")) & held, "left").select(
        *SALE_COLUMNS, *buyer_columns())


def reenrich(stored: DataFrame, users: DataFrame) -> DataFrame:
    """Stored enriched sales with the buyer as now known, and whether that changed."""
    now = F.struct(*buyer_columns())
    before = F.struct(*[F.col(name) for name in BUYER_COLUMNS])
    joined = _with_buyer(stored, users).withColumn("changed", ~now.eqNullSafe(before))
    return joined.select(*SALE_COLUMNS, *buyer_columns(), "changed")


def attribute(sales: DataFrame, actions: DataFrame) -> DataFrame:
    """The buyer's last action on each sold product before the order was created.

    Sales and actions are put in one order of time per account and product.
    A sale's touches are the running count of the actions before it, and the
    last touch their running maximum, so no pair of the two is ever built.
    """
    key = ["user_id", "sku_id"]
    sold = sales.select(
        *key, "order_detail_id", "dt", utc_ms_of_datetime(F.col("create_time")).alias("at"),
        F.lit(0).cast("bigint").alias("touch"))
    acted = actions.where("uid IS NOT NULL AND itemid IS NOT NULL AND evid IS NOT NULL").select(
        F.col("uid").alias("user_id"), F.col("itemid").alias("sku_id"), F.col("ts").alias("at"),
        F.lit(1).cast("bigint").alias("touch"), F.struct("ts", "recv_id", "evid", "mid").alias("action"))
    rows = sold.unionByName(acted, allowMissingColumns=True).withColumn(
        "hour", F.floor(F.col("at") / F.lit(MS_PER_HOUR)))
    is_sale = F.col("order_detail_id").isNotNull()
    order = [F.col("at"), is_sale]  # an action at the very time of the order counts
    running = with_running(
        rows, key, "hour", order, {"touches": F.col("touch")}, {"last": F.col("action")})
    return running.where(is_sale).select(
        "order_detail_id", "dt", "touches", "last.evid", "last.mid", "last.ts")


def search_trend(enriched: DataFrame, keyword: str | None) -> DataFrame:
    """Per stored day, what a keyword search matches; days without a match have 0."""
    found = F.coalesce(contains_all_terms(F.col("sku_name"), keyword), F.lit(False))
    amount = F.sum(F.when(found, F.col("sku_price") * F.col("sku_num")))
    return enriched.groupBy("dt").agg(
        F.count_if(found).alias("total"),
        F.count_distinct(F.when(found, F.col("user_id"))).alias("buyers"),
        F.coalesce(F.sum(F.when(found, F.col("sku_num"))), F.lit(0)).cast("bigint").alias("sku_num"),
        F.coalesce(amount, F.lit(0)).cast("decimal(38,2)").alias("order_amount"),
    )


def search(enriched: DataFrame, day: dt.date, keyword: str | None) -> DataFrame:
    """The day's rows whose product name contains every term of ``keyword``."""
    on_day = enriched.where(F.col("dt") == F.lit(day))
    return on_day.where(contains_all_terms(F.col("sku_name"), keyword))


def search_count(matches: DataFrame) -> DataFrame:
    """One row with the number of matches."""
    return matches.agg(F.count(F.lit(1)).alias("total"))


def search_page(matches: DataFrame, start: int = 0, size: int = 20) -> DataFrame:
    """Rows ``start`` to ``start + size - 1`` ordered by create_time, then
    order_detail_id, with their position ``pos``.

    The sort is a top-(start + size) per partition, so only the page and the
    rows before it are ever sorted together; numbering the at most ``size``
    rows of the page is then a tiny single task. That suits first pages; for
    later ones see ``RankedSearch``.
    """
    _check_page(start, size)
    return _page(matches, start, size, start)


def _check_page(start: int, size: int) -> None:
    if size not in (10, 20, 50, 100):
        raise ValueError("page size must be 10, 20, 50 or 100")
    if start < 0:
        raise ValueError("start must be zero or more")


def _page(rows: DataFrame, skip: int, size: int, pos: int) -> DataFrame:
    """``size`` rows after the first ``skip``, numbered from ``pos``."""
    page = rows.orderBy(*PAGE_ORDER).offset(skip).limit(size)
    number = F.row_number().over(Window.orderBy(*PAGE_ORDER)) - 1 + F.lit(pos)
    return page.select(number.cast("bigint").alias("pos"), *ENRICHED_COLUMNS)


class RankedSearch:
    """A search's matches, stored so that any page costs about the same.

    The matches are written once in ranges of the page order, and the ranges'
    row counts tell which of them hold a page. Only those are read and sorted,
    so no task receives the rows before the page.
    """

    def __init__(self, matches: DataFrame, path: str):
        spark = matches.sparkSession
        ranges = matches.select(*ENRICHED_COLUMNS).repartitionByRange(*PAGE_ORDER)
        rows = ranges.withColumn("range", F.spark_partition_id())
        write_partitioned(rows, path, ["range"])
        self.stored = spark.read.schema(rows.schema).parquet(path)
        # One count for each range, of which there are at most as many as shuffle partitions.
        self.counts = sorted((r["range"], r["count"]) for r in self.stored.groupBy("range").count().collect())

    def page(self, start: int = 0, size: int = 20) -> DataFrame:
        """The same rows as ``search_page``."""
        _check_page(start, size)
        holding, skip, before = [], start, 0
        for number, count in self.counts:
            if before + count <= start:
                skip -= count
            elif before < start + size:
                holding.append(number)
            before += count
        return _page(self.stored.where(F.col("range").isin(holding)), skip, size, start)


def _shares(counts: DataFrame, labels: list[str], label_col: str) -> DataFrame:
    total = F.col("n_total")
    rows = [
        F.struct(F.lit(label).alias(label_col), F.col(f"n{i}").alias("n"))
        for i, label in enumerate(labels)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r"), "n_total").select(
        f"r.{label_col}",
        F.col("r.n").cast("bigint").alias("n"),
        F.when(total > 0, F.col("r.n") / total).alias("share"),
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), F.lit(AGE_BANDS[3]))
        .when(age < 20, F.lit(AGE_BANDS[0]))
        .when(age < 30, F.lit(AGE_BANDS[1]))
        .otherwise(F.lit(AGE_BANDS[2]))
    )


def gender_label(gender: Column) -> Column:
    expr = None
    for code, label in GENDER_LABELS.items():
        cond = F.coalesce(gender == F.lit(code), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def age_shares(matches: DataFrame) -> DataFrame:
    """Four rows: count and share of matches per age band (one aggregation pass)."""
    band = age_band(F.col("user_age"))
    counts = matches.agg(
        *[F.count_if(band == F.lit(b)).alias(f"n{i}") for i, b in enumerate(AGE_BANDS)],
        F.count(F.lit(1)).alias("n_total"),
    )
    return _shares(counts, AGE_BANDS, "band")


def gender_shares(matches: DataFrame) -> DataFrame:
    """Three rows: count and share of matches per buyer gender."""
    labels = [*GENDER_LABELS.values(), UNKNOWN]
    label = gender_label(F.col("user_gender"))
    counts = matches.agg(
        *[F.count_if(label == F.lit(g)).alias(f"n{i}") for i, g in enumerate(labels)],
        F.count(F.lit(1)).alias("n_total"),
    )
    return _shares(counts, labels, "gender")


def user_sku_daily(sales: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """Per (dt, user_id, sku_id): quantity, distinct orders and exact amount,
    with buyer attributes and the product's brand and categories.

    Plain sales are aggregated first (partial, map-side), so the buyer and
    product joins see one row per group and a heavy buyer's sales never meet
    in one task.
    """
    totals = sales.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("sku_num").cast("bigint").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("sku_price") * F.col("sku_num")).cast("decimal(38,2)").alias("order_amount"),
    )
    groups = _with_buyer(totals, users).select(*totals.columns, *buyer_columns())
    products = skus.select(
        F.col("sku_id").alias("p_sku_id"), "spu_id", F.col("sku_name"), "tm_id",
        "category1_name", "category2_name", "category3_name",
    )
    joined = groups.join(
        products, F.col("sku_id").try_cast("bigint") == F.col("p_sku_id"), "left"
    )
    return joined.select(
        "dt", "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_num",
        "order_count", "order_amount", "spu_id", "sku_name", "tm_id", "category1_name",
        "category2_name", "category3_name",
    )


def province_sales(sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """Sales volume for every region; 0 where none.

    The region table is fixed at 34 rows, so broadcasting it is safe; the sale
    side is aggregated by region before the final 34-row join.
    """
    regions = provinces.select(
        F.col("id").alias("province"), F.col("id").cast("string").alias("province_key"), "name"
    )
    counted = (
        sales.join(F.broadcast(regions), sales["province_id"] == F.col("province_key"), "inner")
        .groupBy("province")
        .agg(F.sum("sku_num").cast("bigint").alias("sku_num"))
    )
    return regions.join(F.broadcast(counted), "province", "left").select(
        F.col("province").alias("province_id"),
        "name",
        F.coalesce(F.col("sku_num"), F.lit(0).cast("bigint")).alias("sku_num"),
    )
