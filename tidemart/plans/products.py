"""Product queries: hourly top lists, the purchase funnel, products bought together, and a stored
table of sales that any part of a product name finds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions import search_terms
from tidemart.operators import ingest, products
from tidemart.plans.ingest import EVENTS_SQL
from tidemart.plans.payments import PAYMENTS_SQL, kept_payments
from tidemart.plans.sales import SALES_SQL, sale_detail
from tidemart.sinks import store_by_date
from tidemart.sinks.scratch import Scratch
from tidemart.sources import APP_LOGS, read_table


def hot_items(spark: SparkSession, data_dir: str, n: int = products.HOT_ITEMS) -> DataFrame:
    """The most clicked products of every hour, one hour starting every five minutes."""
    received = ingest.receive_logs(read_table(spark, data_dir, APP_LOGS))
    clicks = products.item_clicks(ingest.event_rows(received, keep=["recv_time"]))
    return products.top_items(products.hourly_clicks(clicks.dropDuplicates(["recv_id"])), n)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per day and product that clicked, carted, ordered and paid."""
    actions = ingest.event_rows(ingest.receive_logs(read_table(spark, data_dir, APP_LOGS)))
    stored = Scratch(spark).save(products.funnel_actions(actions))
    return products.purchase_funnel(stored, sale_detail(spark, data_dir), kept_payments(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order, with share and lift."""
    held = Scratch(spark).save(products.order_products(sale_detail(spark, data_dir)))
    return products.bought_together(held)


class SaleIndex:
    """Sales stored by day under a folder, with an index of their product names.

    ``sales`` holds the rows by ``dt``, ``names`` the distinct lower-case
    product names, and ``pieces`` every distinct word of theirs under its
    pieces of one to three characters.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def build(self, sales: DataFrame) -> SaleIndex:
        """Store the sales and index their names; replaces an earlier index."""
        self.sales = store_by_date(sales, f"{self.root}/sales", "dt")
        named = self.sales.where(F.col("sku_name").isNotNull())
        self.names = self._save(named.select(F.lower("sku_name").alias("name")).distinct(), "names")
        self.words = self._save(
            self.names.select(F.explode(products.name_words(F.col("name"))).alias("word")).distinct(),
            "words")
        self.pieces = self._save(products.word_pieces(self.words), "pieces")
        return self

    def _save(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{name}")

    def search(self, day: dt.date, keyword: str | None) -> DataFrame:
        """One day's sales whose product name contains every term of ``keyword``.

        A keyword without terms finds the whole day, unnamed products included.
        """
        sold = self.sales.where(F.col("dt") == F.lit(day))
        terms = set(search_terms(keyword))
        if not terms:
            return sold
        asked = self.spark.createDataFrame([(term,) for term in terms], "term string").select(
            F.lower("term").alias("term")).distinct()
        found = products.name_terms(self.names, products.containing_words(asked, self.pieces))
        matching = found.groupBy("name").agg(F.count(F.lit(1)).alias("terms")).where(
            F.col("terms") == asked.agg(F.count(F.lit(1))).scalar())
        return sold.join(matching, F.lower("sku_name") == F.col("name"), "left_semi")

    def suggest(self) -> DataFrame:
        """Every word in a day's product names, with what a search for it finds."""
        terms = self.words.withColumnRenamed("word", "term")
        containing = products.containing_words(terms, self.pieces)
        return products.suggest_terms(self.sales, products.name_terms(self.names, containing))


def sale_search_suggest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Search words per day with the sales each finds.

    The searchable sales stay below ``out``, by default a folder of its own in
    the shared work folder.
    """
    index = SaleIndex(spark, out or Scratch(spark).folder).build(sale_detail(spark, data_dir))
    return index.suggest()


# Reference SQL (DuckDB).
HOT_ITEMS_SQL = "WITH " + EVENTS_SQL + """,
counted AS (
  SELECT epoch_ms((ts // 300000 - k) * 300000) AS window_start, itemid, count(*) AS clicks
  FROM events, range(12) t(k) WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, itemid) AS rank FROM counted
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, rank, itemid, clicks
FROM ranked WHERE rank <= 10"""

PURCHASE_FUNNEL_SQL = "WITH " + SALES_SQL + "," + EVENTS_SQL + "," + PAYMENTS_SQL + """,
clicks AS (
  SELECT uid, itemid, min(ts) AS clicked_at FROM events
  WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY uid, itemid
),
carts AS (
  SELECT c.uid, c.itemid, c.clicked_at, min(e.ts) AS carted_at
  FROM clicks c LEFT JOIN events e
    ON e.evid = 'addCart' AND e.uid = c.uid AND e.itemid = c.itemid AND e.ts >= c.clicked_at
  GROUP BY ALL
),
paths AS (
  SELECT c.uid, c.itemid, c.clicked_at, c.carted_at, count(s.order_id) AS orders,
         count(*) FILTER (s.order_id IN (SELECT order_id FROM payments)) AS paid_orders
  FROM carts c LEFT JOIN sale s
    ON s.user_id = c.uid AND s.sku_id = c.itemid
       AND epoch_ms(strptime(s.create_time, '%Y-%m-%d %H:%M:%S')) >= c.carted_at
  GROUP BY ALL
)
SELECT DATE '1970-01-01' + CAST(clicked_at // 86400000 AS INTEGER) AS day, itemid, count(*) AS clicked,
       count(carted_at) AS carted, count(*) FILTER (orders > 0) AS ordered,
       count(*) FILTER (paid_orders > 0) AS paid
FROM paths GROUP BY ALL"""

BOUGHT_TOGETHER_SQL = "WITH " + SALES_SQL + """,
held AS (SELECT DISTINCT order_id, sku_id FROM sale WHERE sku_id IS NOT NULL),
sizes AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id, b.sku_id AS with_sku_id, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
)
SELECT p.sku_id, with_sku_id, orders, orders / s.n AS share,
       orders / s.n / (o.n / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pairs p JOIN sizes s ON s.sku_id = p.sku_id JOIN sizes o ON o.sku_id = p.with_sku_id"""

SALE_SEARCH_SUGGEST_SQL = "WITH " + SALES_SQL + """,
named AS (SELECT dt, sku_id, lower(sku_name) AS name FROM sale WHERE sku_name IS NOT NULL),
terms AS (SELECT DISTINCT dt, unnest(regexp_extract_all(name, '[^\\s\\v\\pZ\\x{85}]+')) AS term FROM named)
SELECT dt, term, count(*) AS total, count(DISTINCT sku_id) AS products
FROM terms JOIN named USING (dt) WHERE contains(name, term) GROUP BY dt, term"""
