"""Sale-detail queries: order/line pairing, the timed join, buyer enrichment and
the dashboard's search, shares, grid and map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import changes, ingest, sales
from tidemart.plans.activity import DEFAULT_CUTOFF, DEFAULT_DAY, _as_date
from tidemart.plans.changes import HISTORY_SQL, LINES_SQL, ORDERS_SQL, USERS_SQL, routed, user_history
from tidemart.plans.ingest import EVENTS_SQL
from tidemart.sinks import store_by_date
from tidemart.sinks.scratch import Scratch
from tidemart.sources import APP_LOGS, BASE_PROVINCE, CHANGE_LOG, SKU_INFO, read_table

DEFAULT_KEYWORD = "smart"


def _orders(spark, data_dir) -> DataFrame:
    return changes.kept_orders(routed(spark, data_dir, [changes.NEW_ORDER]))


def _lines(spark, data_dir) -> DataFrame:
    return changes.order_line_decode(routed(spark, data_dir, [changes.ORDER_DETAIL]))


def _users(spark, data_dir) -> DataFrame:
    return changes.user_snapshot(routed(spark, data_dir, [changes.USER_INFO]))


def order_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and lines paired by order id, unmatched ones on both sides included."""
    return sales.order_line_pairs(_orders(spark, data_dir), _lines(spark, data_dir))


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines joined to orders that arrived within an hour of them."""
    return sales.sale_detail(_orders(spark, data_dir), _lines(spark, data_dir))


def sale_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and lines the timed join leaves unpaired, with the reason."""
    return sales.sale_join_misses(_orders(spark, data_dir), _lines(spark, data_dir))


def sale_detail_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale detail with the buyer's gender, level and age."""
    return sales.enrich(sale_detail(spark, data_dir), _users(spark, data_dir))


def sale_detail_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale detail with the buyer as they were when the order was made."""
    return sales.enrich_as_ordered(sale_detail(spark, data_dir), user_history(spark, data_dir))


def sale_search(
    spark: SparkSession, data_dir: str, day=DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """One day's enriched sales whose product name contains every keyword term."""
    return sales.search(sale_detail_enriched(spark, data_dir), _as_date(day), keyword)


def sale_search_count(
    spark: SparkSession, data_dir: str, day=DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """The number of rows a day-and-keyword search matches."""
    return sales.search_count(sale_search(spark, data_dir, day, keyword))


def sale_search_page(
    spark: SparkSession,
    data_dir: str,
    day=DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    start: int = 0,
    size: int = 20,
) -> DataFrame:
    """One page of a day-and-keyword search in a stable order.

    To turn many pages of one search, keep its ``RankedSearch``.
    """
    matches = sale_search(spark, data_dir, day, keyword)
    if start <= 0:
        return sales.search_page(matches, start, size)
    return sales.RankedSearch(matches, f"{Scratch(spark).folder}/pages").page(start, size)


def sale_age_shares(
    spark: SparkSession, data_dir: str, day=DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """A search's matches by buyer age band, with shares."""
    return sales.age_shares(sale_search(spark, data_dir, day, keyword))


def sale_gender_shares(
    spark: SparkSession, data_dir: str, day=DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """A search's matches by buyer gender, with shares."""
    return sales.gender_shares(sale_search(spark, data_dir, day, keyword))


def user_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per day, buyer and product with buyer and product attributes."""
    return sales.user_sku_daily(
        sale_detail(spark, data_dir), _users(spark, data_dir), read_table(spark, data_dir, SKU_INFO)
    )


def sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the buyer's last app action on the product before ordering."""
    actions = ingest.event_decode(read_table(spark, data_dir, APP_LOGS))
    return sales.attribute(sale_detail(spark, data_dir), actions)


def sale_search_trend(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD, out: str | None = None
) -> DataFrame:
    """What a keyword finds on each day of the stored sale table.

    The table is written to ``out``, by default a folder of its own in the
    shared work folder.
    """
    out = out or f"{Scratch(spark).folder}/sale_detail"
    return sales.search_trend(store_by_date(sale_detail_enriched(spark, data_dir), out, "dt"), keyword)


def sale_detail_reenrich(
    spark: SparkSession, data_dir: str, known_until: dt.datetime = DEFAULT_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Stored sales rewritten with the buyers as now known.

    The sales were enriched when only user changes before ``known_until`` had
    arrived. Both tables are written by ``dt`` below ``out``, by default a
    folder of its own in the shared work folder.
    """
    out = out or Scratch(spark).folder
    plain = store_by_date(sale_detail(spark, data_dir), f"{out}/plain", "dt")
    log = read_table(spark, data_dir, CHANGE_LOG).where(F.col("arrival_time") < F.lit(known_until))
    known = changes.user_snapshot(changes.route_changes(log, [changes.USER_INFO]))
    stored = store_by_date(sales.enrich(plain, known), f"{out}/enriched", "dt")
    return store_by_date(sales.reenrich(stored, _users(spark, data_dir)), f"{out}/reenriched", "dt")


def province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales volume for every region."""
    return sales.province_sales(
        sale_detail(spark, data_dir), read_table(spark, data_dir, BASE_PROVINCE)
    )


# Reference SQL (DuckDB) for the default parameters.
SALES_SQL = ORDERS_SQL + "," + LINES_SQL + """,
sale AS (
  SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
         l.sku_id, l.sku_name, l.order_price AS sku_price, l.sku_num, o.create_date AS dt, o.province_id
  FROM lines l JOIN orders o
    ON l.order_id = o.id AND abs(epoch_us(l.arrival_time) - epoch_us(o.arrival_time)) <= 3600000000
)"""

ENRICHED_SQL = SALES_SQL + "," + USERS_SQL + """,
enriched AS (
  SELECT s.*, u.gender AS user_gender,
    CASE WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(date_diff('day', CAST(try_strptime(u.birthday, '%Y-%m-%d') AS DATE), s.dt) // 365 AS INTEGER)
    END AS user_age,
    u.user_level
  FROM sale s LEFT JOIN users u ON s.user_id = u.id
)"""

SEARCH_SQL = ENRICHED_SQL + """,
matches AS (
  SELECT * FROM enriched WHERE dt = DATE '2026-12-15' AND contains(lower(sku_name), 'smart')
)"""

ORDER_LINE_PAIRS_SQL = "WITH " + ORDERS_SQL + "," + LINES_SQL + """
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NOT NULL AND l.id IS NOT NULL THEN 'both'
            WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS status
FROM orders o FULL OUTER JOIN lines l ON o.id = l.order_id"""

SALE_DETAIL_SQL = "WITH " + SALES_SQL + "\nSELECT * FROM sale"

SALE_JOIN_MISSES_SQL = "WITH " + SALES_SQL + """
SELECT 'line' AS side, l.id, l.order_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM orders o WHERE o.id = l.order_id) THEN 'no_order'
            ELSE 'outside_window' END AS reason
FROM lines l WHERE l.id NOT IN (SELECT order_detail_id FROM sale)
UNION ALL
SELECT 'order', o.id, o.id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM lines l WHERE l.order_id = o.id) THEN 'no_line'
            ELSE 'outside_window' END
FROM orders o WHERE o.id NOT IN (SELECT order_id FROM sale)"""

SALE_DETAIL_ENRICHED_SQL = "WITH " + ENRICHED_SQL + "\nSELECT * FROM enriched"

SALE_DETAIL_AS_ORDERED_SQL = "WITH " + SALES_SQL + "," + USERS_SQL + "," + HISTORY_SQL + """
SELECT s.*, u.gender AS user_gender,
  CASE WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(date_diff('day', CAST(try_strptime(u.birthday, '%Y-%m-%d') AS DATE), s.dt) // 365 AS INTEGER)
  END AS user_age,
  u.user_level
FROM sale s LEFT JOIN user_history u
  ON s.user_id = u.id AND epoch_us(u.valid_from) <= epoch_us(strptime(s.create_time, '%Y-%m-%d %H:%M:%S'))
     AND (u.valid_to IS NULL OR epoch_us(u.valid_to) > epoch_us(strptime(s.create_time, '%Y-%m-%d %H:%M:%S')))"""

SALE_SEARCH_SQL = "WITH " + SEARCH_SQL + "\nSELECT * FROM matches"

SALE_SEARCH_COUNT_SQL = "WITH " + SEARCH_SQL + "\nSELECT CAST(count(*) AS BIGINT) AS total FROM matches"

SALE_SEARCH_PAGE_SQL = "WITH " + SEARCH_SQL + """
SELECT CAST(row_number() OVER (ORDER BY create_time, order_detail_id) - 1 AS BIGINT) AS pos, *
FROM matches ORDER BY create_time, order_detail_id LIMIT 20"""

SALE_AGE_SHARES_SQL = "WITH " + SEARCH_SQL + """,
bands AS (
  SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '20岁以下'
              WHEN user_age < 30 THEN '20-30岁' ELSE '30岁以上' END AS band FROM matches
),
names AS (SELECT * FROM (VALUES ('20岁以下'), ('20-30岁'), ('30岁以上'), ('unknown')) t(band))
SELECT band, CAST(count(b.band) AS BIGINT) AS n,
       CASE WHEN (SELECT count(*) FROM matches) = 0 THEN NULL
            ELSE count(b.band) / CAST((SELECT count(*) FROM matches) AS DOUBLE) END AS share
FROM names LEFT JOIN bands b USING (band) GROUP BY band"""

SALE_GENDER_SHARES_SQL = "WITH " + SEARCH_SQL + """,
labels AS (
  SELECT CASE WHEN user_gender = 'M' THEN '男' WHEN user_gender = 'F' THEN '女' ELSE 'unknown' END AS gender
  FROM matches
),
names AS (SELECT * FROM (VALUES ('男'), ('女'), ('unknown')) t(gender))
SELECT gender, CAST(count(b.gender) AS BIGINT) AS n,
       CASE WHEN (SELECT count(*) FROM matches) = 0 THEN NULL
            ELSE count(b.gender) / CAST((SELECT count(*) FROM matches) AS DOUBLE) END AS share
FROM names LEFT JOIN labels b USING (gender) GROUP BY gender"""

USER_SKU_DAILY_SQL = "WITH " + ENRICHED_SQL + """,
groups AS (
  SELECT dt, user_id, sku_id, max(user_gender) AS user_gender, max(user_age) AS user_age,
         max(user_level) AS user_level, CAST(sum(sku_num) AS BIGINT) AS sku_num,
         CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
         CAST(sum(sku_price * sku_num) AS DECIMAL(38,2)) AS order_amount
  FROM enriched GROUP BY dt, user_id, sku_id
)
SELECT g.*, p.spu_id, p.sku_name, p.tm_id, p.category1_name, p.category2_name, p.category3_name
FROM groups g LEFT JOIN sku_info p ON TRY_CAST(g.sku_id AS BIGINT) = p.sku_id"""

PROVINCE_SALES_SQL = "WITH " + SALES_SQL + """
SELECT p.id AS province_id, p.name,
       CAST(coalesce((SELECT sum(sku_num) FROM sale s WHERE s.province_id = CAST(p.id AS VARCHAR)), 0) AS BIGINT)
         AS sku_num
FROM base_province p"""

SALE_ATTRIBUTION_SQL = "WITH " + SALES_SQL + "," + EVENTS_SQL + """,
touched AS (
  SELECT s.order_detail_id, s.dt, count(e.recv_id) AS touches,
         arg_max(struct_pack(evid := e.evid, mid := e.mid, ts := e.ts), (e.ts, e.recv_id))
           FILTER (WHERE e.recv_id IS NOT NULL) AS r
  FROM sale s LEFT JOIN events e
    ON e.uid = s.user_id AND e.itemid = s.sku_id AND e.evid IS NOT NULL
       AND e.ts <= epoch_ms(strptime(s.create_time, '%Y-%m-%d %H:%M:%S'))
  GROUP BY s.order_detail_id, s.dt
)
SELECT order_detail_id, dt, touches, r.evid, r.mid, r.ts FROM touched"""

SALE_SEARCH_TREND_SQL = "WITH " + ENRICHED_SQL + """
SELECT dt, count(*) FILTER (WHERE found) AS total,
       count(DISTINCT user_id) FILTER (WHERE found) AS buyers,
       CAST(coalesce(sum(sku_num) FILTER (WHERE found), 0) AS BIGINT) AS sku_num,
       CAST(coalesce(sum(sku_price * sku_num) FILTER (WHERE found), 0) AS DECIMAL(38,2)) AS order_amount
FROM (SELECT *, coalesce(contains(lower(sku_name), 'smart'), false) AS found FROM enriched)
GROUP BY dt"""

SALE_DETAIL_REENRICH_SQL = "WITH " + ENRICHED_SQL + """,
early AS (
  SELECT id, arg_max(f, (change_seq, pos)) AS r
  FROM user_fields f WHERE id IS NOT NULL AND change_seq IN (
    SELECT change_seq FROM change_log WHERE arrival_time < TIMESTAMPTZ '2026-12-15 00:00:00+00')
  GROUP BY id
),
aged AS (
  SELECT e.*, u.r.gender AS old_gender, u.r.user_level AS old_level,
    CASE WHEN regexp_full_match(u.r.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(date_diff('day', CAST(try_strptime(u.r.birthday, '%Y-%m-%d') AS DATE), e.dt) // 365 AS INTEGER)
    END AS old_age
  FROM enriched e LEFT JOIN early u ON e.user_id = u.id
)
SELECT * EXCLUDE (old_gender, old_level, old_age),
       (old_gender, old_age, old_level) IS DISTINCT FROM (user_gender, user_age, user_level) AS changed
FROM aged"""
