"""What customers do with products: the most clicked ones, the way from a click to a payment, products
bought together, and the words that find them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemart.functions import utc_date_of_ms, utc_ms_of_datetime
from tidemart.operators.ingest import may_say

CLICK = "clickItem"
ADD_TO_CART = "addCart"
# Length of the live top list.
HOT_ITEMS = 10
# The longest piece of a word that the search index holds, in characters.
PIECE = 3


def possible_clicks(app_logs: DataFrame) -> DataFrame:
    """Received logs whose text could hold a click, so that only these are parsed.

    As in ``item_clicks``, the filter names the time column to stay above a
    stream's watermark.
    """
    return app_logs.where(F.when(may_say(F.col("line"), CLICK), F.col("recv_time")).isNotNull())


def item_clicks(actions: DataFrame) -> DataFrame:
    """Clicks on known products: ``recv_id, recv_time, itemid``.

    Spark moves filters below a stream's watermark unless they name its time
    column. This one does, so that other actions also move the watermark on and
    an hour closes even if nobody clicks afterwards.
    """
    clicked = F.when((F.col("evid") == F.lit(CLICK)) & F.col("itemid").isNotNull(), F.col("recv_time"))
    return actions.where(clicked.isNotNull()).select("recv_id", "recv_time", "itemid")


def hourly_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per product in every hour that starts at a full five minutes.

    Panes of five minutes are counted first and then summed, in batch and on
    streams alike.
    """
    panes = clicks.groupBy(F.window("recv_time", "5 minutes").alias("pane"), "itemid").agg(
        F.count(F.lit(1)).alias("clicks"))
    hour = F.window(F.window_time("pane"), "1 hour", "5 minutes").alias("hour")
    return panes.groupBy(hour, "itemid").agg(F.sum("clicks").alias("clicks"))


def top_items(counted: DataFrame, n: int = HOT_ITEMS) -> DataFrame:
    """The ``n`` most clicked products of each hour; ties go to the smaller id."""
    order = Window.partitionBy("hour").orderBy(F.desc("clicks"), "itemid")
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"),
        "rank", "itemid", "clicks")


def funnel_actions(actions: DataFrame) -> DataFrame:
    """Clicks and cart additions of known accounts and products: ``uid, itemid, evid, ts``."""
    return actions.where(
        F.col("evid").isin(CLICK, ADD_TO_CART) & F.col("uid").isNotNull() & F.col("itemid").isNotNull()
    ).select("uid", "itemid", "evid", "ts")


def purchase_funnel(actions: DataFrame, sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Accounts per day and product that clicked it, then put it in the cart, ordered and paid.

    ``actions`` is ``funnel_actions`` output. An account and a product make one
    path, dated by its first click. Each step takes the earliest time at which
    the step before it was done, so every aggregation keeps one row per path,
    however busy the account is.
    """
    path = ["uid", "itemid"]
    clicks = actions.where(F.col("evid") == F.lit(CLICK)).groupBy(*path).agg(
        F.min("ts").alias("clicked_at"))
    added = actions.where(F.col("evid") == F.lit(ADD_TO_CART)).select(
        F.col("uid").alias("c_uid"), F.col("itemid").alias("c_item"), "ts")
    after_click = (
        (F.col("uid") == F.col("c_uid")) & (F.col("itemid") == F.col("c_item"))
        & (F.col("ts") >= F.col("clicked_at")))
    carted = clicks.join(added, after_click, "left").groupBy(*path, "clicked_at").agg(
        F.min("ts").alias("carted_at"))

    paid = payments.select(F.col("order_id").alias("paid_id")).distinct()
    bought = sales.join(paid, F.col("order_id") == F.col("paid_id"), "left").select(
        "user_id", "sku_id", utc_ms_of_datetime(F.col("create_time")).alias("ordered_at"),
        F.col("paid_id").isNotNull().alias("is_paid"))
    after_cart = (
        (F.col("uid") == F.col("user_id")) & (F.col("itemid") == F.col("sku_id"))
        & (F.col("ordered_at") >= F.col("carted_at")))
    paths = carted.join(bought, after_cart, "left").groupBy(*path, "clicked_at", "carted_at").agg(
        F.count("ordered_at").alias("orders"), F.count_if("is_paid").alias("paid_orders"))
    return paths.groupBy(utc_date_of_ms(F.col("clicked_at")).alias("day"), "itemid").agg(
        F.count(F.lit(1)).alias("clicked"),
        F.count("carted_at").alias("carted"),
        F.count_if(F.col("orders") > 0).alias("ordered"),
        F.count_if(F.col("paid_orders") > 0).alias("paid"),
    )


def order_products(sales: DataFrame) -> DataFrame:
    """Each order's distinct products: ``order_id, sku_id``."""
    return sales.where(F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()


def bought_together(held: DataFrame) -> DataFrame:
    """Pairs of products that an order holds together, in both directions.

    ``held`` is ``order_products`` output. ``share`` is the part of the
    product's orders that also hold the other, ``lift`` how many times more
    often than by chance. Each pair is counted once and then turned round.
    """
    first = held.select("order_id", F.col("sku_id").alias("a"))
    second = held.select("order_id", F.col("sku_id").alias("b"))
    pairs = (
        first.join(second, "order_id").where(F.col("a") < F.col("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")))
    both = pairs.select("orders", F.explode(F.array(
        F.struct(F.col("a").alias("sku_id"), F.col("b").alias("with_sku_id")),
        F.struct(F.col("b").alias("sku_id"), F.col("a").alias("with_sku_id")))).alias("pair"))
    per_product = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("with_product"))
    per_other = per_product.select(
        F.col("sku_id").alias("with_sku_id"), F.col("with_product").alias("with_other"))
    all_orders = held.agg(F.count_distinct("order_id")).scalar()
    share = F.col("orders") / F.col("with_product")
    by_chance = F.col("with_product").cast("double") * F.col("with_other")
    return (
        both.select("pair.*", "orders").join(per_product, "sku_id").join(per_other, "with_sku_id")
        .select("sku_id", "with_sku_id", "orders", share.alias("share"),
                (F.col("orders").cast("double") * all_orders / by_chance).alias("lift")))


def name_words(text: Column) -> Column:
    """The distinct words of a name: its runs of characters that are no white space."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?U)(\S+)")))


def _pieces(word: Column, length: int) -> Column:
    """Every run of ``length`` characters in ``word``."""
    last = F.length(word) - F.lit(length - 1)
    return F.when(last >= 1, F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
        lambda at: F.substring(word, at, F.lit(length)))).otherwise(F.array().cast("array<string>"))


def word_pieces(words: DataFrame) -> DataFrame:
    """The search index: each distinct word under every piece of one to three characters."""
    word = F.col("word")
    pieces = F.array_distinct(F.concat(*[_pieces(word, n) for n in range(1, PIECE + 1)]))
    return words.select("word", F.explode(pieces).alias("piece"))


def containing_words(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Every indexed word that contains a term: ``term, word``.

    A term of up to three characters is a piece itself. A longer one is looked
    up under its rarest piece, so that common pieces bring few candidates, and
    then compared whole. ``terms`` are distinct and free of white space.
    """
    term = F.col("term")
    short = terms.where(F.length(term) <= PIECE).select("term", term.alias("piece"))
    long = terms.where(F.length(term) > PIECE).select("term", F.explode(_pieces(term, PIECE)).alias("piece"))
    words = index.groupBy("piece").agg(F.count(F.lit(1)).alias("words"))
    rarest = long.join(words, "piece").groupBy("term").agg(
        F.min_by("piece", F.struct("words", "piece")).alias("piece"))
    candidates = short.unionByName(rarest).join(index, "piece")
    return candidates.where(F.col("word").contains(term)).select("term", "word")


def suggest_terms(sales: DataFrame, names: DataFrame) -> DataFrame:
    """Per day, every word in its product names with the sales a search for it finds.

    ``names`` lists what finds each lower-case name: ``name, term`` and whether
    the term is a word of its own there. It is made once per distinct name, and
    the day's sales are counted per name first.
    """
    sold = sales.where(F.col("sku_name").isNotNull()).groupBy(
        "dt", F.lower("sku_name").alias("name"), "sku_id").agg(F.count(F.lit(1)).alias("rows"))
    found = sold.join(names, "name").groupBy("dt", "term").agg(
        F.sum("rows").alias("total"), F.count_distinct("sku_id").alias("products"),
        F.bool_or("own").alias("own"))
    return found.where("own").drop("own")


def name_terms(names: DataFrame, containing: DataFrame) -> DataFrame:
    """For each name the terms that find it; ``own`` marks its own whole words."""
    worded = names.select("name", F.explode(name_words(F.col("name"))).alias("word"))
    return worded.join(containing, "word").groupBy("name", "term").agg(
        F.bool_or(F.col("word") == F.col("term")).alias("own"))
