"""Collapse of cumulative conversation snapshots, and rendering of the rest.

A chat client often logs a conversation again after each turn, so most logged
conversations are the beginning of a longer one. Rolling hashes over the turns
give every beginning a number. A conversation whose own number is also that of
a beginning of another one is left out before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Turns that are summed up and rendered together; longer conversations are
#: worked on in blocks, and rendered in as many parts.
BLOCK_TURNS = 512
TEMPLATE = ("<|im_start|>", "\n", "<|im_end|>\n")
#: A mark of the template inside a message, with any backslashes it already has.
MARK_IN_TEXT = r"<\|(\\*im_(?:start|end)\|>)"
#: Two 64-bit hashes name a beginning, so that chance matches stay out of reach
#: for any number of conversations.
SEEDS = (1, 2)


def _hash(seed: int, *columns: str) -> Column:
    """A 64-bit hash that tells null from any value, as a number that can be summed."""
    marked = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)")


def escaped(text: Column) -> Column:
    """Text in which no mark of the template works, so that it cannot begin or end a turn.

    Each mark gets a backslash after its ``<|``; taking one away gives the text back.
    """
    return F.regexp_replace(text, MARK_IN_TEXT, r"<|\\$1")


def messages(
    log: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Distinct messages as ``conv_id``, ``turn``, ``role``, ``text`` and ``block``.

    Repeated rows count once. Rows without a conversation or turn belong to no
    conversation and are left out.
    """
    return (
        log.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                   F.col(role_col).alias("role"), F.col(text_col).alias("text"))
        .where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .distinct()
        .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    )


def prefixes(said: DataFrame) -> DataFrame:
    """The rolling hash of every conversation after each of its turns.

    Returns ``conv_id``, ``turn``, ``hash`` and ``is_last``. Sums of a block's
    turns are added to the sums of the blocks before it, so even a conversation
    that holds much of the log is spread over tasks.
    """
    turns = said.groupBy("conv_id", "block", "turn").agg(
        *[F.sum(_hash(seed, "turn", "role", "text")).alias(f"own{seed}") for seed in SEEDS])
    blocks = turns.groupBy("conv_id", "block").agg(
        *[F.sum(f"own{seed}").alias(f"own{seed}") for seed in SEEDS])
    by_block = Window.partitionBy("conv_id").orderBy("block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        "conv_id", "block", F.lead("block").over(by_block).isNull().alias("last_block"),
        *[F.coalesce(F.sum(f"own{seed}").over(earlier), F.lit(0)).alias(f"before{seed}") for seed in SEEDS])
    by_turn = Window.partitionBy("conv_id", "block").orderBy("turn")
    within = turns.select(
        "conv_id", "block", "turn", F.lead("turn").over(by_turn).isNull().alias("last_turn"),
        *[F.sum(f"own{seed}").over(by_turn).alias(f"within{seed}") for seed in SEEDS])
    sums = [(F.col(f"before{seed}") + F.col(f"within{seed}")).alias(f"sum{seed}") for seed in SEEDS]
    return within.join(before, ["conv_id", "block"]).select(
        "conv_id", "turn", F.struct(*sums).alias("hash"),
        (F.col("last_block") & F.col("last_turn")).alias("is_last"))


def maximal_conversations(said: DataFrame) -> DataFrame:
    """Conversations that no other one continues: ``conv_id``, ``last_turn`` and
    ``copies``, the number of conversations with exactly these turns, of which
    the smallest id stands for all."""
    rolling = prefixes(said)
    whole = rolling.where("is_last").groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), F.first("turn").alias("last_turn"),
        F.count("*").alias("copies"))
    begun = rolling.where("NOT is_last").select("hash").distinct()
    return whole.join(begun, "hash", "left_anti").drop("hash")


def render_conversations(log: DataFrame, **columns: str) -> DataFrame:
    """Render every maximal conversation of a log in chat format.

    Returns ``conv_id``, ``part``, ``last_turn``, ``copies`` and ``text``. A
    conversation of many turns comes in several parts, to be joined in order.
    Turns are ordered by number, then role and text if a number repeats. A null
    role is rendered as ``user`` and a null text as empty, but they count as
    different from those when conversations are compared. Marks of the template
    inside a message are escaped, and a role stays on one line. See ``messages`` for
    the column names to give and the rows that are left out.
    """
    said = messages(log, **columns)
    opening, middle, closing = map(F.lit, TEMPLATE)
    parts = (
        said.join(maximal_conversations(said), "conv_id")
        .groupBy("conv_id", F.col("block").alias("part"), "last_turn", "copies")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )
    rendered = F.transform("turns", lambda t: F.concat(
        opening, escaped(F.regexp_replace(F.coalesce(t["role"], F.lit("user")), r"[\r\n]+", " ")), middle,
        escaped(F.coalesce(t["text"], F.lit(""))), closing))
    return parts.select("conv_id", "part", "last_turn", "copies",
                        F.array_join(rendered, "").alias("text"))
