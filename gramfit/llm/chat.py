"""Formatting conversations for training, in DataFrame functions only.

A conversation becomes one or more windows of whole turns within a token budget. Prefix sums of the
turns' tokens choose the turns of each window. Every window starts with the system turn and may
repeat some of the turns before it as context. Only assistant texts that come for the first time are
trained on, so each is a target once.

A turn reads `<|role|>text<|end|>`. Inside roles and texts, `\\` and `|` get a `\\` in front, so no
text can hold a marker, and taking the `\\` away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
ROLE = r"^<\|((?:[^\\|]|\\.)*)\|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_estimate(text: Column) -> Column:
    """About four bytes make a token."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format conversations as windows of about `budget` tokens.

    `turns` has conv_id, turn, role and text; other columns are ignored. `history` is the number of
    tokens of earlier turns that a window may repeat, at most half the budget. A window takes the
    turns that begin within its part of the budget, so it is over the budget by less than one turn.

    Returns one row per window: conv_id, part (from 0), text, repeated (turns at its start that an
    earlier window has too) and loss (start, counted from 0, and length of every text to train on).
    Null roles and texts are empty. Equal turn numbers are ordered by role and text, and repeated
    rows come as often as in the table; null turn numbers come first. An empty table gives no rows.
    """
    history = min(history, budget // 2)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    rows = rows.withColumns({"at": F.row_number().over(order), "tokens": token_estimate(F.col("text"))})
    is_system = (F.col("at") == 1) & (F.col("role") == "system")
    head = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>"))
    rows = rows.select(
        "conv_id",
        "at",
        is_system.alias("is_system"),
        (F.col("role") == "assistant").alias("is_target"),
        F.concat(head, escaped(F.col("text")), F.lit(END)).alias("turn"),
        F.length(head).alias("head"),
        F.when(is_system, 0).otherwise(F.col("tokens")).alias("tokens"),
        F.max(F.when(is_system, F.col("tokens"))).over(Window.partitionBy("conv_id")).alias("system"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    room = F.greatest(F.lit(budget - history) - F.coalesce("system", F.lit(0)), F.lit(history), F.lit(1))
    rows = rows.withColumn("before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
    rows = rows.withColumn("part", F.floor(F.col("before") / room))
    # The first turn of the next window, seen from each turn of this one.
    later = Window.partitionBy("conv_id").orderBy("part").rangeBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("next", F.min(F.struct("part", "before")).over(later))
    again = F.when(
        ~F.col("is_system") & (F.col("next.before") - F.col("before") <= history), F.struct(F.col("next.part").alias("part"), F.lit(True).alias("again"))
    )
    own = F.struct("part", F.lit(False).alias("again"))
    placed = rows.select("*", F.explode(F.array_compact(F.array(own, again))).alias("place"))
    placed = placed.select("conv_id", "at", "is_system", "is_target", "turn", "head", "place.*")
    within = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(within), F.lit(0)))
    item = F.struct("at", "turn", "again", "is_system", "is_target", (F.col("start") + F.col("head")).alias("start"), "head")
    windows = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(item)).alias("items"))
    # Every window but the first gets the system turn in front.
    in_order = Window.partitionBy("conv_id").orderBy("part")
    first = F.first(F.col("items")[0]).over(in_order)
    windows = windows.withColumns({"number": F.row_number().over(in_order) - 1, "first": first})
    system = F.when((F.col("number") > 0) & F.col("first.is_system"), F.col("first.turn")).otherwise("")
    fresh = F.filter("items", lambda x: x["is_target"] & ~x["again"])
    return windows.withColumn("system", system).select(
        "conv_id",
        F.col("number").alias("part"),
        F.concat("system", F.array_join(F.transform("items", lambda x: x["turn"]), "")).alias("text"),
        (F.size(F.filter("items", lambda x: x["again"])) + (F.col("system") != "").cast("int")).alias("repeated"),
        F.transform(
            fresh,
            lambda x: F.struct(
                (x["start"] + F.length("system")).alias("start"), (F.length(x["turn"]) - x["head"] - len(END)).alias("length")
            ),
        ).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Recover each conversation from its windows: conv_id, turns (role and text) and loss_text, the
    texts under the loss mask one after the other, and formatted_chars, the length of all windows."""
    turns = F.slice(F.split("text", r"<\|end\|>"), F.col("repeated") + 1, F.greatest(F.size(F.split("text", r"<\|end\|>")) - 1 - F.col("repeated"), F.lit(0)))
    parsed = F.transform(
        turns,
        lambda x: F.struct(
            unescaped(F.regexp_extract(x, ROLE, 1)).alias("role"), unescaped(F.regexp_replace(x, ROLE, "")).alias("text")
        ),
    )
    loss = F.array_join(F.transform("loss", lambda x: unescaped(F.substring(F.col("text"), x["start"] + 1, x["length"]))), "")
    parts = windows.select("conv_id", F.struct("part", parsed.alias("turns"), loss.alias("loss"), F.length("text").alias("chars")).alias("window"))
    return (
        parts.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("window")).alias("windows"))
        .select(
            "conv_id",
            F.flatten("windows.turns").alias("turns"),
            F.array_join("windows.loss", "").alias("loss_text"),
            F.aggregate("windows.chars", F.lit(0).cast("bigint"), lambda total, chars: total + chars).alias("formatted_chars"),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output, and return digests of what was read."""
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read_back(format_windows(turns)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
