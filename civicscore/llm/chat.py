"""Chats formatted into training windows of a token budget.

Turns are never cut. Prefix sums over the tokens of a conversation's turns deal them out to
windows: those that end in the same stretch of half the room for new turns share a window, and
a turn longer than that has one of its own. A window opens with the system turn, repeats the
latest turns before it as history, as far as the budget for that allows, and then brings its
new turns. Only what assistants say in new turns is under the loss mask, so each such text is
learned once. A window exceeds the budget only if a single turn does.

Turns stand between control strings. A control string inside a text is escaped by a backslash
after its first character, which :func:`unescaped` takes back exactly.

Null texts and roles are empty. Turns with a null number come first; turns with equal numbers
are ordered by role and text, and repeated rows stay. Rows without a conversation id form one
conversation. All steps are DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


class Budget(NamedTuple):
    """Tokens of a window, and of the history that it may repeat."""

    window: int = 2048
    history: int = 512
    #: Characters a token, where texts come without a token count. Low, so that windows keep to the budget.
    chars_per_token: int = 2


def escaped(text: Column) -> Column:
    """``text`` with a backslash more in every ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _turns(conversations: DataFrame, budget: Budget, tokens_col: str | None) -> DataFrame:
    """Each turn with its formatted head and text, its window and the tokens before and up to it."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    counted = F.lit(None).cast("long") if tokens_col is None else F.col(f"`{tokens_col}`").cast("long")
    rows = conversations.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"), counted.alias("counted"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("i", F.row_number().over(in_order))
    rows = rows.withColumn("head", F.concat(F.lit(START), escaped("role"), F.lit("\n"))).withColumn("body", escaped("text"))
    by_length = lambda n: F.ceil(n / budget.chars_per_token)
    rows = rows.withColumn("tokens", by_length(F.length("head") + len(END)) + F.coalesce("counted", by_length(F.length("body"))))
    rows = rows.withColumn("is_system", (F.col("i") == 1) & (F.col("role") == "system"))
    system = F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(Window.partitionBy("conv_id"))
    upto = F.sum(F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("system_tokens", system).withColumn("upto", upto)
    stretch = F.greatest(F.floor((budget.window - budget.history - F.col("system_tokens")) / 2), F.lit(1))
    alone = F.col("tokens") > stretch
    # The long turn of a stretch is its first: it begins before the stretch does.
    window = F.floor((F.col("upto") - 1) / stretch) * 2 + F.when(alone, 0).otherwise(1)
    return rows.withColumn("window", F.when(F.col("is_system"), F.lit(None)).otherwise(window)).withColumn("before", F.col("upto") - F.col("tokens"))


def format_chats(conversations: DataFrame, budget: Budget = Budget(), tokens_col: str | None = None) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``text``, ``n_repeated``, ``loss``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. The column ``tokens_col`` holds
    each text's number of tokens; without it, or where it is null, length decides. ``window`` orders the
    windows of a conversation. The first ``n_repeated`` turns of ``text`` are repeated ones, and
    ``loss`` lists start (from 0) and length of each part under the loss mask.
    """
    turns = _turns(conversations, budget, tokens_col)
    cells = ["i", "role", "head", "body"]
    first_window = F.min("window").over(Window.partitionBy("conv_id"))
    turns = turns.withColumn("window", F.coalesce("window", first_window, F.lit(0)))  # the system turn opens the first
    new = turns.select("conv_id", "window", *cells, F.lit(True).alias("is_new"))

    windows = turns.groupBy("conv_id", "window").agg(F.min(F.when(~F.col("is_system"), F.col("before"))).alias("reached"), F.min("i").alias("first"))
    stretch = max(1, budget.history)
    oldest = F.floor((F.col("reached") - budget.history) / stretch)
    looking = windows.where("reached > 0").select(F.col("conv_id").alias("c"), F.col("window").alias("w"), "reached", "first", F.explode(F.sequence(oldest, F.floor(F.col("reached") / stretch))).alias("s"))
    spoken = turns.where("not is_system").withColumn("stretch", F.floor(F.col("before") / stretch))
    near = F.expr(f"c <=> conv_id and s = stretch and i < first and reached - before <= {budget.history}")
    history = looking.join(spoken, near).select("conv_id", F.col("w").alias("window"), *cells, F.lit(False).alias("is_new"))

    later = windows.where("first > 1").select(F.col("conv_id").alias("c"), F.col("window").alias("w"))
    system = later.join(turns.where("is_system"), F.expr("c <=> conv_id")).select("conv_id", F.col("w").alias("window"), *cells, F.lit(False).alias("is_new"))

    each = F.sort_array(F.collect_list(F.struct("i", "role", "head", "body", "is_new")))
    whole = new.union(history).union(system).groupBy("conv_id", "window").agg(each.alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")

    def add(done: Column, t: Column) -> Column:
        start, length = done["at"] + F.length(t["head"]), F.length(t["body"])
        part = F.when(t["is_new"] & (t["role"] == "assistant"), F.array(F.struct(start.alias("start"), length.alias("length")))).otherwise(F.array().cast(parts))
        return F.struct((start + length + len(END)).alias("at"), F.concat(done["parts"], part).alias("parts"))

    parts = "array<struct<start:int,length:int>>"
    loss = F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast(parts).alias("parts")), add, lambda done: done["parts"])
    repeated = F.size(F.filter("turns", lambda t: ~t["is_new"]))
    return whole.select("conv_id", "window", text.alias("text"), repeated.alias("n_repeated"), loss.alias("loss"))


def read_chats(windows: DataFrame) -> DataFrame:
    """What the windows of :func:`format_chats` hold, per window: new ``turns`` (role, text) and ``learned`` texts."""
    turns = F.filter(F.split("text", r"<\|im_end\|>\n", -1), lambda t: t != "")
    new = F.filter(turns, lambda t, i: i >= F.col("n_repeated"))
    role_end = lambda t: F.instr(t, "\n")

    def turn(t: Column) -> Column:
        role = F.substring(t, F.lit(len(START) + 1), role_end(t) - len(START) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(t, role_end(t) + 1, F.length(t))).alias("text"))

    learned = F.transform("loss", lambda p: unescaped(F.substring("text", p["start"] + 1, p["length"])))
    return windows.select("conv_id", "window", F.transform(new, turn).alias("turns"), learned.alias("learned"), F.length("text").cast("long").alias("chars"))


def chat_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the learned texts as read back from ``windows``."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = read_chats(windows).select("conv_id", "window", F.size("turns").alias("n"), said.alias("said"), F.array_join("learned", "").alias("learned"), "chars")
    whole = each.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    digests = whole.select("conv_id", "n_turns", joined("said").alias("said"), joined("learned").alias("learned"), "formatted_chars")
    return digests.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
