"""Format conversations for training in windows of bounded length.

Running sums of turn lengths place every turn in one window. A window starts with the
conversation's system turn and repeats a limited stretch of the turns before it; only replies
that are new in the window count for the loss. Marks that occur inside texts are escaped, so the
turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import text_or_empty

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
TURN, TEXT, END = "[INST]", "[/INST]", "</s>"
# What follows the first character of a control string: those of this template and others in wide use.
CONTROLS = r"INST\]|/INST\]|s>|/s>|\|[a-z_]+\|>|<SYS>>|</SYS>>"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[]\\*+)(?={CONTROLS})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={CONTROLS})", "$1")


def token_count(text: Column) -> Column:
    """Length of a text in words, digits and marks, a close and cheap stand-in for token ids."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}|[^\s\p{L}\p{N}]")).cast("long")


def format_windows(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Format (conv_id, turn, role, text) rows: (conv_id, window, text, repeated, loss).

    ``text`` is the window's whole text, ``repeated`` the number of leading turns that earlier
    windows hold too, and ``loss`` the spans (start, length in code points) of new assistant texts.
    Windows take new turns for half the budget less the system turn; turns up to that length keep
    a window within the budget, and a longer turn is kept whole. Turns are ordered by turn, then
    role and text, nulls first. Null roles and texts count as empty; repeated rows stay.
    """
    if not 0 <= history <= budget // 4:
        raise ValueError("history must be at most a quarter of the budget")
    stride = budget // 2 - history
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text_or_empty().alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = (rows.withColumn("size", token_count(F.col("body")) + 3).withColumn("place", F.row_number().over(order))
              .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
              .withColumn("new_size", F.when(F.col("system"), 0).otherwise(F.col("size"))))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    before = F.sum("new_size").over(by_place.rowsBetween(Window.unboundedPreceding, 0)) - F.col("new_size")
    placed = placed.withColumn("before", before).withColumn("window", F.floor(F.col("before") / stride))
    later = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, Window.unboundedFollowing)
    follower = F.min(F.struct("window", "before")).over(later)
    last = F.max("window").over(Window.partitionBy("conv_id"))
    placed = placed.withColumn("next", follower).withColumn("last", last)
    again = F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), F.col("last"))).when(
        F.col("next.before") - F.col("before") <= history, F.array("window", "next.window")).otherwise(F.array("window"))
    mark = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    shown = (placed.select("conv_id", "place", "system", F.col("window").alias("home"), F.explode(again).alias("window"),
                           (F.col("role") == "assistant").alias("reply"), F.length(mark).alias("lead"),
                           F.concat(mark, escape(F.col("body")), F.lit(END)).alias("piece"))
             .withColumn("again", F.col("window") != F.col("home")))
    inside = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.length("piece")).over(inside) - F.length("piece") + F.col("lead")
    span = F.struct(start.alias("start"), (F.length("piece") - F.col("lead") - len(END)).alias("length"))
    pieces = shown.select("conv_id", "window", "again", "system", F.struct(
        "place", "piece", F.when(F.col("reply") & ~F.col("again"), span).alias("loss")).alias("part"))
    # A window index that no turn starts in holds the system turn alone and is left out.
    return (pieces.groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list("part")).alias("parts"), F.count_if("again").alias("repeated"),
                 F.count_if(~F.col("again")).alias("new"))
            .filter("new > 0")
            .select("conv_id", "window", F.array_join("parts.piece", "").alias("text"), "repeated",
                    F.filter("parts.loss", lambda s: s.isNotNull()).alias("loss")))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read the formatted text back: adds turns, the window's new turns as (role, text), and loss_text."""
    pieces = F.split("text", END)
    new = F.slice(pieces, F.col("repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("repeated").cast("int"))
    part = lambda p, k: unescape(F.split(F.substr(p, F.lit(len(TURN) + 1)), r"\[/INST\]", 2)[k])
    loss = F.transform("loss", lambda s: unescape(F.substr("text", s["start"].cast("int") + 1, s["length"].cast("int"))))
    return windows.select("*", F.transform(new, lambda p: F.struct(part(p, 0).alias("role"), part(p, 1).alias("text")))
                          .alias("turns"), F.array_join(loss, "").alias("loss_text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each from the formatted text.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text and line feed of every turn),
    loss_chars and loss_sha256 (the unescaped text that counts for the loss) and formatted_chars.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_turns(format_windows(turns)).select(
        "conv_id", F.struct("window", said.alias("said"), "loss_text").alias("part"), F.size("turns").alias("n"),
        F.length("text").alias("chars"))
    whole = lambda c: F.array_join(F.transform("parts", lambda p: p[c]), "")
    return (read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("n").alias("n_turns"),
                                        F.sum("chars").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(whole("said"), 256).alias("turns_sha256"),
                    F.length(whole("loss_text")).cast("long").alias("loss_chars"),
                    F.sha2(whole("loss_text"), 256).alias("loss_sha256"), "formatted_chars"))
