"""Chat transcripts as training texts of limited length, in SQL functions only.

A conversation is cut between turns into windows, by running sums of its turns' tokens. Every window
starts with the conversation's system turn and the last turns of the window before it, as far as they
fit a budget of their own. A loss mask marks the assistant's texts, each in the window in which it is new.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<s>", "[INST]", "</s>"
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"
BUDGET, HISTORY = 2048, 512
# What the marks around a turn add to its tokens.
TURN_TOKENS = 3
# A stretch of letters or digits, or any other sign but white space.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"

_RESTS = "|".join(re.escape(mark[1:]) for mark in (TURN, SAYS, END))


def escape(text: Column) -> Column:
    """``text`` without any mark: each one, escaped or not, gets one more backslash after its first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_RESTS})", "$1$2$3")


def _turns(chats: DataFrame, conversation: str, turn: str, role: str, text: str, budget: int, history: int) -> DataFrame:
    """Every turn with its marks, the tokens before it, and the ``part`` of the conversation that it belongs to."""
    said = {name: F.coalesce(F.col(column).cast("string"), F.lit("")) for name, column in (("role", role), ("text", text))}
    rows = chats.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), *(column.alias(name) for name, column in said.items()))
    rows = rows.withColumn("tokens", TURN_TOKENS + F.regexp_count("text", F.lit(TOKEN)).cast("long"))
    in_order = Window.partitionBy("id").orderBy("turn", "role", "text")
    rows = rows.withColumns(
        {
            "place": F.row_number().over(in_order),
            "first": F.first(F.struct("role", "tokens")).over(in_order),
            "before": F.sum("tokens").over(in_order) - F.col("tokens"),
        }
    )
    is_system = (F.col("place") == 1) & (F.col("role") == SYSTEM_ROLE)
    system_tokens = F.when(F.col("first.role") == SYSTEM_ROLE, F.col("first.tokens")).otherwise(0)
    # Turns that start in one stride take less than two, unless one of them is longer than a stride.
    stride = F.greatest(F.lit(1), F.floor((budget - history - system_tokens) / 2))
    part = 2 * F.floor((F.col("before") - system_tokens) / stride) + (F.col("tokens") > stride).cast("int")
    rows = rows.withColumns({"system": is_system, "part": part})
    rows = rows.withColumn("part", F.when(F.col("system"), F.coalesce(F.lead("part").over(in_order), F.lit(0))).otherwise(F.col("part")))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    body = escape(F.col("text"))
    shown = F.struct(
        "place",
        F.concat(head, body, F.lit(END)).alias("shown"),
        F.length(head).alias("head"),
        F.length(body).alias("body"),
        (F.col("role") == TARGET_ROLE).alias("target"),
        "system",
        "before",
        "tokens",
    )
    return rows.select("id", "part", shown.alias("turn"))


def format_chats(
    chats: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = BUDGET,
    history: int = HISTORY,
) -> DataFrame:
    """Training texts of every conversation: its id, ``window`` (from 1), ``formatted``, ``repeated``, ``loss`` and ``tokens``.

    ``repeated`` is the number of turns at the start that an earlier window has as well. ``loss`` lists the
    start (from 0) and length of the assistant's texts in ``formatted``, each in one window only. A turn is
    never cut: a window is longer than ``budget`` only where a single turn, with the system turn, doesn't fit.

    Turns are taken by number, those without one first; equal numbers by role and text. A NULL role or
    text is empty. Rows with a NULL id form a conversation of their own. Other columns are ignored.
    """
    turns = _turns(chats, conversation, turn, role, text, budget, history)
    windows = turns.groupBy("id", "part").agg(F.array_sort(F.collect_list("turn")).alias("new"))
    in_order = Window.partitionBy("id").orderBy("part")
    last = F.element_at("new", -1)
    recent = F.filter("new", lambda t: ~t["system"] & (last["before"] + last["tokens"] - t["before"] <= history))
    windows = windows.withColumn("recent", recent).select(
        "id",
        F.row_number().over(in_order).alias("window"),
        F.filter(F.first("new").over(in_order), lambda t: t["system"]).alias("system"),
        F.lag("recent").over(in_order).alias("recent"),
        "new",
    )
    again = F.when(F.col("window") == 1, F.slice("new", 1, 0)).otherwise(F.concat("system", "recent"))
    windows = windows.select("id", "window", "new", again.alias("again"))
    length = lambda turns: F.aggregate(turns, F.lit(0), lambda total, t: total + F.length(t["shown"]))
    start = F.struct(length("again").alias("at"), F.expr("cast(array() AS array<struct<start:int,length:int>>)").alias("spans"))

    def mark(so_far: Column, t: Column) -> Column:
        span = F.array(F.struct((so_far["at"] + t["head"]).alias("start"), t["body"].alias("length")))
        spans = F.when(t["target"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct((so_far["at"] + F.length(t["shown"])).alias("at"), spans.alias("spans"))

    every = F.concat("again", "new")
    return windows.select(
        F.col("id").alias(conversation),
        "window",
        F.array_join(F.transform(every, lambda t: t["shown"]), "").alias("formatted"),
        F.size("again").alias("repeated"),
        F.aggregate("new", start, mark, lambda done: done["spans"]).alias("loss"),
        F.aggregate(every, F.lit(0).cast("long"), lambda total, t: total + t["tokens"]).alias("tokens"),
    )


def read_back(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the training texts say, one row per conversation: its id, ``n_turns``, ``said``, ``learned`` and ``formatted_chars``.

    ``said`` has role, line break, text and line break for each turn, without repeated ones; ``learned``
    joins what the loss mask marks. Both are unescaped.
    """
    # Nothing follows the last end mark.
    pieces = F.split("formatted", re.escape(END))
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    told = F.transform(new, lambda piece: F.concat(unescape(F.replace(F.substr(piece, F.lit(len(TURN) + 1)), F.lit(SAYS), F.lit("\n"))), F.lit("\n")))
    learned = F.transform("loss", lambda span: unescape(F.substr(F.col("formatted"), span["start"] + 1, span["length"])))
    read = F.struct("window", F.size(new).alias("n"), F.array_join(told, "").alias("said"), F.array_join(learned, "").alias("learned"))
    joined = lambda field: F.array_join(F.transform("read", lambda window: window[field]), "").alias(field)
    return (
        windows.groupBy(conversation)
        .agg(F.array_sort(F.collect_list(read)).alias("read"), F.sum(F.length("formatted")).alias("formatted_chars"))
        .select(
            conversation,
            F.aggregate("read", F.lit(0).cast("long"), lambda total, window: total + window["n"]).alias("n_turns"),
            joined("said"),
            joined("learned"),
            "formatted_chars",
        )
    )
