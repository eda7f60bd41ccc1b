"""Format logged chats for training, without the snapshots that a longer log repeats.

Chat services log a conversation again after each turn, so most logged conversations are
the beginning of a longer one.  Every turn is hashed with its place, and a running
combination of these hashes names each beginning of a conversation; one anti-join on the
names then leaves the conversations that no other continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """``(conv_id, turns)`` of conversations that aren't the beginning of another, turns in order.

    Of equal conversations the one with the smallest id stays.  Turns are ordered by
    ``turn`` (nulls first, ties by role and text); repeated rows count once.  Null roles and
    texts are values of their own.  Rows without a conversation id belong to none and go.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                        F.col(text).alias("text")).filter("conv_id IS NOT NULL")
    # A conversation ends up as one row, so its turns meet in one task anyway.
    whole = (rows.groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
             .withColumn("hashes", F.expr("""transform(turns, (t, i) -> named_struct(
                 'a', xxhash64(i, t.role, t.text, t.role IS NULL, t.text IS NULL),
                 'b', xxhash64('b', t.text, t.role, i, t.role IS NULL, t.text IS NULL)))""")))
    beginnings = whole.select("conv_id", F.posexplode("hashes").alias("place", "hash")).selectExpr(
        "conv_id", "place + 1 AS length", "bit_xor(hash.a) OVER (PARTITION BY conv_id ORDER BY place) AS a",
        "bit_xor(hash.b) OVER (PARTITION BY conv_id ORDER BY place) AS b",
        "place + 1 = count(*) OVER (PARTITION BY conv_id) AS ends")
    names = ["length", "a", "b"]
    last = beginnings.filter("ends").groupBy(*names).agg(F.min("conv_id").alias("conv_id"))
    continued = beginnings.filter("NOT ends").select(*names).distinct()
    kept = last.join(continued, names, "left_anti").select("conv_id")
    return whole.join(kept, "conv_id", "left_semi").select("conv_id", "turns")


def render_chats(conversations: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``(conv_id, n_turns, text)``: each turn as start mark, role, line feed, text and end mark.

    A null role is rendered as ``unknown``, a null text as an empty turn.
    """
    return conversations.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(F.transform(
        "turns", lambda t: F.concat(F.lit(start), F.coalesce(t["role"], F.lit("unknown")), F.lit("\n"),
                                    F.coalesce(t["text"], F.lit("")), F.lit(end))), "\n").alias("text"))
