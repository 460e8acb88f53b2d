"""Rebuilding conversations from logs of events and formatting them for training.

A log has one row per event: conv_id, turn, seq, kind, role and text.  Kinds:

* ``message``, or null: a complete message, beside those that the turn holds already
* ``delta``: text that is appended to the turn's message
* ``edit``: text that replaces what the turn holds so far
* ``regenerate``: discards what the turn holds so far; what follows builds it anew

Where several roles speak in one turn, each has its own: an answer that is generated anew leaves
the question in place.

The template writes ``<s>role\\ntext</s>`` for each message.  Control strings inside texts get a
backslash after their first character, one more than they may have already, and reading takes one
away, so any text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
CLOSE = "</s>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def placed_messages(log: DataFrame) -> DataFrame:
    """Final messages: conv_id, turn, seq, role, text.

    Events of a turn are folded by seq (ties by kind, text and role).  An event without a role
    belongs to the role named last before it in the turn, else to the next one named; a complete
    message without a role has an empty one.  ``seq`` is where a message began; what replaces
    earlier messages takes the place of the first.  Null texts are empty.
    """
    events = log.select("conv_id", "turn", "seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role",
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["seq", "kind", "text", "role"]
    turn = Window.partitionBy("conv_id", "turn").orderBy(*order)
    named = F.when(F.col("kind") == "message", F.coalesce("role", F.lit(""))).otherwise(F.col("role"))
    events = (events.withColumn("named", named)
              .withColumn("role", F.coalesce(F.last("named", True).over(turn.rowsBetween(Window.unboundedPreceding, 0)),
                                             F.first("named", True).over(turn.rowsBetween(0, Window.unboundedFollowing)), F.lit("")))
              .withColumn("at", F.row_number().over(turn)).drop("named"))
    speaker = Window.partitionBy("conv_id", "turn", "role").orderBy("at")
    so_far = speaker.rowsBetween(Window.unboundedPreceding, 0)
    restarts = F.col("kind").isin("edit", "regenerate")
    # A complete message right after a regeneration is what was generated anew.
    begins = restarts | ((F.col("kind") == "message") & (F.lag("kind", 1, "").over(speaker) != "regenerate"))
    each = (events.withColumn("begins", begins.cast("int"))
            .withColumn("version", F.sum(restarts.cast("int")).over(so_far))
            .withColumn("part", F.sum("begins").over(so_far))
            .withColumn("began", F.first("seq").over(so_far))
            .withColumn("last", F.max("version").over(Window.partitionBy("conv_id", "turn", "role"))))
    piece = F.when(F.col("kind") == "regenerate", "").otherwise(F.col("text"))
    place = F.when(restarts, F.col("began")).otherwise(F.col("seq"))
    return (each.where("version = last").groupBy("conv_id", "turn", "role", "part")
            .agg(F.sort_array(F.collect_list(F.struct("at", piece.alias("piece")))).alias("pieces"), F.min_by(place, "at").alias("seq"))
            .select("conv_id", "turn", "seq", "role", F.array_join("pieces.piece", "").alias("text")))


def messages(log: DataFrame) -> DataFrame:
    """Final messages without their place in the turn: conv_id, turn, role, text."""
    return placed_messages(log).drop("seq")


def formatted(said: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: its ``formatted`` text and ``loss_spans``.

    ``said`` has conv_id, turn, seq, role and text; rows are ordered by turn (null first), then seq,
    role and text, and repeated rows all count.  A span is the place (from 0) and length, in
    characters, of a text that ``learned`` said.  Line breaks in a role become spaces.  A conversation is one row of the result, so its
    messages meet in one task.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "seq", "role", "text")
    head = F.concat(F.lit("<s>"), escaped(F.translate("role", "\n", " ")), F.lit("\n"))
    pieces = (said.withColumn("head", head).withColumn("body", escaped(F.col("text")))
              .withColumn("length", F.length("head") + F.length("body") + len(CLOSE))
              .withColumn("at", F.row_number().over(order))
              .withColumn("start", F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")))
    piece = F.struct("at", F.concat("head", "body", F.lit(CLOSE)).alias("piece"))
    span = F.when(F.col("role") == learned, F.struct((F.col("start") + F.length("head")).cast("int").alias("start"),
                                                    F.length("body").alias("length")))
    return (pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"),
                                          F.sort_array(F.collect_list(span)).alias("loss_spans"))
            .select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """The turns (role, text) of formatted conversations, and the ``learned`` text under the loss spans."""
    turns = F.transform(F.filter(F.split("formatted", CLOSE), lambda x: x != ""), lambda x: F.struct(
        unescaped(F.regexp_extract(x, r"^<s>([^\n]*)\n", 1)).alias("role"),
        unescaped(F.regexp_replace(x, r"^<s>[^\n]*\n", "")).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return chats.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))
