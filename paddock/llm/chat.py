"""Conversations rebuilt from their event logs and written in a chat template.

A log holds messages as they were sent and how they came about: streamed pieces
(deltas), edits and regenerations. Folding the events of a conversation in order
gives its final messages, which are then rendered.

The template puts ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``
around every turn. Control strings inside a text get a backslash after their
first character, which reading back removes, so no text can end a turn or fake
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common templates without their first character.
_AFTER_ANGLE = r"(?:\|im_start\||\|im_end\||\|endoftext\||/?s)>"
_AFTER_BRACKET = r"/?INST\]"
_CONTROL = rf"(<(?=\\*{_AFTER_ANGLE})|\[(?=\\*{_AFTER_BRACKET}))"
_ESCAPED = rf"(<(?=\\+{_AFTER_ANGLE})|\[(?=\\+{_AFTER_BRACKET}))\\"


def escape(text: Column) -> Column:
    """Make control strings harmless; :func:`unescape` restores any text exactly."""
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from conversation logs: conv_id, message, role, text.

    ``events`` has conv_id, seq, kind, role, text and target. In the order of
    seq, each kind does the following:

    * ``message`` starts a new message with its text;
    * ``delta`` appends its text;
    * ``edit`` replaces the text;
    * ``regenerate`` discards the text, for deltas to build a new one.

    The last three apply to the message numbered ``target`` (from 0), or to the
    latest one if it is NULL; before any message they have no effect. NULL texts
    and roles count as empty. Events without a seq come last, and those with the
    same seq are taken in the order of kind (messages first), role and text.
    """
    order = [F.col("seq").asc_nulls_last(), F.col("kind") != "message", "kind", "role", "text"]
    log = Window.partitionBy("conv_id").orderBy(*order)
    started = F.sum((F.col("kind") == "message").cast("long")).over(log.rowsBetween(Window.unboundedPreceding, 0))
    text = F.coalesce("text", F.lit(""))
    rows = events.select("conv_id", "seq", "kind", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), "target")
    rows = rows.withColumn("place", F.row_number().over(log)).withColumn("latest", started - 1)
    rows = rows.withColumn("message", F.when(F.col("kind") == "message", F.col("latest")).otherwise(F.coalesce("target", "latest")))
    # What counts of a message is its last full text and the deltas after it.
    history = Window.partitionBy("conv_id", "message").orderBy("place")
    fresh = F.when(F.col("kind") != "delta", F.col("place"))
    last_fresh = F.max(fresh).over(history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = rows.withColumn("last", last_fresh).where("message >= 0 AND (place >= last OR kind = 'message')")
    part = F.struct("place", F.when((F.col("place") >= F.col("last")) & (F.col("kind") != "regenerate"), F.col("text")).otherwise("").alias("text"))
    folded = rows.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("kind") == "message", F.col("role"))).alias("role"), F.sort_array(F.collect_list(part)).alias("parts"))
    return folded.where("role IS NOT NULL").select("conv_id", "message", "role", F.array_join("parts.text", "").alias("text"))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per conversation: conv_id and segments, which joined in order are the formatted text.

    Each segment has its text and ``loss``: whether training learns from it. Only
    the texts of the role ``learn_from`` count, without the marks around them.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    turn = F.struct("message", head.alias("head"), escape(F.col("text")).alias("text"), (F.col("role") == learn_from).alias("loss"))
    turns = messages.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    no = F.lit(False)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return turns.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(
        segment(t["head"], no), segment(t["text"], t["loss"]), segment(F.lit(f"{END}\n"), no)))).alias("segments"))


def read_back(rendered: DataFrame) -> DataFrame:
    """What a formatted text says: conv_id, formatted, turns (role, line feed and text of each) and learned (texts under the loss)."""
    formatted = F.array_join("segments.text", "")
    turns = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.size(F.split("formatted", r"<\|im_start\|>")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return rendered.withColumn("formatted", formatted).select(
        "conv_id", "formatted", F.transform(turns, lambda t: unescape(F.left(t, F.length(t) - len(END) - 1))).alias("turns"), learned.alias("learned"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (conv_id, turn, role, text) and sum up what the formatted texts say when read back."""
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text",
                                  F.lit(None).cast("long").alias("target"))
    found = read_back(render(fold_events(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
