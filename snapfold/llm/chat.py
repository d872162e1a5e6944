"""Format conversations for training: one example for each assistant turn.

A turn is written as ``[INST]role[/INST]text</s>``.  Role and text are
escaped: a backslash goes after the bracket of anything that reads like one of
the marks, so that no text can open or close a turn, and reading removes it
again.  An example is the conversation up to and with one assistant turn; only
that turn's text is to be learnt.

Defined results: turns stand in order of ``turn``, then role, then text, NULL
first; repeated rows are repeated turns.  A NULL role or text reads as empty.
A conversation without an assistant turn is formatted but has no example.  A
NULL conversation id is a conversation of its own.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_MARK = r"(/?(?:s>|INST\]))"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, r"$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``formatted`` turns, one string each."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    written = F.transform(
        "turns", lambda t: F.concat(F.lit("[INST]"), escape(t["role"]), F.lit("[/INST]"), escape(t["text"]), F.lit("</s>"))
    )
    return ordered.select("conv_id", written.alias("formatted"))


def expand_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``position`` of the turn, ``text``, and the part to learn.

    That part is ``text`` from character ``learn_from`` (counted from 0) up to,
    not with, ``learn_to``.
    """
    turn = formatted.select("conv_id", "formatted", F.posexplode("formatted").alias("position", "turn"))
    head = F.lit(f"[INST]{LEARNT_ROLE}[/INST]")
    text = turn.filter(F.startswith("turn", head)).select(
        "conv_id", "position", "turn", F.array_join(F.slice("formatted", 1, F.col("position") + 1), "").alias("text")
    )
    end = F.length("text")
    return text.select(
        "conv_id",
        "position",
        "text",
        (end - F.length("turn") + F.length(head)).alias("learn_from"),
        (end - len("</s>")).alias("learn_to"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as structs of role and text."""
    parts = F.split(text, "</s>")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(
            unescape(F.substr(F.substring_index(t, "[/INST]", 1), F.lit(len("[INST]") + 1))).alias("role"),
            unescape(F.substring_index(t, "[/INST]", -1)).alias("text"),
        ),
    )


def formatting_digest(turns: DataFrame) -> DataFrame:
    """What the formatted conversations and their examples say when read back, as counts and hashes."""
    formatted = format_conversations(turns)
    text = F.array_join("formatted", "")
    read = formatted.select("conv_id", F.length(text).cast("long").alias("formatted_chars"), read_turns(text).alias("turns"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = expand_examples(formatted).select(
        "conv_id",
        "position",
        unescape(F.substr("text", F.col("learn_from") + 1, F.col("learn_to") - F.col("learn_from"))).alias("part"),
    )
    learnt = learnt.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "part")))["part"].alias("parts"))
    learnt = learnt.select(F.col("conv_id").alias("learnt_id"), F.array_join("parts", "").alias("learnt"))
    all_learnt = F.coalesce("learnt", F.lit(""))
    return read.join(learnt, F.col("conv_id").eqNullSafe(F.col("learnt_id")), "left").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(all_learnt).cast("long").alias("loss_chars"),
        F.sha2(all_learnt, 256).alias("loss_sha256"),
        "formatted_chars",
    )
