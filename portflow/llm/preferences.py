"""Formats pairs of a chosen and a rejected conversation for preference training.

The turns that both begin with become one prompt. What follows in each becomes a
completion, with the spans of it that count in training: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<|", "|>\n"
_END = "<|end|>\n"


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, turns): each conversation's turns in order, as (role, text). Equal turn
    numbers go by role and text; a repeated row is a repeated turn."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    ordered = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy(F.col(id_col)).agg(ordered.alias("turns"))


def preference_examples(pairs: DataFrame, id_col: str = "conv_id", chosen_col: str = "chosen", rejected_col: str = "rejected",
                        trained_role: str = "assistant") -> DataFrame:
    """(id, shared_turns, prompt, chosen, chosen_spans, rejected, rejected_spans) for
    every row of `pairs`, whose conversations are arrays of (role, text).

    A turn reads `<|role|>`, a new line, its text, `<|end|>` and a new line; `<|` in a
    text is written `< |`, so that no text can pass for a turn. Spans are (start, end)
    in characters of the completion, from the text of a turn of `trained_role` to the
    end of its mark. Turns are shared if role and text are equal. Equal conversations
    have empty completions. A null conversation is empty; a null role is `user`, a
    null text empty."""
    tidy = lambda c: F.transform(F.coalesce(c, F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"), F.replace(F.coalesce(t["text"], F.lit("")), F.lit(_OPEN), F.lit("< |")).alias("text")))
    rows = pairs.select(F.col(id_col).alias("id"), tidy(F.col(chosen_col)).alias("one"), tidy(F.col(rejected_col)).alias("two"))
    differs = F.array_position(F.zip_with("one", "two", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.least(F.size("one"), F.size("two"))).cast("int")
    rows = rows.withColumn("shared", shared)
    rest = lambda c: F.slice(c, F.col("shared") + 1, F.greatest(F.size(c), F.lit(1)))
    return rows.select(
        F.col("id").alias(id_col), F.col("shared").alias("shared_turns"), _rendered(F.slice("one", 1, F.col("shared"))).alias("prompt"),
        _rendered(rest("one")).alias("chosen"), _spans(rest("one"), trained_role).alias("chosen_spans"),
        _rendered(rest("two")).alias("rejected"), _spans(rest("two"), trained_role).alias("rejected_spans"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(_OPEN), t["role"], F.lit(_CLOSE), t["text"], F.lit(_END))), "")


def _spans(turns: Column, role: str) -> Column:
    """Spans of the role's texts, adding up the lengths of the turns before them."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + len(_OPEN) + F.length(t["role"]) + len(_CLOSE)
        end = start + F.length(t["text"]) + len(_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
