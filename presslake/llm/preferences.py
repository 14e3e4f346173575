"""Preference pairs as training text: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row a conversation: ``conv_id`` and ``turns``, an array of (role, text) in turn order.

    Repeated rows count once. Turns without a number come first, and turns that share one go by role and text.
    Rows without a conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")))
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a marker of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(turns: Column) -> Column:
    """Each turn as a header that is never learned and a body that is learned if the assistant wrote it."""

    def turn(t: Column) -> Column:
        role = F.coalesce(t["role"], F.lit("unknown"))
        return F.array(
            F.struct(F.concat(F.lit("<|"), _plain(role), F.lit("|>\n")).alias("text"), F.lit(False).alias("learned")),
            F.struct(F.concat(_plain(t["text"]), F.lit("<|end|>\n")).alias("text"), (role == "assistant").alias("learned")),
        )

    return F.flatten(F.transform(turns, turn))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``prompt``, ``chosen`` and ``rejected`` for each pair of conversations.

    ``pairs`` has ``chosen`` and ``rejected``, arrays of (role, text). The prompt is the text of their longest common
    run of first turns. What follows it becomes two completions, each an array of (text, learned): joined, the texts
    are the completion, and only the learned ones, written by the assistant, should count in training. ``n_common`` is the
    number of turns in the prompt. Equal conversations leave two empty completions, a null one counts as empty. Other columns stay, except earlier ones
    named ``prompt`` or ``n_common``.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    chosen, rejected = F.coalesce("chosen", empty), F.coalesce("rejected", empty)
    both = F.least(F.size(chosen), F.size(rejected))
    same = F.transform(F.arrays_zip(chosen.alias("a"), rejected.alias("b")), lambda t: t["a"].eqNullSafe(t["b"]))
    first_other = F.array_position(same, False).cast("int")
    common = F.when(first_other > 0, F.least(first_other - 1, both)).otherwise(both)
    kept = [F.col(c) for c in pairs.columns if c not in ("chosen", "rejected", "prompt", "n_common")]
    split = pairs.select(*kept, chosen.alias("chosen"), rejected.alias("rejected"), common.alias("n_common"))

    def rest(turns: str) -> Column:
        return _segments(F.slice(turns, F.col("n_common") + 1, F.greatest(F.size(turns) - F.col("n_common"), F.lit(0))))

    prompt = F.array_join(F.transform(_segments(F.slice("chosen", F.lit(1), F.col("n_common"))), lambda s: s["text"]), "")
    return split.select(*kept, "n_common", prompt.alias("prompt"), rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
