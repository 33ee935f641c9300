"""Preference pairs for chat models, from a chosen and a rejected conversation.

The turns that both conversations begin with are rendered once, as the prompt.
What follows is each side's completion, in segments that say whether a model
learns from them: what the assistant wrote is trained, all else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn; the assistant's own text ends with CLOSE, so that a model learns to stop.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _render(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(CLOSE))


def _segments(turns: Column) -> Column:
    """text and trained of each part of a completion; put together they are the rendered turns."""
    segment = lambda text, trained: F.struct(text.alias("text"), F.lit(trained).alias("trained"))
    return F.flatten(F.transform(turns, lambda turn: F.when(
        turn["role"] == "assistant",
        F.array(segment(F.concat(F.lit(OPEN), turn["role"], F.lit("\n")), False), segment(F.concat(turn["text"], F.lit(CLOSE)), True)),
    ).otherwise(F.array(segment(_render(turn), False)))))


def format_pairs(turns: DataFrame) -> DataFrame:
    """pair_id, n_shared, prompt, chosen and rejected of each pair.

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn, role and text.
    Exact repeats of a turn count once; turns with the same number follow each
    other by role, then text.  A null role is "user", a null text empty.  A side
    without turns, or that ends inside the other one, has an empty completion.
    Each turn without a pair_id is a pair of its own, whose other side is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    alone = lambda name: F.array_compact(F.array(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.filter("pair_id IS NOT NULL").groupBy("pair_id").agg(side("chosen"), side("rejected")) \
        .unionAll(turns.filter("pair_id IS NULL").select("pair_id", alone("chosen"), alone("rejected")))
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("n_shared", F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int"))
    rest = lambda name: F.slice(name, F.col("n_shared") + 1, F.greatest(F.lit(0), F.size(name) - F.col("n_shared")))
    return pairs.select(
        "pair_id", "n_shared", F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_shared")), _render), "").alias("prompt"),
        _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected"))
