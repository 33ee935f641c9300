"""How text filters act on each other, whatever their order.

Every filter is judged once per text and gives one bit.  That a text repeats one
with a smaller doc_id is found by joining the table with itself; the rows found
are united with the other verdicts, and only the number of texts per combination
of bits is kept.  What each filter removes in each order follows from those
counts, so no order is ever run.

A null text is empty, a null language the empty string.  A row without an id has
no smaller and no larger one.  Rows that repeat each other wholly count each.  Of
several labels for an id, one that says 1 is enough.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.texts import checkpointed, documents

#: Filters by letter, and the SQL condition under which a text fails.  A filter's place is its bit.
CONDITIONS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbols",
}
REPEATED = "E"
FILTERS = "".join(CONDITIONS) + REPEATED
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def repeated(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (doc_id, hash, text, ...) whose text also stands under a smaller doc_id, without the text.

    The side that is searched has one row per repeated text, however many copies
    there are, so a text with very many copies only spreads over more tasks.
    """
    first = checkpointed(texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                         .filter("last > first").select("hash", "text", "first"))
    same = F.expr("own.hash = other.hash and own.text = other.text and other.first < own.doc_id")
    return texts.alias("own").join(first.alias("other"), same, "left_semi").drop("text")


def verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, part, failed (a bit for each filter) and n, the number of equal rows of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    # The array is bound in a lambda, so each text is split once.
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    counted = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    measured = keyed.select(
        "doc_id", "part", "hash", counted.alias("words"), F.length("text").alias("n_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).alias("n_capitals"), F.col("text").rlike(r"[#$%&*|]").alias("has_symbols"),
    ).withColumns({"n_words": F.col("words.n"), "n_distinct": F.col("words.distinct")})
    failed = F.lit(0)
    for letter, condition in CONDITIONS.items():
        failed = failed.bitwiseOR(F.when(F.expr(condition), bit(letter)).otherwise(0))
    judged = measured.select("doc_id", "part", "hash", failed.alias("failed"), F.lit(1).alias("n"))
    copies = repeated(keyed).select("doc_id", "part", "hash", F.lit(bit(REPEATED)).alias("failed"), F.lit(0).alias("n"))
    # A row's verdicts rest on its id, language and text, so equal rows can share one.
    return judged.unionByName(copies).groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).drop("hash")


def combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed, n, good, toxic: texts of each combination of failed filters, and those labelled good and toxic."""
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return verdicts(docs).join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(c) for c in ("good", "toxic")))


def _steps() -> Column:
    """All steps of all orders: the filter, its bit, and the bits of the filters before it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            rows.append(f"('{''.join(order)}', {step}, {bit(letter)}, {before})")
            before |= bit(letter)
    fields = "array<struct<filter_order: string, step: int, own: int, before: int>>"
    return F.expr(f"cast(array({', '.join(rows)}) as {fields})")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    kept and removed are texts left after the step and taken out by it; redundant
    ones fail the filter but were gone before; unique_fails fail no other filter;
    good_lost and toxic_lost are removed texts with these labels.  shapley is what
    the filter removes, summed over all orders.
    """
    counts = checkpointed(combinations(docs, labels))
    orders = factorial(len(FILTERS))
    # Of the filters that a text fails, each comes first in equally many orders.
    share = F.expr(f"n * {orders} div bit_count(failed)")
    shapley = counts.groupBy("part").agg(*(F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(bit(x)) != 0, share)), F.lit(0)).alias(x) for x in FILTERS))
    steps = counts.select("*", F.inline(_steps()))
    fails, gone = F.expr("failed & own != 0"), F.expr("failed & before != 0")
    removed = fails & ~gone
    total = lambda condition, n="n": F.coalesce(F.sum(F.when(condition, F.col(n))), F.lit(0)).cast("long")
    done = steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.expr("failed = own")).alias("unique_fails"), total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"))
    letter = F.expr("substring(filter_order, step, 1)")
    own = F.coalesce(*(F.when(letter == x, F.col(x)) for x in FILTERS)).cast("long")
    return done.join(shapley, "part").select("part", "filter_order", "step", *COUNTS, own.alias("shapley"))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters overlap in each language, in every order."""
    return audit(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
