"""Exact copies of texts, with frequent texts taken out before the shuffle.

A few texts may make up a large part of a corpus.  Misra-Gries summaries of each
partition name the digests that can be frequent; their exact counts are then
taken and the winners, at most ``COUNTERS``, go to every task.  So copies of
frequent texts are recognised where they lie.  All other digests are shuffled;
none of them has more than about 2 / ``COUNTERS`` of the rows.

Of equal texts the row with the largest doc_id stays; among rows that repeat that
id, one.  A null text equals an empty one, and a null id is smaller than any other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergate.llm.texts import checkpointed, documents

COUNTERS = 1024


def digest(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _summary(batches):
    """Misra-Gries over one partition, a batch at a time: at most COUNTERS digests with lower bounds of their counts."""
    counts = pd.Series(dtype="int64")
    for rows in batches:
        counts = counts.add(rows["digest"].value_counts(), fill_value=0).astype("int64")
        if len(counts) > COUNTERS:
            counts = counts - counts.nlargest(COUNTERS + 1).iloc[-1]
            counts = counts[counts > 0]
    yield pd.DataFrame({"digest": counts.index.astype(object), "n": counts.to_numpy()})


def frequent(digests: DataFrame, order: Column) -> DataFrame:
    """digest, size, last: the true count and greatest ``order`` of the frequent digests, at most COUNTERS rows."""
    candidates = digests.select("digest").mapInPandas(_summary, "digest string, n long") \
        .groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(COUNTERS).select("digest")
    counted = digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(F.count("*").alias("size"), F.max(order).alias("last"))
    return checkpointed(counted.filter("size > 1"))


def groups(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``docs``."""
    rows = checkpointed(docs.select("doc_id", digest().alias("digest"))).withColumn("row", F.monotonically_increasing_id())
    order = F.struct("doc_id", "row")
    winners = F.broadcast(frequent(rows, order))
    group = Window.partitionBy("digest")
    common = rows.join(winners, "digest")
    others = rows.join(winners, "digest", "left_anti").withColumns({"size": F.count("*").over(group), "last": F.max(order).over(group)})
    return common.unionByName(others).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("last.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per text, with all its columns."""
    rows = docs.withColumn("_digest", digest())
    winners = frequent(rows.select("doc_id", F.col("_digest").alias("digest")), F.struct("doc_id")).select(
        F.col("digest").alias("_digest"), F.col("last.doc_id").alias("_last"), F.lit(True).alias("_common"))
    left = rows.join(F.broadcast(winners), "_digest", "left").filter(F.col("_common").isNull() | F.col("doc_id").eqNullSafe(F.col("_last")))
    place = F.row_number().over(Window.partitionBy("_digest").orderBy(F.desc("doc_id")))
    return left.withColumn("_place", place).filter("_place = 1").select(*docs.columns)


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exact copies that each document belongs to."""
    return groups(documents(spark, folder))
