"""Audits of inbound deliveries, the load log and re-sent orders.

Files are compared by content without bringing a file's documents together in
one place: each file gets an order-sensitive fingerprint summed from
per-document hashes (a map-side aggregate), candidate copies are grouped by
fingerprint, and every candidate is then confirmed document by document with
an equi-join on (file, position), so the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_deliveries(payloads: DataFrame) -> DataFrame:
    """Files whose document sequence repeats an earlier file's, byte for byte.

    Files are ordered by ``received_at`` then ``batch_file``; ``original_file``
    is the first file with equal content.
    """
    h1 = F.xxhash64("doc_index", "doc").cast("decimal(38,0)")
    h2 = F.hash("doc", "doc_index").cast("decimal(38,0)")
    files = payloads.groupBy("batch_file", "received_at").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum(h1).alias("f1"), F.sum(h2).alias("f2"),
    )
    order = Window.partitionBy("doc_count", "f1", "f2").orderBy("received_at", "batch_file")
    candidates = (
        files.withColumn("original_file", F.first("batch_file").over(order))
        .where(F.col("batch_file") != F.col("original_file"))
        .select("batch_file", "original_file", "doc_count")
    )
    # Confirm each candidate against its original position by position.
    mine = payloads.select("batch_file", "doc_index", F.col("doc").alias("d"))
    theirs = payloads.select(F.col("batch_file").alias("original_file"), "doc_index", F.col("doc").alias("o"))
    matched = (
        candidates.join(mine, "batch_file")
        .join(theirs, ["original_file", "doc_index"])
        .where(F.col("d") == F.col("o"))
        .groupBy("batch_file", "original_file", "doc_count")
        .agg(F.count(F.lit(1)).alias("same"))
        .where(F.col("same") == F.col("doc_count"))
    )
    return matched.select("batch_file", "original_file", F.col("doc_count").cast("bigint"))


def repeated_documents(payloads: DataFrame) -> DataFrame:
    """Per file, each document text that occurs at least twice in it."""
    return (
        payloads.groupBy("batch_file", "doc")
        .agg(F.min("doc_index").alias("first_doc_index"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("batch_file", F.col("first_doc_index").cast("int"), "copies")
    )


def load_log_replays(load_log: DataFrame) -> DataFrame:
    """Batch files the load log records more than once."""
    return (
        load_log.groupBy("batch_file")
        .agg(
            F.count(F.lit(1)).alias("log_rows"),
            F.min("processed_at").alias("first_processed_at"),
            F.max("processed_at").alias("last_processed_at"),
            F.countDistinct("outcome").alias("outcomes"),
            F.sum("doc_count").cast("bigint").alias("loaded_docs"),
        )
        .where(F.col("log_rows") >= 2)
    )


def order_resends(raw: DataFrame) -> DataFrame:
    """Per order: rows, distinct events, load-time span, distinct order times, exact repeats.

    Exact repeats are found by grouping whole rows first (nulls equal), which
    also shrinks the data before the per-order aggregate.
    """
    cols = raw.columns
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy("order_id").agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        F.countDistinct("event_id").alias("distinct_events"),
        F.min("_ingestion_timestamp").alias("first_loaded_at"),
        F.max("_ingestion_timestamp").alias("last_loaded_at"),
        F.countDistinct("order_timestamp").alias("distinct_order_times"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
    )


# Reference SQL (DuckDB) stating what the audits return; the tests compare with it.
REPEATED_DOCUMENTS_SQL = """
SELECT batch_file, CAST(min(doc_index) AS INTEGER) AS first_doc_index, count(*) AS copies
FROM order_payloads GROUP BY batch_file, doc HAVING count(*) >= 2
"""

LOAD_LOG_REPLAYS_SQL = """
SELECT batch_file, count(*) AS log_rows, min(processed_at) AS first_processed_at,
  max(processed_at) AS last_processed_at, count(DISTINCT outcome) AS outcomes,
  CAST(sum(doc_count) AS BIGINT) AS loaded_docs
FROM load_log GROUP BY batch_file HAVING count(*) >= 2
"""

ORDER_RESENDS_SQL = """
WITH d AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY order_id)
SELECT r.order_id, count(*) AS raw_rows, count(DISTINCT event_id) AS distinct_events,
  min(_ingestion_timestamp) AS first_loaded_at, max(_ingestion_timestamp) AS last_loaded_at,
  count(DISTINCT order_timestamp) AS distinct_order_times, count(*) - any_value(d.n) AS exact_repeats
FROM raw_orders r JOIN d USING (order_id) GROUP BY r.order_id
"""

DUPLICATE_DELIVERIES_SQL = """
WITH f AS (
  SELECT batch_file, any_value(received_at) AS received_at, count(*) AS doc_count,
    string_agg(doc, chr(0) ORDER BY doc_index) AS content
  FROM order_payloads GROUP BY batch_file
), r AS (
  SELECT batch_file, doc_count,
    first_value(batch_file) OVER (PARTITION BY content ORDER BY received_at, batch_file) AS original_file
  FROM f
)
SELECT batch_file, original_file, doc_count FROM r WHERE batch_file <> original_file
"""
