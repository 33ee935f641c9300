"""Type-2 line-item history kept by a stream of raw order rows.

The stream keeps the latest record of every item as its state.  Whenever newly
loaded rows change a tracked column of it, a version opens at their load time,
which also ends the version before it.  Versions are only ever appended, so a
restarted stream changes none that is stored.

Each micro-batch handles all of its items at once, in joins and windows over the
items.  It reads the state that the one before it left beside the stream's progress
and writes its own, so a repeated micro-batch finds what it found the first time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergate.functions.json_items import ITEM_FIELDS, price, whole_quantity
from ordergate.operators.history import HISTORY_COLUMNS, KEY, TRACKED, differs, version_id
from ordergate.operators.shred import item_elements, recency
from ordergate.sources.tables import Warehouse

VERSIONS = "line_item_versions"
STORED = {"unit_price": price, "quantity": whole_quantity}


def latest_per_load(raw: DataFrame) -> DataFrame:
    """Per item and load time its latest record: ``loaded``, ``state`` (its recency, then the tracked fields) and ``record``.

    Rows without a load time belong to no load.
    """
    items = item_elements(raw).where(F.col("item.line_item_id").isNotNull() & F.col("_ingestion_timestamp").isNotNull())
    best = items.groupBy(F.col("item.line_item_id").alias(KEY), F.col("_ingestion_timestamp").alias("loaded")).agg(
        F.max(F.struct(*recency(), "order_id", "item")).alias("w"))
    ranking = [F.col(f"w.{c}").alias(c) for c in ("_ts_null", "_ts", "_loaded", "_event", "_pos")]
    return best.select(KEY, "loaded", F.struct(*ranking, *[F.col(f"w.item.{c}").alias(c) for c, _ in TRACKED]).alias("state"),
                       F.struct(F.col("w._ts").alias("order_timestamp"), "w.order_id", "w.item").alias("record"))


def opened_versions(loads: DataFrame, before: DataFrame | None) -> DataFrame:
    """Versions that the ``latest_per_load`` records open, given each item's ``state`` from before them."""
    if before is not None:
        loads = loads.unionByName(before, allowMissingColumns=True)
    # The state from before has no load time, so it comes first.
    earlier = Window.partitionBy(KEY).orderBy(F.col("loaded").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    changed = F.lit(False)
    for c, _ in TRACKED:
        changed = changed | differs(F.col(f"state.{c}"), F.col(f"held.{c}"))
    opens = F.col("held").isNull() | ((F.col("state") > F.col("held")) & changed)
    opened = loads.withColumn("held", F.max("state").over(earlier)).where(F.col("loaded").isNotNull() & opens)
    fields = [STORED.get(f, F.col)(f"record.item.{f}").alias(f) for f in ITEM_FIELDS]
    return opened.select("record.order_timestamp", "record.order_id", *fields, F.col("loaded").alias("valid_from"))


def follow_orders(spark: SparkSession, store: Warehouse, landing: str, schema, checkpoint: str) -> DataFrame:
    """Take the raw rows that were added to ``landing`` since the last run into the history, and return it whole.

    Rows must arrive in the order of their load times, all rows of one load time
    in the same run.
    """
    stream_id = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]
    raw = spark.readStream.schema(schema).parquet(landing)
    store.create_landing_table(VERSIONS, opened_versions(latest_per_load(spark.createDataFrame([], raw.schema)), None).schema)

    def load(batch: DataFrame, batch_id: int) -> None:
        state = lambda of: f"{checkpoint}/items/{of}"
        loads = latest_per_load(batch).persist()
        before = batch.sparkSession.read.parquet(state(batch_id - 1)) if batch_id else None
        store.append(VERSIONS, opened_versions(loads, before), f"{stream_id}-{batch_id}")
        states = loads.select(KEY, "state")
        states = states if before is None else states.unionByName(before)
        states.groupBy(KEY).agg(F.max("state").alias("state")).write.mode("overwrite").parquet(state(batch_id))
        loads.unpersist()

    query = raw.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return stream_history(store)


def stream_history(store: Warehouse) -> DataFrame:
    """The history so far: each version ends when the item's next one begins."""
    until = F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("valid_from"))
    return store.read(VERSIONS).withColumns({
        "scd_id": version_id(F.col(KEY), F.col("valid_from")), "updated_at": F.col("valid_from"), "valid_to": until}).select(*HISTORY_COLUMNS)
