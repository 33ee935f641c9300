"""The daily volume series kept current from a stream of raw order rows.

The per-date counts are a streaming aggregate with no watermark, so a row
that lands weeks after its order date still counts on that date.  The state
(one count per date) is bounded by the calendar.  Each micro-batch publishes
the complete counts; the trailing average, a window function that streams do
not support, is applied to those counts after the stream drains.  The
checkpoint keeps the stream's progress and state, so a restart counts no row
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions.times import order_date
from ordergate.operators import volume
from ordergate.sources.tables import Warehouse

COUNTS = "volume_counts"


def run_volume_stream(spark: SparkSession, store: Warehouse, source: str, schema, checkpoint: str,
                      files_per_batch: int = 128) -> DataFrame:
    """Consume Parquet files of raw rows under ``source`` and return the daily volume series."""
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    counts = rows.groupBy(order_date("order_timestamp").alias("ingestion_date")).agg(
        F.count("order_id").alias("daily_order_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(COUNTS, batch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = store.read(COUNTS) if store.exists(COUNTS) else spark.createDataFrame(
        [], "ingestion_date date, daily_order_count bigint")
    return volume.with_rounded_average(current, "ingestion_date", "daily_order_count", "moving_average_7d")
