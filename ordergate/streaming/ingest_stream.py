"""Resumable ingestion: inbound batch files as a stream, loaded one run at a time.

Files already named in the load log were handled by an earlier run and are
skipped.  All waiting files are judged together, exactly as the gated ingest
does; the first in arrival order that would be rejected halts the stream, and
files after it stay unloaded ("blocked") until it is corrected.  Each micro-batch
is one load of the raw table and of the load log, so repeating it after a stop
replaces its rows and loads each document once.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordergate.plans import ingest
from ordergate.sources.tables import Warehouse, spread_scan

LOAD_LOG = "load_log"
LOG_SCHEMA = ("entry_id bigint, batch_file string, run_id string, processed_at timestamp_ntz, "
              "outcome string, doc_count int")


class IngestHalted(RuntimeError):
    """Raised inside the stream when a file breaks the contract; the stream stops there."""


def stage_inbound(payloads: DataFrame, load_log: DataFrame, landing: str) -> None:
    """Write unprocessed inbound documents to the folder that the stream reads."""
    payloads.join(load_log.select("batch_file"), "batch_file", "left_anti").write.parquet(landing)


def run_ingest_stream(spark: SparkSession, store: Warehouse, landing: str, schema, rules,
                      checkpoint: str, run_id: str | None = None) -> None:
    """Stream the landing folder into the raw table until it drains or a file fails."""
    run_id = run_id or uuid.uuid4().hex
    store.create_landing_table(LOAD_LOG, StructType.fromDDL(LOG_SCHEMA))
    stream_id = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]

    def process(batch: DataFrame, batch_id: int) -> None:
        # Everything cached for this micro-batch is released before the next one.
        held = [ingest.parsed(spread_scan(batch, rows_per_task=ingest.DOCUMENTS_PER_TASK)).persist()]
        try:
            first_bad = judge_and_load(held[0], held, f"{stream_id}-{batch_id}")
        finally:
            ingest.release(held)
        if first_bad is not None:
            raise IngestHalted(f"micro-batch {batch_id}: {first_bad} breaks the contract; stream halted")

    def judge_and_load(batch: DataFrame, held: list[DataFrame], load_id: str) -> str | None:
        """Load the files before the first bad one and log them; that file's name."""
        table_types = {f.name: f.dataType.simpleString() for f in store.schema(ingest.RAW).fields}
        verdicts, new_types = ingest.judge_files(spark, batch, rules, table_types, held)
        held.append(verdicts.persist())
        bad = verdicts.where(~F.col("loaded")).agg(F.min(F.struct("received_at", "batch_file"))).first()[0]
        before = F.lit(True)
        if bad is not None:
            at = F.lit(bad["received_at"].isoformat()).cast("timestamp_ntz")
            before = (F.col("received_at") < at) | ((F.col("received_at") == at) & (F.col("batch_file") < bad["batch_file"]))
        loaded = verdicts.where(before).select("batch_file")
        # Only loaded files add columns: each new one comes from the first file that carries it.
        added = new_types.join(loaded.withColumnRenamed("batch_file", "defined_by"), "defined_by", "left_semi")
        added = [(r["column_name"], r["data_type"]) for r in added.orderBy("column_name").collect()]
        handled = verdicts.where(before | (F.col("batch_file") == (bad["batch_file"] if bad else ""))).withColumn("loads", before)
        log_rows = handled.select(
            F.lit(None).cast("bigint").alias("entry_id"), "batch_file", F.lit(run_id).alias("run_id"),
            F.localtimestamp().alias("processed_at"), F.when(F.col("loads"), "loaded").otherwise("rejected").alias("outcome"),
            F.when(F.col("loads"), F.col("document_count")).cast("int").alias("doc_count"),
        )
        ingest.load_files(store, batch, loaded, added, load_id)
        store.append(LOAD_LOG, log_rows, load_id)
        return bad and bad["batch_file"]

    # Without a limit on files, all that wait form one micro-batch, so their number never decides what loads.
    inbound = spark.readStream.schema(schema).parquet(landing)
    query = (
        inbound.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as exc:
        if "IngestHalted" not in str(exc):
            raise


def stream_outcomes(store: Warehouse, landing_files: DataFrame) -> DataFrame:
    """Per staged batch file: loaded, rejected, or blocked behind a rejected file."""
    latest = store.read(LOAD_LOG).groupBy("batch_file").agg(
        F.max_by("outcome", "processed_at").alias("outcome"), F.max_by("doc_count", "processed_at").alias("n"))
    return landing_files.join(latest, "batch_file", "left").select(
        "batch_file",
        F.coalesce("outcome", F.lit("blocked")).alias("outcome"),
        F.when(F.col("outcome") == "loaded", F.col("n")).otherwise(0).cast("bigint").alias("doc_count"),
    )
