"""Turn the documents table into packed training sequences.

Each stage reads all that the one before it kept, and writes it whole, so a run
that failed can go on from its last finished stage.  The documents may have any
further columns; those that a stage names itself come through as they were.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import exact_dedup, mixing, packing, quality_rules, simhash


def whole_rows(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` as one column beside the ``needed`` ones, so that no new column can take the place of one of theirs."""
    return docs.select(F.struct("*").alias("_row"), *needed)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no rule of the web policy."""
    return quality_rules.ledger(whole_rows(docs, "text")).filter(quality_rules.passes("web-1")).select("_row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen by the target weights, none more than once."""
    return mixing.mix(whole_rows(docs, "doc_id", "text", "lang", "source"), max_epochs=1).select("_row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def finished(spark: SparkSession, folder: str, stage: str) -> str | None:
    """Where an earlier run left the whole result of a stage, if one did."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{stage}-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents of ``sf_dir``.

    The stages' tables lie in ``folder``, by default a new one under
    spark.checkpoint.dir.  With the folder of a run that failed, its finished
    stages are read instead of run again.
    """
    if folder is None:
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not shared:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = finished(spark, folder, name)
        if path is None:
            path = f"{folder}/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
