"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def words(text: str) -> list[bytes]:
    """Words of the text in UTF-8, with A to Z in small letters; only ASCII white space parts them."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def remainder(doc_id: str | Column, parts: int) -> Column:
    """Share of a document in ``parts`` equal ones, by the CRC-32 of its id as text (no id: empty text)."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts).cast("int")


def slices(batches: Iterator[pd.DataFrame], column: str, chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """The rows of all batches, in slices of about ``chars`` characters (one row at least), nulls in ``column`` empty."""
    for rows in batches:
        texts = rows[column].where(rows[column].notna(), "")
        part = texts.str.len().astype("int64").cumsum() // chars
        for _, slice_ in rows.assign(**{column: texts}).groupby(part.to_numpy(), sort=False):
            yield slice_


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, its lineage cut."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        shared = context.getConf().get("spark.checkpoint.dir", None)
        if shared is None:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared)
    return df.checkpoint()
