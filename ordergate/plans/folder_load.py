"""Load a folder of order files into a new landing table, checked against a JSON Schema contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordergate.operators import contract, drift
from ordergate.plans import ingest
from ordergate.sources import batch_files
from ordergate.sources.tables import BASE_RAW_COLUMNS, Warehouse

OUTCOMES = "load_outcomes"


def column_types(values: DataFrame) -> list[tuple[str, str]]:
    """Columns of a landing table that holds every one of ``values`` without loss: the base columns, then new keys."""
    found = values.where("kind <> 'null'").groupBy("column_name").agg(drift.lossless_type().alias("type"))
    keys = {r["column_name"]: r["type"] for r in values.select("column_name").distinct().join(found, "column_name", "left").collect()}
    base = dict(BASE_RAW_COLUMNS)
    return [(c, keys.get(c) or t) for c, t in base.items()] + [(c, t or "string") for c, t in sorted(keys.items()) if c not in base]


def load_folder(spark: SparkSession, store: Warehouse, path: str, schema: dict, at: str | None = None,
                name: Column | None = None) -> DataFrame:
    """Load all files of a folder at once; ``batch_file, outcome, doc_count`` of each.

    ``unreadable`` files are not exactly one JSON array.  ``rejected`` ones hold a
    document that breaks the schema, or whose keys differ only in case or name the
    load time.  All others are ``loaded`` whole, empty arrays included, with ``at``
    (default: now) as load time.  As the table is new, its columns get types that
    suit all loaded files together, so their order doesn't matter.

    A schema with an unsupported keyword, and a landing table that is there
    already, raise an error before anything is written.
    """
    rules = contract.rules_from_schema(schema)
    contract.compiled(rules)
    if store.exists(ingest.RAW):
        raise ValueError(f"{ingest.RAW} exists in {store.database}; load further files with gated_ingest")
    now = F.localtimestamp() if at is None else F.lit(at).cast("timestamp_ntz")
    files = batch_files.parse_files(batch_files.read_files(spark, path, name)).withColumn("received_at", now).persist()
    docs = ingest.parsed(batch_files.documents(files)).persist()

    broken = contract.file_report(docs.select("batch_file", contract.compiled(rules).of_parsed().alias("violations"))).where("NOT passes")
    values = drift.parsed_values(docs, keep=("batch_file", "payload_id"))
    clashing = drift.name_collisions(values, keep=("batch_file", "payload_id"))
    bad = broken.select("batch_file").unionByName(clashing.select("batch_file")).distinct().withColumn("bad", F.lit(True))
    outcome = F.when(F.col("docs").isNull(), "unreadable").when(F.col("bad"), "rejected").otherwise("loaded")
    count = F.when(F.col("docs").isNotNull(), F.size("docs")).cast("bigint")
    judged = files.join(bad, "batch_file", "left").select("batch_file", outcome.alias("outcome"), count.alias("doc_count"))
    everything = batch_files.file_names(spark, path, name).join(judged, "batch_file", "left")
    outcomes = store.replace(OUTCOMES, everything.select("batch_file", F.coalesce("outcome", F.lit("unreadable")).alias("outcome"), "doc_count"))

    loaded = outcomes.where("outcome = 'loaded'").select("batch_file")
    columns = column_types(values.join(loaded, "batch_file", "left_semi"))
    store.create_landing_table(ingest.RAW, StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in columns)))
    ingest.load_files(store, docs, loaded, [])
    ingest.release([files, docs])
    return outcomes
