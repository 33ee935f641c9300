"""Gated ingestion: validate inbound batch files, widen the raw table, append, then judge volume.

Every batch file is one all-or-nothing run, taken in order of arrival
(``received_at``, then name).  A file is rejected when any of its documents

* does not parse as one JSON value or breaks the contract,
* has two top-level keys equal after lower-casing (or a key naming the
  load-time column), or
* holds a value that its column cannot store without loss -- the type the
  column already has, or the type a new column gets from the first loaded
  file that carries it.

The judgement runs over all files at once.  Only the last rule depends on
earlier files, and only through new columns; it is settled on a per-(file,
new column) summary whose size is files times new keys, not documents.  Loaded
documents are appended in one write, stamped with their file's arrival time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergate.functions.json_items import mark_numbers, unmark_numbers
from ordergate.functions.kinds import with_document
from ordergate.operators import contract, drift, volume
from ordergate.sources.tables import Warehouse, ensure_raw_table

# Documents that one task parses at most: it keeps their text and their parsed values, and later steps read both.
DOCUMENTS_PER_TASK = 10_000

RAW = "raw_orders"
VOLUME = "daily_volume"


@dataclass
class IngestResult:
    outcomes: DataFrame          # batch_file, outcome, doc_count
    appended: DataFrame          # the rows appended, in the table's columns
    added_columns: list[tuple[str, str]]


def _type_fits_counts(type_col):
    """Whether a (file, column) summary's values fit ``type_col``."""
    n = F.col("n")
    return (
        F.when(type_col == "bigint", (F.col("ints") == n) & (F.col("wide_ints") == 0))
        .when(type_col == "boolean", F.col("bools") == n)
        .when(type_col.startswith("decimal"), (F.col("ints") + F.col("fracs") == n) & (F.col("wide_decimals") == 0))
        .otherwise(F.lit(True))
    )


def release(held: list[DataFrame]) -> None:
    """Unpersist frames a judgement kept cached, once their results are used."""
    for df in held:
        df.unpersist()
    held.clear()


def parsed(payloads: DataFrame) -> DataFrame:
    """The documents with ``_v``, their parsed value.  Judging and loading both read it, so a caller should cache it."""
    return with_document(payloads.select("payload_id", "batch_file", "received_at", "doc"), "doc", "_v")


def judge_files(spark: SparkSession, docs: DataFrame, rules: list[tuple[str, str, str]],
                table_types: dict[str, str], held: list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide which batch files load, from their ``parsed`` documents.

    Returns ``(verdicts, new_column_types)``: per file ``batch_file, received_at,
    document_count, loaded``; and per new column its type and ``defined_by``, the
    first loaded file carrying it, which the type comes from.
    Intermediate results are cached; ``held`` collects them so a caller that
    judges many batches (a stream) can ``release`` them after each one.
    """
    held = [] if held is None else held

    def keep(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return held[-1]

    checked = docs.select("batch_file", contract.compiled(rules).of_parsed().alias("violations"))
    broken_contract = contract.file_report(checked).where(~F.col("passes")).select("batch_file")
    # The top-level keys feed several checks; what these need of each value is kept, and the
    # values themselves, nested items included, are not.
    values = drift.parsed_values(docs, keep=("payload_id", "batch_file", "received_at"))
    fits = lambda type_name: F.coalesce(drift.fits(type_name), F.lit(False))
    values = keep(values.select(
        "payload_id", "batch_file", "received_at", "key", "column_name", "kind", drift.is_lossy(table_types).alias("lossy"),
        ((F.col("kind") == "integer") & ~fits("bigint")).alias("wide_int"),
        (F.col("kind").isin("integer", "fraction") & ~fits("decimal(38,10)")).alias("wide_decimal")))
    doc_keys = ("batch_file", "payload_id")
    collisions = drift.name_collisions(values, keep=doc_keys).select("batch_file")
    lossy_existing = values.where("lossy").select("batch_file")
    bad_files = broken_contract.unionByName(collisions).unionByName(lossy_existing).distinct()

    files = docs.groupBy("batch_file", "received_at").agg(F.count(F.lit(1)).alias("document_count"))
    candidates = keep(files.join(bad_files, "batch_file", "left_anti").select("batch_file", "received_at"))

    # Per (file, new column): counts of value kinds, and the type the file alone implies.
    k = F.col("kind")
    summary = keep(
        values.where(drift.is_new_column(list(table_types)))
        .join(candidates.select("batch_file"), "batch_file", "left_semi")
        .groupBy("batch_file", "received_at", "column_name")
        .agg(
            drift.inferred_type().alias("file_type"),
            F.count(F.when(k != "null", 1)).alias("n"),
            F.count(F.when(k == "boolean", 1)).alias("bools"),
            F.count(F.when(k == "integer", 1)).alias("ints"),
            F.count_if("wide_int").alias("wide_ints"),
            F.count_if("wide_decimal").alias("wide_decimals"),
            F.count(F.when(k == "fraction", 1)).alias("fracs"),
        )
    )

    order = F.struct("received_at", "batch_file")
    rejected = spark.createDataFrame([], "batch_file string")
    while True:
        live = summary.join(rejected, "batch_file", "left_anti")
        definers = (
            live.groupBy("column_name")
            .agg(F.min(F.struct(order.alias("o"), F.col("file_type"))).alias("d"))
            .select("column_name", F.col("d.o").alias("first"), F.col("d.file_type").alias("column_type"))
        )
        # A file that no loaded one precedes would define the column itself.
        given = F.when(F.col("first").isNotNull() & (order > F.col("first")), F.col("column_type")).otherwise(F.col("file_type"))
        clash = keep(
            summary.join(definers, "column_name", "left")
            .where(~_type_fits_counts(given))
            .select("batch_file").distinct()
        )
        # A file rejected for a clash never defines a column; repeat until the
        # rejected set is stable.  Each pass fixes the fate of at least the
        # earliest undecided file, so the loop ends; without clashes it is one pass.
        changed = clash.unionByName(rejected).groupBy("batch_file").count().where("count = 1")
        stable = changed.isEmpty()
        rejected = clash
        if stable:
            break

    new_types = definers.select("column_name", F.col("column_type").alias("data_type"), F.col("first.batch_file").alias("defined_by"))
    loaded = candidates.join(rejected, "batch_file", "left_anti").withColumn("loaded", F.lit(True))
    verdicts = (
        files.join(loaded.select("batch_file", "loaded"), "batch_file", "left")
        .withColumn("loaded", F.coalesce("loaded", F.lit(False)))
    )
    return verdicts, new_types


def _lower_key(key, value):
    return F.lower(key)


def documents_as_rows(docs: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Each ``parsed`` document as a row of the raw table, matched to columns by lower-cased key.

    String columns take strings as sent and other values as JSON text;
    number columns take the exact number; nested values keep every field,
    nulls included.  Of a repeated key the last value counts.
    ``_ingestion_timestamp`` is the file's arrival time.
    """
    # Loaded documents have no two keys equal after lower-casing, so the map
    # can be re-keyed by lower-cased name once and then looked up per column.
    entries = F.transform_keys(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"), _lower_key)
    texts = F.map_entries(F.from_json(mark_numbers(F.col("doc")), "map<string,string>"))
    texts = F.transform(texts, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    df = docs.select("received_at", entries.alias("_e"), texts.alias("_t"))
    cols = []
    for name, type_name in column_types.items():
        if name == drift.LOAD_TIME_COLUMN:
            cols.append(F.col("received_at").cast("timestamp_ntz").alias(name))
            continue
        value = F.try_element_at(F.col("_e"), F.lit(name))
        text = F.try_element_at(F.filter("_t", lambda e: e["key"] == name), F.lit(-1))["value"]
        if type_name == "string":
            c = unmark_numbers(text)
        elif type_name == "variant":
            c = F.when(~F.is_variant_null(value), value)
        elif type_name in ("bigint", "int"):
            c = F.try_variant_get(value, "$", "decimal(38,0)").cast(type_name)
        else:
            c = F.try_variant_get(value, "$", type_name)
        cols.append(c.alias(name))
    return df.select(*cols)


def load_files(store: Warehouse, docs: DataFrame, loaded_files: DataFrame,
               added: list[tuple[str, str]], load_id: str | None = None) -> DataFrame:
    """Add ``added`` columns, then append the ``parsed`` documents of ``loaded_files`` to the raw table.

    Returns the appended rows as stored.  Repeating a load under its ``load_id`` replaces them.
    """
    if added:
        store.add_columns(RAW, added)
    # Only the names of files go to every task; a shuffle would move all documents, in as few tasks as the session gives it.
    loaded = docs.join(F.broadcast(loaded_files), "batch_file", "left_semi")
    types = {f.name: f.dataType.simpleString() for f in store.schema(RAW).fields}
    return store.append(RAW, documents_as_rows(loaded, types), load_id)


def rebuild_volume(store: Warehouse, check: bool = True) -> DataFrame:
    """Rebuild the daily volume table from the whole raw table, then judge it.

    Loaded documents may carry order-time text that is not a timestamp (the
    format rule is opt-in); it counts on the null-date row instead of failing
    a run whose loads are already committed.  Raises ``volume.VolumeAlarm``
    after the write when the circuit breaker trips.
    """
    series = store.replace(VOLUME, volume.daily_volume(store.read(RAW), strict=False))
    if check:
        volume.assert_volume_stable(series)
    return series


def gated_ingest(spark: SparkSession, store: Warehouse, payloads: DataFrame, rules: list[tuple[str, str, str]],
                 existing_raw: str | None = None, check_volume: bool = True) -> IngestResult:
    """Load every batch file that passes, all-or-nothing per file, then rebuild and judge volume.

    Steps: ensure the raw table exists (keeping its rows); judge all files;
    add columns for new keys; append the loaded documents; rebuild the daily
    volume table from the whole raw table; raise ``volume.VolumeAlarm`` when
    the circuit breaker trips -- after the writes, which stay in place.
    """
    ensure_raw_table(store, RAW, existing=existing_raw)
    table_types = {f.name: f.dataType.simpleString() for f in store.schema(RAW).fields}
    docs = parsed(payloads).persist()
    held = [docs]
    verdicts, new_types = judge_files(spark, docs, rules, table_types, held)
    verdicts = verdicts.persist()
    verdicts.count()  # one row per file; cached in full before its inputs are released
    added = [(r["column_name"], r["data_type"]) for r in new_types.orderBy("column_name").collect()]
    appended = load_files(store, docs, verdicts.where("loaded").select("batch_file"), added)
    release(held)
    outcomes = verdicts.select(
        "batch_file",
        F.when(F.col("loaded"), "loaded").otherwise("rejected").alias("outcome"),
        F.when(F.col("loaded"), F.col("document_count")).otherwise(0).cast("bigint").alias("doc_count"),
    )
    rebuild_volume(store, check_volume)
    return IngestResult(outcomes, appended, added)
