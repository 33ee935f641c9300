"""Jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that persist a
result write it under the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import os
import uuid

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.operators import audits, contract, customers, drift
from ordergate.operators import history as hist
from ordergate.operators import fulfilment, repair, sales, shred, transitions, volume
from ordergate.plans import daily_run, ingest
from ordergate.sources.tables import Warehouse, ensure_raw_table as _ensure_raw_table
from ordergate.sources.tables import ingestion_stamp as _ingestion_stamp
from ordergate.sources.tables import enough_tasks, read_table, spread_scan, table_scan, work_dir

log = logging.getLogger(__name__)

# Run time of the next history run over the stored history.
NEXT_HISTORY_RUN = "2026-07-01 02:00:00"


def store_for(spark: SparkSession, folder: str) -> Warehouse:
    """A new database for one run over this folder, with its files in the shared work folder."""
    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    name = f"ordergate_{tag}_{uuid.uuid4().hex}"
    return Warehouse(spark, name, f"{work_dir(spark).rstrip('/')}/{name}")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_orders")


def _raw_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table for line-item work, which parses every row's item array."""
    return spread_scan(read_table(spark, folder, "raw_orders"))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_item_history")


# --- volume -----------------------------------------------------------------

def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume mart over the raw table, written as the ``daily_volume`` table."""
    return store_for(spark, folder).replace("daily_volume", volume.daily_volume(_raw(spark, folder)))


def daily_volume_series(spark: SparkSession, folder: str) -> DataFrame:
    return volume.daily_volume(_raw(spark, folder))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return volume.load_volume(_raw(spark, folder))


def daily_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return volume.daily_counts(_raw(spark, folder))


def volume_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Circuit-breaker rows; ``volume.assert_volume_stable`` raises on the same input."""
    return volume.volume_gate(volume.daily_volume(_raw(spark, folder)))


def volume_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return volume.volume_band_filter(volume.daily_volume(_raw(spark, folder)))


def latest_volume_day(spark: SparkSession, folder: str) -> DataFrame:
    return volume.latest_row(volume.daily_volume(_raw(spark, folder)))


def round_and_scale(spark: SparkSession, folder: str) -> DataFrame:
    return volume.rounding_report(volume.daily_volume(_raw(spark, folder)))


def materialize_volume_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored volume mart with the full result and return its content."""
    return store_for(spark, folder).replace("volume_mart", volume.daily_volume(_raw(spark, folder)))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return volume.late_arrivals(_raw(spark, folder))


def distinct_orders_approx(spark: SparkSession, folder: str) -> DataFrame:
    return volume.distinct_orders_approx(_raw(spark, folder))


def gate_replay(spark: SparkSession, folder: str) -> DataFrame:
    return volume.gate_replay(_raw(spark, folder))


def order_time_dates(spark: SparkSession, folder: str) -> DataFrame:
    from ordergate.functions.times import order_date
    raw = _raw(spark, folder)
    return raw.select("order_timestamp").where("order_timestamp IS NOT NULL").distinct().select(
        "order_timestamp", order_date("order_timestamp").alias("order_date"))


# --- scans ------------------------------------------------------------------

def raw_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    return table_scan(spark, folder, "raw_orders")


# --- shredding ----------------------------------------------------------------

def unnest_items(spark: SparkSession, folder: str) -> DataFrame:
    return shred.unnest_items(_raw_for_items(spark, folder))


def extract_item_fields(spark: SparkSession, folder: str) -> DataFrame:
    return shred.extract_item_fields(_raw_for_items(spark, folder))


def json_field_text(spark: SparkSession, folder: str) -> DataFrame:
    return shred.json_field_text(_raw_for_items(spark, folder))


def typed_item_casts(spark: SparkSession, folder: str) -> DataFrame:
    return shred.typed_item_casts(_raw_for_items(spark, folder))


def latest_records_per_item(spark: SparkSession, folder: str) -> DataFrame:
    return shred.latest_records_per_item(_raw(spark, folder))


def current_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return shred.current_line_items(_raw(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by the day an order was first placed, written as the ``daily_sales`` table."""
    return store_for(spark, folder).replace("daily_sales", sales.daily_sales(_raw(spark, folder)))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Which acquisition channels bring customers who order again."""
    return customers.customer_cohorts(_raw(spark, folder))


# --- history ------------------------------------------------------------------

def scd2_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    return hist.new_keys(shred.current_line_items(_raw(spark, folder)), _history(spark, folder))


def scd2_changes(spark: SparkSession, folder: str) -> DataFrame:
    return hist.changes(shred.current_line_items(_raw(spark, folder)), _history(spark, folder))


def scd2_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return hist.hard_deletes(shred.current_line_items(_raw(spark, folder)), _history(spark, folder))


def open_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    return hist.open_history_versions(_history(spark, folder))


def history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_integrity(_history(spark, folder))


def line_item_history_initial(spark: SparkSession, folder: str, at: str = NEXT_HISTORY_RUN) -> DataFrame:
    """First history run over the whole raw table, written as the history table."""
    first = hist.initial_history(shred.current_line_items(_raw(spark, folder)), at)
    return store_for(spark, folder).replace("line_item_history_initial", first)


def line_item_history_merge(spark: SparkSession, folder: str, at: str = NEXT_HISTORY_RUN) -> DataFrame:
    """Next history run: merge the current state into the stored history.

    The new history is written as a complete new table version and published
    only after the write succeeds; the input history is never modified.
    """
    history = _history(spark, folder)
    merged = hist.merge_history(history, shred.current_line_items(_raw(spark, folder)), at, tasks=enough_tasks(history))
    return store_for(spark, folder).replace("line_item_history", merged)


def history_replay_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item history rebuilt from the raw table as a run after every load day would
    have kept it, to compare with the stored history."""
    return hist.history_by_load_day(_raw(spark, folder))


def repair_item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Mend the stored history so that each item has one version at a time.

    The repaired history and the versions taken out of it are written to tables
    of their own; returned is what became of each version.
    """
    store = store_for(spark, folder)
    judged = store.replace("line_item_history_repairs", repair.repair_history(_history(spark, folder)))
    store.replace("line_item_history", judged.where("action <> 'quarantined'").drop("action"))
    store.replace("line_item_history_quarantine", judged.where("action = 'quarantined'").drop("action"))
    return judged.select("scd_id", "line_item_id", "valid_from", "valid_to", "action")


def daily_item_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.daily_backlog(_history(spark, folder))


def status_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.status_lead_times(_history(spark, folder))


# --- transitions --------------------------------------------------------------

def previous_values(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.previous_values(_history(spark, folder))


def current_state_flag(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.current_state_flag(_history(spark, folder))


def change_flags(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.change_flags(_history(spark, folder))


def line_item_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Transition mart over the stored history, written as the transitions table."""
    mart = transitions.line_item_transitions(_history(spark, folder))
    return store_for(spark, folder).replace("line_item_transitions", mart)


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    h = _history(spark, folder)
    return transitions.key_lookup(h, transitions.busiest_key(h))


def item_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    h = _history(spark, folder)
    return transitions.item_audit_trail(h, transitions.busiest_key(h))


# --- contract -----------------------------------------------------------------

def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound documents; every job over them parses each document."""
    return spread_scan(read_table(spark, folder, "order_payloads"), rows_per_task=ingest.DOCUMENTS_PER_TASK)


def _rules(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    return contract.load_rules(read_table(spark, folder, "contract_rules"))


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return contract.contract_violations(_payloads(spark, folder), _rules(spark, folder))


def contract_types(spark: SparkSession, folder: str) -> DataFrame:
    return contract_violations(spark, folder).where(contract.violations_by(rule="type"))


def contract_required(spark: SparkSession, folder: str) -> DataFrame:
    return contract_violations(spark, folder).where(contract.violations_by(rule="required"))


def contract_nullable(spark: SparkSession, folder: str) -> DataFrame:
    return contract.nullable_violations(_payloads(spark, folder), _rules(spark, folder))


def contract_nested_object(spark: SparkSession, folder: str) -> DataFrame:
    v = contract_violations(spark, folder)
    return v.where(contract.violations_by(exact_path="$.shipping_address")
                   | contract.violations_by(path_prefix="$.shipping_address."))


def contract_array_items(spark: SparkSession, folder: str) -> DataFrame:
    return contract_violations(spark, folder).where(contract.violations_by(path_prefix="$.line_items["))


def contract_min_items(spark: SparkSession, folder: str) -> DataFrame:
    return contract_violations(spark, folder).where(contract.violations_by(rule="minItems"))


def contract_datetime_format(spark: SparkSession, folder: str) -> DataFrame:
    return contract.datetime_format_violations(_payloads(spark, folder))


def contract_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file verdicts; ``contract.enforce_gate`` raises on the same report."""
    return contract.gate_report(_payloads(spark, folder), _rules(spark, folder))


def contract_violations_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per arrival day of the inbound files and rule, to watch producer quality."""
    return contract.violations_by_arrival_day(_payloads(spark, folder), _rules(spark, folder))


def contract_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    return contract.violation_report(contract_violations(spark, folder))


def json_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    return contract.batch_scan(_payloads(spark, folder))


# --- drift and loading ------------------------------------------------------------

def _raw_types(spark: SparkSession, folder: str) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in _raw(spark, folder).schema.fields}


def _loadable(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of batch files whose every document passes the contract."""
    payloads = _payloads(spark, folder)
    passing = contract.gate_report(payloads, _rules(spark, folder)).where("passes").select("batch_file")
    return payloads.join(passing, "batch_file", "left_semi")


def drift_detect(spark: SparkSession, folder: str) -> DataFrame:
    values = drift.top_level_values(_loadable(spark, folder))
    return drift.new_columns(values, list(_raw_types(spark, folder)))


def drift_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    values = drift.top_level_values(_loadable(spark, folder))
    return drift.new_column_types(values, list(_raw_types(spark, folder)))


def drift_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """Widen a run's raw table with the new columns and return its schema as rows."""
    store = store_for(spark, folder)
    _ensure_raw_table(store, ingest.RAW, existing=os.path.join(folder, "raw_orders.parquet"))
    added = [(r["column_name"], r["data_type"])
             for r in drift_infer_types(spark, folder).orderBy("column_name").collect()]
    store.add_columns(ingest.RAW, added)
    for name, type_name in added:
        log.info("added column %s %s to %s", name, type_name, ingest.RAW)
    return drift.evolved_schema(spark, store.schema(ingest.RAW), [])


def drift_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return drift.name_collisions(drift.top_level_values(_payloads(spark, folder)))


def lossy_values(spark: SparkSession, folder: str) -> DataFrame:
    values = drift.top_level_values(_payloads(spark, folder))
    return drift.lossy_values(values, _raw_types(spark, folder))


def ensure_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the landing table in a run's store (twice: the second call changes nothing)."""
    store = store_for(spark, folder)
    existing = os.path.join(folder, "raw_orders.parquet")
    _ensure_raw_table(store, ingest.RAW, existing=existing)
    table = _ensure_raw_table(store, ingest.RAW, existing=existing)
    return table.select("_ingestion_timestamp", "event_id", "order_id", "customer_id", "order_timestamp", "line_items")


def ingestion_stamp(spark: SparkSession, folder: str) -> DataFrame:
    from ordergate.functions.kinds import with_document
    docs = with_document(_payloads(spark, folder).select("payload_id", "doc"), "doc", "_v")
    objects = docs.where(F.try_variant_get(F.col("_v"), "$", "map<string,variant>").isNotNull())
    return _ingestion_stamp(objects.select("payload_id")).select("payload_id", "_ingestion_timestamp")


def _ingest(spark: SparkSession, folder: str, check_volume: bool) -> tuple[ingest.IngestResult, Warehouse]:
    store = store_for(spark, folder)
    result = ingest.gated_ingest(spark, store, _payloads(spark, folder), _rules(spark, folder),
                                 existing_raw=os.path.join(folder, "raw_orders.parquet"), check_volume=check_volume)
    return result, store


def gated_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inbound files into a run's copy of the raw table; per-file outcomes.

    The circuit breaker's verdict is logged; ``plans.ingest.gated_ingest`` raises on it.
    """
    result, store = _ingest(spark, folder, check_volume=False)
    _log_volume_verdict(store.read(ingest.VOLUME))
    return result.outcomes


def _log_volume_verdict(series: DataFrame) -> None:
    for row in volume.volume_gate(series).collect():
        log.warning("the latest day's volume is out of band: %s", row.asDict())


def append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the gated load appends, in the raw table's original sixteen columns."""
    result, _ = _ingest(spark, folder, check_volume=False)
    base = [f.name for f in _raw(spark, folder).schema.fields]
    return result.appended.select(*base)


def catch_up_days(spark: SparkSession, folder: str) -> DataFrame:
    """One complete daily run per arrival date, each on the tables that the run before it left."""
    store = store_for(spark, folder)
    _ensure_raw_table(store, ingest.RAW, existing=os.path.join(folder, "raw_orders.parquet"))
    store.create_landing_table(daily_run.HISTORY, existing=os.path.join(folder, "line_item_history.parquet"))
    return daily_run.catch_up(spark, store, _payloads(spark, folder), _rules(spark, folder))


# --- audits -------------------------------------------------------------------

def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_deliveries(_payloads(spark, folder))


def repeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_documents(_payloads(spark, folder))


def load_log_replays(spark: SparkSession, folder: str) -> DataFrame:
    return audits.load_log_replays(read_table(spark, folder, "load_log"))


def order_resends(spark: SparkSession, folder: str) -> DataFrame:
    return audits.order_resends(_raw(spark, folder))


# --- streaming ----------------------------------------------------------------

def daily_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw table as a stream of load-day files and keep the volume series current."""
    from ordergate.streaming.volume_stream import run_volume_stream

    store = store_for(spark, folder)
    raw = _raw(spark, folder).select("_ingestion_timestamp", "order_id", "order_timestamp")
    landing = f"{store.folder}/landing/raw_orders"
    # Files cut by ranges of load time, consumed a few per micro-batch.
    files = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    raw.repartitionByRange(files, "_ingestion_timestamp").write.parquet(landing)
    series = run_volume_stream(spark, store, landing, raw.schema, f"{store.folder}/checkpoints/volume",
                               files_per_batch=max(1, files // 4))
    return store.replace("daily_volume_stream", series)


def item_history_stream(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Line-item history kept while raw rows arrive: ``parts`` runs of the stream, each with the next loads."""
    from ordergate.streaming import history_stream

    store = store_for(spark, folder)
    raw = _raw(spark, folder).select("_ingestion_timestamp", "event_id", "order_id", "order_timestamp", "line_items")
    landing = f"{store.folder}/landing/raw_orders"
    # The bounds are a few days, whatever the table's size; rows of one load time stay together.
    day = F.unix_date(F.to_date("_ingestion_timestamp"))
    bounds = sorted(set(raw.select(day.alias("day")).approxQuantile("day", [i / parts for i in range(1, parts)], 0.01)))
    part = F.lit(0)
    for bound in bounds:
        part = part + (day > int(bound)).cast("int")
    for i in range(len(bounds) + 1):
        raw.where(part == i).write.mode("append").parquet(landing)
        history = history_stream.follow_orders(spark, store, landing, raw.schema, f"{store.folder}/checkpoints/history")
    return history


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Resume ingestion after a stopped run: stream unprocessed inbound files into the raw table."""
    from ordergate.streaming import ingest_stream

    store = store_for(spark, folder)
    _ensure_raw_table(store, ingest.RAW, existing=os.path.join(folder, "raw_orders.parquet"))
    done = read_table(spark, folder, "load_log")
    store.create_landing_table(ingest_stream.LOAD_LOG, existing=os.path.join(folder, "load_log.parquet"))
    payloads = _payloads(spark, folder)
    landing = f"{store.folder}/landing/inbound"
    ingest_stream.stage_inbound(payloads, done, landing)
    ingest_stream.run_ingest_stream(spark, store, landing, payloads.schema, _rules(spark, folder), f"{store.folder}/checkpoints/inbound")
    _log_volume_verdict(ingest.rebuild_volume(store, check=False))
    staged = payloads.join(done.select("batch_file"), "batch_file", "left_anti").select("batch_file").distinct()
    return ingest_stream.stream_outcomes(store, staged)


# --- round trip and the nightly chain ------------------------------------------

def json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Nested address and items of each well-formed document, written as JSON text."""
    return contract.nested_json_text(_payloads(spark, folder))


def nightly_run(spark: SparkSession, folder: str, at: str = NEXT_HISTORY_RUN) -> DataFrame:
    """The whole nightly chain on a run's copy of the tables; one summary row per step.

    Gated ingest of the inbound files, the volume mart and its circuit
    breaker, the history merge at ``at`` over the widened raw table, and the
    transition mart.  The circuit breaker's verdict is reported in the summary
    (``plans.ingest.rebuild_volume`` raises on the same verdict) so the later
    steps still run and the report is complete.
    """
    store = store_for(spark, folder)
    result = ingest.gated_ingest(spark, store, _payloads(spark, folder), _rules(spark, folder),
                                 existing_raw=os.path.join(folder, "raw_orders.parquet"), check_volume=False)
    outcomes = result.outcomes.persist()
    raw = store.read(ingest.RAW)
    series = store.read(ingest.VOLUME)
    tripped = volume.volume_gate(series).count()
    history = _history(spark, folder)
    merged = store.replace("line_item_history", hist.merge_history(history, shred.current_line_items(raw), at, tasks=enough_tasks(history)))
    mart = store.replace("line_item_transitions", transitions.line_item_transitions(merged))
    rows = [
        ("files_loaded", outcomes.where("outcome = 'loaded'").count()),
        ("files_rejected", outcomes.where("outcome = 'rejected'").count()),
        ("raw_rows", raw.count()),
        ("volume_days", series.count()),
        ("volume_gate_rows", tripped),
        ("history_versions", merged.count()),
        ("open_versions", hist.open_versions(merged).count()),
        ("transition_rows", mart.count()),
    ]
    return spark.createDataFrame(rows, "step string, value bigint")
