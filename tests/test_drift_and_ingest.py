import datetime as dt
import glob
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordergate.functions.json_items import items_as_text
from ordergate.operators import contract, volume
from ordergate.plans import ingest
from ordergate.streaming import ingest_stream

BASE = {"event_id": "EVT-1", "order_id": "ORD-1", "customer_id": 7, "checkout_type": "guest",
        "device_type": "Web", "payment_gateway": "Card", "acquisition_channel": "Direct",
        "shipping_address": {"city": "A", "state": "B", "country": "C", "pin_code": "1"},
        "line_items": [{"line_item_id": "LI-1", "item_sku": "S", "unit_price": 1.5, "quantity": 2.0,
                        "promo_code_applied": None, "return_reason": None}],
        "order_timestamp": "2026-07-01T00:00:00Z"}


def _doc(**extra):
    d = dict(BASE)
    d.update(extra)
    return json.dumps(d)


def _payloads(spark, files):
    rows, pid = [], 0
    for name, day, docs in files:
        for i, d in enumerate(docs):
            rows.append((pid, name, i, f"2026-07-0{day} 08:00:00", d))
            pid += 1
    return spark.createDataFrame(rows, "payload_id bigint, batch_file string, doc_index int, received_at string, doc string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def _rules(spark):
    from ordergate.operators import contract
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return contract.load_rules(spark.read.parquet(f"{folder}/contract_rules.parquet"))


def test_gated_ingest_all_or_nothing_per_file(spark, warehouse):
    store = warehouse()
    files = [
        ("a.json", 1, [_doc(), _doc(tip=5)]),
        ("b.json", 2, [_doc(), '{"truncated": ']),        # one bad document rejects the file
        ("c.json", 3, [_doc(tip=2.5)]),                    # tip became bigint in a.json: lossy
        ("d.json", 4, [_doc(order_timestamp="2026-07-02T00:00:00Z"), _doc()]),
    ]
    result = ingest.gated_ingest(spark, store, _payloads(spark, files), _rules(spark), check_volume=False)
    outcomes = {r[0]: (r[1], r[2]) for r in result.outcomes.collect()}
    assert outcomes == {"a.json": ("loaded", 2), "b.json": ("rejected", 0),
                        "c.json": ("rejected", 0), "d.json": ("loaded", 2)}
    raw = store.read(ingest.RAW)
    assert raw.count() == 4 and ("tip", "bigint") in result.added_columns
    stamps = {r[0] for r in raw.select("_ingestion_timestamp").collect()}
    assert stamps == {dt.datetime(2026, 7, 1, 8), dt.datetime(2026, 7, 4, 8)}
    items = raw.select("line_items").first()[0]
    assert json.loads(items) == BASE["line_items"]


def test_volume_alarm_raises_after_writes(spark, warehouse):
    store = warehouse()
    docs = [_doc(order_timestamp=f"2026-07-0{d}T00:00:00Z") for d in (1, 2, 3) for _ in range(10)]
    docs.append(_doc(order_timestamp="2026-07-04T00:00:00Z"))
    with pytest.raises(volume.VolumeAlarm):
        ingest.gated_ingest(spark, store, _payloads(spark, [("a.json", 1, docs)]), _rules(spark))
    assert store.read(ingest.RAW).count() == 31
    assert store.read(ingest.VOLUME).count() == 4


@pytest.mark.parametrize("second_run", ["r1", "r2"])
def test_stream_halts_at_a_bad_file_and_goes_on_once_it_is_corrected(spark, warehouse, scratch, second_run):
    root = os.path.join(scratch, f"stream-{second_run}")
    store = warehouse()
    ingest.ensure_raw_table(store, ingest.RAW)
    # Made-up files: b is damaged, c waits behind it and alone carries a new key.
    files = [("a.json", 1, [_doc()]), ("b.json", 2, ["{bad"]), ("c.json", 3, [_doc(tip=1), _doc()])]
    payloads = _payloads(spark, files)
    ingest_stream.stage_inbound(payloads, spark.createDataFrame([], ingest_stream.LOG_SCHEMA), f"{root}/landing")
    run = lambda run_id: ingest_stream.run_ingest_stream(
        spark, store, f"{root}/landing", payloads.schema, _rules(spark), f"{root}/checkpoint", run_id=run_id)
    outcomes = lambda: {r[0]: (r[1], r[2]) for r in ingest_stream.stream_outcomes(store, payloads.select("batch_file").distinct()).collect()}
    run("r1")
    assert outcomes() == {"a.json": ("loaded", 1), "b.json": ("rejected", 0), "c.json": ("blocked", 0)}
    assert store.read(ingest.RAW).count() == 1 and "tip" not in store.read(ingest.RAW).columns

    for part in glob.glob(f"{root}/landing/*.parquet"):
        table = pq.read_table(part)
        docs = [_doc() if d == "{bad" else d for d in table["doc"].to_pylist()]
        pq.write_table(table.set_column(table.schema.get_field_index("doc"), "doc", pa.array(docs, pa.string())), part)
        os.remove(os.path.join(os.path.dirname(part), f".{os.path.basename(part)}.crc"))
    for run_id in (second_run, "r3"):  # the last run has nothing to do
        run(run_id)
        assert outcomes() == {"a.json": ("loaded", 1), "b.json": ("loaded", 1), "c.json": ("loaded", 2)}
        assert store.read(ingest.RAW).count() == 4 and "tip" in store.read(ingest.RAW).columns


def test_numbers_are_stored_as_sent_or_their_file_is_rejected(spark, warehouse):
    store = warehouse()
    price = '"unit_price": 12345678901234567890.50'
    files = [
        ("a.json", 1, [_doc(big=2 ** 63)]),                              # the file would define a column that cannot hold it
        ("b.json", 1, [_doc(big=5, wide=0.5)]),
        ("c.json", 2, [_doc(wide=1).replace('"wide": 1', '"wide": 1e30')]),
        ("d.json", 3, [_doc().replace('"unit_price": 1.5', price)]),
        ("e.json", 4, [_doc().replace('"customer_id": 7', '"customer_id": 1e40')]),
    ]
    result = ingest.gated_ingest(spark, store, _payloads(spark, files), _rules(spark), check_volume=False)
    assert {r[0]: r[1] for r in result.outcomes.collect()} == {
        "a.json": "rejected", "b.json": "loaded", "c.json": "rejected", "d.json": "loaded", "e.json": "rejected"}
    assert dict(result.added_columns) == {"big": "bigint", "wide": "decimal(38,10)"}
    assert any(price.replace(" ", "") in r[0] for r in store.read(ingest.RAW).select("line_items").collect())


def test_number_text_stays_as_written(spark):
    text = '[{"line_item_id": "a \\"5\\" 6.0", "unit_price": 12.50, "quantity": 2e0, "brand": "-7"}, {"unit_price": -0.10}]'
    items = spark.createDataFrame([(text,)], "t string").select(items_as_text("t")).first()[0]
    assert [(i["line_item_id"], i["unit_price"], i["quantity"], i["brand"]) for i in items] == [
        ('a "5" 6.0', "12.50", "2e0", "-7"), (None, "-0.10", None, None)]


def test_order_time_with_a_line_break_is_invalid_and_huge_numbers_are_integers(spark):
    files = _payloads(spark, [("f", 1, [_doc(order_timestamp="2026-07-01T00:00:00Z\n"), _doc()])])
    assert [r[0] for r in contract.datetime_format_violations(files).collect()] == [0]
    big = _payloads(spark, [("f", 1, [_doc().replace('"customer_id": 7', '"customer_id": 1e40')])])
    assert contract.contract_violations(big, _rules(spark)).count() == 0


def test_no_task_parses_more_documents_as_their_number_grows(spark, tmp_path, monkeypatch):
    from ordergate.plans import jobs

    n = 40 * spark.sparkContext.defaultParallelism
    spark.range(n).selectExpr("id AS payload_id", "'{}' AS doc").coalesce(1).write.parquet(f"{tmp_path}/order_payloads.parquet")
    monkeypatch.setattr(ingest, "DOCUMENTS_PER_TASK", 10)
    sizes = jobs._payloads(spark, str(tmp_path)).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == n and max(sizes) <= 15  # dealt round-robin, so nearly even


def test_loading_shuffles_no_documents(spark):
    """Even where Spark would not broadcast the names of the loaded files by itself."""
    from types import SimpleNamespace

    from ordergate.sources.tables import raw_table_schema

    store = SimpleNamespace(schema=lambda name: raw_table_schema(), append=lambda name, rows, load_id: rows)
    payloads = spark.createDataFrame([(i, f, '{"event_id": "%s"}' % f) for i, f in enumerate("aabc")], "payload_id bigint, batch_file string, doc string")
    files = spark.createDataFrame([("a",), ("c",)], "batch_file string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = ingest.load_files(store, ingest.parsed(payloads.selectExpr("*", "timestamp_ntz'2026-07-01 00:00:00' AS received_at")), files, [])
        assert sorted(r["event_id"] for r in rows.collect()) == ["a", "a", "c"]
        assert "SortMergeJoin" not in rows._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
