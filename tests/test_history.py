import datetime as dt
import itertools
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from comparing import same_as_sql

from ordergate.operators import history as hist
from ordergate.operators import shred
from ordergate.plans import jobs

T0 = "2026-03-01 02:00:00"
T1 = "2026-03-02 02:00:00"


def _source(spark, rows):
    # Made-up current item states: (id, status, carrier, centre, reason, price).
    full = [("ORD-1", "2026-01-01T00:00:00Z", i, "SKU", None, None, None, Decimal(p), 1, c, car, s, None, r)
            for i, s, car, c, r, p in rows]
    schema = ("order_id string, order_timestamp string, line_item_id string, item_sku string, category string, "
              "brand string, supplier string, unit_price decimal(38,10), quantity int, fulfillment_center string, "
              "shipping_carrier string, item_status string, promo_code_applied string, return_reason string")
    return spark.createDataFrame(full, schema)


def _versions(df):
    return sorted((r["line_item_id"], r["item_status"], str(r["valid_from"]), str(r["valid_to"])) for r in df.collect())


def test_merge_opens_changes_and_closes(spark):
    first = hist.initial_history(_source(spark, [("A", "Pending", "X", "F1", None, "1"),
                                                 ("B", "Pending", "X", "F1", None, "1"),
                                                 ("C", "Pending", "X", "F1", None, "1")]), T0)
    src = _source(spark, [("A", "Shipped", "X", "F1", None, "1"),     # tracked change
                          ("B", "Pending", "X", "F1", None, "9"),     # price only: ignored
                          ("D", "Pending", "Y", "F2", None, "1")])    # new; C deleted
    merged = hist.merge_history(first, src, T1)
    assert _versions(merged) == sorted([
        ("A", "Pending", "2026-03-01 02:00:00", "2026-03-02 02:00:00"),
        ("A", "Shipped", "2026-03-02 02:00:00", "None"),
        ("B", "Pending", "2026-03-01 02:00:00", "None"),
        ("C", "Pending", "2026-03-01 02:00:00", "2026-03-02 02:00:00"),
        ("D", "Pending", "2026-03-02 02:00:00", "None"),
    ])
    again = hist.merge_history(merged, src, T1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert merged.select("scd_id").distinct().count() == merged.count()


def test_null_safe_change_and_return_after_delete(spark):
    first = hist.initial_history(_source(spark, [("A", "Returned", "X", "F1", None, "1")]), T0)
    gone = hist.merge_history(first, _source(spark, [("Z", "Pending", "X", "F1", None, "1")]), T1)
    back = hist.merge_history(gone, _source(spark, [("A", "Returned", "X", "F1", "damaged", "1")]),
                              "2026-03-03 02:00:00")
    a = [r for r in back.collect() if r["line_item_id"] == "A"]
    assert len(a) == 2 and sum(r["valid_to"] is None for r in a) == 1
    assert hist.new_keys(_source(spark, [("A", "Returned", "X", "F1", None, "1")]), gone).count() == 1
    flags = hist.changes(_source(spark, [("A", "Returned", "X", "F1", "damaged", "1")]), first).collect()
    assert [(r["status_changed"], r["return_reason_changed"]) for r in flags] == [(False, True)]


def test_items_with_several_open_versions(spark, odd):
    history = spark.read.parquet(f"{odd}/line_item_history.parquet")
    source = jobs.current_line_items(spark, odd).persist()
    changes = hist.changes(source, history)
    assert changes.count() == changes.select("line_item_id").distinct().count()
    merged = hist.merge_history(history, source, "2026-07-01 02:00:00").persist()
    new = merged.where("valid_from = '2026-07-01 02:00:00'")
    assert new.count() == new.select("scd_id").distinct().count() == new.select("line_item_id").distinct().count()
    assert new.join(changes, "line_item_id").count() == changes.count()
    again = hist.merge_history(merged, source, "2026-07-01 02:00:00")
    assert again.exceptAll(merged).isEmpty() and merged.exceptAll(again).isEmpty()


def _brute_integrity(rows):
    by = {}
    for r in rows:
        by.setdefault(r["line_item_id"], []).append((r["valid_from"], r["valid_to"]))
    out = {}
    far = dt.datetime.max
    for k, iv in by.items():
        open_ = sum(1 for _, t in iv if t is None)
        inv = sum(1 for f, t in iv if t is not None and t < f)
        pairs = 0
        for (f1, t1), (f2, t2) in itertools.combinations(iv, 2):
            e1, e2 = t1 or far, t2 or far
            if f1 < e1 and f2 < e2 and max(f1, f2) < min(e1, e2):
                pairs += 1
        if open_ > 1 or pairs or inv:
            out[k] = (open_, pairs, inv)
    return out


def test_history_integrity_against_all_pairs(spark):
    d = lambda day: dt.datetime(2026, 3, day)
    # Made-up histories: overlaps, touching ends, empty and inverted intervals.
    rows = [("A", "1", d(1), d(5)), ("A", "2", d(3), None), ("A", "3", d(4), d(6)),
            ("B", "1", d(1), d(2)), ("B", "2", d(2), None),
            ("C", "1", d(1), None), ("C", "2", d(1), None),
            ("D", "1", d(5), d(3)), ("D", "2", d(2), d(2)), ("D", "3", d(2), d(4)),
            ("E", "1", d(1), d(2))]
    df = spark.createDataFrame(rows, "line_item_id string, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r[0]: tuple(r[1:]) for r in hist.history_integrity(df).collect()}
    assert got == _brute_integrity(df.collect())


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.open_history_versions, hist.OPEN_HISTORY_VERSIONS_SQL),
    (jobs.history_integrity, hist.HISTORY_INTEGRITY_SQL),
])
def test_history_queries_match_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    same_as_sql(job(spark, folder), folder, sql)


def _brute_current(folder):
    raw = pq.read_table(f"{folder}/raw_orders.parquet").to_pandas()
    best = {}
    for ts, loaded, event, order, text in zip(raw.order_timestamp, raw._ingestion_timestamp, raw.event_id,
                                             raw.order_id, raw.line_items):
        for pos, item in enumerate(json.loads(text)):
            rank = (ts is None, ts or "", loaded, event, pos)
            key = item.get("line_item_id")
            if key not in best or rank > best[key][0]:
                best[key] = (rank, order, ts, item)
    return best


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_current_line_items_pick_latest_record(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {r["line_item_id"]: r for r in jobs.current_line_items(spark, folder).collect()}
    expected = _brute_current(folder)
    assert set(got) == set(expected)
    for key, (_, order, ts, item) in expected.items():
        r = got[key]
        assert (r["order_id"], r["order_timestamp"], r["item_status"], r["shipping_carrier"], r["return_reason"]) == \
            (order, ts, item.get("item_status"), item.get("shipping_carrier"), item.get("return_reason"))
        assert r["quantity"] == (None if item.get("quantity") is None else int(item["quantity"]))
        if item.get("unit_price") is not None:
            assert r["unit_price"] == Decimal(repr(item["unit_price"])).quantize(Decimal("1e-10"))


def test_json_field_text_keeps_number_text(spark, odd):
    rows = jobs.json_field_text(spark, odd).collect()
    raw = pq.read_table(f"{odd}/raw_orders.parquet").to_pandas()
    assert len(rows) == sum(len(json.loads(t)) for t in raw.line_items)
    quantities = {r["quantity"] for r in rows}
    assert quantities <= {None} | {str(q) for q in range(0, 100)} | {f"{q}.0" for q in range(0, 100)}


def test_typed_casts_fail_on_fraction(spark):
    from ordergate.functions.json_items import whole_quantity
    df = spark.createDataFrame([("2.0",), ("3",), (None,)], "q string")
    assert [r[0] for r in df.select(whole_quantity("q")).collect()] == [2, 3, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("2.5",)], "q string").select(whole_quantity("q")).collect()


def test_history_merge_job_is_complete(spark, sf001):
    merged = jobs.line_item_history_merge(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/line_item_history.parquet")
    current = jobs.current_line_items(spark, sf001)
    assert merged.select("scd_id").distinct().count() == merged.count()
    # Every current item has exactly one open version; closed versions are kept.
    open_ = merged.where("valid_to IS NULL")
    assert open_.count() == current.count() == open_.select("line_item_id").distinct().count()
    assert merged.where("valid_to IS NOT NULL AND valid_to < '2026-07-01 02:00:00'").count() == \
        stored.where("valid_to IS NOT NULL").count()


def _raw_item(item_id, status, carrier=None, price="10.00"):
    return {"line_item_id": item_id, "item_sku": "SKU", "unit_price": price, "quantity": 1,
            "fulfillment_center": "FC1", "shipping_carrier": carrier, "item_status": status,
            "promo_code_applied": None, "return_reason": None}


def _replay_raw(spark):
    # Made-up raw order rows over four load days: a re-sent record, a price-only
    # change, an older order time that arrives late, a null order time, a carrier
    # going from null to a value, repeated rows and an empty item array.
    rows = [
        ("E1", "2026-04-01 09:00:00", "O1", "2026-04-01T08:00:00Z", [_raw_item("L1", "placed")]),
        ("E2", "2026-04-01 10:00:00", "O4", "2026-04-01T09:00:00Z", [_raw_item("L4", "placed")]),
        ("E3", "2026-04-02 09:00:00", "O1", "2026-04-01T08:00:00Z", [_raw_item("L1", "placed")]),
        ("E4", "2026-04-02 11:00:00", "O2", "2026-04-02T10:00:00Z", [_raw_item("L2", "placed"), _raw_item("L3", "placed")]),
        ("E4", "2026-04-02 11:00:00", "O2", "2026-04-02T10:00:00Z", [_raw_item("L2", "placed"), _raw_item("L3", "placed")]),
        ("E5", "2026-04-03 09:00:00", "O1", "2026-04-03T08:00:00Z", [_raw_item("L1", "shipped")]),
        ("E6", "2026-04-03 12:00:00", "O3", None, [_raw_item("L3", "lost")]),
        ("E7", "2026-04-03 13:00:00", "O5", "2026-04-03T12:00:00Z", []),
        ("E8", "2026-04-04 09:00:00", "O1", "2026-04-04T08:00:00Z", [_raw_item("L1", "shipped", price="12.50")]),
        ("E9", "2026-04-04 10:00:00", "O2", "2026-03-30T10:00:00Z", [_raw_item("L2", "cancelled")]),
        ("E10", "2026-04-04 11:00:00", "O4", "2026-04-04T10:00:00Z", [_raw_item("L4", "placed", carrier="UPS")]),
    ]
    data = [(e, dt.datetime.fromisoformat(t), o, ts, json.dumps(items)) for e, t, o, ts, items in rows]
    return spark.createDataFrame(
        data, "event_id string, _ingestion_timestamp timestamp_ntz, order_id string, order_timestamp string, line_items string")


def test_history_by_load_day_matches_a_merge_after_every_day(spark):
    from pyspark.sql import functions as F

    raw = _replay_raw(spark)
    days = sorted({r[0] for r in raw.select(F.to_date("_ingestion_timestamp")).collect()})
    history = None
    for day in days:
        at = f"{day + dt.timedelta(days=1)} 00:00:00"
        source = shred.current_line_items(raw.where(F.to_date("_ingestion_timestamp") <= F.lit(day)))
        history = hist.initial_history(source, at) if history is None else hist.merge_history(history, source, at)
        history = spark.createDataFrame(history.collect(), history.schema)
    got = hist.history_by_load_day(raw)
    assert sorted(map(tuple, got.select(*history.columns).collect()), key=str) == \
        sorted(map(tuple, history.collect()), key=str)
    versions = _versions(got)
    assert ("L1", "shipped", "2026-04-04 00:00:00", "None") in versions
    assert ("L3", "lost", "2026-04-04 00:00:00", "None") in versions
    assert [v for v in versions if v[0] == "L2"] == [("L2", "placed", "2026-04-03 00:00:00", "None")]
    assert len([v for v in versions if v[0] == "L4"]) == 2


def test_tasks_that_pick_latest_records_follow_the_rows(spark, sf001, monkeypatch):
    """However few tasks the session gives a shuffle."""
    from ordergate.sources import tables

    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", raw.count() // 50)
    for rows in (shred.current_line_items(raw), shred.latest_records_per_item(raw), hist.history_by_load_day(raw)):
        assert rows.rdd.getNumPartitions() >= 50
