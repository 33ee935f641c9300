"""Runs that build on what earlier ones stored: folders of files, days caught up, and streams."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from ordergate.operators import contract, history
from ordergate.plans import folder_load, ingest
from ordergate.streaming import history_stream

SCHEMA = {"$schema": "http://json-schema.org/draft-07/schema#", "type": "object", "required": ["event_id", "line_items"],
          "properties": {"event_id": {"type": "string"}, "customer_id": {"type": "integer"}, "line_items": {"type": "array", "minItems": 1}}}


def order(event, items=None, **keys):
    """A made-up order document."""
    return json.dumps({"event_id": event, "line_items": items or [{"line_item_id": f"i-{event}"}], **keys})


def write(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")


def base_name():
    return F.regexp_extract("_metadata.file_path", "[^/]+$", 0)


def outcomes(df):
    return {r["batch_file"]: (r["outcome"], r["doc_count"]) for r in df.collect()}


#: Made-up files; several are damaged on purpose.
FILES = {
    "a.json": f"[{order('1', n=1, m=1, w=0.5, b=True)}, {order('2', n=2, x='7', late=None)}]\n",
    "b.json": f"[{order('3', n=2 ** 70, m=1.25, w=0.12345678901, b='yes', x=7, nested={'k': [1.50]})}]",
    "broken.json": f"[{order('4')}, {order('5', customer_id='x')}]",
    "case.json": f"[{order('6', Tip=1, tip=2)}]",
    "empty.json": " [ ] ",
    "nothing.json": "",
    "object.json": order("7"),
    "repeated.json": '[{"event_id": 5, "event_id": "8", "line_items": [1], "n": "a", "n": 3}]',
    "stamp.json": f"[{order('9', _INGESTION_TIMESTAMP=1)}]",
    "text.json": json.dumps([order("10")]),
    "trailing.json": f"[{order('11')}] []",
    "truncated.json": f"[{order('12')}, {order('13')[:-4]}",
}


def test_a_folder_of_files_becomes_a_table(spark, warehouse, tmp_path):
    write(tmp_path / "in", FILES)
    store = warehouse()
    with pytest.raises(contract.ContractError):
        folder_load.load_folder(spark, store, str(tmp_path / "in"), SCHEMA | {"maxItems": 5})
    assert not store.exists(ingest.RAW)
    got = outcomes(folder_load.load_folder(spark, store, str(tmp_path / "in"), SCHEMA, "2026-07-01 08:00:00", base_name()))
    unreadable = dict.fromkeys(("nothing.json", "object.json", "trailing.json", "truncated.json"), ("unreadable", None))
    assert got == unreadable | {
        "a.json": ("loaded", 2), "b.json": ("loaded", 1), "empty.json": ("loaded", 0), "repeated.json": ("loaded", 1),
        "broken.json": ("rejected", 2), "case.json": ("rejected", 1), "stamp.json": ("rejected", 1), "text.json": ("rejected", 1)}
    raw = store.read(ingest.RAW)
    assert {c: t for c, t in raw.dtypes if c in "nmwbx" or c == "late"} == {
        "n": "decimal(38,10)", "m": "decimal(38,10)", "w": "string", "b": "string", "x": "string", "late": "string"}
    rows = {r["event_id"]: r for r in raw.collect()}
    assert sorted(rows) == ["1", "2", "3", "8"] and {r["_ingestion_timestamp"] for r in rows.values()} == {dt.datetime(2026, 7, 1, 8)}
    assert (int(rows["3"]["n"]), rows["3"]["w"], rows["3"]["nested"], rows["8"]["n"], rows["1"]["b"]) == (2 ** 70, "0.12345678901", '{"k":[1.5]}', 3, "true")
    unnamed = folder_load.load_folder(spark, warehouse(), str(tmp_path / "in"), SCHEMA)
    assert {r["batch_file"].rpartition("/")[2]: (r["outcome"], r["doc_count"]) for r in unnamed.collect()} == got
    with pytest.raises(ValueError, match="exists"):
        folder_load.load_folder(spark, store, str(tmp_path / "in"), SCHEMA)


def test_history_of_a_stream_matches_a_plain_replay(spark, warehouse, tmp_path):
    draw, start = random.Random(2), dt.datetime(2026, 7, 1)
    loads = [start + dt.timedelta(hours=h, microseconds=draw.choice([0, 5, 450000])) for h in range(20)]
    rows = []
    for i, at in enumerate(sorted(loads * 6)):
        items = [{"line_item_id": draw.choice("abcdef"), "item_status": draw.choice(["new", "sent", None]), "unit_price": draw.randrange(9), "quantity": 1.0}
                 for _ in range(draw.randrange(4))]
        rows.append((at, f"e{i:03d}", "o", draw.choice([None, "2026-07-01", "2026-07-02", "2026-07-03", f"2026-07-04T{i:03d}"][i % 7 == 0:]), json.dumps(items)))
    rows += rows[5:9]
    raw = spark.createDataFrame(rows, "_ingestion_timestamp timestamp_ntz, event_id string, order_id string, order_timestamp string, line_items string")

    want, latest = [], {}
    for at in sorted(set(loads)):
        before = dict(latest)
        for loaded, event, _, time, items in rows:
            for pos, x in enumerate(json.loads(items) if loaded == at else []):
                rank = (time is None, time or "", loaded, event, pos)
                if x["line_item_id"] not in latest or rank > latest[x["line_item_id"]][0]:
                    latest[x["line_item_id"]] = rank, x["item_status"]
        want += [(key, status, at) for key, (_, status) in latest.items() if key not in before or before[key][1] != status]

    store, cut = warehouse(), loads[8]
    for part in (raw.where(F.col("_ingestion_timestamp") <= F.lit(cut.isoformat()).cast("timestamp_ntz")), raw.where(F.col("_ingestion_timestamp") > F.lit(cut.isoformat()).cast("timestamp_ntz"))):
        part.write.mode("append").parquet(f"{tmp_path}/landing")
        got = history_stream.follow_orders(spark, store, f"{tmp_path}/landing", raw.schema, f"{tmp_path}/progress")
    order_of = lambda r: (r[0], r[2])
    assert sorted(((r["line_item_id"], r["item_status"], r["valid_from"]) for r in got.collect()), key=order_of) == sorted(want, key=order_of)
    assert history.history_integrity(got).count() == 0 and got.where("valid_to IS NULL").count() == len(latest)
    assert got.select("scd_id").distinct().count() == len(want)


def test_a_repeated_micro_batch_of_the_history_changes_nothing(spark, warehouse, tmp_path, monkeypatch):
    """Made-up rows: two loads, of which the second is interrupted after its versions are stored."""
    schema = "_ingestion_timestamp timestamp_ntz, event_id string, order_id string, order_timestamp string, line_items string"
    store, writer = warehouse(), type(spark.range(1).write)
    parquet = writer.parquet

    def load(day, status):
        items = json.dumps([{"line_item_id": i, "item_status": status if i == "a" else "new", "unit_price": 1, "quantity": 1} for i in "ab"])
        rows = spark.createDataFrame([(dt.datetime(2026, 7, day), f"e{day}", "o", f"2026-07-0{day}", items)], schema)
        rows.write.mode("append").parquet(f"{tmp_path}/landing")

    def follow():
        got = history_stream.follow_orders(spark, store, f"{tmp_path}/landing", spark.createDataFrame([], schema).schema, f"{tmp_path}/progress")
        return sorted((r["line_item_id"], r["item_status"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in got.collect())

    def stop_at_the_state(self, path, *rest, **options):
        if "/items/" in path:
            raise OSError("lost the connection")
        return parquet(self, path, *rest, **options)

    load(1, "new")
    assert follow() == [("a", "new", 1, None), ("b", "new", 1, None)]
    load(2, "sent")
    monkeypatch.setattr(writer, "parquet", stop_at_the_state)
    with pytest.raises(Exception, match="lost the connection"):
        follow()
    monkeypatch.undo()
    for _ in range(2):
        assert follow() == [("a", "new", 1, 2), ("a", "sent", 2, None), ("b", "new", 1, None)]
