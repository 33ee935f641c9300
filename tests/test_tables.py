import os

import pytest
from pyspark.sql import functions as F

from ordergate.sources import tables
from ordergate.sources.tables import Warehouse, ensure_raw_table, ingestion_stamp, spread_scan


def test_loads_add_up_and_a_repeated_one_replaces_itself(spark, warehouse):
    store = warehouse()
    store.create_landing_table("t", spark.createDataFrame([], "id bigint, v string").schema)
    rows = lambda: sorted((tuple(r) for r in store.read("t").collect()), key=str)
    store.append("t", spark.createDataFrame([("a", 1)], "v string, id int"), load_id="one")
    assert [tuple(r) for r in store.append("t", spark.createDataFrame([(2,), (2,)], "id bigint"), load_id="two").collect()] == [(2, None)] * 2
    assert rows() == [(1, "a"), (2, None), (2, None)]
    store.append("t", spark.createDataFrame([(3, "c")], "id bigint, v string"), load_id="two")
    store.add_columns("t", [("extra", "decimal(38,10)"), ("v", "string")])
    assert rows() == [(1, "a", None), (3, "c", None)]
    store.append("t", spark.createDataFrame([(4, 1.5)], "id bigint, extra double"))
    assert store.read("t").where(F.col("extra") == 1.5).count() == 1
    assert Warehouse(spark, store.database).read("t").count() == 3  # the next run finds the tables


def test_ensure_raw_table_keeps_existing_rows(spark, warehouse, sf001):
    store = warehouse()
    existing = os.path.join(sf001, "raw_orders.parquet")
    first = ensure_raw_table(store, "raw_orders", existing=existing).count()
    second = ensure_raw_table(store, "raw_orders", existing=existing)
    assert first == second.count() == spark.read.parquet(existing).count()
    assert second.schema == spark.read.parquet(existing).schema
    store.add_columns("raw_orders", [("note", "variant")])
    store.append("raw_orders", spark.sql("SELECT 'E' AS event_id, parse_json('[1]') AS note"))
    assert store.read("raw_orders").count() == first + 1 and store.read("raw_orders").where("note IS NOT NULL").count() == 1
    empty = ensure_raw_table(store, "fresh")
    assert empty.count() == 0 and "_ingestion_timestamp" in empty.columns


def test_ingestion_stamp_is_one_value(spark):
    df = ingestion_stamp(spark.range(5), at="2026-07-01 08:00:00")
    assert {r["_ingestion_timestamp"].isoformat() for r in df.collect()} == {"2026-07-01T08:00:00"}


def test_spread_scan_deals_rows_over_tasks_and_keeps_them_all(spark):
    one_task = spark.createDataFrame([(i % 7, f"d{i}") for i in range(200)] + [(None, None)] * 3,
                                     "k bigint, v string").coalesce(1)
    spread = spread_scan(one_task, 4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(spread.collect(), key=str) == sorted(one_task.collect(), key=str)
    many = spark.range(100).repartition(6)
    assert spread_scan(many, 4) is many
    assert spread_scan(many, 4, rows_per_task=10).rdd.getNumPartitions() == 12  # few rows a task, however large the table


def test_a_failed_replacement_leaves_the_old_rows(spark, warehouse):
    store = warehouse()
    old = store.replace("t", spark.createDataFrame([(1,)], "id bigint"))
    with pytest.raises(Exception, match="no such luck"):
        store.replace("t", spark.range(3).select(F.raise_error(F.lit("no such luck")).cast("bigint").alias("id")))
    assert [r[0] for r in store.read("t").collect()] == [1]
    store.replace("t", store.read("t").select(F.col("id") + 1))
    assert [r[0] for r in store.read("t").collect()] == [2] and [r[0] for r in old.collect()] == [1]


def test_a_scan_returns_every_row_as_stored(spark, tmp_path):
    rows = [(2, None), (1, " a "), (1, " a "), (None, "B")]
    spark.createDataFrame(rows, "id bigint, v string").write.parquet(f"{tmp_path}/t.parquet")
    assert sorted((tuple(r) for r in tables.table_scan(spark, str(tmp_path), "t").collect()), key=str) == sorted(rows, key=str)
