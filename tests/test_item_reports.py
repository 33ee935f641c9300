"""Repair, backlog, lead times and sales against reference SQL, on the given tables and on damaged ones made up here."""

import datetime as dt
import random

import pytest
from comparing import same_as_sql

from ordergate.operators import customers, fulfilment, history, repair, sales
from ordergate.plans import jobs
from ordergate.operators.history import HISTORY_COLUMNS

QUERIES = {
    "repair_item_history": repair.REPAIR_HISTORY_SQL,
    "daily_item_backlog": fulfilment.DAILY_BACKLOG_SQL,
    "status_lead_times": fulfilment.STATUS_LEAD_TIMES_SQL,
}


@pytest.fixture(scope="module")
def damaged(spark, scratch):
    """A folder with a history in which versions overlap, repeat a start, end too early, or leave gaps."""
    draw = random.Random(4)
    start = dt.datetime(2026, 3, 1)
    # Midnight itself and the moments around it, so that days begin and end exactly there.
    moment = lambda: start + dt.timedelta(days=draw.randrange(12), seconds=draw.choice([0, 0, 1, -1, 7200, 7200, 43210]))
    rows = []
    for i in range(900):
        begin = moment()
        end = draw.choice([None, moment(), moment(), begin + dt.timedelta(days=1)])
        state = {"line_item_id": draw.choice(["a", "A", "b", f"c{i // 4}", f"c{i // 4}"]), "scd_id": f"{draw.randrange(16 ** 6):06x}{i}",
                 "item_status": draw.choice(["packed", "Packed", None, "sent"]), "fulfillment_center": draw.choice(["N", "S", None]),
                 "valid_from": begin, "valid_to": end, "order_id": "O", "updated_at": begin}
        rows.append(tuple(state.get(c) for c in HISTORY_COLUMNS))
    types = {"unit_price": "decimal(38,10)", "quantity": "int", "valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz", "updated_at": "timestamp_ntz"}
    folder = f"{scratch}/damaged"
    spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in HISTORY_COLUMNS)).coalesce(1).write.parquet(f"{folder}/line_item_history.parquet")
    return folder



@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("table", ["sf001", "odd", "damaged"])
def test_history_reports(spark, request, name, table):
    folder = request.getfixturevalue(table)
    same_as_sql(getattr(jobs, name)(spark, folder), folder, QUERIES[name])


def test_repaired_history_is_sound_and_stays_as_it_is(spark, damaged):
    stored = spark.read.parquet(f"{damaged}/line_item_history.parquet")
    assert history.history_integrity(stored).count() > 0
    repaired = repair.repair_history(stored).where("action <> 'quarantined'").drop("action")
    assert repaired.columns == stored.columns and history.history_integrity(repaired).count() == 0
    again = repair.repair_history(repaired)
    assert again.where("action <> 'kept'").count() == 0 and again.drop("action").exceptAll(repaired).count() == 0


def test_reports_of_an_empty_history(spark, sf001):
    empty = spark.read.parquet(f"{sf001}/line_item_history.parquet").limit(0)
    for report in (repair.repair_history, fulfilment.daily_backlog, fulfilment.status_lead_times):
        assert report(empty).count() == 0


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_daily_sales(spark, request, table):
    folder = request.getfixturevalue(table)
    same_as_sql(jobs.daily_sales(spark, folder), folder, sales.DAILY_SALES_SQL)


def test_a_sale_stays_on_its_first_day_and_counts_once(spark, sf001):
    item = '[{"line_item_id":"%s","category":"c","item_status":"%s","unit_price":%s,"quantity":%s}]'
    rows = [("e1", "o", "2026-07-01T10:00:00Z", item % ("i", "new", "0.005", "1")), ("e2", "o", "2026-07-09T10:00:00Z", item % ("i", "sent", "0.005", "1")),
            ("e2", "o", "2026-07-09T10:00:00Z", item % ("i", "sent", "0.005", "1")), ("e3", "o", "soon", item % ("j", "sent", "null", "3")),
            ("e4", "p", None, item % ("k", "sent", "2.5", "null"))]
    raw = spark.createDataFrame(rows, "event_id string, order_id string, order_timestamp string, line_items string").selectExpr("*", "TIMESTAMP_NTZ'2026-07-10 00:00:00' AS _ingestion_timestamp")
    got = sorted((tuple(map(str, r)) for r in sales.daily_sales(raw).collect()))
    assert got == [("2026-07-01", "c", "sent", "2", "1", "4", "0.01"), ("None", "c", "sent", "1", "1", "0", "0.00")]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_customer_cohorts(spark, request, table):
    folder = request.getfixturevalue(table)
    same_as_sql(jobs.customer_cohorts(spark, folder), folder, customers.CUSTOMER_COHORTS_SQL)


def test_re_sent_orders_are_no_returns(spark):
    rows = [(1, "a", "2026-01-31T10:00:00Z", 2, "web"), (1, "a", "2026-03-01T10:00:00Z", 1, "app"), (1, "b", "2026-02-01T00:00:00Z", 3, "web"),
            (1, "c", "soon", 0, "shop"), (2, "b", None, 4, "mail"), (None, "d", "2026-02-01T00:00:00Z", 1, "web"), (3, None, "2026-02-01T00:00:00Z", 1, "web")]
    raw = spark.createDataFrame(rows, "customer_id long, order_id string, order_timestamp string, at int, acquisition_channel string") \
        .selectExpr("*", "timestampadd(DAY, at, TIMESTAMP_NTZ'2026-04-01 00:00:00') AS _ingestion_timestamp")
    got = sorted(tuple(map(str, r)) for r in customers.customer_cohorts(raw).collect())
    # The first customer's channel is that of the row of order a that was loaded first.
    assert got == [("2026-01-01", "app", "0", "1", "1"), ("2026-01-01", "app", "1", "1", "1"), ("2026-02-01", "mail", "0", "1", "1")]
