import datetime as dt
from decimal import Decimal

import pytest
from comparing import rows_of, same_as_sql

from ordergate.functions.times import order_date
from ordergate.operators import volume
from ordergate.plans import jobs


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.daily_volume_series, volume.DAILY_VOLUME_SQL),
    (jobs.daily_order_counts, volume.DAILY_ORDER_COUNTS_SQL),
    (jobs.moving_average, volume.LOAD_VOLUME_SQL),
    (jobs.volume_gate, volume.VOLUME_GATE_SQL),
    (jobs.volume_anomaly_days, volume.VOLUME_ANOMALY_DAYS_SQL),
    (jobs.latest_volume_day, volume.LATEST_VOLUME_DAY_SQL),
    (jobs.late_arrivals, volume.LATE_ARRIVALS_SQL),
    (jobs.order_time_dates, volume.ORDER_TIME_DATES_SQL),
])
def test_volume_queries_match_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    same_as_sql(job(spark, folder), folder, sql)


def test_order_date_drops_offsets_and_fractions(spark):
    texts = ["2026-06-13T23:30:00-05:00", "2026-06-13T23:30:00+05:30", "2026-06-13 23:30:00",
             "2026-06-13T23:30:00.123Z", "2026-06-13T23:30:00Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(order_date("t")).collect()]
    assert got == [dt.date(2026, 6, 13)] * 5 + [None]


def test_order_date_fails_on_text_that_is_not_a_time(spark):
    df = spark.createDataFrame([("junk-1",)], "t string")
    with pytest.raises(Exception):
        df.select(order_date("t")).collect()


def _series(spark, counts):
    rows = [(dt.date(2026, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "ingestion_date date, daily_order_count bigint")
    return volume.with_rounded_average(df, "ingestion_date", "daily_order_count", "moving_average_7d")


def test_gate_band_edges_pass(spark):
    # Mean of (10, 10, 10, 30) is 15.00: 30 is exactly 2.0 x 15 and passes.
    assert volume.volume_gate(_series(spark, [10, 10, 10, 30])).count() == 0
    # Mean of (10, 10, 10, 31) is 15.25 and 31 > 30.5 trips.
    assert volume.volume_gate(_series(spark, [10, 10, 10, 31])).count() == 1
    with pytest.raises(volume.VolumeAlarm):
        volume.assert_volume_stable(_series(spark, [10, 10, 10, 31]))


def test_only_latest_row_is_judged(spark):
    # The spike on day 3 is out of band, but the latest day is not.
    s = _series(spark, [10, 10, 100, 40, 40, 40, 40])
    assert volume.volume_band_filter(s).count() >= 1
    assert volume.volume_gate(s).count() == 0


def test_trailing_mean_counts_rows_and_rounds_half_up(spark):
    s = _series(spark, [1, 2, 2, 2, 2, 2, 2, 2])
    got = [r["moving_average_7d"] for r in s.orderBy("ingestion_date").collect()]
    # 5/3 = 1.666.. -> 1.67; 13/7 = 1.857.. -> 1.86; the 8th row drops the first.
    assert got == [Decimal("1.00"), Decimal("1.50"), Decimal("1.67"), Decimal("1.75"), Decimal("1.80"),
                   Decimal("1.83"), Decimal("1.86"), Decimal("2.00")]


def test_null_date_row_is_latest(spark):
    rows = [("ORD-1", "2026-01-01T00:00:00Z"), ("ORD-2", None), ("ORD-3", "2026-01-02T00:00:00Z")]
    raw = spark.createDataFrame(rows, "order_id string, order_timestamp string")
    latest = volume.latest_row(volume.daily_volume(raw)).collect()
    assert latest[0]["ingestion_date"] is None and latest[0]["daily_order_count"] == 1


def test_round_and_scale_bounds(spark, sf001):
    for r in jobs.round_and_scale(spark, sf001).collect():
        assert r["low_bound"] == r["moving_average_7d"] * Decimal("0.5")
        assert r["high_bound"] == r["moving_average_7d"] * Decimal("2.0")
        assert abs(r["raw_average"] - r["moving_average_7d"]) <= Decimal("0.005")


def test_gate_replay_matches_rebuilding_each_day(spark, odd):
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{odd}/raw_orders.parquet")
    replay = {r["run_date"]: r for r in volume.gate_replay(raw).collect()}
    days = sorted(replay)
    for day in days[:: max(1, len(days) // 12)] + days[-1:]:
        landed = raw.where(F.col("_ingestion_timestamp") < F.lit(str(day + dt.timedelta(days=1))).cast("timestamp_ntz"))
        latest = volume.latest_row(volume.daily_volume(landed)).collect()[0]
        got = replay[day]
        assert (got["ingestion_date"], got["daily_order_count"], got["moving_average_7d"]) == \
            (latest["ingestion_date"], latest["daily_order_count"], latest["moving_average_7d"])


def test_distinct_orders_approx_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    approx = {r[0]: r[1] for r in volume.distinct_orders_approx(raw).collect()}
    exact = {r[0]: r[1] for r in raw.groupBy(order_date("order_timestamp")).agg(F.countDistinct("order_id")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n
