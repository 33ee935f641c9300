"""Daily order volume, its trailing average and the volume circuit breaker.

The series has one row per order date that has rows; dates with no orders have
no row, so "seven-day" means seven rows.  The aggregate runs as a partial and a
final hash aggregate; the trailing window then sees one row per date, a set
bounded by the calendar, not by the data, so its single-partition sort stays
small at any scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.times import calendar_date, order_date, order_date_or_null

VOLUME_COLUMNS = ("ingestion_date", "daily_order_count", "moving_average_7d")

# Band of the circuit breaker: a count strictly below LOW or strictly above HIGH
# times the rounded trailing average trips it.
LOW = Decimal("0.5")
HIGH = Decimal("2.0")
WINDOW_ROWS = 7


def daily_counts(raw: DataFrame, ts: str = "order_timestamp", key: str = "order_id",
                 date_col: str = "order_date", count_col: str = "order_count", strict: bool = True) -> DataFrame:
    """Rows with a non-null ``key`` per date of the order-time text ``ts``.

    Repeated rows and re-sent orders count each time.  A null time gives one
    null-date row.  With ``strict``, text that is not a timestamp fails the
    job; otherwise it counts on the null-date row.
    """
    day = order_date(ts) if strict else order_date_or_null(ts)
    return (
        raw.select(day.alias(date_col), F.col(key))
        .groupBy(date_col)
        .agg(F.count(key).alias(count_col))
    )


def trailing_window(order_col: str, rows: int = WINDOW_ROWS, partition: list[str] | None = None):
    """Current row and the ``rows - 1`` rows before it, ascending, nulls last."""
    w = Window.orderBy(F.col(order_col).asc_nulls_last())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col(order_col).asc_nulls_last())
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def moving_average(series: DataFrame, order_col: str, value_col: str, out_col: str,
                   rows: int = WINDOW_ROWS, partition: list[str] | None = None) -> DataFrame:
    """Unrounded mean of ``value_col`` over the current and previous rows (double)."""
    return series.withColumn(out_col, F.avg(F.col(value_col).cast("double")).over(trailing_window(order_col, rows, partition)))


def with_rounded_average(series: DataFrame, order_col: str, value_col: str, out_col: str,
                         rows: int = WINDOW_ROWS, partition: list[str] | None = None) -> DataFrame:
    """Trailing mean in exact decimals, rounded to 2 places half away from zero.

    The mean is the window's exact sum divided by its row count; ``round`` (not
    ``bround``) rounds halves away from zero.  The result is ``decimal(23,2)``.
    """
    w = trailing_window(order_col, rows, partition)
    exact = F.sum(F.col(value_col).cast("decimal(20,0)")).over(w) / F.count(F.lit(1)).over(w).cast("decimal(20,0)")
    return series.withColumn(out_col, F.round(exact, 2).cast("decimal(23,2)"))


def daily_volume(raw: DataFrame, ts: str = "order_timestamp", key: str = "order_id", strict: bool = True) -> DataFrame:
    """Daily volume series: ``ingestion_date``, ``daily_order_count``, ``moving_average_7d``.

    ``ingestion_date`` is the date written in the order time (not the load time).
    """
    counts = daily_counts(raw, ts, key, "ingestion_date", "daily_order_count", strict)
    return with_rounded_average(counts, "ingestion_date", "daily_order_count", "moving_average_7d")


def load_volume(raw: DataFrame, ts: str = "_ingestion_timestamp") -> DataFrame:
    """Rows loaded per load date with an unrounded seven-row trailing mean."""
    counts = raw.groupBy(calendar_date(ts).alias("load_date")).agg(F.count(F.lit(1)).alias("load_row_count"))
    return moving_average(counts, "load_date", "load_row_count", "trailing_mean_7")


def out_of_band(count: str = "daily_order_count", average: str = "moving_average_7d",
                low: Decimal = LOW, high: Decimal = HIGH):
    """True when ``count`` is strictly outside ``[low * average, high * average]``."""
    avg = F.col(average)
    return (F.col(count) < avg * F.lit(low)) | (F.col(count) > avg * F.lit(high))


def latest_row(series: DataFrame, order_col: str = "ingestion_date") -> DataFrame:
    """The row with the greatest ``order_col``; a null value ranks as the latest."""
    return series.orderBy(F.col(order_col).desc_nulls_first()).limit(1)


def volume_band_filter(series: DataFrame, low: Decimal = LOW, high: Decimal = HIGH) -> DataFrame:
    """Rows of the series whose count lies strictly outside the band."""
    return series.where(out_of_band(low=low, high=high))


def volume_gate(series: DataFrame, low: Decimal = LOW, high: Decimal = HIGH) -> DataFrame:
    """Circuit breaker: the latest row when it is out of band, else no rows.

    Only the latest row is judged; the filter runs after the top-1, which keeps
    the answer (filtering first would judge older days).
    """
    return volume_band_filter(latest_row(series), low, high)


class VolumeAlarm(RuntimeError):
    """Raised when the latest day's volume is outside the band."""


def assert_volume_stable(series: DataFrame, low: Decimal = LOW, high: Decimal = HIGH) -> None:
    """Fail the run when the circuit breaker returns a row."""
    tripped = volume_gate(series, low, high).collect()
    if tripped:
        row = tripped[0]
        raise VolumeAlarm(
            f"volume out of band on {row['ingestion_date']}: {row['daily_order_count']} orders "
            f"against a trailing average of {row['moving_average_7d']}"
        )


def rounding_report(series: DataFrame) -> DataFrame:
    """The exact trailing mean at scale 6 beside the rounded one and the band edges."""
    w = trailing_window("ingestion_date")
    exact = F.sum(F.col("daily_order_count").cast("decimal(20,0)")).over(w) / F.count(F.lit(1)).over(w).cast("decimal(20,0)")
    avg = F.col("moving_average_7d")
    return series.select(
        "ingestion_date",
        F.round(exact, 6).cast("decimal(26,6)").alias("raw_average"),
        avg,
        (avg * F.lit(LOW)).cast("decimal(25,3)").alias("low_bound"),
        (avg * F.lit(HIGH)).cast("decimal(25,3)").alias("high_bound"),
    )


def late_arrivals(raw: DataFrame, ts: str = "order_timestamp", loaded: str = "_ingestion_timestamp") -> DataFrame:
    """Per order date: all rows, rows loaded on a later day, and the largest lag in days."""
    d = order_date(ts)
    lag = F.datediff(calendar_date(loaded), d)
    late = d.isNotNull() & (lag > 0)
    return (
        raw.select(d.alias("order_date"), F.when(late, lag).alias("lag"))
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count("lag").alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def distinct_orders_approx(raw: DataFrame, ts: str = "order_timestamp", key: str = "order_id",
                           lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct orders per order date from mergeable HLL sketches.

    ``hll_sketch_agg`` keeps small sets exactly and switches to an HLL with
    2^lg_config_k buckets (relative standard error about 0.8% at 14) as they
    grow, so every date's estimate stays well within a few percent.  Sketches
    are built map-side and merged after the shuffle; memory per date is fixed.
    """
    return (
        raw.select(order_date(ts).alias("order_date"), F.col(key))
        .groupBy("order_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double").alias("approx_distinct_orders"))
    )


def gate_replay(raw: DataFrame, ts: str = "order_timestamp", loaded: str = "_ingestion_timestamp",
                key: str = "order_id", low: Decimal = LOW, high: Decimal = HIGH) -> DataFrame:
    """The verdict the circuit breaker would have given at the end of each load day.

    Rather than rebuilding the series once per day, the raw table is reduced
    to counts per (order date, load date), a grid bounded by the calendar.  A
    running sum per order date over the load days gives every day's series at
    once; the trailing mean and the latest row are then windows partitioned by
    run day.  No join on an inequality and no per-day driver loop.  Needs the
    session's checkpoint folder (``spark.checkpoint.dir``).
    """
    cells = (
        raw.select(order_date(ts).alias("d"), calendar_date(loaded).alias("run_date"), F.col(key))
        .groupBy("d", "run_date")
        .agg(F.count(key).alias("n"))
    )
    # The grid feeds four branches below.  It is bounded by the calendar, so it
    # is written once to the session's checkpoint folder: the raw table is
    # scanned once, and a lost executor recomputes nothing from the raw scan.
    cells = cells.checkpoint()
    run_days = cells.select("run_date").distinct()
    # One scalar, the last load day, bounds every order date's span of run days.
    last_day = cells.agg(F.max("run_date")).first()[0]
    if last_day is None:
        last_day_col = F.lit(None).cast("date")
    else:
        last_day_col = F.to_date(F.lit(last_day.isoformat()))
    # Every (order date, run day) from the order date's first load to the last load day.
    spans = (
        cells.groupBy("d").agg(F.min("run_date").alias("first"))
        .select("d", F.explode(F.sequence("first", last_day_col)).alias("run_date"))
    )
    # The null order date is a real series row, so the join is null-safe on it.
    c = cells.select(F.col("d").alias("c_d"), F.col("run_date").alias("c_run"), "n")
    per_day = (
        spans.join(c, spans["d"].eqNullSafe(c["c_d"]) & (spans["run_date"] == c["c_run"]), "left")
        .drop("c_d", "c_run")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("cum", F.sum("n").over(Window.partitionBy("d").orderBy("run_date")))
        .join(run_days, "run_date", "left_semi")
        .select("run_date", F.col("d").alias("ingestion_date"), F.col("cum").alias("daily_order_count"))
    )
    series = with_rounded_average(per_day, "ingestion_date", "daily_order_count", "moving_average_7d",
                                  partition=["run_date"])
    pick = Window.partitionBy("run_date").orderBy(F.col("ingestion_date").desc_nulls_first())
    return (
        series.withColumn("rk", F.row_number().over(pick))
        .where("rk = 1")
        .select("run_date", "ingestion_date", "daily_order_count", "moving_average_7d",
                out_of_band(low=low, high=high).alias("out_of_band"))
    )


# Reference SQL (DuckDB, tables as views by name) stating what the volume
# queries return; the tests compare the operators with it.
ORDER_DATE_SQL = "CAST(substr(replace(order_timestamp, ' ', 'T'), 1, 10) AS DATE)"

DAILY_ORDER_COUNTS_SQL = f"""
SELECT {ORDER_DATE_SQL} AS order_date, count(order_id) AS order_count
FROM raw_orders GROUP BY 1
"""

DAILY_VOLUME_SQL = f"""
WITH c AS (
  SELECT {ORDER_DATE_SQL} AS ingestion_date, count(order_id) AS daily_order_count
  FROM raw_orders GROUP BY 1
)
SELECT ingestion_date, daily_order_count,
  CAST(round(avg(CAST(daily_order_count AS DECIMAL(20,0))) OVER (
    ORDER BY ingestion_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS DECIMAL(23,2))
    AS moving_average_7d
FROM c
"""

LOAD_VOLUME_SQL = """
WITH c AS (
  SELECT CAST(_ingestion_timestamp AS DATE) AS load_date, count(*) AS load_row_count
  FROM raw_orders GROUP BY 1
)
SELECT load_date, load_row_count,
  avg(load_row_count) OVER (ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_mean_7
FROM c
"""

LATEST_VOLUME_DAY_SQL = f"""
SELECT * FROM ({DAILY_VOLUME_SQL}) v ORDER BY ingestion_date DESC NULLS FIRST LIMIT 1
"""

VOLUME_GATE_SQL = f"""
SELECT * FROM ({LATEST_VOLUME_DAY_SQL}) l
WHERE daily_order_count < moving_average_7d * 0.5 OR daily_order_count > moving_average_7d * 2.0
"""

VOLUME_ANOMALY_DAYS_SQL = f"""
SELECT * FROM ({DAILY_VOLUME_SQL}) v
WHERE daily_order_count < moving_average_7d * 0.5 OR daily_order_count > moving_average_7d * 2.0
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT {ORDER_DATE_SQL} AS order_date, CAST(_ingestion_timestamp AS DATE) AS load_date FROM raw_orders
)
SELECT order_date, count(*) AS total_rows,
  count(*) FILTER (WHERE load_date > order_date) AS late_rows,
  CAST(max(date_diff('day', order_date, load_date)) FILTER (WHERE load_date > order_date) AS INTEGER) AS max_lag_days
FROM r GROUP BY order_date
"""

ORDER_TIME_DATES_SQL = f"""
SELECT DISTINCT order_timestamp, {ORDER_DATE_SQL} AS order_date
FROM raw_orders WHERE order_timestamp IS NOT NULL
"""
