"""Customers who return, by the month and channel of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.operators.sales import first_order_dates
from ordergate.operators.volume import ORDER_DATE_SQL

COHORT = ("cohort_month", "acquisition_channel")


def customer_cohorts(raw: DataFrame) -> DataFrame:
    """Customers and orders of each cohort by the months that lie between their first order and these.

    An order counts once, on the earliest date written on any of its rows, so
    re-sent orders are no returns.  Orders without a date, and rows without an
    order or a customer, are left out.  A customer's channel is that of the first
    loaded row of the orders on their first date.

    Orders are reduced to one row per customer and order before they meet the
    cohorts, and to one row per cohort, month and order before they are counted.
    """
    dates = first_order_dates(raw.where("order_id IS NOT NULL")).where("order_date IS NOT NULL")
    # Nulls would come first in a minimum, so flags put them last.
    loaded, channel = "_ingestion_timestamp", "acquisition_channel"
    rows = raw.where("customer_id IS NOT NULL").groupBy("order_id", "customer_id").agg(
        F.min(F.struct(F.isnull(loaded), loaded, F.isnull(channel), channel)).alias("source"))
    orders = rows.join(dates, "order_id")
    firsts = orders.groupBy("customer_id").agg(F.min(F.struct("order_date", "source")).alias("first")).select(
        "customer_id", F.trunc("first.order_date", "month").alias("cohort_month"), F.col("first.source.acquisition_channel").alias("acquisition_channel"))
    month = F.year("order_date") * 12 + F.month("order_date")
    later = (month - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    active = orders.select("customer_id", "order_id", "order_date").join(firsts, "customer_id").withColumn("months_later", later)
    customers = active.groupBy(*COHORT, "months_later", "customer_id").agg(F.lit(1).alias("one")) \
        .groupBy(*COHORT, "months_later").agg(F.count("one").alias("customers"), F.lit(0).cast("long").alias("orders"))
    placed = active.groupBy(*COHORT, "months_later", "order_id").agg(F.lit(1).alias("one")) \
        .groupBy(*COHORT, "months_later").agg(F.lit(0).cast("long").alias("customers"), F.count("one").alias("orders"))
    return customers.unionByName(placed).groupBy(*COHORT, "months_later").agg(F.sum("customers").alias("customers"), F.sum("orders").alias("orders"))


# Reference SQL (DuckDB); the tests compare with it.
CUSTOMER_COHORTS_SQL = f"""
WITH dates AS (
  SELECT order_id, min(TRY_{ORDER_DATE_SQL}) AS order_date FROM raw_orders GROUP BY order_id
), dated AS (
  SELECT customer_id, order_id, order_date, _ingestion_timestamp, acquisition_channel
  FROM raw_orders JOIN dates USING (order_id) WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
), firsts AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS cohort_month, acquisition_channel
  FROM dated
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, _ingestion_timestamp NULLS LAST, acquisition_channel NULLS LAST) = 1
)
SELECT cohort_month, f.acquisition_channel, CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_later,
  count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM dated JOIN firsts f USING (customer_id) GROUP BY ALL
"""
