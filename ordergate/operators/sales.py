"""Sales by the day on which an order was first placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.functions.times import order_date_or_null
from ordergate.operators.shred import current_line_items
from ordergate.operators.volume import ORDER_DATE_SQL

GROUP = ("order_date", "category", "item_status")


def first_order_dates(raw: DataFrame) -> DataFrame:
    """``order_id`` and the earliest date written in any of its order times; null if none is a timestamp."""
    return raw.groupBy("order_id").agg(F.min(order_date_or_null("order_timestamp")).alias("order_date"))


def daily_sales(raw: DataFrame) -> DataFrame:
    """Items, orders, units and value sold, by first order date, category and current status.

    Each line item counts once, in its latest state, so orders sent again and
    repeated rows change nothing, and a fresh order time moves no sale.  A missing
    price or quantity adds nothing.  The value is summed exactly and rounded to
    cents at the end; a price of 10^17 or more fails the job.

    The sums are taken per order first, so counting distinct orders needs no
    second pass over the items, and a busy day is spread over many tasks.
    """
    value = F.col("unit_price").cast("decimal(27,10)") * F.col("quantity").cast("decimal(10,0)")
    items = current_line_items(raw).join(first_order_dates(raw), "order_id", "left")
    per_order = items.groupBy(*GROUP, "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("quantity").alias("units"), F.sum(value).alias("value"))
    return per_order.groupBy(*GROUP).agg(
        F.sum("items").alias("items"), F.count("order_id").alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.round(F.coalesce(F.sum("value"), F.lit(0)), 2).cast("decimal(38,2)").alias("sales_value"))


# Reference SQL (DuckDB); the tests compare with it.
DAILY_SALES_SQL = f"""
WITH records AS (
  SELECT event_id, order_id, order_timestamp, _ingestion_timestamp, items.pos, items.item
  FROM raw_orders, (SELECT unnest(CAST(CAST(line_items AS JSON) AS JSON[])) AS item, generate_subscripts(CAST(CAST(line_items AS JSON) AS JSON[]), 1) AS pos) items
), current AS (
  SELECT order_id, item->>'category' AS category, item->>'item_status' AS item_status,
    CAST(item->>'unit_price' AS DECIMAL(28,10)) AS unit_price, CAST(CAST(item->>'quantity' AS DOUBLE) AS INT) AS quantity
  FROM records
  QUALIFY row_number() OVER (PARTITION BY item->>'line_item_id'
    ORDER BY order_timestamp DESC NULLS FIRST, _ingestion_timestamp DESC, event_id DESC, pos DESC) = 1
), dates AS (
  SELECT order_id, min(TRY_{ORDER_DATE_SQL}) AS order_date FROM raw_orders GROUP BY order_id
)
SELECT order_date, category, item_status, count(*) AS items, count(DISTINCT order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
  CAST(round(coalesce(sum(unit_price * quantity), 0), 2) AS DECIMAL(38,2)) AS sales_value
FROM current LEFT JOIN dates USING (order_id) GROUP BY ALL
"""
