"""Unnesting line items out of raw order rows and picking each item's current state.

Unnesting and field extraction are narrow (no shuffle): each raw row's JSON
array is parsed once with ``from_json`` and exploded in place.  Picking the
latest record per item is one shuffle on ``line_item_id``, over as many tasks as
the raw rows need, so that no task's memory grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordergate.functions.json_items import ITEM_FIELDS, items_as_text, price, whole_quantity
from ordergate.sources.tables import enough_tasks, spread_scan

# Columns of the current-state relation, in order.
CURRENT_COLUMNS = ("order_id", "order_timestamp") + ITEM_FIELDS

TEXT_FIELDS = tuple(f for f in ITEM_FIELDS if f not in ("unit_price", "quantity"))


def item_elements(raw: DataFrame, keep: tuple[str, ...] = ("event_id", "_ingestion_timestamp", "order_id", "order_timestamp"),
                  items: str = "line_items") -> DataFrame:
    """One row per element of each row's item array: ``keep`` columns, ``pos`` and ``item``.

    ``item`` is a struct of the twelve item fields as text.  An empty array gives
    no rows; repeated raw rows give repeated output rows.
    """
    # posexplode_outer with a filter on the position: a plain posexplode makes
    # Spark infer a size(...) > 0 filter that parses every item array twice.
    return raw.select(*keep, F.posexplode_outer(items_as_text(items)).alias("pos", "item")).where(F.col("pos").isNotNull())


def unnest_items(raw: DataFrame) -> DataFrame:
    """Position and ``line_item_id`` of every item, with the order's id and time."""
    return item_elements(raw).select(
        "event_id", "_ingestion_timestamp", "order_id", "order_timestamp",
        F.col("pos").alias("position"), F.col("item.line_item_id").alias("line_item_id"),
    )


def json_field_text(raw: DataFrame) -> DataFrame:
    """The twelve item keys of every element as text, exactly as sent."""
    return item_elements(raw, keep=("event_id", "_ingestion_timestamp")).select(
        "event_id", "_ingestion_timestamp", "pos", *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS]
    )


def typed_item_fields(item: str = "item") -> list:
    """Item fields with their stored types: text as sent, price decimal, quantity int."""
    cols = []
    for f in ITEM_FIELDS:
        c = F.col(f"{item}.{f}")
        if f == "unit_price":
            c = price(c)
        elif f == "quantity":
            c = whole_quantity(c)
        cols.append(c.alias(f))
    return cols


def extract_item_fields(raw: DataFrame) -> DataFrame:
    """Typed item fields of every element, with the row's event id and position."""
    return item_elements(raw, keep=("event_id", "order_id")).select(
        "event_id", F.col("pos").alias("position"), "order_id", *typed_item_fields()
    )


def typed_item_casts(raw: DataFrame) -> DataFrame:
    """Each distinct pair of price and quantity texts with its typed values.

    Distinct pairs are found first (a partial aggregate), so the casts run
    once per pair.  Bad text fails the job.
    """
    pairs = (
        item_elements(raw, keep=())
        .select(F.col("item.unit_price").alias("price_text"), F.col("item.quantity").alias("quantity_text"))
        .distinct()
    )
    return pairs.select("price_text", "quantity_text", price("price_text").alias("unit_price"),
                        whole_quantity("quantity_text").alias("quantity"))


def recency(ts: str = "order_timestamp") -> list:
    # Greatest order time as text (a null ranks above all), then latest load,
    # then greatest event id, then latest array position.
    return [F.col(ts).isNull().alias("_ts_null"), F.col(ts).alias("_ts"),
            F.col("_ingestion_timestamp").alias("_loaded"), F.col("event_id").alias("_event"),
            F.col("pos").alias("_pos")]


def latest_records_per_item(raw: DataFrame) -> DataFrame:
    """Per item id, the latest record's source row and the number of records."""
    best = elements_by_item(raw, *recency()).agg(F.max("w").alias("w"), F.count(F.lit(1)).alias("records"))
    return best.select(
        F.col("_id").alias("line_item_id"), F.col("w._event").alias("event_id"), F.col("w._loaded").alias("_ingestion_timestamp"),
        F.col("w._pos").alias("pos"), F.col("w._ts").alias("order_timestamp"), "records",
    )


def current_line_items(raw: DataFrame) -> DataFrame:
    """Current state of every line item: its latest record in the whole raw table.

    The winner per ``line_item_id`` is the greatest order time compared as text
    by code point (null above all), then latest load time, greatest event id and
    latest array position.  ``max`` over a struct whose leading fields are that
    ranking does this as one aggregate.  Records tied
    on the whole ranking come from repeated rows and are identical.  The key
    ignores ``order_id``, so an id reused under another order follows the winner.
    """
    return current_state(ranked_items(raw))


def elements_by_item(raw: DataFrame, *record: Column) -> GroupedData:
    """The ``record`` of every item element as the struct ``w``, grouped by the item's ``_id``.

    ``raw`` is a stored table or a selection of its rows; they are spread over tasks here.
    """
    elements = item_elements(spread_scan(raw)).select(F.col("item.line_item_id").alias("_id"), F.struct(*record).alias("w"))
    # An aggregate alone would use the session's number of tasks, however large the table.
    return elements.repartition(enough_tasks(raw), "_id").groupBy("_id")


def ranked_items(raw: DataFrame) -> DataFrame:
    """Latest record ``w`` (see ``ranked_record``) of every item ``_id``."""
    return elements_by_item(raw, *ranked_record()).agg(F.max("w").alias("w"))


def current_state(items: DataFrame) -> DataFrame:
    """The current-state relation from ``ranked_items``."""
    # The key itself rather than its copy in the record, so that a join by item needs no further shuffle.
    return items.select(*[F.col("_id").alias(c) if c == "line_item_id" else state for c, state in zip(CURRENT_COLUMNS, state_columns("w"))])


def ranked_record() -> list[Column]:
    """The fields of an item record, led by its recency, so ``max`` of their struct picks the latest.

    Over ``item_elements`` rows; the fields after the ranking are the order id
    and the typed item fields.
    """
    return [*recency(), F.col("order_id"), *typed_item_fields()]


def state_columns(record: str) -> list[Column]:
    """The current-state columns (``CURRENT_COLUMNS``) of a ``ranked_record`` struct column."""
    return [
        F.col(f"{record}.order_id").alias("order_id"), F.col(f"{record}._ts").alias("order_timestamp"),
        *[F.col(f"{record}.{f}").alias(f) for f in ITEM_FIELDS],
    ]
