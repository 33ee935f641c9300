"""Reports on fulfilment from the stored history of line items: backlog by day, and time spent per status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.times import calendar_date
from ordergate.operators.history import KEY, differs

PLACE = ("fulfillment_center", "item_status")


def days_in_force(history: DataFrame, last_day: str) -> DataFrame:
    """Days at whose end each item stands in a place: ``PLACE`` columns, ``first`` and ``until`` (not included).

    An item is in one place at a time.  Where versions overlap, which only a
    damaged history has, the one that started last counts; those are laid out by
    day to find it.  All others, however long they last, stay one row.
    """
    until = F.coalesce(calendar_date("valid_to"), F.date_add(F.to_date(F.lit(last_day)), 1))
    versions = history.select(KEY, *PLACE, "valid_from", "scd_id", calendar_date("valid_from").alias("first"), until.alias("until")).where("first < until")
    item = Window.partitionBy(KEY).orderBy("first", "valid_from", "scd_id")
    before, after = F.max("until").over(item.rowsBetween(Window.unboundedPreceding, -1)), F.lead("first").over(item)
    versions = versions.withColumn("alone", (F.coalesce(before, F.col("first")) <= F.col("first")) & (F.coalesce(after, F.col("until")) >= F.col("until")))
    by_day = (
        versions.where("NOT alone")
        .select(KEY, F.explode(F.sequence("first", F.date_sub("until", 1))).alias("first"), F.struct("valid_from", "scd_id", *PLACE).alias("v"))
        .groupBy(KEY, "first").agg(F.max("v").alias("v"))
        .select(*[F.col(f"v.{c}").alias(c) for c in PLACE], "first", F.date_add("first", 1).alias("until"))
    )
    return versions.where("alone").select(*PLACE, "first", "until").unionByName(by_day)


def daily_backlog(history: DataFrame) -> DataFrame:
    """Line items in each status at each fulfilment centre at the end of every day.

    ``backlog_date, fulfillment_center, item_status, items``, from the first
    version's day to the last day on which a version starts or ends.  A version
    counts on a day if it starts before the following midnight and doesn't end
    before it.

    Each stay adds one on its first day and takes one away after its last, so the
    work follows the number of versions, not of items times days.  Only the sums
    per place and day, which the calendar bounds, are laid out by day.
    """
    last = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if last is None:
        return history.select(F.lit(None).cast("date").alias("backlog_date"), *PLACE, F.lit(0).cast("bigint").alias("items")).limit(0)
    last_day = last.date().isoformat()
    step = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("change"))
    changes = days_in_force(history, last_day).select(*PLACE, F.inline(F.array(step("first", 1), step("until", -1)))).groupBy(*PLACE, "day").agg(F.sum("change").alias("change"))
    place = Window.partitionBy(*PLACE).orderBy("day")
    levels = changes.select(*PLACE, "day", F.sum("change").over(place).alias("items"), F.lead("day").over(place).alias("next"))
    days = F.sequence("day", F.date_sub("next", 1))
    return levels.where("items > 0").select(F.explode(days).alias("backlog_date"), *PLACE, "items")


def status_moves(history: DataFrame) -> DataFrame:
    """Each move of an item from one status to the next: ``from_status, to_status, micros``.

    A stay in a status runs over all versions in a row that have it, whatever else
    changes, and lasts until the next status begins.  An item's last stay is no move.
    """
    item = Window.partitionBy(KEY).orderBy("valid_from", "scd_id")
    begins = F.row_number().over(item).eqNullSafe(1) | differs(F.col("item_status"), F.lag("item_status").over(item))
    stays = history.select(KEY, "scd_id", "valid_from", "item_status", begins.alias("begins")).where("begins")
    lasted = F.expr("timestampdiff(MICROSECOND, valid_from, next)")
    return stays.select(F.col("item_status").alias("from_status"), F.lead("item_status").over(item).alias("to_status"), "valid_from",
                        F.lead("valid_from").over(item).alias("next")).where("next IS NOT NULL").select("from_status", "to_status", lasted.alias("micros"))


def exact_percentiles(values: DataFrame, keys: tuple[str, ...], value: str, shares: dict[str, float], width: int) -> DataFrame:
    """``keys``, ``n``, and for each of ``shares`` the value at rank ``1 + share * (n - 1)``, interpolated.

    No group is sorted in one place.  Values are counted in steps of ``width``;
    the running counts tell in which steps the ranks lie, and only the values of
    those steps are put in order.
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor(F.col(value) / width))
    group = Window.partitionBy(*keys)
    upto = Window.partitionBy(*keys).orderBy("step")
    steps = counted.groupBy(*keys, "step").agg(F.sum("n").alias("n"))
    steps = steps.select(*keys, "step", (F.sum("n").over(upto) - F.col("n")).alias("before"), F.sum("n").over(upto).alias("upto"), F.sum("n").over(group).alias("total"))

    def rank(share: float, up: bool) -> Column:
        exact = F.lit(share) * (F.col("total") - 1)
        return (F.ceil(exact) if up else F.floor(exact)) + 1

    ranks = {(name, up): rank(share, up) for name, share in shares.items() for up in (False, True)}
    holds = F.lit(False)
    for r in ranks.values():
        holds = holds | ((F.col("before") < r) & (F.col("upto") >= r))
    s = steps.where(holds).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("step").alias("_step"), "before", "total")
    same = F.col("step") == F.col("_step")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    order = Window.partitionBy(*keys, "step").orderBy(value)
    placed = counted.join(s, same).withColumn("upto", F.col("before") + F.sum("n").over(order))
    at = lambda r: F.min(F.when(F.col("upto") >= r, F.col(value)))
    found = placed.groupBy(*keys).agg(F.first("total").alias("total"), *[at(r).alias(f"{name}_{int(up)}") for (name, up), r in ranks.items()])
    part = lambda share: F.lit(share) * (F.col("total") - 1) - F.floor(F.lit(share) * (F.col("total") - 1))
    return found.select(*keys, F.col("total").alias("n"), *[
        (F.col(f"{name}_0") + part(share) * (F.col(f"{name}_1") - F.col(f"{name}_0"))).alias(name) for name, share in shares.items()])


HOUR = 3_600_000_000


def status_lead_times(history: DataFrame) -> DataFrame:
    """How long items stay in a status before the next one.

    ``from_status, to_status, moves, mean_hours, median_hours, p90_hours``; the
    percentiles are exact.
    """
    moves = status_moves(history)
    keys = ("from_status", "to_status")
    middle = exact_percentiles(moves, keys, "micros", {"median": 0.5, "p90": 0.9}, HOUR).withColumnsRenamed({k: f"_{k}" for k in keys})
    mean = moves.groupBy(*keys).agg(F.avg(F.col("micros") / HOUR).alias("mean_hours"))
    same = F.col("from_status").eqNullSafe(F.col("_from_status")) & F.col("to_status").eqNullSafe(F.col("_to_status"))
    return mean.join(middle, same).select(*keys, F.col("n").alias("moves"), "mean_hours",
                                          (F.col("median") / HOUR).alias("median_hours"), (F.col("p90") / HOUR).alias("p90_hours"))


# Reference SQL (DuckDB) for the fulfilment reports; the tests compare with it.
DAILY_BACKLOG_SQL = """
WITH days AS (
  SELECT unnest(generate_series(CAST(min(valid_from) AS DATE), CAST(greatest(max(valid_from), max(valid_to)) AS DATE), INTERVAL 1 DAY)) AS midnight
  FROM line_item_history
), standing AS (
  SELECT CAST(midnight AS DATE) AS backlog_date, fulfillment_center, item_status
  FROM days JOIN line_item_history ON valid_from < midnight + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= midnight + INTERVAL 1 DAY)
  QUALIFY row_number() OVER (PARTITION BY midnight, line_item_id ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT backlog_date, fulfillment_center, item_status, count(*) AS items FROM standing GROUP BY ALL
"""

STATUS_LEAD_TIMES_SQL = """
WITH v AS (
  SELECT *, lag(item_status) OVER w AS before, row_number() OVER w AS place
  FROM line_item_history WINDOW w AS (PARTITION BY line_item_id ORDER BY valid_from, scd_id)
), moves AS (
  SELECT item_status AS from_status, lead(item_status) OVER w AS to_status,
    date_diff('microsecond', valid_from, lead(valid_from) OVER w) / 3.6e9 AS hours
  FROM v WHERE place = 1 OR item_status IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY line_item_id ORDER BY valid_from, scd_id)
)
SELECT from_status, to_status, count(*) AS moves, avg(hours) AS mean_hours,
  quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM moves WHERE hours IS NOT NULL GROUP BY ALL
"""
