"""Repair of a damaged type-2 history: one version of each item at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergate.operators.history import KEY


def repair_history(history: DataFrame) -> DataFrame:
    """``history`` with its mended ``valid_to`` and an ``action`` for each version.

    * ``quarantined``: the version never was valid, as it ends when it starts or
      before, or another one of the item starts at the same time and has a greater
      ``scd_id``.  Its ``valid_to`` stays as stored.
    * ``closed``: it lasted into the item's next version and now ends where that starts.
    * ``kept``: unchanged.  Gaps between versions stay gaps.

    Kept and closed rows are the repaired history; repairing it again changes
    nothing.  One window over each item's versions does it all: the next later
    start tells both whether a version is the last of its start and where it ends.
    """
    sound = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    versions = Window.partitionBy(KEY, "_sound").orderBy("valid_from", "scd_id")
    judged = history.withColumn("_sound", sound).withColumn("_next", F.lead("valid_from").over(versions))
    gone = ~F.col("_sound") | F.col("_next").eqNullSafe(F.col("valid_from"))
    late = F.col("_next").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next")))
    return judged.withColumn("action", F.when(gone, "quarantined").when(late, "closed").otherwise("kept")).withColumn(
        "valid_to", F.when(F.col("action") == "closed", F.col("_next")).otherwise(F.col("valid_to"))).drop("_sound", "_next")


# Reference SQL (DuckDB); the tests compare with it.
REPAIR_HISTORY_SQL = """
WITH sound AS (
  SELECT * FROM line_item_history WHERE valid_to IS NULL OR valid_to > valid_from
  QUALIFY row_number() OVER (PARTITION BY line_item_id, valid_from ORDER BY scd_id DESC) = 1
), mended AS (
  SELECT scd_id, lead(valid_from) OVER (PARTITION BY line_item_id ORDER BY valid_from) AS next FROM sound
)
SELECT h.scd_id, line_item_id, valid_from,
  CASE WHEN next IS NOT NULL AND (valid_to IS NULL OR valid_to > next) THEN next ELSE valid_to END AS valid_to,
  CASE WHEN m.scd_id IS NULL THEN 'quarantined' WHEN next IS NOT NULL AND (valid_to IS NULL OR valid_to > next) THEN 'closed' ELSE 'kept' END AS action
FROM line_item_history h LEFT JOIN mended m USING (scd_id)
"""
