"""Type-2 history of line items: open, change-detect, close and merge versions.

A version is valid over ``[valid_from, valid_to)``; ``valid_to`` null marks the
open version.  Validity is run time, not order time.  The merge is a pure
function of (history, source, run time): it returns the whole new history,
which the caller writes as a complete new table before publishing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.times import calendar_date
from ordergate.operators.shred import CURRENT_COLUMNS, item_elements, ranked_record, state_columns
from ordergate.sources.tables import enough_tasks, spread_scan

KEY = "line_item_id"
# Columns whose change opens a new version, with the short names used in flags.
TRACKED = (
    ("item_status", "status"),
    ("shipping_carrier", "carrier"),
    ("fulfillment_center", "fulfillment_center"),
    ("return_reason", "return_reason"),
)
HISTORY_COLUMNS = CURRENT_COLUMNS + ("scd_id", "updated_at", "valid_from", "valid_to")


def run_time(at: str) -> Column:
    """A run time given as ISO text, as a zoneless timestamp literal."""
    return F.lit(at).cast("timestamp_ntz")


def version_id(key: Column, at: Column) -> Column:
    """Deterministic version id: md5 of the key and the run time."""
    return F.md5(F.concat_ws("|", key, at.cast("string")))


def differs(a: Column, b: Column) -> Column:
    """Null-safe difference: null differs from a value, two nulls are equal."""
    return ~a.eqNullSafe(b)


def open_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull())


def open_history_versions(history: DataFrame) -> DataFrame:
    """Open version of every item with its tracked values and start time."""
    return open_versions(history).select(
        KEY, *[c for c, _ in TRACKED], F.col("valid_from").alias("state_started_at")
    )


def _new_version(cols: dict[str, Column], at: Column) -> list[Column]:
    return [cols[c].alias(c) for c in CURRENT_COLUMNS] + [
        version_id(cols[KEY], at).alias("scd_id"), at.alias("updated_at"), at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    ]


def initial_history(source: DataFrame, at: str) -> DataFrame:
    """First run: every source row opens one version at ``at``."""
    t = run_time(at)
    return source.where(F.col(KEY).isNotNull()).select(*_new_version({c: F.col(c) for c in CURRENT_COLUMNS}, t))


def new_keys(source: DataFrame, history: DataFrame) -> DataFrame:
    """Source keys without an open version, returning keys included."""
    return source.select(KEY).join(open_versions(history).select(KEY), KEY, "left_anti")


def changes(source: DataFrame, history: DataFrame) -> DataFrame:
    """Keys whose tracked values differ from an open version, with per-column flags.

    A damaged history may hold several open versions of an item; a flag is then
    true when any of them differs in that column.
    """
    s = source.select(KEY, *[F.col(c).alias(f"s_{c}") for c, _ in TRACKED])
    o = open_versions(history).select(KEY, *[F.col(c).alias(f"o_{c}") for c, _ in TRACKED])
    flags = [differs(F.col(f"s_{c}"), F.col(f"o_{c}")).alias(f"{short}_changed") for c, short in TRACKED]
    j = s.join(o, KEY).select(KEY, *flags)
    differing = j.where(" OR ".join(f"{short}_changed" for _, short in TRACKED))
    return differing.groupBy(KEY).agg(*[F.bool_or(f"{short}_changed").alias(f"{short}_changed") for _, short in TRACKED])


def hard_deletes(source: DataFrame, history: DataFrame) -> DataFrame:
    """Open versions whose key is absent from the (full) source."""
    return open_versions(history).select(KEY, "valid_from").join(source.select(KEY), KEY, "left_anti")


def latest_per_key(rows: DataFrame, key: str, ranking: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``ranking`` (compared in order).

    ``max`` over a struct led by the ranking columns is one aggregate with a
    map-side partial step, so a hot key is reduced before the shuffle.
    """
    others = [c for c in rows.columns if c != key and c not in ranking]
    best = rows.groupBy(key).agg(F.max(F.struct(*ranking, *others)).alias("_w"))
    return best.select(key, *[F.col(f"_w.{c}").alias(c) for c in ranking + others])


def merge_history(history: DataFrame, source: DataFrame, at: str, invalidate_hard_deletes: bool = True,
                  columns: tuple[str, ...] = CURRENT_COLUMNS, key: str = KEY,
                  tracked: tuple[str, ...] = tuple(c for c, _ in TRACKED), tasks: int | None = None) -> DataFrame:
    """One type-2 run of ``source`` (the full current state) into ``history`` at ``at``.

    One full outer join of open versions and source rows on the key decides
    everything: a source key without an open version opens one; a tracked
    difference closes the open version at ``at`` and opens a new one; an open
    key absent from the source is closed (when ``invalidate_hard_deletes``).
    Closed versions and unchanged open versions pass through untouched, so a
    rerun with the same source and ``at`` changes nothing.  Each joined row
    emits one or two output rows through ``inline`` -- no second join.  Of an
    item's several open versions, as a damaged history may hold, each differing
    one is closed and the first opens the one new version.
    ``columns`` are the source columns a version carries; ``tracked`` the ones
    whose change opens a version.  ``tasks`` is the number of tasks that share the
    open versions (default: the session's), which should follow the history's rows.
    """
    t = run_time(at)
    cols = list(columns) + ["scd_id", "updated_at", "valid_from", "valid_to"]
    closed = history.where(F.col("valid_to").isNotNull()).select(*cols)
    # The windows share the join's partitioning, so they add no shuffle.  All of an item's open
    # versions have the source's state exactly when their least and greatest state do.
    item = Window.partitionBy(key)
    state = F.struct(*tracked)
    opened = open_versions(history)
    o = (opened if tasks is None else opened.repartition(tasks, key)).select(
        *[F.col(c).alias(f"o_{c}") for c in cols], F.min(state).over(item).alias("_least"), F.max(state).over(item).alias("_greatest"),
        (F.row_number().over(item.orderBy("valid_from", "scd_id")) == 1).alias("_first"))
    s = source.where(F.col(key).isNotNull()).select(*[F.col(c).alias(f"s_{c}") for c in columns])
    j = o.join(s, F.col(f"o_{key}") == F.col(f"s_{key}"), "full_outer")

    has_open = F.col(f"o_{key}").isNotNull()
    has_src = F.col(f"s_{key}").isNotNull()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | differs(F.col(f"o_{c}"), F.col(f"s_{c}"))
    close_open = has_open & ((~has_src & F.lit(invalidate_hard_deletes)) | (has_src & changed))
    now = F.struct(*[F.col(f"s_{c}").alias(c) for c in tracked])
    open_new = has_src & (~has_open | (F.col("_first") & (differs(F.col("_least"), now) | differs(F.col("_greatest"), now))))

    kept = F.struct(*[F.col(f"o_{c}").alias(c) for c in cols if c != "valid_to"],
                    F.when(close_open, t).otherwise(F.col("o_valid_to")).alias("valid_to"))
    fresh = F.struct(*[F.col(f"s_{c}").alias(c) for c in columns],
                     version_id(F.col(f"s_{key}"), t).alias("scd_id"), t.alias("updated_at"),
                     t.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    rows = j.select(F.inline(F.filter(
        F.array(F.when(has_open, kept), F.when(open_new, fresh)), lambda x: x.isNotNull()
    )))
    return closed.unionByName(rows.select(*cols))


def history_by_load_day(raw: DataFrame, loaded: str = "_ingestion_timestamp") -> DataFrame:
    """Type-2 history as a nightly run after every load day would have built it.

    The run after load day ``D`` starts at midnight ending ``D`` and sees every
    raw row loaded on or before ``D``.  Its source is each item's latest record
    among those rows (as in ``shred.current_line_items``); it opens a version
    when an item is new or a tracked value differs from the open version.  The
    raw table only grows, so no item leaves the source and nothing is closed
    except by a newer version.

    Rather than one merge per day, records are reduced to the latest per
    (item, load day), and a running ``max`` over each item's load days gives its
    state after every run.  One shuffle by item serves both, over as many tasks as
    the raw rows need.  A version starts
    wherever the tracked values change from the previous run and ends where
    the next one starts.  Rows without a load time belong to no run.
    """
    day = calendar_date(loaded)
    per_day = (
        item_elements(spread_scan(raw))
        .where(F.col("item.line_item_id").isNotNull() & F.col(loaded).isNotNull())
        .select(F.col("item.line_item_id").alias("_key"), day.alias("_day"), F.struct(*ranked_record()).alias("_w"))
        .repartition(enough_tasks(raw), "_key")
        .groupBy("_key", "_day").agg(F.max("_w").alias("_w"))
    )
    runs = Window.partitionBy("_key").orderBy("_day")
    state = per_day.select(
        "_key", "_day", F.max("_w").over(runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_s")
    ).select("_key", "_day", *state_columns("_s"))
    tracked = [c for c, _ in TRACKED]
    # Every window is partitioned by the same column, so one shuffle serves all.
    before = Window.partitionBy("_key").orderBy("_day")
    first = F.lag("_day").over(before).isNull()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | differs(F.col(c), F.lag(c).over(before))
    at = F.date_add(F.col("_day"), 1).cast("timestamp_ntz")
    opened = (
        state.select("_key", *CURRENT_COLUMNS, at.alias("_at"), (first | changed).alias("_opens"))
        .where(F.col("_opens"))
        .drop("_opens")
    )
    versions = Window.partitionBy("_key").orderBy("_at")
    return opened.select(
        *CURRENT_COLUMNS, version_id(F.col(KEY), F.col("_at")).alias("scd_id"),
        F.col("_at").alias("updated_at"), F.col("_at").alias("valid_from"),
        F.lead("_at").over(versions).alias("valid_to"),
    )


def initial_versions(source: DataFrame, at: str, columns: tuple[str, ...], key: str = KEY) -> DataFrame:
    """First run over any source: every row opens one version at ``at``."""
    t = run_time(at)
    return source.where(F.col(key).isNotNull()).select(
        *columns, version_id(F.col(key), t).alias("scd_id"), t.alias("updated_at"), t.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def history_integrity(history: DataFrame) -> DataFrame:
    """Items whose history breaks type-2 rules: several open, overlapping or inverted versions.

    Overlapping pairs are counted without forming pairs.  Among an item's
    non-empty intervals, two do not overlap exactly when one ends at or before
    the other starts, so ``overlaps = n(n-1)/2 - #{(i, j): end_i <= start_j}``.
    The second term is a running count of ends met in a sweep of starts and
    ends ordered by time (ends first on ties): a window partitioned by item,
    linear in the item's versions.
    """
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    events = history.where(nonempty).select(
        KEY,
        F.explode(F.array(
            F.struct(F.col("valid_from").alias("t"), F.lit(1).alias("kind")),
            F.struct(F.col("valid_to").alias("t"), F.lit(0).alias("kind")),
        )).alias("e"),
    ).select(KEY, "e.t", "e.kind").where(F.col("t").isNotNull())
    sweep = Window.partitionBy(KEY).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    disjoint = (
        events.withColumn("ends_before", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(sweep))
        .groupBy(KEY)
        .agg(F.sum(F.when(F.col("kind") == 1, F.col("ends_before")).otherwise(0)).alias("disjoint"),
             F.sum("kind").alias("n"))
    )
    stats = history.groupBy(KEY).agg(
        F.count(F.when(F.col("valid_to").isNull(), 1)).alias("open_versions"),
        F.count(F.when(F.col("valid_to") < F.col("valid_from"), 1)).alias("inverted_versions"),
    )
    pairs = (F.col("n") * (F.col("n") - 1) / 2).cast("bigint") - F.col("disjoint")
    out = stats.join(disjoint, KEY, "left").select(
        KEY, "open_versions", F.coalesce(pairs, F.lit(0)).cast("bigint").alias("overlapping_pairs"),
        "inverted_versions",
    )
    return out.where("open_versions > 1 OR overlapping_pairs > 0 OR inverted_versions > 0")


# Reference SQL (DuckDB) for the history checks; the tests compare with it.
OPEN_HISTORY_VERSIONS_SQL = """
SELECT line_item_id, item_status, shipping_carrier, fulfillment_center, return_reason,
  valid_from AS state_started_at
FROM line_item_history WHERE valid_to IS NULL
"""

HISTORY_INTEGRITY_SQL = """
WITH s AS (
  SELECT line_item_id,
    count(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
    count(*) FILTER (WHERE valid_to < valid_from) AS inverted_versions
  FROM line_item_history GROUP BY line_item_id
), iv AS (
  SELECT row_number() OVER () AS rid, line_item_id, valid_from, valid_to FROM line_item_history
  WHERE valid_to IS NULL OR valid_to > valid_from
), p AS (
  SELECT a.line_item_id, count(*) AS overlapping_pairs
  FROM iv a JOIN iv b ON a.line_item_id = b.line_item_id AND a.rid < b.rid
   AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31')
   AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
  GROUP BY a.line_item_id
)
SELECT s.line_item_id, open_versions, coalesce(overlapping_pairs, 0) AS overlapping_pairs, inverted_versions
FROM s LEFT JOIN p USING (line_item_id)
WHERE open_versions > 1 OR coalesce(overlapping_pairs, 0) > 0 OR inverted_versions > 0
"""
