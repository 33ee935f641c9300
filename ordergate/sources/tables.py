"""Table access: scans, the landing table, appends and whole-table replacement.

Input tables are Parquet folders, whose path is always an argument.  Tables that
jobs write are Spark's own, in a database of its catalog (see ``Warehouse``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns every landing table starts with: the load time and the order keys of
# the contract, with the types the marts read them as.
BASE_RAW_COLUMNS = (
    ("_ingestion_timestamp", "timestamp_ntz"),
    ("event_id", "string"),
    ("order_id", "string"),
    ("customer_id", "bigint"),
    ("order_timestamp", "string"),
    ("checkout_type", "string"),
    ("device_type", "string"),
    ("payment_gateway", "string"),
    ("acquisition_channel", "string"),
    ("shipping_address", "string"),
    ("line_items", "string"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


# Rows that one task parses at most, so its memory doesn't grow with the table.
ROWS_PER_TASK = 100_000


def enough_tasks(df: DataFrame, min_partitions: int | None = None, rows_per_task: int | None = None) -> int:
    """Number of tasks for work on the rows of ``df``: at least ``min_partitions`` (default:
    the session's default parallelism), and none with more than ``rows_per_task`` rows
    (default: ``ROWS_PER_TASK``)."""
    if min_partitions is None:
        min_partitions = df.sparkSession.sparkContext.defaultParallelism
    # A multiple of the cores, so that no last task runs while the others idle.
    return min_partitions * max(1, -(-df.count() // ((rows_per_task or ROWS_PER_TASK) * min_partitions)))


def spread_scan(df: DataFrame, min_partitions: int | None = None, rows_per_task: int | None = None) -> DataFrame:
    """Spread a scan over enough tasks before per-row heavy work.

    Parquet is split by row group and by compressed size, so one task may get a
    whole table or many times its share of memory in parsed documents.  When the
    scan yields fewer partitions than ``enough_tasks``, rows are dealt round-robin
    over that many.  Otherwise ``df`` is returned unchanged, with no shuffle.
    """
    wanted = enough_tasks(df, min_partitions, rows_per_task)
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def table_scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every stored row of a table, as stored: no row dropped, merged or reordered."""
    return read_table(spark, folder, name)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables a job writes: the cluster's ``spark.checkpoint.dir``.

    The setting is read from the session; a job never invents a machine-local
    folder, since executors on other hosts could not see it.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return path


# Partition of a landing table: the load that appended its rows.
LOAD_ID = "load_id"


class Warehouse:
    """Tables of one database in Spark's catalog, each read through a view.

    ``replace`` writes the new content as a table of its own and then points the
    view at it, so readers see the old rows or the new ones, and a failed run
    leaves the old ones.  A landing table grows by loads, each one partition, so a
    load that is repeated under its id replaces its own rows and nothing else; rows
    that were there before stay where they lie.

    With a metastore the database lasts, and every run goes on from the tables of
    the last one.  ``location`` is where a new database keeps its files; by default
    Spark's warehouse folder.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        place = "" if location is None else f" LOCATION '{location}'"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")

    @property
    def folder(self) -> str:
        """Where the database keeps its files."""
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def _sql_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._sql_name(name))

    def exists(self, name: str) -> bool:
        return self._has(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._sql_name(name))

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole content of the table."""
        version = self._sql_name(f"{name}__{uuid.uuid4().hex}")
        rows.write.saveAsTable(version, format="parquet")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._sql_name(name)} AS SELECT * FROM {version}")
        return self.read(name)

    def create_landing_table(self, name: str, schema: StructType | None = None, existing: str | None = None) -> DataFrame:
        """Create a table that loads are appended to, unless there is one.

        ``existing`` is a path with Parquet data that holds the table's first rows
        and gives its columns; it is read in place.
        """
        if not self.exists(name):
            if existing is not None:
                self.spark.sql(f"CREATE TABLE {self._sql_name(name + '__before')} USING parquet LOCATION '{existing}'")
                schema = self.schema(f"{name}__before")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {self._sql_name(name + '__loads')} ({columns}, {LOAD_ID} string) USING parquet PARTITIONED BY ({LOAD_ID})")
            self._show(name)
        return self.read(name)

    def _show(self, name: str) -> None:
        """Point a landing table's view at its loads and at the rows from before them."""
        columns = [f for f in self.schema(f"{name}__loads").fields if f.name != LOAD_ID]
        select = f"SELECT {', '.join(f'`{f.name}`' for f in columns)} FROM {self._sql_name(name + '__loads')}"
        if self._has(f"{name}__before"):
            known = set(self.schema(f"{name}__before").names)
            before = [f"`{f.name}`" if f.name in known else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns]
            select = f"SELECT {', '.join(before)} FROM {self._sql_name(name + '__before')} UNION ALL {select}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._sql_name(name)} AS {select}")

    def add_columns(self, name: str, columns: list[tuple[str, str]]) -> DataFrame:
        """Widen a landing table; existing rows read null in the new columns."""
        known = set(self.schema(name).names)
        fresh = [f"`{c}` {t}" for c, t in columns if c not in known]
        if fresh:
            self.spark.sql(f"ALTER TABLE {self._sql_name(name + '__loads')} ADD COLUMNS ({', '.join(fresh)})")
            self._show(name)
        return self.read(name)

    def append(self, name: str, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append ``rows`` by column name as one load and return them as stored.

        A load that is repeated under the same ``load_id`` replaces what it stored before.
        """
        load_id = load_id or uuid.uuid4().hex
        loads = self._sql_name(f"{name}__loads")
        # The rows of a stream belong to a session of its own, so this one must look at the files anew.
        rows.sparkSession.sql(f"INSERT OVERWRITE {loads} PARTITION ({LOAD_ID} = '{load_id}') BY NAME SELECT * FROM {{rows}}",
                              rows=align_by_name(rows, self.schema(name)))
        self.spark.catalog.refreshTable(loads)
        return self.spark.table(loads).where(F.col(LOAD_ID) == load_id).drop(LOAD_ID)


def raw_table_schema(extra: list[tuple[str, str]] | None = None) -> StructType:
    """Schema of a new landing table: the base order columns plus ``extra``."""
    cols = list(BASE_RAW_COLUMNS) + list(extra or [])
    return StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in cols))


def ensure_raw_table(store: Warehouse, name: str, columns: list[tuple[str, str]] | None = None,
                     existing: str | None = None) -> DataFrame:
    """Create the landing table with the base order columns if it is absent.

    An existing table keeps every row and column as stored; calling twice
    changes nothing.  ``existing`` names Parquet data that already holds the
    table's rows; it is read in place rather than copied.
    """
    return store.create_landing_table(name, raw_table_schema(columns), existing)


def ingestion_stamp(rows: DataFrame, at: str | None = None, column: str = "_ingestion_timestamp") -> DataFrame:
    """Stamp every row with one load time.

    ``at`` is ISO text for a zoneless timestamp; by default the run's local wall
    clock (``localtimestamp()``, evaluated once per query).  The text is cast
    rather than passed as a Python ``datetime``, which Spark would read as a
    zoned timestamp.
    """
    stamp = F.localtimestamp() if at is None else F.lit(at).cast("timestamp_ntz")
    return rows.withColumn(column, stamp)


def align_by_name(rows: DataFrame, target: StructType) -> DataFrame:
    """Project ``rows`` onto a table's columns by name; absent columns are null.

    Values are cast to the table's types with ANSI casts, so a value that does
    not fit fails the job instead of being stored wrongly.
    """
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )
