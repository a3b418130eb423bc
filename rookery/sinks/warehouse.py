"""Catalog-backed warehouse: layers are databases, tables are Parquet files.

Each layer (bronze, silver, gold, staging) is a catalog database whose files
live under one root folder.  Writers return the number of rows they wrote,
counted with ``observe`` on the written plan, so the count never re-runs the
query.  A ``prefix`` keeps the databases of independent runs apart.
"""

from __future__ import annotations

import datetime as dt
import re
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Size of the files that appended tables are packed into.
TARGET_BYTES = 128 * 1024 * 1024
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def layer_name(configured: str | None, default: str = "staging") -> str:
    """The configured layer trimmed, or the default when none is configured."""
    if configured is None or not configured.strip():
        return default
    return configured.strip()


class Warehouse:
    """Layered tables in the Spark catalog, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.fmt = fmt
        self._made: set[str] = set()  # table folders written by this object
        self._replaced: list[tuple[str, dt.datetime]] = []  # folders that packed files took the place of
        self._listing = threading.Lock()  # tables may be packed side by side
        self._versions: dict[tuple[str, str], list[str]] = {}  # written by this object, oldest first

    # -- names -------------------------------------------------------------
    def database(self, layer: str) -> str:
        db = f"{self.prefix}{layer_name(layer)}"
        if not _NAME.match(db):
            raise ValueError(f"invalid layer name {layer!r}")
        return db

    def qualified(self, layer: str, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"invalid table name {table!r}")
        return f"`{self.database(layer)}`.`{table}`"

    def ensure_layer(self, layer: str) -> str:
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")
        return db

    # -- reads -------------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def read(self, layer: str, table: str) -> DataFrame | None:
        if not self.exists(layer, table):
            return None
        name = self.qualified(layer, table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    # -- writes ------------------------------------------------------------
    def _counted(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        obs = Observation()
        return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs

    def append(self, df: DataFrame, layer: str, table: str,
               partition_by: list[str] | None = None, **options: str) -> int:
        """Append rows (creating the table, with the format's ``options``, on first use); returns rows written."""
        self.ensure_layer(layer)
        if not self.exists(layer, table):
            self._made.add(f"{self.root}/{self.database(layer)}.db/{table}")
        counted, obs = self._counted(df)
        writer = counted.write.format(self.fmt).mode("append").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(layer, table))
        return int(obs.get.get("rows", 0))

    def append_files(self, df: DataFrame, layer: str, table: str, partition_by: list[str]) -> int:
        """Append rows to an existing table by adding files alone; returns rows written.

        For many small appends in a row, which would otherwise spend most of
        their time in the catalog.  :meth:`find_partitions` ends such a row.
        """
        counted, obs = self._counted(df)
        (counted.write.format(self.fmt).mode("append").partitionBy(*partition_by)
         .save(f"{self.root}/{self.database(layer)}.db/{table}"))
        return int(obs.get.get("rows", 0))

    def find_partitions(self, layer: str, table: str) -> None:
        """Make partitions that :meth:`append_files` added known to the catalog."""
        self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(layer, table)} ADD PARTITIONS")

    def replace(self, df: DataFrame, layer: str, table: str,
                partition_by: list[str] | None = None) -> int:
        """Create or replace a table from a query; returns rows written."""
        self.ensure_layer(layer)
        counted, obs = self._counted(df)
        writer = counted.write.format(self.fmt).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(layer, table))
        return int(obs.get.get("rows", 0))

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, column: str, values: list[str]) -> int:
        """Replace the partitions of ``values`` in ``column`` with the rows of ``df``; returns rows written.

        Files of other partitions are not touched.  A partition without a row
        in ``df`` is dropped.  ``df`` must not read the table.
        """
        name = self.qualified(layer, table)
        counted, obs = self._counted(df.select(*self.spark.table(name).columns))
        (counted.write.format(self.fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
         .save(f"{self.root}/{self.database(layer)}.db/{table}"))
        kept = {r[0] for r in df.select(column).distinct().collect()}  # at most ``values``

        def partitions(of: set[str], between: str) -> str:
            quoted = [v.replace("\\", "\\\\").replace("'", "\\'") for v in sorted(of)]
            return between.join(f"PARTITION ({column} = '{v}')" for v in quoted)

        if kept:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions(kept, ' ')}")
        if gone := set(values) - kept:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partitions(gone, ', ')}")
        return int(obs.get.get("rows", 0))

    def overwrite_rows(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace a table's rows but keep its definition (created on first use)."""
        self.ensure_layer(layer)
        name = self.qualified(layer, table)
        if not self.exists(layer, table):
            df.limit(0).write.format(self.fmt).saveAsTable(name)
        target_cols = self.spark.table(name).columns
        counted, obs = self._counted(df.select(*target_cols))
        counted.write.insertInto(name, overwrite=True)
        return int(obs.get.get("rows", 0))

    def files(self, layer: str, table: str) -> tuple[int, int]:
        """Number and total bytes of the data files that hold the table's rows."""
        return file_totals(self.read(layer, table))[:2]

    def compact(self, layer: str, table: str, order: list[str], target_bytes: int = TARGET_BYTES,
                keep: dt.timedelta = dt.timedelta(days=1)) -> int:
        """Pack a table's files into files of about ``target_bytes``, sorted by ``order``, without changing a row.

        The packed files are written beside the old ones.  Then the catalog
        entry moves to them in one step, so a reader sees all rows once at any
        moment, and one that has started goes on with the old files.  These are
        listed in ``replaced_files`` of the layer and kept for ``keep``; see
        :meth:`remove_replaced`.  Only for tables without partitions, and while
        no other job writes to the table.  Returns the number of files that
        held the rows before.
        """
        name = self.qualified(layer, table)
        df = self.read(layer, table)
        if any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            raise ValueError(f"{name} has partitions")
        files, size, rows = file_totals(df)
        number = max(1, size // target_bytes)
        # The number of each row keeps equal keys in order and lets them fill several files.  It also keeps the
        # coalesce, which Spark drops where a repartition follows at once.
        df = df.coalesce(max(number, small_file_tasks(self.spark)))
        while True:  # packed rows take less room, so the second round, over fewer files, is mostly the last
            folder = f"{self.root}/{self.database(layer)}.db/{table}_{uuid.uuid4().hex[:12]}"
            self._made.add(folder)
            numbered = df.withColumn("_row", F.monotonically_increasing_id())
            (numbered.repartitionByRange(number, *order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
             .write.format(self.fmt).save(folder))
            df = self.spark.read.format(self.fmt).schema(df.schema).load(folder)
            _, size, packed = file_totals(df)
            fitting = max(1, size // target_bytes)
            if fitting >= number:
                break
            number = fitting
        if packed != rows:
            raise RuntimeError(f"{name} changed while it was packed")
        old = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        until = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + keep
        self._replaced.append((old, until))
        entry = self.spark.createDataFrame([(table, old, until)], "table_name string, path string, keep_until timestamp_ntz")
        with self._listing:
            self.append(entry, layer, "replaced_files")
        return files

    def remove_replaced(self, now: dt.datetime | None = None) -> list[str]:
        """Remove replaced files whose time is over; returns their folders.

        Only folders that this object made: those of other runs are left to the
        owner of the warehouse, who finds them in ``replaced_files``.
        """
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        over = [path for path, until in self._replaced if until <= now and path.removeprefix("file:") in self._made]
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for path in over:
            folder = hadoop(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._replaced = [r for r in self._replaced if r[0] not in over]
        return over

    def publish(self, df: DataFrame, layer: str, table: str) -> int:
        """Write a new version of a table in whole, then point the view named ``table`` at it.

        ``df`` may read the version before.  A run that fails leaves that one in
        place, and readers never see a half-written table.  The version before
        stays for readers that have opened it; older ones are dropped if this
        warehouse object wrote them, else they are left to their owner.
        """
        version = f"{table}_{uuid.uuid4().hex[:12]}"
        written = self.replace(df, layer, version)
        self.create_view(layer, table, f"SELECT * FROM {self.qualified(layer, version)}")
        versions = self._versions.setdefault((layer, table), [])
        versions.append(version)
        while len(versions) > 2:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, versions.pop(0))}")
        return written

    def create_view(self, layer: str, view: str, select_sql: str) -> str:
        """Create or replace a catalog view; it follows later changes of the tables it reads."""
        self.ensure_layer(layer)
        name = self.qualified(layer, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
        return name


def small_file_tasks(spark: SparkSession) -> int:
    """Tasks that share the reading of many small files.

    By default a task takes a few dozen small files, and every task reports
    several kilobytes to the driver, which adds up over hundreds of thousands of files.
    """
    return 4 * spark.sparkContext.defaultParallelism


def file_totals(df: DataFrame) -> tuple[int, int, int]:
    """Number of data files that hold rows of ``df``, a plain read of files, their total bytes, and the rows."""
    file = (df.select("_metadata.file_path", "_metadata.file_size").coalesce(small_file_tasks(df.sparkSession))
            .groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("rows")))
    return tuple(file.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("file_size", "rows")]).first())


def gathered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the rows of each value of ``column`` in one task, for tables with a partition per value.

    Each partition then gets one file; else every task would write a file to
    nearly every partition.  The number of tasks is given, because partitions
    cost time by their number, which merging tasks by their bytes overlooks.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, column)


def run_concurrently(jobs: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent writes as concurrent Spark jobs; returns each job's result by name.

    Spark schedules jobs submitted from several threads side by side, so the
    small per-table writes of one load share the cluster instead of queueing.
    """
    if len(jobs) <= 1:
        return {k: f() for k, f in jobs.items()}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {k: pool.submit(f) for k, f in jobs.items()}
        return {k: fut.result() for k, fut in futures.items()}
