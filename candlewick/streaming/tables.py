"""Sink tables kept by streaming jobs, written so a replayed micro-batch changes nothing.

Two shapes are used. Small per-coin tables are written whole as one version
per micro-batch (``batch=N``); a replayed batch overwrites its own version and
readers take the newest complete one. Large keyed tables are partitioned by a
column (a date, a run) and only the partitions a micro-batch touches are
rewritten (``MergedTable``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.sources.tables import has_data


#: Rows, about, of which a task holds groups in memory at once; each takes up to two kilobytes there.
TASK_ROWS = 1 << 18


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Rows dealt out by key for grouping, to more tasks the more ``rows`` there are, so that no task's memory grows with them.

    Adaptive execution merges partitions by their compressed size, which says little about the memory that groups take.
    """
    return df.repartition(1 + rows // TASK_ROWS, *keys)


def rebalanced(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows grouped by the partition column before a partitioned write.

    The ``rebalance`` hint lets adaptive execution coalesce small partitions
    into few files and split a large one by the advisory size, so each output
    folder gets a few well-sized files instead of one file per task.
    """
    return df.hint("rebalance", partition_col)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions (folders ``batch=N`` with a success marker) under ``root``."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_version(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The newest complete version, or the newest older than batch ``before``; None when there is none."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return None
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/batch={vs[-1]}")


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_all_versions(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Union of every complete version older than ``before`` (for append-style per-batch facts)."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root.rstrip('/')}/batch={v}" for v in vs])


def table_exists(spark: SparkSession, location: str) -> bool:
    return has_data(spark, location)


def read_partitioned(spark: SparkSession, location: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(location).select(columns)


class MergedTable:
    """A table partitioned by a column that micro-batches are merged into; a stop at any point does no harm.

    The new content of all partitions that a micro-batch touches is first
    written to a scratch folder named by the batch, then swapped in. A restart
    repeats the last batch: if its scratch folder is complete, only the swap is
    repeated, so rows are neither lost nor counted twice.
    """

    def __init__(self, spark: SparkSession, location: str, partition_col: str, schema: T.StructType,
                 resolve: Callable[[DataFrame], DataFrame], scratch_root: str):
        """``resolve`` maps the existing rows of touched partitions plus the updates to their new content."""
        self.spark, self.location, self.partition_col, self.schema = spark, location, partition_col, schema
        self.resolve, self.scratch_root = resolve, scratch_root.rstrip("/")
        self._written: list[str] = []

    def merge(self, updates: DataFrame, batch_id: int) -> list:
        """Merge the rows of micro-batch ``batch_id``; returns the partition values it touched."""
        self._drop_committed()
        merged = self._complete(batch_id)
        if merged is None:
            columns = [f.name for f in self.schema.fields]
            touched = [r[0] for r in updates.select(self.partition_col).distinct().collect()]
            if not touched:
                return []
            rows = updates.select(columns)
            if table_exists(self.spark, self.location):
                existing = read_partitioned(self.spark, self.location, self.schema, columns)
                rows = existing.where(F.col(self.partition_col).isin(touched)).unionByName(rows)
            merged = f"{self.scratch_root}/batch={batch_id}/{uuid.uuid4().hex}"
            self.resolve(rows).select(columns).write.mode("errorifexists").parquet(merged)
            self._written.append(merged)
        content = self.spark.read.schema(self.schema).parquet(merged)
        self.swap(content)
        return [r[0] for r in content.select(self.partition_col).distinct().collect()]

    def swap(self, content: DataFrame) -> None:
        """Put the merged partitions in the place of the old ones."""
        replace_partitions(self.spark, self.location, content, self.partition_col)

    def _complete(self, batch_id: int) -> str | None:
        """The folder in which an earlier, stopped run finished merging this batch."""
        jvm, folder, fs = _fs(self.spark, f"{self.scratch_root}/batch={batch_id}")
        for found in fs.listStatus(folder) if fs.exists(folder) else []:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(found.getPath(), "_SUCCESS")):
                return found.getPath().toString()
        return None

    def _drop_committed(self) -> None:
        """Remove what this run wrote for earlier batches: a new batch only starts when they are committed."""
        for path in self._written:
            _, folder, fs = _fs(self.spark, path)
            fs.delete(folder, True)
        self._written.clear()


def replace_partitions(spark: SparkSession, location: str, rows: DataFrame, partition_col: str) -> None:
    """Overwrite exactly the partitions present in ``rows`` with ``rows``."""
    (rebalanced(rows, partition_col).write.partitionBy(partition_col).mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").parquet(location))
