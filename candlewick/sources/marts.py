"""Publishing relations: views, rebuilt tables and Parquet exports for serving."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, name: str, kind: str = "table", location: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as a temp view (``kind="view"``) or a fully rebuilt table at ``location``.

    A table is overwritten in full and then read back, so later steps start
    from the written files rather than re-running the lineage.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if location is None:
        raise ValueError("a table needs a location")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    back = df.sparkSession.read.schema(df.schema).parquet(location)
    return back.select(df.columns)


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder on the file system it is on; nothing happens if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(source)):
        files.mkdirs(path(target).getParent())
        if not files.rename(path(source), path(target)):
            raise OSError(f"cannot move {source} to {target}")


def export_marts(marts: dict[str, DataFrame], out: str, written: str | None = None) -> DataFrame:
    """Replace one Parquet export per mart under ``out`` and report ``(mart, n_rows)``.

    All marts are first written aside. Only when every one is complete do the
    new exports take the places of the earlier ones, which move to a folder
    ``.replaced-...`` beside them; a failure while writing leaves the earlier
    exports as they were. Row counts come from a metric observed during the write, so counting costs
    no second pass over the data.

    ``written`` is a folder in which this run wrote each mart as a table of its name. These tables become the exports
    themselves instead of being copied, so that large marts are on disk once; ``marts`` can't be read afterwards.
    """
    spark = next(iter(marts.values())).sparkSession
    base, run, rows = out.rstrip("/"), uuid.uuid4().hex[:12], []
    for name, df in marts.items():
        if written:
            rows.append((name, df.count()))
            continue
        obs = Observation(f"export_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
        observed.write.mode("overwrite").parquet(f"{base}/.new-{run}/{name}")
        rows.append((name, int(obs.get["n_rows"])))
    for name in marts:
        _move(spark, f"{base}/{name}", f"{base}/.replaced-{run}/{name}")
        _move(spark, f"{written.rstrip('/') if written else f'{base}/.new-{run}'}/{name}", f"{base}/{name}")
    return spark.createDataFrame(rows, "mart string, n_rows bigint")


def read_mart(spark: SparkSession, out: str, name: str, cache: bool = False) -> DataFrame:
    """Read one export for serving; ``cache`` keeps it in executor memory."""
    df = spark.read.parquet(f"{out.rstrip('/')}/{name}")
    return df.persist() if cache else df
