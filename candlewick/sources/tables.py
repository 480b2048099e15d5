"""Typed reads of the input tables.

Every read declares its schema; nothing is inferred. Landed batches whose
physical types drifted (an integer column in one file, a double in the next)
are read per schema group and cast to the declared types instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from multiprocessing.pool import ThreadPool

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas

#: Footers read side by side when the files of a log differ in their types.
FOOTERS_AT_ONCE = 32


def table_path(root: str, name: str) -> str:
    """Location of a named input table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def _walk(spark: SparkSession, path: str) -> Iterator[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return
    hpath = fs.makeQualified(hpath)
    if fs.getFileStatus(hpath).isFile():
        yield hpath.toString()
        return
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = it.next().getPath()
        rel = p.toString()[len(hpath.toString()):]
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            continue
        if p.getName().endswith(".parquet"):
            yield p.toString()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files under ``path`` (a file or a folder), hidden files skipped."""
    return sorted(_walk(spark, path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether there is any Parquet data file under ``path``; looks no further than the first."""
    return next(_walk(spark, path), None) is not None


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types (missing ones NULL)."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def _scan(spark: SparkSession) -> DataFrameReader:
    """A reader of all Parquet files below the given paths; folder names such as ``load_id=...`` give no columns."""
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")


def _drifted_groups(spark: SparkSession, paths: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """The files below ``paths`` grouped by their own schema, many footers being read at once."""
    files = [f for p in paths for f in data_files(spark, p)]
    with ThreadPool(FOOTERS_AT_ONCE) as pool:
        found = pool.map(lambda f: spark.read.parquet(f).schema, files)
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for physical, file in zip(found, files, strict=True):
        groups.setdefault(physical.json(), (physical, []))[1].append(file)
    return list(groups.values())


def read_declared(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet batches as one relation with ``schema``.

    Spark merges the schemas of all files in one distributed job. If they
    agree, as those of landed batches do, the log is a single scan. If some
    column has different types in different files, whether or not these share
    a folder, the files are grouped by schema, and each group is cast. Folder
    names such as ``load_id=...`` are not part of the result. A missing or
    empty log gives no rows.
    """
    paths = [p for p in ([paths] if isinstance(paths, str) else paths) if _exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    try:
        groups = [(_scan(spark).option("mergeSchema", True).parquet(*paths).schema, paths)]
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error.java_exception):
            raise
        groups = _drifted_groups(spark, paths)
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for physical, group in groups:
        declared = all(types.get(f.name, f.dataType) == f.dataType for f in physical.fields)
        scan = _scan(spark).schema(schema if declared else physical).parquet(*group)
        parts.append(scan if declared else _conform(scan, schema))
    return reduce(DataFrame.unionByName, parts)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the raw input tables under ``root`` with its declared schema."""
    return read_declared(spark, table_path(root, name), schemas.RAW_TABLES[name])
