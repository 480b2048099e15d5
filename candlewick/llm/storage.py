"""Tables that an operator writes so that later steps read them instead of computing them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.workspace import new_location


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write the rows under the session's shared checkpoint folder and read them back, which also cuts the lineage.

    Reading decodes thousands of rows of a file at once. Where single rows are large, `rows_per_file` bounds how many.
    """
    path = new_location(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
