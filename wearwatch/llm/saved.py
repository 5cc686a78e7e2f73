"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wearwatch.session import work_path

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def saved(rows: DataFrame) -> DataFrame:
    """Write rows as a Parquet table under `spark.checkpoint.dir` and read them back.

    Later steps start from the table, so a lost executor repeats none of the work before it,
    and Spark plans joins by the table's true size.
    """
    path = work_path(rows.sparkSession, "llm")
    written = _written.get()
    if written is not None:
        written.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def last_table_kept(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `saved` writes inside the block when it ends, but for the last one.

    The last one is the block's result. If the block fails, all of them go.
    """
    paths: list[str] = []
    outer = _written.set(paths)
    try:
        yield
        if paths:
            paths.pop()
    finally:
        _written.reset(outer)
        for path in paths:
            table = spark._jvm.org.apache.hadoop.fs.Path(path)
            table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)
