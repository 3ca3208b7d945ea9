"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ballotbox.session import new_run_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)  # by the step under way


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps, and tasks that run anew after an executor is lost, read the files instead
    of working the rows out again. So Spark may remove the shuffle files of this write at its
    end, and the executors' disks hold those of one step at a time.
    """
    spark = df.sparkSession
    path, before = new_run_dir(spark, name), spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEAN_UP) if before is None else spark.conf.set(CLEAN_UP, before)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the rows of ``build()`` and remove the tables that it stored on the way.

    Nothing but the returned rows may read those tables, so ``build`` must not hand them on.
    """
    written: list[str] = []
    outer = _written.set(written)
    try:
        rows = build()
    finally:
        _written.reset(outer)
    rows = stored(rows, name)
    for path in written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return rows
