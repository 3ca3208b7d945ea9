"""Parquet tables of the election, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox import schemas
from ballotbox.session import new_run_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Adaptive execution splits a hot key only if the other side of the join is a plain
    table. Lookup tables that are aggregated or joined first are therefore written once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
