"""Catalogue files: one JSON array of objects spread over many lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_catalogue(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Each array element as a row, with a declared schema; a missing field is NULL.

    ``multiLine`` is required: line-by-line JSON reading silently loses such
    files. A multi-line file is read whole by one task, which suits catalogues.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)
