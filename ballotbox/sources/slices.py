"""Reading a table in key-range slices.

Against a database, each slice is one query with its own predicate, run as
one Spark partition (``read.jdbc(predicates=...)``); slices cover the key space
exactly once, NULL keys included, so no row is lost at a border or read twice.
Over files in key order the same predicates reach the scan; other files are shuffled into
ranges after one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def key_range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """SQL predicates for the ranges split at sorted ``boundaries``, plus one for NULL."""
    bounds = sorted(set(boundaries))
    if not bounds:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {_quote(bounds[0])}"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {_quote(lo)} AND {column} < {_quote(hi)}")
    preds.append(f"{column} >= {_quote(bounds[-1])}")
    preds.append(f"{column} IS NULL")
    return preds


def read_jdbc_slices(spark: SparkSession, url: str, table: str, predicates: list[str],
                     properties: dict[str, str]) -> DataFrame:
    """A database table read in parallel, one partition per predicate."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str]) -> DataFrame:
    """The result of ``query`` evaluated inside the database (joins pushed to it)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def key_borders(rows: DataFrame, column: str, slices: int, sample: int = 100) -> list[str]:
    """Keys that cut ``rows`` into about ``slices`` equal ranges, judged by ``sample`` keys a
    slice. The sample is drawn by hash, so reruns agree."""
    keys = (rows.select(column).where(F.col(column).isNotNull())
            .orderBy(F.xxhash64(column), column).limit(sample * slices))
    found = sorted(row[0] for row in keys.collect())
    return sorted({found[k * len(found) // slices] for k in range(1, slices)}) if found else []


def in_key_order(rows: DataFrame, column: str) -> bool:
    """Whether the splits of the files behind ``rows`` hold key ranges that don't overlap.

    Reads only the key column; the window sees one row for each split."""
    spans = (rows.groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
             .agg(F.min(column).alias("low"), F.max(column).alias("high")).where("low is not null"))
    before = Window.orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("before", F.max("high").over(before)).where("before > low").isEmpty()


def read_key_slices(rows: DataFrame, column: str, slices: int | None, rows_per_slice: int) -> DataFrame:
    """A stored table in key ranges of ``column``, every row exactly once.

    Files in key order need no shuffle: their splits are the slices, or, if the caller asks for
    a number of ``slices``, each slice is a filter on the key that reaches the scan. Other files
    are read once and shuffled into ranges, by default one for every ``rows_per_slice`` rows.
    """
    if not in_key_order(rows, column):
        return slice_by_key(rows, column, slices or 1 + rows.count() // rows_per_slice)
    if slices is None:
        return rows
    predicates = key_range_predicates(column, key_borders(rows, column, slices))
    return reduce(DataFrame.unionByName, [rows.filter(predicate) for predicate in predicates])


def slice_by_key(df: DataFrame, column: str, slices: int) -> DataFrame:
    """``df`` in ``slices`` key-range partitions on ``column`` after a single scan."""
    return df.repartitionByRange(slices, column)
