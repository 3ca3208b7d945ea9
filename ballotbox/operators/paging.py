"""Pages of a large table, read from an index of sorted slices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ballotbox.session import new_run_dir

SLICE_ROWS = 100_000


@dataclass(frozen=True)
class PageIndex:
    """The rows of a table in slices that follow each other in ``order``.

    ``before`` has, for each slice, how many rows precede it. A page is taken from the slices
    that hold it; no others are read, however late the page is.
    """

    slices: DataFrame
    order: list[Column]
    before: dict[int, int]
    rows: int

    def page(self, size: int, number: int) -> DataFrame:
        """Rows ``(number-1)*size+1 .. number*size`` with a 1-based ``position``."""
        first, last = size * (number - 1), min(size * number, self.rows)
        ends = [*list(self.before.values())[1:], self.rows]
        holding = [k for (k, begin), end in zip(self.before.items(), ends) if begin < last and first < end]
        skipped = self.before[holding[0]] if holding else 0
        found = self.slices.where(F.col("slice").isin(holding)).drop("slice")
        place = F.row_number().over(Window.orderBy(*self.order)).cast("bigint") + F.lit(skipped)
        # Only the first rows up to the page's last one can be on it.
        return (found.orderBy(*self.order).limit(max(0, last - skipped))
                .withColumn("position", place).where(F.col("position") > first))


def index_pages(df: DataFrame, order: list[Column], slice_rows: int = SLICE_ROWS) -> PageIndex:
    """Sort ``df`` into slices of about ``slice_rows`` rows and count them.

    ``order`` must decide between all rows that differ. The slices are written once, by range, and
    one number a slice is collected. Equal rows share a slice.
    """
    path = new_run_dir(df.sparkSession, "pages")
    slices = 1 + df.count() // slice_rows
    (df.repartitionByRange(slices, *order).withColumn("slice", F.spark_partition_id())
     .write.partitionBy("slice").parquet(path))
    schema = StructType([*df.schema.fields, StructField("slice", IntegerType())])
    written = df.sparkSession.read.schema(schema).parquet(path)
    before, rows = {}, 0
    for row in written.groupBy("slice").count().orderBy("slice").collect():
        before[row.slice] = rows
        rows += row["count"]
    return PageIndex(written, order, before, rows)
