"""A held tally in buckets, of which a merge rewrites only those that its rows touch.

Candidates are dealt into a fixed number of buckets by constituency. A merge reads the touched
buckets, keeps each candidate's preferred row and writes the buckets anew in a folder of their
own; a small table says which folder holds each bucket at each version. Untouched buckets keep
their files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.operators import tally as ops

BUCKETS = 64
_ORDER = ["timestamp", "partition", "offset"]
_PLACES = "version bigint, bucket int, path string"


class HeldTally:
    """The buckets under ``root``. Folders that this object wrote are removed once two newer
    versions of their bucket exist; those of earlier runs stay."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.written: dict[int, list[str]] = {}

    def places(self, version: int) -> dict[int, str]:
        """The folder of each bucket as of ``version``; at most one row a bucket is collected."""
        try:
            places = self.spark.read.schema(_PLACES).parquet(f"{self.root}/places")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}  # nothing has been merged yet
        newest = (places.where(F.col("version") <= version).groupBy("bucket")
                  .agg(F.max(F.struct("version", "path")).alias("last")).select("bucket", "last.path"))
        return {row.bucket: row.path for row in newest.collect()}

    def _read(self, paths: list[str]) -> DataFrame:
        schema = schemas.HELD_TALLY_ROW
        return self.spark.read.schema(schema).parquet(*paths) if paths \
            else self.spark.createDataFrame([], schema)

    def read(self, version: int) -> DataFrame:
        """The current tally as of ``version``."""
        return self._read(list(self.places(version).values())).select(*schemas.TALLY_FIELDS)

    def merge(self, version: int, rows: DataFrame) -> None:
        """Merge changelog ``rows`` into the newest state before ``version``; merging the same
        version again gives the same state."""
        bucket = F.pmod(F.xxhash64("constituency_id"), F.lit(BUCKETS)).cast("int")
        touched = [row.bucket for row in rows.select(bucket.alias("bucket")).distinct().collect()]
        held = self.places(version - 1)
        rows = rows.select(*schemas.TALLY_FIELDS, *_ORDER).unionByName(
            self._read([held[k] for k in touched if k in held]))
        folder = f"{self.root}/v={version}-{uuid.uuid4().hex}"
        (ops.latest_tally(rows, keep_order_columns=True).withColumn("bucket", bucket)
         .repartition("bucket").write.partitionBy("bucket").parquet(folder))
        paths = {k: f"{folder}/bucket={k}" for k in touched}
        (self.spark.createDataFrame([(version, k, path) for k, path in paths.items()], _PLACES)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/places"))
        for k, path in paths.items():
            own = self.written.setdefault(k, [])
            own.append(path)
            if len(own) > 2:
                self._remove(own.pop(0))

    def _remove(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
