"""The live count and the live results at work together.

One query counts the vote topic and publishes the counts that each micro-batch changed. The
other follows only what has been published and refreshes the results from it at an interval.
Both go on until the caller stops them, and resume from their checkpoints when started again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotbox import schemas
from ballotbox.streaming.live_results import current_view, run_live_results
from ballotbox.streaming.tally_stream import TallyPaths, run_vote_tally

SHORTEST, LONGEST = 5, 60  # seconds between two refreshes of the results


def published_messages(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The changelog of a live count as a stream of messages; a micro-batch's id is their offset.

    A count that repeats its last micro-batch after a failure replaces that batch's files by new
    ones with the same counts, so files that have gone meanwhile can be passed over.
    """
    batch = F.regexp_extract("_metadata.file_path", r"/batch_id=(\d+)/", 1).cast("bigint")
    return (spark.readStream.schema(schemas.PUBLISHED).option("ignoreMissingFiles", "true")
            .parquet(f"{changelog_dir}/batch_id=*")
            .select(F.col("value").cast("binary").alias("value"), F.lit(0).alias("partition"),
                    batch.alias("offset"), F.lit(None).cast("timestamp").alias("timestamp")))


@dataclass(frozen=True)
class ElectionNight:
    """A running count and the results that follow it."""

    spark: SparkSession
    root: str
    count: StreamingQuery
    results: StreamingQuery

    def catch_up(self) -> None:
        """Wait until the results hold every vote that has arrived; raises what stopped a query."""
        self.count.processAllAvailable()
        self.results.processAllAvailable()

    def party_results(self) -> DataFrame | None:
        """The newest results by party, or None before the first counts."""
        return current_view(self.spark, f"{self.root}/results", "party_results_summary")

    def stop(self) -> None:
        self.count.stop()
        self.results.stop()


def start_election_night(spark: SparkSession, votes: DataFrame, dimension: DataFrame, root: str,
                         refresh_seconds: int = SHORTEST, print_changes: bool = False) -> ElectionNight:
    """Start (or resume) counting the ``votes`` stream and refreshing the results under ``root``.

    ``print_changes`` prints the counts that each micro-batch changed, in full."""
    if not SHORTEST <= refresh_seconds <= LONGEST:
        raise ValueError(f"results are refreshed every {SHORTEST} to {LONGEST} seconds")
    count = run_vote_tally(votes, dimension, f"{root}/count", "1 second", print_changes)
    try:
        published = published_messages(spark, TallyPaths(f"{root}/count").changelog)
        results = run_live_results(spark, published, f"{root}/results", f"{refresh_seconds} seconds")
    except Exception:
        count.stop()
        raise
    return ElectionNight(spark, root, count, results)
