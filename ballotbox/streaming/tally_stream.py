"""The live vote count: a stateful count per (constituency, candidate), enriched
after counting, published per micro-batch as a JSON changelog.

One streaming query parses the vote topic, removes copies of a message, counts
with the one-minute event-time watermark (which drops nothing, since event time
is not a key) and publishes the rows each micro-batch changed. It keeps a
checkpoint, so a restart resumes where it stopped without recounting, and a
restart with no new input publishes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotbox import schemas
from ballotbox.functions.codec import parse_json, row_to_json
from ballotbox.operators import tally as ops
from ballotbox.sources.sinks import overwrite_batch
from ballotbox.streaming.common import (event_time, finish, parse_vote_stream, read_batches,
                                        with_trigger)


@dataclass(frozen=True)
class TallyPaths:
    """Folders of one live count: changelog and checkpoint."""

    root: str

    @property
    def changelog(self) -> str:
        return f"{self.root}/changelog"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"


def publish_changes(changelog_dir: str, print_changes: bool = False):
    """A ``foreachBatch`` function writing a micro-batch's changed rows as JSON
    messages to their own batch folder; an empty micro-batch writes nothing.
    ``print_changes`` prints them too, a line each and in full."""
    def write(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(row_to_json(*batch.columns).alias("value")).persist()
        try:
            if not messages.isEmpty():
                overwrite_batch(messages, changelog_dir, batch_id)
                if print_changes:
                    print(f"Changed counts of batch {batch_id}:")
                    for message in messages.toLocalIterator():
                        print(message.value)
        finally:
            messages.unpersist()
    return write


def running_tally(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Streaming count per (constituency_id, candidate_id) joined to the dimension."""
    return ops.enriched_tally(event_time(events), dimension)


def running_turnout(events: DataFrame) -> DataFrame:
    """Streaming votes polled per constituency_id, before any join."""
    return ops.votes_per_constituency(event_time(events))


def start_count(counts: DataFrame, paths: TallyPaths, stage: str, trigger: str | None,
                print_changes: bool = False) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(publish_changes(paths.changelog, print_changes))
              .option("checkpointLocation", paths.checkpoint(stage)))
    return finish(with_trigger(writer, trigger).start(), trigger)


def run_vote_tally(messages: DataFrame, dimension: DataFrame, root: str,
                   trigger: str | None = None, print_changes: bool = False) -> StreamingQuery:
    """Start (or resume) the live count over the ``messages`` stream under ``root``."""
    counts = running_tally(parse_vote_stream(messages), dimension)
    return start_count(counts, TallyPaths(root), "tally", trigger, print_changes)


def run_constituency_turnout(messages: DataFrame, root: str,
                             trigger: str | None = None) -> StreamingQuery:
    """Start (or resume) the live votes-polled count per constituency under ``root``."""
    counts = running_turnout(parse_vote_stream(messages))
    return start_count(counts, TallyPaths(root), "turnout", trigger)


def counts_in_state(spark: SparkSession, root: str) -> DataFrame:
    """The votes per (constituency_id, candidate_id) that the live count under ``root`` goes on
    from after a restart, read from its stored state. They include candidates that the
    dimension doesn't know, but not messages without a candidate."""
    state = (spark.read.format("statestore").option("operatorId", 0)  # the count; 1 holds message ids
             .load(TallyPaths(root).checkpoint("tally")))
    return state.select("key.*", F.col("value.count").alias("vote_count"))


def read_changelog(spark: SparkSession, changelog_dir: str, schema=schemas.TALLY_ROW) -> DataFrame:
    """The published changelog decoded, with the ``batch_id`` that published each row."""
    raw = read_batches(spark, changelog_dir, schemas.PUBLISHED)
    row = parse_json(F.col("value"), schema)
    return raw.select("batch_id", *[row[f.name].alias(f.name) for f in schema.fields])


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """The current tally from a published changelog: the highest count per candidate."""
    return ops.latest_tally(changelog, preference=["vote_count", "batch_id"])
