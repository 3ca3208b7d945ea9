"""The vote ledger derived from the vote stream.

Each micro-batch keeps the events whose voter and candidate are registered and
whose time is known, reduces them to the earliest time per (voter, candidate)
and writes that to its own batch folder, replacing an earlier attempt of the
same batch. The ledger is the minimum per pair over all batch folders, so a
late vote with an earlier time still wins and replays add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotbox import schemas
from ballotbox.functions.codec import decode_payload, parse_json
from ballotbox.sources.sinks import overwrite_batch
from ballotbox.streaming.common import finish, read_batches, with_trigger


def ledger_rows(events: DataFrame, voter_ids: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Earliest voting time per (voter_id, candidate_id) among registered pairs."""
    voters = voter_ids.select(F.col("id").alias("voter_id"))
    cands = candidate_ids.select(F.col("id").alias("candidate_id"))
    return (events.filter(F.col("voted_time").isNotNull())
            .select(F.col("id").alias("voter_id"), "candidate_id", "voted_time")
            .join(voters, "voter_id", "left_semi")
            .join(cands, "candidate_id", "left_semi")
            .groupBy("voter_id", "candidate_id")
            .agg(F.min("voted_time").alias("voting_time")))


def parsed_events(messages: DataFrame) -> DataFrame:
    event = parse_json(decode_payload("value"), schemas.VOTE_EVENT)
    return messages.select(*[event[n].alias(n) for n in ("id", "candidate_id", "voted_time")])


def append_batch(voters: DataFrame, candidates: DataFrame, ledger_dir: str):
    def write(messages: DataFrame, batch_id: int) -> None:
        rows = ledger_rows(parsed_events(messages), voters, candidates).persist()
        try:
            if not rows.isEmpty():
                overwrite_batch(rows, ledger_dir, batch_id)
        finally:
            rows.unpersist()
    return write


def run_ledger(spark: SparkSession, messages: DataFrame, voters: DataFrame,
               candidates: DataFrame, root: str, trigger: str | None = None) -> StreamingQuery:
    """Start (or resume) the ledger job over the vote stream under ``root``."""
    writer = (messages.writeStream
              .foreachBatch(append_batch(voters, candidates, f"{root}/ledger"))
              .option("checkpointLocation", f"{root}/checkpoints/ledger"))
    return finish(with_trigger(writer, trigger).start(), trigger)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: one row per (voter_id, candidate_id) with the earliest time."""
    return (read_batches(spark, f"{root}/ledger", schemas.VOTES).groupBy("voter_id", "candidate_id")
            .agg(F.min("voting_time").alias("voting_time")))
