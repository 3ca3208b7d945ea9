"""Counting jobs over the vote topic and the candidate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.operators import tally as ops
from ballotbox.sources.messages import vote_events
from ballotbox.sources.tables import read_table


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.candidate_dimension(read_table(spark, tables_dir, "candidates"),
                                   read_table(spark, tables_dir, "constituencies"),
                                   read_table(spark, tables_dir, "parties"))


# The event fields a count needs.
COUNT_FIELDS = ["id", "constituency_id", "candidate_id"]


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_events(read_table(spark, tables_dir, "vote_messages"), fields=COUNT_FIELDS)


def enriched_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per constituency and candidate, joined after counting to the candidate's
    name, party, constituency name and the constituency's state."""
    return ops.enriched_tally(events(spark, tables_dir), dimension(spark, tables_dir))


def candidate_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates with a resolvable party and constituency, with their display names."""
    return dimension(spark, tables_dir)


def votes_per_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw votes per (constituency_id, candidate_id) as sent, unknown candidates included."""
    return ops.votes_per_candidate(events(spark, tables_dir))


def votes_per_constituency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes polled per constituency as sent, malformed messages in the NULL group."""
    return ops.votes_per_constituency(events(spark, tables_dir))
