"""Constraint reports over the four registry tables and the vote topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.operators import quality as q
from ballotbox.sources.messages import vote_events
from ballotbox.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows leaving a NOT NULL column of the election schema empty, per id and column."""
    return _union([q.check_not_null(read_table(spark, tables_dir, t), t, cols)
                   for t, cols in q.NOT_NULL_REPORTED.items()])


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender values outside male, female, others in candidates and voters."""
    return _union([q.check_domain(read_table(spark, tables_dir, t), t, "gender", q.GENDERS)
                   for t in ("candidates", "voters")])


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values breaking the schema's length limits."""
    return _union([q.check_length(read_table(spark, tables_dir, t), t, q.RULES[t])
                   for t in q.LOAD_ORDER])


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids occurring on more than one row, with row and version counts."""
    return _union([q.check_primary_key(read_table(spark, tables_dir, t), t, q.RULES[t].columns)
                   for t in q.LOAD_ORDER])


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that do not resolve, including the voter and candidate of each vote."""
    def keys(table: str) -> DataFrame:
        return read_table(spark, tables_dir, table).select(F.col("id").alias("key"))

    candidates = read_table(spark, tables_dir, "candidates")
    voters = read_table(spark, tables_dir, "voters")
    events = (vote_events(read_table(spark, tables_dir, "vote_messages"),
                          fields=["id", "candidate_id"], with_validity=True)
              .filter("is_object"))
    return _union([
        q.check_foreign_key(candidates, "candidates", "party_id", keys("parties")),
        q.check_foreign_key(candidates, "candidates", "constituency_id", keys("constituencies")),
        q.check_foreign_key(voters, "voters", "constituency_id", keys("constituencies")),
        q.check_foreign_key(events, "votes", "id", keys("voters"), report_column="voter_id"),
        q.check_foreign_key(events, "votes", "candidate_id", keys("candidates")),
    ])
