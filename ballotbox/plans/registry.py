"""Jobs over the voter roll, the candidate slates and the catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.operators import registry as reg
from ballotbox.operators.paging import PageIndex, index_pages
from ballotbox.sources.tables import read_table, written_table

# Repeatable-sampling salts and sizes.
CONSTITUENCY_SALT = "constituency:"
PARTY_SALT = "party:"
# The two major parties always kept in the party sample.
PINNED_PARTIES = ["LTP", "BNF"]


def candidate_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate ids per constituency, the roster a vote is drawn from."""
    return reg.candidate_roster(read_table(spark, tables_dir, "candidates"))


def voter_roster_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each voter with the candidate ids standing in their constituency."""
    roster = written_table(reg.candidate_roster(read_table(spark, tables_dir, "candidates")),
                           "candidate_roster")
    return reg.voter_roster_join(read_table(spark, tables_dir, "voters"), roster)


def candidates_for_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates standing where at least one registered voter lives."""
    return reg.candidates_for_voters(read_table(spark, tables_dir, "candidates"),
                                     read_table(spark, tables_dir, "voters"))


def voter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the roll and distinct voter ids."""
    return reg.voter_count(read_table(spark, tables_dir, "voters"))


def voter_page(spark: SparkSession, tables_dir: str, size: int = 20,
               number: int = 3) -> DataFrame:
    """Page ``number`` (1-based) of ``size`` voters in a fixed order."""
    return reg.voter_page(read_table(spark, tables_dir, "voters"), size, number)


def voter_roll_index(spark: SparkSession, tables_dir: str) -> PageIndex:
    """The roll sorted once, for reading many of its pages."""
    return index_pages(read_table(spark, tables_dir, "voters"), reg.roll_order())


def constituency_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """A repeatable sample of exactly ``n`` constituencies."""
    return reg.sample_exact(read_table(spark, tables_dir, "constituencies"), "id",
                            CONSTITUENCY_SALT, n)


def party_sample_with_pinned(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The pinned major parties plus a repeatable sample of the rest, ``n`` in total."""
    return reg.sample_with_pinned(read_table(spark, tables_dir, "parties"), PINNED_PARTIES, n,
                                  PARTY_SALT)


def constituencies_without_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncontested constituencies and the voters left without a ballot."""
    return reg.constituencies_without_candidates(
        read_table(spark, tables_dir, "constituencies"),
        read_table(spark, tables_dir, "candidates"), read_table(spark, tables_dir, "voters"))


def namesake_constituencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituency names shared by more than one constituency."""
    return reg.namesake_constituencies(read_table(spark, tables_dir, "constituencies"))


def dimension_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates left out of the candidate dimension, with the reason."""
    return reg.dimension_dropouts(read_table(spark, tables_dir, "candidates"),
                                  read_table(spark, tables_dir, "constituencies"),
                                  read_table(spark, tables_dir, "parties"))
