"""Jobs that count the vote messages anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.functions.codec import row_to_json
from ballotbox.operators import recount
from ballotbox.plans.counting import dimension, enriched_tally
from ballotbox.plans.refresh import REFRESH_VIEWS
from ballotbox.plans.results import current_tally
from ballotbox.session import new_run_dir
from ballotbox.sources.messages import vote_events
from ballotbox.sources.schema_tables import ensure_tables, new_schema, rows_of, store_view
from ballotbox.sources.tables import read_table, written_table

# When races are called while polls are open (epoch seconds, 2026-11-17 12:30 UTC).
CALL_TIME = 1794918600


def recount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates whose published count differs from a fresh count of the vote messages."""
    return recount.differing_counts(current_tally(spark, tables_dir), enriched_tally(spark, tables_dir))


def party_support_by_voter_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's votes and share among voters of one gender and age band."""
    events = vote_events(read_table(spark, tables_dir, "vote_messages"),
                         fields=["id", "gender", "age", "candidate_id"])
    return recount.party_support(events, dimension(spark, tables_dir))


def certified_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official count: the first vote that each registered voter cast for a candidate of
    their own constituency. All other messages go to the table ``set_aside`` with a reason."""
    root = new_run_dir(spark, "certified_tally")
    candidates = read_table(spark, tables_dir, "candidates")
    events = vote_events(read_table(spark, tables_dir, "vote_messages"),
                         fields=["timestamp", "id", "candidate_id", "voted_time"])
    recount.judge_votes(events, read_table(spark, tables_dir, "voters"), candidates) \
        .write.parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    recount.first_votes(judged).write.parquet(f"{root}/counted")
    counted = spark.read.parquet(f"{root}/counted")
    recount.set_aside(judged, counted).write.parquet(f"{root}/set_aside")
    counts = counted.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("vote_count"))
    names = candidates.select(F.col("id").alias("candidate_id"), "constituency_id",
                              F.col("name").alias("candidate_name"), "party_id").distinct()
    return counts.join(names, "candidate_id").select(
        "candidate_id", "constituency_id", "candidate_name", "party_id", "vote_count")


def decided_constituencies(spark: SparkSession, tables_dir: str, at: int = CALL_TIME) -> DataFrame:
    """Constituencies with votes cast by ``at``: who leads, and whether the voters still to come
    can change that. Votes count as in :func:`certified_tally`."""
    voters, candidates = (read_table(spark, tables_dir, name) for name in ("voters", "candidates"))
    events = vote_events(read_table(spark, tables_dir, "vote_messages"),
                         fields=["timestamp", "id", "candidate_id", "voted_time"])
    judged = recount.judge_votes(events.filter(F.col("voted_time") <= at), voters, candidates)
    counted = written_table(recount.first_votes(judged), "counted")
    return recount.decided_constituencies(counted, voters, candidates)


def publish_recount(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    """Replace the published results by a fresh count; returns where the winner changes.

    In ``schema`` of Spark's catalogue the recount becomes a changelog of its own
    (``recount_messages``), the stored tally (``current_tally``) and the result views. Each
    replaces the table of that name, so counts can fall and candidates can vanish, and messages
    of the earlier changelog have no part in them.
    """
    schema, run = schema or new_schema("recount"), "recount"
    ensure_tables(spark, schema)
    store_view(spark, schema, "current_tally", enriched_tally(spark, tables_dir), run)
    tally = rows_of(spark, schema, "current_tally")
    store_view(spark, schema, "recount_messages", tally.select(
        F.lit(None).cast("string").alias("key"), row_to_json(*schemas.TALLY_FIELDS).alias("value")), run)
    for name, view in REFRESH_VIEWS.items():
        store_view(spark, schema, name, view(tally), run)
    return recount.changed_winners(current_tally(spark, tables_dir), tally)
