"""Streaming jobs run to completion over a stored topic.

Each run uses a fresh folder under the shared root for its outputs and
checkpoints, processes everything available, and returns what it published,
read back and compacted where the job defines a current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.plans.counting import dimension
from ballotbox.session import new_run_dir
from ballotbox.sources.messages import message_stream
from ballotbox.sources.tables import read_table, table_path
from ballotbox.streaming import ledger, live_results, tally_stream
from ballotbox.streaming.election_night import start_election_night
from ballotbox.streaming.tally_stream import TallyPaths

PARTY_RESULTS = ("party_name string, total_votes bigint, share_pct double, "
                 "candidates_with_votes bigint, seats_led bigint")


def topic_stream(spark: SparkSession, tables_dir: str, topic_table: str) -> DataFrame:
    """A stored topic table, one file or a folder of part files, read as a stream from its
    first message."""
    path = table_path(tables_dir, topic_table)
    files = spark.read.schema(schemas.MESSAGE).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{topic_table}.parquet"):
        return message_stream(spark, tables_dir, file_glob=f"{topic_table}.parquet")
    return message_stream(spark, path)


def streaming_vote_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live count per constituency and candidate, enriched and published as a
    changelog; returns the tally the changelog compacts to."""
    root = new_run_dir(spark, "streaming_vote_tally")
    tally_stream.run_vote_tally(topic_stream(spark, tables_dir, "vote_messages"),
                                dimension(spark, tables_dir), root)
    changes = tally_stream.read_changelog(spark, TallyPaths(root).changelog)
    return tally_stream.compact_changelog(changes)


def stream_tally_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changed tally rows the live count published, with their micro-batch id."""
    root = new_run_dir(spark, "stream_tally_changelog")
    tally_stream.run_vote_tally(topic_stream(spark, tables_dir, "vote_messages"),
                                dimension(spark, tables_dir), root)
    return tally_stream.read_changelog(spark, TallyPaths(root).changelog)


def stream_votes_per_constituency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live votes polled per constituency; returns the final count per constituency."""
    root = new_run_dir(spark, "stream_votes_per_constituency")
    tally_stream.run_constituency_turnout(
        topic_stream(spark, tables_dir, "vote_messages"), root)
    changes = tally_stream.read_changelog(spark, TallyPaths(root).changelog,
                                          schema=schemas.VOTES_POLLED)
    return (changes.groupBy("constituency_id")
            .agg(F.max("votes_polled").alias("votes_polled")))


def stream_live_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party results kept live from the tally changelog stream; returns the newest."""
    root = new_run_dir(spark, "stream_live_results")
    live_results.run_live_results(spark, topic_stream(spark, tables_dir, "tally_messages"), root)
    view = live_results.current_view(spark, root, "party_results_summary")
    return spark.createDataFrame([], PARTY_RESULTS) if view is None else view


def election_night_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes counted live while party results follow the published counts; stopped once the
    results hold every vote of the topic, and returns them."""
    night = start_election_night(spark, topic_stream(spark, tables_dir, "vote_messages"),
                                 dimension(spark, tables_dir), new_run_dir(spark, "election_night_live"))
    try:
        night.catch_up()
    finally:
        night.stop()
    view = night.party_results()
    return spark.createDataFrame([], PARTY_RESULTS) if view is None else view


def ledger_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vote ledger derived from the vote stream, per micro-batch."""
    root = new_run_dir(spark, "ledger_from_stream")
    ledger.run_ledger(spark, topic_stream(spark, tables_dir, "vote_messages"),
                      read_table(spark, tables_dir, "voters"),
                      read_table(spark, tables_dir, "candidates"), root)
    return ledger.read_ledger(spark, root)
