"""Streams that keep running, stop and resume, have nothing to read, or print what they see."""

import os
import subprocess
import sys
import time

import pytest

from ballotbox import schemas
from ballotbox.operators import tally as ops
from ballotbox.plans import streams
from ballotbox.sources.messages import message_stream, read_message_log, vote_events
from ballotbox.sources.tables import read_table, table_path
from ballotbox.streaming import buckets, tally_stream
from ballotbox.streaming.election_night import start_election_night
from tests import hand_election as he
from tests.conftest import data_dir


def current(spark, root):
    changes = tally_stream.read_changelog(spark, tally_stream.TallyPaths(root).changelog)
    return {r.candidate_id: r.vote_count for r in tally_stream.compact_changelog(changes).collect()}


def wait_for(seen, seconds=90):
    end = time.monotonic() + seconds
    while not seen():
        assert time.monotonic() < end, "the stream didn't get there in time"
        time.sleep(0.5)


def test_a_count_on_an_interval_sees_new_messages_until_it_is_stopped(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "run")
    tables = he.create_tables(spark)
    dimension = ops.candidate_dimension(tables["candidates"], tables["constituencies"], tables["parties"])
    he.write_vote_batch(topic, 0)
    query = tally_stream.run_vote_tally(message_stream(spark, topic), dimension, root, trigger="1 second")
    try:
        wait_for(lambda: current(spark, root) == {"c1": 3, "c2": 1, "c4": 1, "c5": 1, "c7": 1})
        assert query.isActive and query.exception() is None
        he.write_vote_batch(topic, 1)
        wait_for(lambda: current(spark, root).get("c7") == 3)
        assert query.isActive and query.lastProgress is not None
    finally:
        query.stop()
    assert not query.isActive


def test_stored_state_equals_the_batch_count_after_a_restart(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "run")
    tables = he.create_tables(spark)
    dimension = ops.candidate_dimension(tables["candidates"], tables["constituencies"], tables["parties"])
    for batch in range(3):
        he.write_vote_batch(topic, batch)
        tally_stream.run_vote_tally(message_stream(spark, topic), dimension, root)
        counted = ops.votes_per_candidate(vote_events(read_message_log(spark, topic))).where(
            "candidate_id is not null")
        held = tally_stream.counts_in_state(spark, root).select(counted.columns)
        assert sorted(map(str, held.collect())) == sorted(map(str, counted.collect()))


def test_results_follow_the_count_across_a_stop(spark, tmp_path, capsys):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "run")
    tables = he.create_tables(spark)
    dimension = ops.candidate_dimension(tables["candidates"], tables["constituencies"], tables["parties"])

    def results(*batches):
        night = start_election_night(spark, message_stream(spark, topic), dimension, root, print_changes=True)
        try:
            for batch in batches:
                he.write_vote_batch(topic, batch)
                night.catch_up()
            assert night.count.isActive and night.results.isActive
        finally:
            night.stop()
        return {r.party_name: tuple(r)[1:] for r in night.party_results().collect()}

    os.makedirs(topic)
    assert results(0) == {"Alpha": (4, 57.1, 2, 2), "Beta": (2, 28.6, 2, 0), "Gamma": (1, 14.3, 1, 1)}
    assert '"candidate_id":"c1"' in capsys.readouterr().out
    # A count that failed after publishing writes its last micro-batch again.
    changelog = f"{root}/count/changelog"
    last = sorted(os.listdir(changelog))[-1]
    again = spark.read.parquet(f"{changelog}/{last}").collect()
    spark.createDataFrame(again, "value string").write.mode("overwrite").parquet(f"{changelog}/{last}")
    assert results(1, 2) == {"Alpha": (4, 30.8, 2, 2), "Beta": (4, 30.8, 3, 0), "Gamma": (5, 38.5, 2, 1)}
    with pytest.raises(ValueError):
        start_election_night(spark, message_stream(spark, topic), dimension, root, refresh_seconds=2)


@pytest.mark.parametrize("job", ["streaming_vote_tally", "stream_tally_changelog", "stream_votes_per_constituency",
                                 "stream_live_results", "ledger_from_stream", "election_night_live"])
def test_an_empty_topic_gives_an_empty_result(spark, tmp_path, job):
    for name in ("parties", "constituencies", "candidates", "voters"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(table_path(str(tmp_path), name))
    for name in ("vote_messages", "tally_messages"):
        spark.createDataFrame([], schemas.MESSAGE).write.parquet(table_path(str(tmp_path), name))
    full, empty = (getattr(streams, job)(spark, folder) for folder in (data_dir("sf0.001"), str(tmp_path)))
    assert empty.count() == 0
    assert empty.columns == full.columns


def test_a_merge_leaves_other_buckets_alone_and_removes_its_old_ones(spark, tmp_path):
    def rows(constituency, count):
        return spark.createDataFrame([(constituency, "c", count, "p", "n", "m", "s")], schemas.TALLY_ROW).selectExpr(
            "*", "timestamp_seconds(vote_count) AS timestamp", "0 AS partition", "vote_count AS offset")

    held = buckets.HeldTally(spark, str(tmp_path))
    held.merge(0, rows("K1", 1).unionByName(rows("K2", 1)))
    first = held.places(0)
    assert len(first) == 2
    for version in (1, 2, 3):
        held.merge(version, rows("K1", 5 - version))  # later counts are lower and lose
    last = held.places(3)
    kept = [k for k in first if first[k] == last[k]]
    assert len(kept) == 1 and os.path.isdir(first[kept[0]])
    changed = next(k for k in first if k != kept[0])
    assert not os.path.exists(first[changed]) and os.path.isdir(last[changed])
    assert sorted((r.constituency_id, r.vote_count) for r in held.read(3).collect()) == [("K1", 4), ("K2", 1)]
    held.merge(3, rows("K1", 2))
    assert held.read(3).count() == 2


def test_the_console_shows_whole_rows(tmp_path):
    he.write_vote_batch(str(tmp_path), 0)
    code = ("import sys; from ballotbox.session import build_session; from ballotbox.sources.messages import *; "
            "from ballotbox.streaming.common import print_batches; spark = build_session(master='local[2]'); "
            "print_batches(message_stream(spark, sys.argv[1]).selectExpr('CAST(value AS string)', 'offset'))")
    shown = subprocess.run([sys.executable, "-c", code, str(tmp_path)], capture_output=True, text=True, timeout=300,
                           cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), check=True).stdout
    assert "Batch: 0" in shown
    for row in he.message_rows(0):
        assert row["value"].decode() in shown
