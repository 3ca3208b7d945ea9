"""Topics stored as folders of part files, read as streams, and positions of many rows."""

import os

import pytest
from pyspark.sql import functions as F
from ballotbox.plans import counting, streams
from ballotbox.plans.counting import dimension
from ballotbox.sources.messages import message_stream
from ballotbox.streaming import tally_stream
from tests.conftest import data_dir

TABLES = ("parties", "constituencies", "candidates", "voters", "vote_messages", "tally_messages")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The tables as folders of part files; late arrivals lie in all parts of a topic."""
    root = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        table.repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_live_count_loses_no_vote_across_files_and_a_restart(spark, folders, tmp_path):
    root, dim = str(tmp_path / "run"), dimension(spark, folders)
    topic, part = f"{folders}/vote_messages.parquet", str(tmp_path / "topic")
    messages = spark.read.parquet(topic)
    for hour in (F.hour("timestamp") >= 8, F.hour("timestamp") < 8):  # the later arrivals first
        messages.where(hour).repartition(2).write.mode("append").parquet(part)
        tally_stream.run_vote_tally(message_stream(spark, part, max_files_per_trigger=1), dim, root)
    changes = tally_stream.read_changelog(spark, tally_stream.TallyPaths(root).changelog)
    live = tally_stream.compact_changelog(changes)
    batch = counting.enriched_tally(spark, folders)
    assert sorted(map(str, live.select(batch.columns).collect())) == sorted(map(str, batch.collect()))


@pytest.mark.parametrize("job", ["stream_votes_per_constituency", "stream_live_results",
                                 "ledger_from_stream"])
def test_streams_read_folders_like_single_files(spark, folders, job):
    run = getattr(streams, job)
    of_folder, of_file = run(spark, folders), run(spark, data_dir("sf0.001"))
    assert of_folder.count() > 0
    assert sorted(map(str, of_folder.collect())) == sorted(map(str, of_file.collect()))
