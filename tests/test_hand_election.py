"""The live count and the result views on the hand-sized election."""

import json

from pyspark.sql import functions as F

from ballotbox.operators import results as res
from ballotbox.operators import tally as ops
from ballotbox.sources.messages import message_stream, read_message_log, vote_events
from ballotbox.streaming import tally_stream
from ballotbox.streaming.tally_stream import TallyPaths
from tests import hand_election as he


def _dimension(spark):
    t = he.create_tables(spark)
    return ops.candidate_dimension(t["candidates"], t["constituencies"], t["parties"])


def _counts(rows):
    return {r["candidate_id"]: r["vote_count"] for r in rows}


def test_live_count_batches_restart_and_late_votes(spark, tmp_path):
    source, root = str(tmp_path / "topic"), str(tmp_path / "run")
    dim = _dimension(spark)
    for batch in range(3):
        he.write_vote_batch(source, batch)
        tally_stream.run_vote_tally(message_stream(spark, source), dim, root)
    paths = TallyPaths(root)
    raw = spark.read.option("basePath", paths.changelog).parquet(f"{paths.changelog}/batch_id=*")
    decoded = {}
    for row in raw.collect():
        value = json.loads(row["value"])
        decoded.setdefault(row["batch_id"], {})[value["candidate_id"]] = value["vote_count"]
    # Empty micro-batches (watermark advances) publish nothing, so only the
    # batches that changed counts appear, in order.
    assert [decoded[b] for b in sorted(decoded)] == [
        {"c1": 3, "c2": 1, "c4": 1, "c5": 1, "c7": 1},
        {"c3": 1, "c6": 1, "c7": 3},
        {"c2": 2, "c4": 1, "c7": 4},
    ]
    # A restart with no new input publishes nothing.
    tally_stream.run_vote_tally(message_stream(spark, source), dim, root)
    again = spark.read.option("basePath", paths.changelog).parquet(f"{paths.changelog}/batch_id=*")
    assert again.select("batch_id").distinct().count() == 3
    final = tally_stream.compact_changelog(tally_stream.read_changelog(spark, paths.changelog))
    assert _counts(final.collect()) == {"c1": 3, "c2": 2, "c3": 1, "c4": 1, "c5": 1, "c6": 1,
                                        "c7": 4}


def test_stream_equals_batch(spark, tmp_path):
    source, root = str(tmp_path / "topic"), str(tmp_path / "run")
    for batch in range(3):
        he.write_vote_batch(source, batch)
    dim = _dimension(spark)
    tally_stream.run_vote_tally(message_stream(spark, source, max_files_per_trigger=1),
                                dim, root)
    streamed = tally_stream.compact_changelog(
        tally_stream.read_changelog(spark, TallyPaths(root).changelog))
    batch = ops.enriched_tally(vote_events(read_message_log(spark, source)), dim)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_copies_of_a_message_count_once(spark, tmp_path):
    source, root = str(tmp_path / "topic"), str(tmp_path / "run")
    rows = he.message_rows(0)
    he.write_messages(source, "with-copies", rows + rows[:2])
    dim = _dimension(spark)
    tally_stream.run_vote_tally(message_stream(spark, source), dim, root)
    streamed = tally_stream.compact_changelog(
        tally_stream.read_changelog(spark, TallyPaths(root).changelog))
    assert _counts(streamed.collect())["c1"] == 3
    batch = ops.enriched_tally(vote_events(read_message_log(spark, source)), dim)
    assert _counts(batch.collect())["c1"] == 3


def _tally(spark, tmp_path):
    source = str(tmp_path / "topic")
    for batch in range(3):
        he.write_vote_batch(source, batch)
    return ops.enriched_tally(vote_events(read_message_log(spark, source)), _dimension(spark))


def test_votes_per_constituency_counts_unknown_and_malformed(spark, tmp_path):
    source = str(tmp_path / "topic")
    for batch in range(3):
        he.write_vote_batch(source, batch)
    polled = ops.votes_per_constituency(vote_events(read_message_log(spark, source)))
    assert {r[0]: r[1] for r in polled.collect()} == {"K1": 7, "K2": 3, "K3": 5, None: 0}


def test_result_views(spark, tmp_path):
    tally = _tally(spark, tmp_path)
    leaders = {r["constituency_id"]: r["candidate_id"]
               for r in res.constituency_leader(tally).collect()}
    assert leaders == {"K1": "c1", "K2": "c4", "K3": "c7"}
    assert {r[0]: r[1] for r in res.party_candidate_count(tally).collect()} == \
        {"Beta": 3, "Alpha": 2, "Gamma": 2}
    assert {r[0]: r[1] for r in res.party_seats_led(tally).collect()} == {"Alpha": 2, "Gamma": 1}
    share = {r[0]: (r[1], r[2]) for r in res.party_vote_share(tally).collect()}
    assert share == {"Gamma": (5, 38.5), "Alpha": (4, 30.8), "Beta": (4, 30.8)}
    assert res.leading_party(tally).first()["party_name"] == "Gamma"
    north_riverside = res.constituency_results(tally, "North", "Riverside")
    assert [r["candidate_id"] for r in north_riverside.orderBy("position").collect()] == \
        ["c1", "c2", "c3"]
    north = res.constituency_results(tally, "North")
    assert sorted(r["candidate_id"] for r in north.collect()) == \
        ["c1", "c2", "c3", "c4", "c5", "c6"]
    assert [r["position"] for r in north.orderBy("position").collect()] == list(range(6))
    summary = {r["party_name"]: tuple(r)[1:] for r in res.party_results_summary(tally).collect()}
    assert summary == {"Gamma": (5, 38.5, 2, 1), "Alpha": (4, 30.8, 2, 2), "Beta": (4, 30.8, 3, 0)}


def test_margin_and_rank(spark, tmp_path):
    tally = _tally(spark, tmp_path)
    margins = {r["constituency_id"]: (r["leader_id"], r["runner_up_id"], r["margin"])
               for r in res.margin_of_victory(tally).collect()}
    assert margins == {"K1": ("c1", "c2", 1), "K2": ("c4", "c5", 0), "K3": ("c7", None, 4)}
    ranks = {r["candidate_id"]: r["rank"] for r in res.candidate_rank(tally).collect()}
    assert ranks == {"c1": 1, "c2": 2, "c3": 3, "c4": 1, "c5": 2, "c6": 3, "c7": 1}


def test_empty_tally_views(spark):
    from ballotbox import schemas
    empty = spark.createDataFrame([], schemas.TALLY_ROW)
    assert res.leading_party(empty).count() == 0
    assert res.party_vote_share(empty).count() == 0
    assert res.constituency_leader(empty).count() == 0
    assert res.top_parties(res.party_candidate_count(empty),
                           "leading_constituencies_count", 5).count() == 0


def test_latest_tally_prefers_highest_count_then_latest(spark, tmp_path):
    rows = [
        he.tally_message("K1", "c1", 2, "Alpha", "Riverside", "North", 0, 0, 10),
        he.tally_message("K1", "c1", 5, "Alpha", "Riverside", "North", 0, 1, 20),
        he.tally_message("K1", "c1", 3, "Alpha", "Riverside", "North", 1, 0, 30),
        he.tally_message("K1", "c1", 5, "Alpha v2", "Riverside", "North", 1, 1, 40),
        he.tally_message(None, "c2", 1, "Beta", None, None, 0, 2, 50),
        he.tally_message("K2", None, 9, "Beta", "Hilltop", "North", 0, 3, 60),
        he.tally_message(None, None, None, None, None, None, 0, 4, 70, value=b'{"candidate_id":'),
    ]
    folder = str(tmp_path / "tally")
    he.write_messages(folder, "log", rows + rows[:1])
    from ballotbox.sources.messages import counted_tally_rows
    tally = ops.latest_tally(counted_tally_rows(read_message_log(spark, folder)))
    got = {(r["constituency_id"], r["candidate_id"]): (r["vote_count"], r["party_name"])
           for r in tally.collect()}
    assert got == {("K1", "c1"): (5, "Alpha v2"), (None, "c2"): (1, "Beta")}
    assert tally.filter(F.col("constituency_id").isNull()).count() == 1
