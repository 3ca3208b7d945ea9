"""Ledger, live results and compaction: replays and empty batches change nothing."""
from ballotbox.sources.messages import message_stream, read_message_log
from ballotbox.streaming import ledger
from tests import hand_election as he


def test_ledger_keeps_earliest_time_and_survives_replay(spark, tmp_path):
    source, root = str(tmp_path / "topic"), str(tmp_path / "run")
    voters = spark.createDataFrame([(f"v{i:02d}",) for i in range(1, 15)], "id string")
    cands = spark.createDataFrame([(c[0],) for c in he.CANDIDATES], "id string")
    for batch in range(3):
        he.write_vote_batch(source, batch)
        ledger.run_ledger(spark, message_stream(spark, source), voters, cands, root)
    rows = {(r["voter_id"], r["candidate_id"]): r["voting_time"]
            for r in ledger.read_ledger(spark, root).collect()}
    assert rows[("v10", "c7")] == he.T0 + 602
    assert rows[("v13", "c2")] == he.T0 - 3600
    assert ("v12", "cX") not in rows
    assert len(rows) == 13
    # Replaying a batch id rewrites its own folder only.
    before = spark.read.parquet(f"{root}/ledger/batch_id=0").count()
    writer = ledger.append_batch(voters, cands, f"{root}/ledger")
    writer(read_message_log(spark, f"{source}/votes-0.parquet"), 0)
    assert spark.read.parquet(f"{root}/ledger/batch_id=0").count() == before
    assert ledger.read_ledger(spark, root).count() == 13


def _tally_rows():
    m = he.tally_message
    first = [m("K1", "c1", 2, "Alpha", "Riverside", "North", 0, 0, 10),
             m("K1", "c2", 1, "Beta", "Riverside", "North", 0, 1, 11),
             m("K2", "c4", 1, "Alpha", "Hilltop", "North", 1, 0, 12)]
    second = [m("K1", "c1", 3, "Alpha", "Riverside", "North", 0, 2, 20),
              m("K1", "c1", 2, "Alpha", "Riverside", "North", 0, 3, 21),   # late, lower
              m("K1", "c2", 4, "Beta", "Riverside", "North", 1, 1, 22),
              m(None, None, None, None, None, None, 1, 2, 23, value=b"{oops")]
    return first, second
