"""Operators on small tables (made up for the tests) against rows worked out by hand."""

import hashlib
import json

from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.operators import registry, results, tally

ROSTER_CANDIDATES = [("c2", "K1"), ("c1", "K1"), ("c1", "K1"), ("c3", "K2"), ("c4", None)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def candidates(spark):
    return spark.createDataFrame([(c, c, "male", 40, None, "A", k) for c, k in ROSTER_CANDIDATES],
                                 schemas.CANDIDATES)


def voters(spark, *pairs):
    return spark.createDataFrame([(v, v, "female", 30, "Town", None, "1", "2", k) for v, k in pairs],
                                 schemas.VOTERS)


def tally_table(spark, *entries):
    return spark.createDataFrame(
        [(k, c, n, party, k, c, state) for k, c, n, party, state in entries], schemas.TALLY_ROW)


def hashed(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_rosters(spark):
    roster = registry.candidate_roster(candidates(spark))
    assert rows(roster) == [("K1", ["c1", "c2"], 2), ("K2", ["c3"], 1)]
    roll = voters(spark, ("v1", "K1"), ("v1", "K1"), ("v2", "K9"), ("v3", None))
    assert rows(registry.voter_roster_join(roll, roster)) == [
        ("v1", "K1", ["c1", "c2"]), ("v2", "K9", None), ("v3", None, None)]
    assert sorted(r["id"] for r in registry.candidates_for_voters(candidates(spark), roll).collect()) \
        == ["c1", "c2"]
    assert rows(registry.voter_count(roll)) == [(4, 3)]


def test_votes_follow_the_roster_and_keep_nulls_in_the_message(spark):
    roster = registry.candidate_roster(candidates(spark))
    roll = voters(spark, ("v1", "K1"), ("v1", "K1"), ("v2", "K2"), ("v3", "K9"), ("v4", None))
    votes = registry.cast_votes(roll, roster, F.lit(1000))
    first = ["c1", "c2"][hashed("vote:v1") % 2]
    assert rows(votes.select("id", "candidate_id", "voted_time")) == [("v1", first, 1000), ("v2", "c3", 1000)]
    sent = {r["key"]: json.loads(r["value"]) for r in registry.keyed_vote_messages(votes).collect()}
    assert sent["v2"] == {
        "id": "v2", "name": "v2", "gender": "female", "age": 30, "city": "Town", "state": None,
        "pincode": "1", "phone_number": "2", "constituency_id": "K2", "candidate_id": "c3",
        "voted_time": 1000}


def test_samples_take_the_smallest_hashes(spark):
    ids = [f"p{k}" for k in range(12)]
    parties = spark.createDataFrame([(p, p.upper()) for p in ids + ids[:3]], schemas.PARTIES)
    ranked = sorted(ids, key=lambda p: (hashed("s:" + p), p))
    sample = registry.sample_exact(parties, "id", "s:", 5)
    assert sorted(r["id"] for r in sample.collect()) == sorted(ranked[:5])
    assert registry.sample_exact(parties, "id", "s:", 50).count() == 12
    others = [p for p in ranked if p not in ("p0", "p5")][:2]
    parties = parties.distinct()
    assert rows(registry.sample_with_pinned(parties, ["p0", "p5"], 4, "s:")) == sorted(
        [(p, p.upper(), p in ("p0", "p5")) for p in ["p0", "p5", *others]], key=repr)


def test_tallies_join_up_by_name_and_lose_equal_rows(spark):
    held = tally_table(spark, ("K1", "c1", 3, "A", "North"))
    new = tally_table(spark, ("K1", "c1", 3, "A", "North"), (None, "c2", 1, None, None))
    both = tally.union_tallies(held, new.select(*reversed(new.columns)))
    expected = [("K1", "c1", 3, "A", "K1", "c1", "North"), (None, "c2", 1, None, None, "c2", None)]
    assert rows(both) == sorted([*expected, expected[0]], key=repr)
    assert rows(tally.distinct_rows(both)) == sorted(expected, key=repr)
    assert rows(tally.union_tallies(spark.createDataFrame([()] * 0, "struct<>"), held)) == expected[:1]


def test_top_parties_and_selectors(spark):
    entries = [("K%d" % k, f"c{party}{k}", 1, party, "North" if k % 2 else "South")
               for party, n in (("F", 1), ("E", 2), ("D", 2), ("C", 4), ("B", 5), ("A", 2)) for k in range(n)]
    votes = tally_table(spark, *entries)
    top = results.top_parties(results.party_candidate_count(votes), "leading_constituencies_count", 5)
    expected = [(1, "B", 5), (2, "C", 4), (3, "A", 2), (4, "D", 2), (5, "E", 2)]
    assert rows(top) == expected
    assert rows(results.top_parties(results.party_candidate_count(votes),
                                    "leading_constituencies_count", 3)) == expected[:3]
    assert rows(results.states_with_results(votes)) == [("North",), ("South",)]
    assert rows(results.constituency_names_in_state(votes, "North")) == [("K1",), ("K3",)]


def test_a_hot_constituency_is_split_among_tasks(spark, tmp_path):
    from ballotbox.sources.tables import written_table
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name) for name in settings}
    roll = spark.range(200_000).selectExpr(
        "md5(cast(id as string)) as id", "if(id % 10 < 6, 'K0', concat('K', id % 1000)) as constituency_id")
    slate = spark.range(1000).selectExpr("concat('c', id) as id", "concat('K', id) as constituency_id")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = registry.voter_roster_join(
            roll, written_table(registry.candidate_roster(slate), "candidate_roster"))
        joined.write.parquet(str(tmp_path / "joined"))
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "skew=true" in plan
    assert spark.read.parquet(str(tmp_path / "joined")).where("candidate_ids is null").count() == 0
