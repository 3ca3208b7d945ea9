"""Calling constituencies and comparing winners, on rows worked out by hand."""

from ballotbox.operators import recount


def test_a_lead_must_exceed_the_voters_still_to_come(spark):
    candidates = spark.createDataFrame(
        [("a", "x"), ("b", "x"), ("b", "x"), ("c", "y"), ("d", "z"), ("e", "z"), ("f", None)], "id string, constituency_id string")
    voters = spark.createDataFrame(
        [("1", "x"), ("2", "x"), ("3", "x"), ("3", "x"), ("4", "x"), ("5", "y"), ("6", "y"), ("7", None)],
        "id string, constituency_id string")
    counted = spark.createDataFrame([("1", "a"), ("2", "a"), ("5", "c")], "id string, candidate_id string")
    found = {tuple(r) for r in recount.decided_constituencies(counted, voters, candidates).collect()}
    assert found == {("x", "a", 2, 0, 2, False), ("y", "c", 1, None, 1, True)}
    counted = counted.unionByName(spark.createDataFrame([("3", "a")], counted.schema))
    found = {r.constituency_id: r.decided for r in recount.decided_constituencies(counted, voters, candidates).collect()}
    assert found["x"]


def test_winners_change_or_stand_on_one_side(spark):
    kinds = ("constituency_id string, candidate_id string, vote_count long, party_name string, "
             "constituency_name string, candidate_name string")
    published, recounted = (spark.createDataFrame([(*r, "p", "n", "m") for r in rows], kinds) for rows in (
        [("x", "a", 5), ("x", "b", 4), ("y", "c", 3), (None, "d", 1)],
        [("x", "a", 3), ("x", "b", 4), ("y", "c", 1), ("z", "e", 2)]))
    found = {tuple(r) for r in recount.changed_winners(published, recounted).collect()}
    assert found == {("x", "a", "p", 5, "b", "p", 4), (None, "d", "p", 1, None, None, None),
                     ("z", None, None, None, "e", "p", 2)}
