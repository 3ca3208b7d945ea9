"""Constraint checks and the validated load on one-field changes of a valid row."""

import pytest

from ballotbox import schemas
from ballotbox.operators import quality as q

# A valid voter, made up for the tests.
VALID = ("v1", "Asha Rao", "female", 30, "Town", "State", "123456", "0123456789", "K1")
FIELDS = [f.name for f in schemas.VOTERS.fields]


def voter(**changes):
    row = dict(zip(FIELDS, VALID))
    row.update(changes)
    return tuple(row[f] for f in FIELDS)


def length_hits(spark, row):
    df = spark.createDataFrame([row], schemas.VOTERS)
    return q.check_length(df, "voters", q.RULES["voters"]).collect()


@pytest.mark.parametrize("change,column", [({"name": None}, "name"), ({"age": None}, "age")])
def test_not_null(spark, change, column):
    df = spark.createDataFrame([voter(**change)], schemas.VOTERS)
    got = q.check_not_null(df, "voters", ["name", "age"]).collect()
    assert [(r["column_name"], r["violating_rows"]) for r in got] == [(column, 1)]


@pytest.mark.parametrize("value,bad", [("Male", True), ("other", True), ("male", False),
                                       (None, False), ("others", False)])
def test_domain(spark, value, bad):
    df = spark.createDataFrame([voter(gender=value)], schemas.VOTERS)
    assert (q.check_domain(df, "voters", "gender", q.GENDERS).count() == 1) == bad


@pytest.mark.parametrize("change,bad", [
    ({"phone_number": "012345678"}, True), ({"phone_number": "01234567891"}, True),
    ({"pincode": "12345678901"}, True), ({"phone_number": "abcdefghij"}, False),
    ({"phone_number": None}, False), ({"constituency_id": None}, False),
    ({"name": "é" * 255}, False), ({"name": "é" * 256}, True)])
def test_length(spark, change, bad):
    assert bool(length_hits(spark, voter(**change))) == bad


def test_primary_key_counts_copies_and_versions(spark):
    rows = [voter(), voter(), voter(city="Other"), voter(id="v2")]
    df = spark.createDataFrame(rows, schemas.VOTERS)
    got = q.check_primary_key(df, "voters", FIELDS).collect()
    assert [(r["id"], r["row_count"], r["versions"]) for r in got] == [("v1", 3, 2)]


def test_foreign_key(spark):
    votes = spark.createDataFrame([("v1", "c1"), ("v1", "cX"), ("v2", None)],
                                  "id string, candidate_id string")
    parents = spark.createDataFrame([("c1",)], "key string")
    got = q.check_foreign_key(votes, "votes", "candidate_id", parents).collect()
    assert [(r["id"], r["missing_value"], r["violating_rows"]) for r in got] == [("v1", "cX", 1)]


def test_empty_table_has_no_violations(spark):
    df = spark.createDataFrame([], schemas.VOTERS)
    assert q.check_not_null(df, "voters", ["name", "age"]).count() == 0
    assert q.check_length(df, "voters", q.RULES["voters"]).count() == 0
    assert q.check_primary_key(df, "voters", FIELDS).count() == 0


def test_registrant_rule_rejects_unknown_constituency(spark):
    from ballotbox.operators.registry import registrant_rule
    rows = spark.createDataFrame([voter(), voter(id="v2", constituency_id="K9")],
                                 schemas.VOTERS)
    known = spark.createDataFrame([("K1", "One", "S")], schemas.CONSTITUENCIES)
    got = {r["id"]: r["rule"] for r in registrant_rule(known)(rows).collect()}
    assert got == {"v1": None, "v2": "unresolved:constituency_id"}
