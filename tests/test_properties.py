"""Laws the jobs must keep, checked on generated changelogs and tables."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ballotbox import schemas
from ballotbox.operators import registry
from ballotbox.operators import results as res
from ballotbox.operators import tally as ops
from ballotbox.sources.slices import key_range_predicates, slice_by_key

_ROW = st.tuples(st.sampled_from(["K1", "K2", None]), st.sampled_from(["c1", "c2", "c3"]),
                 st.integers(0, 20), st.sampled_from(["Alpha", "Beta", None]),
                 st.integers(0, 3), st.integers(0, 50), st.integers(0, 1000))


def _frame(spark, rows):
    data = [(k, c, n, p, "name", c, "S", part, off, f"2026-11-17 02:{ts // 60 % 60:02d}:00")
            for k, c, n, p, part, off, ts in rows]
    return spark.createDataFrame(
        data, "constituency_id string, candidate_id string, vote_count bigint, "
              "party_name string, constituency_name string, candidate_name string, "
              "state string, partition int, offset bigint, timestamp_text string"
    ).selectExpr("*", "to_timestamp(timestamp_text) AS timestamp").drop("timestamp_text")


@settings(max_examples=15, deadline=None)
@given(st.lists(_ROW, min_size=1, max_size=25), st.randoms())
def test_latest_tally_ignores_order_and_repeats(spark, rows, rnd):
    # Rows sharing (partition, offset) must be copies, as in a message log.
    unique = list({(r[4], r[5]): r for r in rows}.values())
    shuffled = unique + rnd.sample(unique, k=min(3, len(unique)))
    rnd.shuffle(shuffled)
    a = ops.latest_tally(_frame(spark, unique)).collect()
    b = ops.latest_tally(_frame(spark, shuffled)).collect()
    def key(r):
        return (r[0] or "", r[1])
    assert sorted(a, key=key) == sorted(b, key=key)


@settings(max_examples=10, deadline=None)
@given(st.lists(_ROW, min_size=1, max_size=25))
def test_party_totals_and_seats_add_up(spark, rows):
    tally = ops.latest_tally(_frame(spark, list({(r[4], r[5]): r for r in rows}.values())))
    total = sum(r["vote_count"] for r in tally.collect())
    summary = res.party_results_summary(tally).collect()
    assert sum(r["total_votes"] for r in summary) == total
    constituencies = {r["constituency_id"] for r in tally.collect()}
    assert sum(r["seats_led"] for r in summary) == len(constituencies)
    assert sum(r["leading_constituencies_count"] for r in res.party_seats_led(tally).collect()) \
        == len(constituencies)


def test_pages_cover_the_roll_exactly_once(spark):
    rnd = random.Random(7)
    rows = [(f"v{rnd.randint(0, 30):02d}", rnd.choice(["a", None]), None, rnd.randint(18, 90),
             None, None, None, None, rnd.choice(["K1", None])) for _ in range(47)]
    df = spark.createDataFrame(rows, schemas.VOTERS)
    seen = []
    for number in range(1, 5):
        page = registry.voter_page(df, 15, number).collect()
        assert [r["position"] for r in page] == list(range((number - 1) * 15 + 1,
                                                           min(number * 15, 47) + 1))
        seen += [tuple(r)[1:] for r in page]
    assert sorted(seen, key=str) == sorted(rows, key=str)
    assert registry.voter_page(df, 15, 5).count() == 0


def test_slices_return_every_row_whatever_their_number(spark):
    rows = [(f"{c}{i}", "n", None, 30, None, None, None, None, None)
            for c in "0a7f" for i in range(5)] + [(None, "n", None, 30, None, None, None, None,
                                                   None)] * 2
    df = spark.createDataFrame(rows, schemas.VOTERS)
    for slices in (1, 3, 16):
        assert sorted(slice_by_key(df, "id", slices).collect(), key=str) == \
            sorted(df.collect(), key=str)
    preds = key_range_predicates("id", ["3", "a", "c"])
    union = None
    for pred in preds:
        part = df.filter(pred)
        union = part if union is None else union.unionByName(part)
    assert sorted(union.collect(), key=str) == sorted(df.collect(), key=str)


def test_exported_json_parses_back(spark):
    from ballotbox.functions.codec import row_to_json
    tally = spark.createDataFrame([("K1", "c1", 3, "A", None, "c1", "S")], schemas.TALLY_ROW)
    value = tally.select(row_to_json(*schemas.TALLY_FIELDS).alias("v")).first()["v"]
    assert json.loads(value) == {"constituency_id": "K1", "candidate_id": "c1", "vote_count": 3,
                                 "party_name": "A", "candidate_name": "c1", "state": "S"}
    kept = tally.select(row_to_json(*schemas.TALLY_FIELDS, keep_nulls=True).alias("v")).first()
    assert json.loads(kept["v"])["constituency_name"] is None
