"""Tables that outlast a run: resets, repeated runs and whole elections at one place."""

import pytest

from ballotbox import schemas
from ballotbox.plans import election_day
from ballotbox.sources.schema_tables import append_run, ensure_tables, reset_tables, rows_of
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_ledger_grows_by_each_run_and_not_by_repeated_ones(spark):
    votes = [spark.createDataFrame([(f"v{k}", "c1", k)], schemas.VOTES) for k in range(3)]
    ensure_tables(spark, "growing")
    for run, rows_in, total in (("a", votes[0], 1), ("b's", votes[1], 2), ("a", votes[0], 2), ("a", votes[2], 2)):
        append_run(spark, "growing", "votes", rows_in, run)
        ensure_tables(spark, "growing")
        assert rows_of(spark, "growing", "votes").count() == total
    assert [r.voter_id for r in rows_of(spark, "growing", "votes", "b's").collect()] == ["v1"]
    reset_tables(spark, "growing")
    assert rows_of(spark, "growing", "votes").count() == 0


def test_tables_with_files_of_their_own_are_not_replaced(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA kept LOCATION '{tmp_path}'")
    spark.sql("CREATE TABLE kept.votes (voter_id string) USING parquet")
    with pytest.raises(ValueError, match="kept.votes"):
        reset_tables(spark, "kept")
    assert spark.table("kept.votes").count() == 0


def test_two_elections_at_one_place_are_the_same(spark):
    first = rows(election_day.election_day_run(spark, data_dir("odd"), "polling"))
    ledger = rows(rows_of(spark, "polling", "votes"))
    assert rows(election_day.election_day_run(spark, data_dir("odd"), "polling")) == first
    assert rows(rows_of(spark, "polling", "votes")) == ledger
    counted = spark.sql("SELECT sum(vote_count) FROM polling.current_tally").first()[0]
    partyless = spark.sql("SELECT count(*) FROM polling.votes JOIN polling.candidates c ON c.id = candidate_id "
                          "WHERE c.party_id IS NULL").first()[0]
    assert counted + partyless == len(ledger) > 0
    assert rows_of(spark, "polling", "vote_messages").count() == len(ledger)
    assert spark.table("polling.constituency_leader").count() > 0
