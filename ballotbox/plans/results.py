"""Result views over the current tally compacted from the tally changelog topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.operators import results as res
from ballotbox.operators import tally as ops
from ballotbox.sources.messages import counted_tally_rows, decoded_tally_messages
from ballotbox.sources.tables import read_table

# The moment used by the point-in-time views: the middle of polling day.
AS_OF = "2026-11-17 08:30:00+00:00"
# The state used by the drill-down views by default.
STATE = "Orvanda"


def changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tally_messages")


def current_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_tally(counted_tally_rows(changelog(spark, tables_dir)))


def latest_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (constituency_id, candidate_id) with its highest cumulative count."""
    return current_tally(spark, tables_dir)


def tally_as_of_time(spark: SparkSession, tables_dir: str, at: str = AS_OF) -> DataFrame:
    """The tally as it stood at ``at``, from the messages that had arrived by then."""
    return ops.tally_as_of(counted_tally_rows(changelog(spark, tables_dir)), at)


def distinct_tally_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded changelog rows with fully identical rows removed."""
    rows = decoded_tally_messages(changelog(spark, tables_dir))
    return ops.distinct_rows(rows)


def union_tallies(spark: SparkSession, tables_dir: str, at: str = AS_OF) -> DataFrame:
    """Rows read before ``at`` (three columns) appended to those read from ``at`` on."""
    rows = decoded_tally_messages(changelog(spark, tables_dir))
    cutoff = F.to_timestamp(F.lit(at))
    held = rows.filter(F.col("timestamp") < cutoff).select("candidate_id", "vote_count",
                                                            "constituency_id")
    new = rows.filter(F.col("timestamp") >= cutoff).drop("partition", "offset", "timestamp")
    return ops.union_tallies(held, new)


def constituency_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading candidate of every constituency in the full current tally."""
    return res.constituency_leader(current_tally(spark, tables_dir))


def leaders_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituency leaders in order of constituency name."""
    return res.leaders_by_name(res.constituency_leader(current_tally(spark, tables_dir)))


def candidate_rank_in_constituency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tally row with its untied rank in its constituency."""
    return res.candidate_rank(current_tally(spark, tables_dir))


def margin_of_victory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader, runner-up and winning margin per constituency."""
    return res.margin_of_victory(current_tally(spark, tables_dir))


def party_candidate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally rows per party: the figure the results page labels leading constituencies."""
    return res.party_candidate_count(current_tally(spark, tables_dir))


def party_seats_led(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituencies each party leads."""
    return res.party_seats_led(current_tally(spark, tables_dir))


def party_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current votes per party name."""
    return res.party_vote_totals(current_tally(spark, tables_dir))


def party_vote_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's votes and percentage of all votes, to one decimal."""
    return res.party_vote_share(current_tally(spark, tables_dir))


def leading_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The party with the most votes."""
    return res.leading_party(current_tally(spark, tables_dir))


def party_results_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per party."""
    return res.party_results_summary(current_tally(spark, tables_dir))


def state_party_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes, candidates with votes and seats led per party within each state."""
    return res.state_party_totals(current_tally(spark, tables_dir))


def top5_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five parties with most tally rows."""
    counts = res.party_candidate_count(current_tally(spark, tables_dir))
    return res.top_parties(counts, "leading_constituencies_count", 5)


def top3_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three parties with most tally rows."""
    counts = res.party_candidate_count(current_tally(spark, tables_dir))
    return res.top_parties(counts, "leading_constituencies_count", 3)


def filter_by_state(spark: SparkSession, tables_dir: str, state: str = STATE) -> DataFrame:
    """The tally rows of one state."""
    return res.filter_by_state(current_tally(spark, tables_dir), state)


def constituency_results(spark: SparkSession, tables_dir: str, state: str = STATE,
                         constituency_name: str | None = None) -> DataFrame:
    """Drill-down for a state (and optionally a constituency name), positions from 0."""
    return res.constituency_results(current_tally(spark, tables_dir), state, constituency_name)


def states_with_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States with at least one tally row."""
    return res.states_with_results(current_tally(spark, tables_dir))


def constituency_names_in_state(spark: SparkSession, tables_dir: str,
                                state: str = STATE) -> DataFrame:
    """Constituency names with results in one state."""
    return res.constituency_names_in_state(current_tally(spark, tables_dir), state)
