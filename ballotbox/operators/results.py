"""Result views over the current tally: leaders, party standings, rankings, drill-downs.

The tally holds one row per (constituency, candidate), so these views scale
with the number of candidates, not votes. Ties are broken by a total order
everywhere: vote_count descending, then candidate_id (or party_name) ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.functions.text import pct_half_up
from ballotbox.operators.ordering import number_rows



def _by_votes() -> list:
    return [F.col("vote_count").desc(), F.col("candidate_id").asc()]


def ranked_in_constituency(tally: DataFrame) -> DataFrame:
    """Adds ``rank``: 1-based position within constituency_id by votes, never tied."""
    w = Window.partitionBy("constituency_id").orderBy(*_by_votes())
    return tally.withColumn("rank", F.row_number().over(w))


def candidate_rank(tally: DataFrame) -> DataFrame:
    return ranked_in_constituency(tally).select(
        "constituency_id", "candidate_id", "rank", "candidate_name", "party_name", "vote_count")


def constituency_leader(tally: DataFrame) -> DataFrame:
    """The highest-count row per constituency_id; ties go to the smallest candidate_id.

    A min over (-votes, candidate_id, ...) combines map-side, so no constituency's
    rows are gathered into one task.
    """
    best = F.min(F.struct((-F.col("vote_count")).alias("neg"), "candidate_id",
                          "constituency_name", "candidate_name", "party_name",
                          "vote_count")).alias("b")
    return tally.groupBy("constituency_id").agg(best).select(
        "constituency_id", "b.constituency_name", "b.candidate_id", "b.candidate_name",
        "b.party_name", "b.vote_count")


def leaders_by_name(leaders: DataFrame) -> DataFrame:
    """Leaders numbered by constituency name, then id (NULLs first)."""
    order = [F.col("constituency_name").asc_nulls_first(),
             F.col("constituency_id").asc_nulls_first()]
    return number_rows(leaders, order).select(
        F.col("position").cast("int").alias("position"), "constituency_id",
        "constituency_name", "candidate_name", "party_name", "vote_count")


def margin_of_victory(tally: DataFrame) -> DataFrame:
    """Leader, runner-up and margin per constituency; margin is the leader's votes when alone."""
    top2 = ranked_in_constituency(tally).filter("rank <= 2")

    def pick(rank: int, col: str):
        return F.max(F.when(F.col("rank") == rank, F.col(col)))

    out = top2.groupBy("constituency_id").agg(
        pick(1, "constituency_name").alias("constituency_name"),
        pick(1, "candidate_id").alias("leader_id"),
        pick(1, "party_name").alias("leader_party"),
        pick(1, "vote_count").alias("leader_votes"),
        pick(2, "candidate_id").alias("runner_up_id"),
        pick(2, "party_name").alias("runner_up_party"),
        pick(2, "vote_count").alias("runner_up_votes"))
    return out.withColumn(
        "margin", F.col("leader_votes") - F.coalesce(F.col("runner_up_votes"), F.lit(0)))


def party_candidate_count(tally: DataFrame) -> DataFrame:
    """Tally rows per party_name: the candidates of the party who received a vote."""
    return tally.groupBy("party_name").agg(F.count(F.lit(1)).alias("leading_constituencies_count"))


def party_seats_led(tally: DataFrame) -> DataFrame:
    """Constituencies led per party; parties leading none are absent."""
    return (constituency_leader(tally).groupBy("party_name")
            .agg(F.count(F.lit(1)).alias("leading_constituencies_count")))


def party_vote_totals(tally: DataFrame) -> DataFrame:
    return tally.groupBy("party_name").agg(F.sum("vote_count").cast("bigint").alias("total_votes"))


def with_share(totals: DataFrame) -> DataFrame:
    """Adds ``share_pct`` of the grand total. The grand total is a window over the
    per-party rows, which number the parties, not the votes."""
    grand = F.sum("total_votes").over(Window.partitionBy())
    return totals.withColumn("share_pct", pct_half_up(F.col("total_votes"), grand))


def party_vote_share(tally: DataFrame) -> DataFrame:
    return with_share(party_vote_totals(tally)).select("party_name", "total_votes", "share_pct")


def leading_party(tally: DataFrame) -> DataFrame:
    """The non-NULL party with most votes; ties to the smallest name. No row for an empty tally."""
    return (party_vote_totals(tally).filter(F.col("party_name").isNotNull())
            .orderBy(F.col("total_votes").desc(), F.col("party_name").asc()).limit(1))


def _with_leader_flag(tally: DataFrame) -> DataFrame:
    return ranked_in_constituency(tally).withColumn(
        "is_leader", (F.col("rank") == 1).cast("bigint"))


def party_results_summary(tally: DataFrame) -> DataFrame:
    """Per party: votes, share, candidates with votes and constituencies led, in one pass."""
    per_party = _with_leader_flag(tally).groupBy("party_name").agg(
        F.sum("vote_count").cast("bigint").alias("total_votes"),
        F.count(F.lit(1)).alias("candidates_with_votes"),
        F.sum("is_leader").cast("bigint").alias("seats_led"))
    return with_share(per_party).select("party_name", "total_votes", "share_pct",
                                        "candidates_with_votes", "seats_led")


def state_party_totals(tally: DataFrame) -> DataFrame:
    """Per (state, party): votes, candidates with votes and seats led."""
    return _with_leader_flag(tally).groupBy("state", "party_name").agg(
        F.sum("vote_count").cast("bigint").alias("total_votes"),
        F.count(F.lit(1)).alias("candidates_with_votes"),
        F.sum("is_leader").cast("bigint").alias("seats_led"))


def top_parties(counts: DataFrame, metric: str, k: int) -> DataFrame:
    """The first ``k`` parties by ``metric`` descending, then name (NULL last), numbered from 1.

    ``orderBy().limit()`` plans a distributed top-k; only ``k`` rows meet in one task.
    """
    order = [F.col(metric).desc(), F.col("party_name").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "party_name", metric)


def filter_by_state(tally: DataFrame, state: str) -> DataFrame:
    """Tally rows whose state equals ``state`` exactly; NULL never matches."""
    return tally.filter(F.col("state") == F.lit(state))


def drilldown(tally: DataFrame, state: str, constituency_name: str | None = None) -> DataFrame:
    """A state's rows, optionally narrowed to one constituency name within that state."""
    rows = filter_by_state(tally, state)
    if constituency_name is not None:
        rows = rows.filter(F.col("constituency_name") == F.lit(constituency_name))
    return rows


def constituency_results(tally: DataFrame, state: str,
                         constituency_name: str | None = None) -> DataFrame:
    """The drill-down ordered by votes, positions from 0."""
    rows = number_rows(drilldown(tally, state, constituency_name), _by_votes(), start=0)
    return rows.select(
        F.col("position").cast("int").alias("position"), "constituency_id",
        "constituency_name", "candidate_id", "candidate_name", "party_name", "vote_count")


def tally_gains(before: DataFrame, after: DataFrame) -> DataFrame:
    """Candidates of ``after`` that ``before`` lacks or counts lower, with the votes added."""
    held = before.select(F.col("constituency_id").alias("_place"), F.col("candidate_id").alias("_who"),
                         F.col("vote_count").alias("previous_count"))
    joined = after.join(held, F.col("candidate_id").eqNullSafe(F.col("_who"))
                        & F.col("constituency_id").eqNullSafe(F.col("_place")), "left")
    added = F.col("vote_count") - F.coalesce("previous_count", F.lit(0))
    return (joined.filter(F.col("previous_count").isNull() | (F.col("vote_count") > F.col("previous_count")))
            .select("constituency_id", "candidate_id", "candidate_name", "party_name",
                    "previous_count", "vote_count", added.alias("votes_added")))


def states_with_results(tally: DataFrame) -> DataFrame:
    return tally.select("state").distinct()


def constituency_names_in_state(tally: DataFrame, state: str) -> DataFrame:
    return filter_by_state(tally, state).select("constituency_name").distinct()
