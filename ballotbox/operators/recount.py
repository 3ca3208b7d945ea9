"""Counting the vote messages anew: against the published tally, by voter group, and
with one vote per registered voter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.functions.text import pct_half_up
from ballotbox.operators.results import constituency_leader, ranked_in_constituency
from ballotbox.operators.tally import TALLY_KEY


def differing_counts(published: DataFrame, recounted: DataFrame) -> DataFrame:
    """Candidates whose counts differ between two tallies, or that only one of them has.

    The tallies are appended and grouped, so NULL constituencies match and one shuffle does.
    """
    absent = F.lit(None).cast("bigint")
    both = (published.select(*TALLY_KEY, F.col("vote_count").alias("published_votes"),
                             absent.alias("recounted_votes"))
            .unionByName(recounted.select(*TALLY_KEY, absent.alias("published_votes"),
                                          F.col("vote_count").alias("recounted_votes"))))
    counts = both.groupBy(*TALLY_KEY).agg(F.max("published_votes").alias("published_votes"),
                                          F.max("recounted_votes").alias("recounted_votes"))
    return (counts.filter(~F.col("published_votes").eqNullSafe(F.col("recounted_votes")))
            .withColumn("difference", F.coalesce("recounted_votes", F.lit(0))
                        - F.coalesce("published_votes", F.lit(0))))


def party_support(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Votes and share of each party within the voter groups by gender and ten years of age.

    Votes are counted per candidate and group before the join to the dimension.
    """
    group = ["gender", "age_band"]
    counts = (events.filter(F.col("id").isNotNull())
              .groupBy("candidate_id", "gender", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"))
              .agg(F.count(F.lit(1)).alias("votes")))
    parties = (counts.join(dimension.select("candidate_id", "party_name"), "candidate_id")
               .groupBy(*group, "party_name").agg(F.sum("votes").alias("votes")))
    in_group = F.sum("votes").over(Window.partitionBy(*group))
    return parties.withColumn("share_pct", pct_half_up(F.col("votes"), in_group))


def judge_votes(events: DataFrame, voters: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each vote event with the reason why it can't count, NULL if it may.

    A vote may count if it has a time and goes to a candidate of a constituency in which its
    voter is registered; the constituency that the event names doesn't matter.
    """
    standing = (candidates.filter(F.col("constituency_id").isNotNull())
                .select(F.col("id").alias("candidate_id"), F.col("constituency_id").alias("place")).distinct())
    roll = voters.select("id", F.col("constituency_id").alias("place"), F.lit(True).alias("registered")).distinct()
    reason = (F.when(F.col("voted_time").isNull(), "no_voted_time")
              .when(F.col("place").isNull(), "unknown_candidate")
              .when(F.col("registered").isNull(), "not_registered_there"))
    return (events.join(standing, "candidate_id", "left").join(roll, ["id", "place"], "left")
            .select("partition", "offset", "timestamp", "id", "candidate_id", "voted_time",
                    reason.alias("reason")))


def first_votes(judged: DataFrame) -> DataFrame:
    """The one vote of each voter that counts: the earliest cast, then the earliest to arrive."""
    first = F.min(F.struct("voted_time", "timestamp", "partition", "offset", "candidate_id")).alias("first")
    return (judged.filter(F.col("reason").isNull()).groupBy("id").agg(first)
            .select("id", "first.partition", "first.offset", "first.candidate_id"))


def set_aside(judged: DataFrame, counted: DataFrame) -> DataFrame:
    """The messages that aren't in ``counted``, with the reason."""
    return (judged.join(counted.select("partition", "offset"), ["partition", "offset"], "left_anti")
            .withColumn("reason", F.coalesce("reason", F.lit("later_vote"))))


def decided_constituencies(counted: DataFrame, voters: DataFrame, candidates: DataFrame) -> DataFrame:
    """Whether the voters who have no vote in ``counted`` could still change who leads.

    Candidates without votes stand too. Constituencies without a counted vote are left out.
    """
    standing = (candidates.filter(F.col("constituency_id").isNotNull())
                .select(F.col("id").alias("candidate_id"), "constituency_id").distinct())
    votes = counted.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("vote_count"))
    tally = standing.join(votes, "candidate_id", "left").fillna(0, ["vote_count"])
    first, second = (F.when(F.col("rank") == k, F.col("vote_count")) for k in (1, 2))
    leaders = (ranked_in_constituency(tally).filter("rank <= 2").groupBy("constituency_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("candidate_id"))).alias("leader_id"),
        F.max(first).alias("leader_votes"), F.max(second).alias("runner_up_votes"))
        .filter("leader_votes > 0"))
    outstanding = (voters.select("id", "constituency_id").distinct()
                   .join(counted.select("id"), "id", "left_anti")
                   .groupBy("constituency_id").agg(F.count("id").alias("outstanding")))
    lead = F.col("leader_votes") - F.col("runner_up_votes")
    return (leaders.join(outstanding, "constituency_id", "left").fillna(0, ["outstanding"])
            .select("constituency_id", "leader_id", "leader_votes", "runner_up_votes", "outstanding",
                    F.coalesce(lead > F.col("outstanding"), F.lit(True)).alias("decided")))


def changed_winners(published: DataFrame, recounted: DataFrame) -> DataFrame:
    """Constituencies whose winners differ between two tallies, or that only one of them has."""
    winner = F.struct("candidate_id", "party_name", "vote_count")
    sides = [constituency_leader(tally).select("constituency_id", winner.alias(side))
             for tally, side in ((published, "published"), (recounted, "recounted"))]
    both = (sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("constituency_id")
            .agg(F.max("published").alias("published"), F.max("recounted").alias("recounted")))
    return (both.filter(~F.col("published.candidate_id").eqNullSafe(F.col("recounted.candidate_id")))
            .select("constituency_id", *(
                F.col(f"{side}.{field}").alias(f"{side}_{name}") for side in ("published", "recounted")
                for field, name in (("candidate_id", "winner_id"), ("party_name", "party"),
                                    ("vote_count", "votes")))))
