"""Counting votes and compacting tally changelogs.

The count is aggregated before it is joined to the candidate dimension, so the
join sees one row per (constituency, candidate) however many votes there are,
and the partial aggregation absorbs popular candidates before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox import schemas

TALLY_KEY = ["constituency_id", "candidate_id"]
# Order of preference among rows of one candidate: highest count, then the
# latest arrival, then the highest partition and offset.
PREFERENCE = ["vote_count", "timestamp", "partition", "offset"]


def votes_per_candidate(events: DataFrame) -> DataFrame:
    """Votes per (constituency_id, candidate_id) as sent; events without a voter id count 0."""
    return events.groupBy(*TALLY_KEY).agg(F.count("id").alias("vote_count"))


def votes_per_constituency(events: DataFrame) -> DataFrame:
    """Votes polled per constituency_id as sent, before any join."""
    return events.groupBy("constituency_id").agg(F.count("id").alias("votes_polled"))


def candidate_dimension(candidates: DataFrame, constituencies: DataFrame,
                        parties: DataFrame) -> DataFrame:
    """Candidates whose party and constituency both resolve, with their display names.

    Inner joins drop a candidate with a NULL or unknown party or constituency.
    Exact repeated candidate rows give one row.
    """
    cands = candidates.select(
        F.col("id").alias("candidate_id"), F.col("name").alias("candidate_name"),
        "gender", "age", "photo_url", "party_id", "constituency_id").distinct()
    cons = constituencies.select(F.col("id").alias("constituency_id"),
                                 F.col("name").alias("constituency_name"), "state")
    pars = parties.select(F.col("id").alias("party_id"), F.col("name").alias("party_name"))
    return (cands.join(cons, "constituency_id").join(pars, "party_id")
            .select("candidate_id", "candidate_name", "gender", "age", "photo_url",
                    "party_name", "constituency_name", "state"))


def enrich_counts(counts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join per-candidate counts to the dimension; names and state come from the candidate.

    Works unchanged on a streaming count (stream-static join). The planner
    broadcasts the dimension only when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides shuffle on
    candidate_id, and adaptive execution may still switch to a broadcast.
    """
    dim = dimension.select("candidate_id", "party_name", "constituency_name",
                           "candidate_name", "state")
    return counts.join(dim, "candidate_id").select(*schemas.TALLY_FIELDS)


def enriched_tally(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Votes per constituency and candidate, enriched after counting."""
    return enrich_counts(votes_per_candidate(events), dimension)


def latest_tally(rows: DataFrame, preference: list[str] | None = None,
                 keep_order_columns: bool = False) -> DataFrame:
    """One row per (constituency_id, candidate_id): the preferred changelog row.

    ``rows`` holds decoded changelog rows with the ``preference`` columns
    (default: vote_count, timestamp, partition, offset). The choice is a max over
    a total order, so message order, replays and repeats do not change it, and
    the aggregation combines map-side. ``keep_order_columns`` keeps the
    preference columns so the result can be merged again later.
    """
    order = preference or PREFERENCE
    payload = [c for c in schemas.TALLY_FIELDS if c not in TALLY_KEY + order]
    best = F.max(F.struct(*order, *payload)).alias("best")
    out = rows.groupBy(*TALLY_KEY).agg(best).select(
        *TALLY_KEY, *[F.col(f"best.{c}").alias(c) for c in order + payload])
    extra = [c for c in order if c not in schemas.TALLY_FIELDS] if keep_order_columns else []
    return out.select(*schemas.TALLY_FIELDS, *extra)


def tally_as_of(rows: DataFrame, at: str) -> DataFrame:
    """The current tally from the changelog rows that had arrived by ``at`` (inclusive)."""
    return latest_tally(rows.filter(F.col("timestamp") <= F.to_timestamp(F.lit(at))))


def distinct_rows(tally: DataFrame) -> DataFrame:
    """Remove fully identical tally rows (NULLs compare equal)."""
    return tally.select(*schemas.TALLY_FIELDS).distinct()


def union_tallies(held: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union matching columns by name; the held side may lack columns or have none."""
    if not held.columns:
        merged = new
    else:
        merged = held.unionByName(new, allowMissingColumns=True)
    missing = [c for c in schemas.TALLY_FIELDS if c not in merged.columns]
    for name in missing:
        merged = merged.withColumn(name, F.lit(None).cast(schemas.TALLY_ROW[name].dataType))
    return merged.select(*schemas.TALLY_FIELDS)
