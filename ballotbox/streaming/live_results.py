"""Live party results from the tally changelog stream.

Each non-empty micro-batch: its decoded rows go to their own batch folder
(overwritten on replay), are merged into the buckets of the held tally that they
touch, and the result views are recomputed over the full tally and written under
the batch's version. An empty micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballotbox.operators import results as res
from ballotbox.sources.messages import counted_tally_rows
from ballotbox.sources.sinks import overwrite_batch
from ballotbox.streaming import compaction
from ballotbox.streaming.buckets import HeldTally
from ballotbox.streaming.common import finish, with_trigger

VIEWS = {
    "party_results_summary": res.party_results_summary,
    "constituency_leader": res.constituency_leader,
    "party_vote_share": res.party_vote_share,
    "party_seats_led": res.party_seats_led,
    "party_candidate_count": res.party_candidate_count,
    "leading_party": res.leading_party,
    "state_party_totals": res.state_party_totals,
}


def view_dir(root: str, version: int, name: str) -> str:
    return f"{root}/views/v={version}/{name}"


def write_views(tally: DataFrame, root: str, version: int) -> None:
    for name, view in VIEWS.items():
        view(tally).write.mode("overwrite").parquet(view_dir(root, version, name))


def refresh_batch(spark: SparkSession, root: str):
    """The ``foreachBatch`` function of the live results job."""
    held = HeldTally(spark, f"{root}/held")

    def apply(messages: DataFrame, batch_id: int) -> None:
        rows = counted_tally_rows(messages).persist()
        try:
            if rows.isEmpty():
                return
            overwrite_batch(rows, f"{root}/changelog", batch_id)
            held.merge(batch_id, rows)
            write_views(held.read(batch_id), root, batch_id)
            compaction.record_version(spark, f"{root}/tally", batch_id)
        finally:
            rows.unpersist()
    return apply


def run_live_results(spark: SparkSession, messages: DataFrame, root: str,
                     trigger: str | None = None) -> StreamingQuery:
    """Start (or resume) the live results job over a tally changelog stream."""
    writer = (messages.writeStream.foreachBatch(refresh_batch(spark, root))
              .option("checkpointLocation", f"{root}/checkpoints/results"))
    return finish(with_trigger(writer, trigger).start(), trigger)


def current_view(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest version of a result view, or None before the first non-empty batch."""
    version = compaction.newest_version(spark, f"{root}/tally")
    if version is None:
        return None
    return spark.read.parquet(view_dir(root, version, name))
