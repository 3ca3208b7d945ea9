"""Whole elections: in one run, from loading to the results, or in phases by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.functions.codec import parse_json, row_to_json
from ballotbox.operators import quality, registry
from ballotbox.operators import tally as ops
from ballotbox.plans.loads import CAST_TIME, cast_and_record, checked_registrants, load_election, record_votes
from ballotbox.plans.refresh import REFRESH_VIEWS
from ballotbox.sources.schema_tables import (append_run, ensure_tables, has_run, new_schema, rows_of,
                                             run_sizes, store_view)
from ballotbox.sources.tables import read_table, written_table


def _decoded(messages: DataFrame, schema) -> DataFrame:
    row = parse_json(F.col("value"), schema)
    return messages.select(*[row[f.name].alias(f.name) for f in schema.fields])


def election_day_run(spark: SparkSession, tables_dir: str, schema: str | None = None,
                     voted_time: int | None = CAST_TIME) -> DataFrame:
    """Run an election from registry tables to published results; returns the tally.

    Everything is kept in ``schema`` of Spark's catalogue, which starts anew: the registry rows
    that satisfy the constraints, the rejected ones (``quarantine``), the votes as published
    (``vote_messages``) and as recorded (``votes``), the counts as published
    (``tally_messages``), and a table for each result view. Votes are counted from their
    messages, and results come from the published counts. Only loaded voters vote, for loaded
    candidates; one without a party draws votes but isn't in the tally. The same input gives
    the same rows in every run. Without ``schema`` the tables get a new name.
    """
    schema, run = schema or new_schema("election_day"), "election-day"
    load_election(spark, {t: read_table(spark, tables_dir, t) for t in quality.LOAD_ORDER}, schema, run)
    loaded = {name: rows_of(spark, schema, name) for name in quality.LOAD_ORDER}
    cast_and_record(spark, loaded["voters"], loaded["candidates"], schema, run, voted_time)

    events = _decoded(rows_of(spark, schema, "vote_messages"), schemas.VOTE_EVENT)
    dimension = ops.candidate_dimension(loaded["candidates"], loaded["constituencies"], loaded["parties"])
    counts = ops.enriched_tally(events, dimension)
    append_run(spark, schema, "tally_messages", counts.select(
        F.lit(None).cast("string").alias("key"), row_to_json(*schemas.TALLY_FIELDS).alias("value")), run)

    changelog = _decoded(rows_of(spark, schema, "tally_messages"), schemas.TALLY_ROW)
    store_view(spark, schema, "current_tally", ops.latest_tally(changelog, ["vote_count"]), run)
    tally = rows_of(spark, schema, "current_tally")
    for name, view in REFRESH_VIEWS.items():
        store_view(spark, schema, name, view(tally), run)
    return tally


def phased_election(spark: SparkSession, tables_dir: str, schema: str | None = None,
                    voted_time: int | None = CAST_TIME) -> DataFrame:
    """Hold the election state by state; returns what each phase adds to roll and ledger.

    The states of the constituencies follow each other by name, none being the first. A phase
    appends the accepted registrants of its state to ``voters`` of ``schema`` and their votes to
    ``vote_messages`` and ``votes``; rejected registrants go to ``rejected_registrants``. A phase
    that was held isn't held again, and one that broke off is completed. A constituency listed
    under several states belongs to the first of them.
    """
    schema = schema or new_schema("phased_election")
    ensure_tables(spark, schema)
    constituencies = read_table(spark, tables_dir, "constituencies")
    first = F.min(F.struct(F.col("state").isNotNull(), "state")).getField("state").alias("phase_state")
    states = constituencies.groupBy(F.col("id").alias("constituency_id")).agg(first)
    people = checked_registrants(spark, tables_dir)
    append_run(spark, schema, "rejected_registrants", people.filter(F.col("rule").isNotNull()), "phases")
    accepted = written_table(people.filter(F.col("rule").isNull()).join(states, "constituency_id"), "accepted")
    roster = written_table(registry.candidate_roster(read_table(spark, tables_dir, "candidates")),
                           "candidate_roster")

    phases = sorted((r.state for r in constituencies.select("state").distinct().collect()),
                    key=lambda state: (state is not None, state or ""))
    runs = ["phase" if state is None else f"phase:{state}" for state in phases]
    for state, run in zip(phases, runs):
        append_run(spark, schema, "voters", accepted.filter(F.col("phase_state").eqNullSafe(F.lit(state))), run)
        if not has_run(spark, schema, "votes", run):
            record_votes(spark, rows_of(spark, schema, "voters", run), roster, schema, run, voted_time)

    voters, votes = (run_sizes(spark, schema, name) for name in ("voters", "votes"))
    rows, roll, ledger = [], 0, 0
    for number, (state, run) in enumerate(zip(phases, runs), 1):
        registered, cast = voters.get(run, 0), votes.get(run, 0)
        roll, ledger = roll + registered, ledger + cast
        rows.append((number, state, registered, cast, roll, ledger))
    return spark.createDataFrame(rows, "phase int, state string, registered bigint, votes bigint, "
                                       "roll_size bigint, ledger_size bigint")
