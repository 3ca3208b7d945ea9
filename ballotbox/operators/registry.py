"""The roll and the candidate slates: rosters, roster joins, paging, repeatable
samples, person-document flattening, registrant intake and vote casting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.functions.codec import row_to_json
from ballotbox.functions.hashing import pick_from_array, salted_hash
from ballotbox.operators.paging import SLICE_ROWS, index_pages
from ballotbox.operators.quality import GENDERS


def candidate_roster(candidates: DataFrame) -> DataFrame:
    """Distinct candidate ids per non-NULL constituency_id, sorted in binary order.

    The (constituency, id) pairs are de-duplicated before grouping, so a roster
    array only ever holds one constituency's distinct candidates.
    """
    pairs = (candidates.filter(F.col("constituency_id").isNotNull())
             .select("constituency_id", "id").distinct())
    return (pairs.groupBy("constituency_id")
            .agg(F.sort_array(F.collect_list("id")).alias("candidate_ids"))
            .withColumn("candidate_count", F.size("candidate_ids").cast("int")))


def voter_roster_join(voters: DataFrame, roster: DataFrame) -> DataFrame:
    """Each distinct (voter_id, constituency_id) with its constituency's candidate ids;
    NULL when there are none or the constituency is NULL. No voter is dropped.

    A hot constituency is a skewed key on the voter side; adaptive execution
    splits its partition if ``roster`` is a table read from files.
    """
    pairs = voters.select(F.col("id").alias("voter_id"), "constituency_id").distinct()
    return (pairs.join(roster.select("constituency_id", "candidate_ids"),
                       "constituency_id", "left")
            .select("voter_id", "constituency_id", "candidate_ids"))


def candidates_for_voters(candidates: DataFrame, voters: DataFrame) -> DataFrame:
    """Distinct candidate rows whose constituency has at least one registered voter."""
    places = voters.select("constituency_id").filter(F.col("constituency_id").isNotNull())
    return candidates.distinct().join(places, "constituency_id", "left_semi").select(
        *[f.name for f in schemas.CANDIDATES.fields])


def voter_count(voters: DataFrame) -> DataFrame:
    """Rows of the roll and distinct voter ids."""
    return voters.agg(F.count(F.lit(1)).alias("row_count"),
                      F.countDistinct("id").alias("voter_ids"))


def page(df: DataFrame, order: list, size: int, number: int) -> DataFrame:
    """Rows ``(number-1)*size+1 .. number*size`` of ``df`` in ``order`` with a 1-based
    ``position``. A distributed top-(number*size) keeps only that many rows per task."""
    upto = size * number
    top = df.orderBy(*order).limit(upto)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.filter(F.col("position") > upto - size)


def roll_order() -> list[Column]:
    """The fixed order of the roll: by every column, NULLs first."""
    return [F.col(name).asc_nulls_first() for name in schemas.VOTERS.fieldNames()]


def voter_page(voters: DataFrame, size: int, number: int) -> DataFrame:
    """One page of the roll in its fixed order, the last partial page kept.

    An early page is a distributed top-k; a later one is looked up in an index of the roll."""
    if size * number <= SLICE_ROWS:
        found = page(voters, roll_order(), size, number)
    else:
        found = index_pages(voters, roll_order()).page(size, number)
    return found.select("position", *schemas.VOTERS.fieldNames())


def sample_exact(df: DataFrame, key: str, salt: str, n: int) -> DataFrame:
    """Exactly ``n`` distinct rows (all if fewer) ranked by ``h(salt + key)``, then key.

    Unlike ``df.sample`` the size is exact and reruns give the same rows.
    """
    ranked = df.distinct().withColumn("_h", salted_hash(salt, key))
    return ranked.orderBy("_h", key).limit(n).drop("_h")


def sample_with_pinned(parties: DataFrame, pinned: list[str], n: int, salt: str) -> DataFrame:
    """The pinned parties plus a repeatable sample of the others, ``n`` in total."""
    kept = parties.filter(F.col("id").isin(pinned)).withColumn("pinned", F.lit(True))
    others = parties.filter(~F.col("id").isin(pinned) | F.col("id").isNull())
    sampled = sample_exact(others, "id", salt, max(n - len(pinned), 0))
    return kept.unionByName(sampled.withColumn("pinned", F.lit(False))).select(
        "id", "name", "pinned")


def registrant_rule(constituency_ids: DataFrame):
    """Returns a function adding ``rule`` (first broken voter constraint or NULL).

    ``constituency_ids`` has the known ids in ``id``, none of them twice."""
    def apply(rows: DataFrame) -> DataFrame:
        known = constituency_ids.select(F.col("id").alias("_cid"),
                                        F.lit(True).alias("_known"))
        joined = rows.join(known, rows["constituency_id"] == known["_cid"], "left")
        checks = [
            (F.col("name").isNull(), "not_null:name"),
            (F.col("age").isNull(), "not_null:age"),
            (F.col("gender").isNotNull() & ~F.col("gender").isin(GENDERS), "domain:gender"),
            (F.char_length("name") > 255, "max_length:name"),
            (F.char_length("city") > 255, "max_length:city"),
            (F.char_length("state") > 255, "max_length:state"),
            (F.char_length("constituency_id") > 255, "max_length:constituency_id"),
            (F.char_length("pincode") > 10, "max_length:pincode"),
            (F.col("phone_number").isNotNull() & (F.char_length("phone_number") != 10),
             "exact_length:phone_number"),
            (F.col("_known").isNull(), "unresolved:constituency_id"),
        ]
        rule = F.lit(None).cast("string")
        for cond, name in reversed(checks):
            rule = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(rule)
        return joined.withColumn("rule", rule).drop("_cid", "_known")
    return apply


def cast_votes(voters: DataFrame, roster: DataFrame, voted_time: Column) -> DataFrame:
    """One vote per distinct voter id with a non-empty roster.

    A voter whose rows disagree takes the smallest non-NULL constituency_id and
    that row's other columns. The candidate is ``roster[1 + h('vote:' + id) mod size]``.
    Returns the voter's nine columns, ``candidate_id`` and ``voted_time``.
    """
    cols = [f.name for f in schemas.VOTERS.fields]
    rest = [c for c in cols if c not in ("id", "constituency_id")]
    chosen = (voters.filter(F.col("constituency_id").isNotNull())
              .groupBy("id").agg(F.min(F.struct("constituency_id", *rest)).alias("v"))
              .select("id", *[F.col(f"v.{c}").alias(c) for c in ["constituency_id"] + rest]))
    with_roster = chosen.join(roster.select("constituency_id", "candidate_ids"),
                              "constituency_id", "inner")
    return with_roster.select(
        *cols,
        pick_from_array(F.col("candidate_ids"), salted_hash("vote:", "id")).alias("candidate_id"),
        voted_time.cast("bigint").alias("voted_time"),
    ).filter(F.col("candidate_id").isNotNull())


def keyed_vote_messages(votes: DataFrame) -> DataFrame:
    """Votes as messages keyed by voter id, the whole event as JSON with NULLs kept."""
    return votes.select(F.col("id").alias("key"),
                        row_to_json(*schemas.VOTE_EVENT_FIELDS, keep_nulls=True).alias("value"))


def constituencies_without_candidates(constituencies: DataFrame, candidates: DataFrame,
                                      voters: DataFrame) -> DataFrame:
    """Constituencies no candidate row names, with their distinct registered voters."""
    cons = constituencies.distinct()
    contested = candidates.select(F.col("constituency_id").alias("id")).filter(
        F.col("id").isNotNull()).distinct()
    open_seats = cons.join(contested, "id", "left_anti")
    registered = (voters.filter(F.col("constituency_id").isNotNull())
                  .select(F.col("constituency_id").alias("id"), F.col("id").alias("voter_id"))
                  .distinct().groupBy("id").agg(F.count(F.lit(1)).alias("registered_voters")))
    return (open_seats.join(registered, "id", "left")
            .select("id", "name", "state",
                    F.coalesce("registered_voters", F.lit(0)).cast("bigint")
                    .alias("registered_voters")))


def namesake_constituencies(constituencies: DataFrame) -> DataFrame:
    """Names carried by two or more distinct constituency ids, with their states and ids."""
    pairs = constituencies.select("name", "id", "state").distinct()
    return (pairs.groupBy("name")
            .agg(F.countDistinct("id").alias("constituency_count"),
                 F.countDistinct("state").alias("state_count"),
                 F.sort_array(F.collect_set("id")).alias("ids"))
            .filter("constituency_count >= 2"))


def dimension_dropouts(candidates: DataFrame, constituencies: DataFrame,
                       parties: DataFrame) -> DataFrame:
    """Candidates the dimension leaves out, with the first reason that applies."""
    cands = candidates.select("id", "party_id", "constituency_id").distinct()
    pkeys = parties.select(F.col("id").alias("_pid"), F.lit(True).alias("_p")).distinct()
    ckeys = constituencies.select(F.col("id").alias("_cid"), F.lit(True).alias("_c")).distinct()
    joined = (cands.join(pkeys, cands["party_id"] == pkeys["_pid"], "left")
              .join(ckeys, cands["constituency_id"] == ckeys["_cid"], "left"))
    reason = (F.when(F.col("party_id").isNull(), "no_party")
              .when(F.col("_p").isNull(), "unknown_party")
              .when(F.col("constituency_id").isNull(), "no_constituency")
              .when(F.col("_c").isNull(), "unknown_constituency"))
    return (joined.select(F.col("id").alias("candidate_id"), "party_id", "constituency_id",
                          reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
