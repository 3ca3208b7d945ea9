"""Mixing overlapping sources to target weights by min-cost flow.

Documents are summed by the set of sources they belong to. A flow then routes the words of
each set to the quotas of its sources; taking a document's words again costs more each time,
so repetition is spread as thinly as the quotas allow. Last, each set's amount is turned into
documents, picked in an order given by a seed.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.tables import stored

HASH_BITS = 48
DIGIT_BITS = 8


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size.

    What is above that limit is shared among the others by weight, until none is above it.
    """
    targets, free, left = {}, set(sizes), float(total)
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in free}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def nearest_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Amounts whose shares come nearest to the weights, from one to ``most`` times each size.

    All amounts are one scale times their weights, moved into these limits. At the scale where
    their sum is what the weights alone would give, sources inside the limits have exactly their
    share, and a larger or smaller sum would only take those at the limits farther from theirs.
    """
    held = {source: size for source, size in sizes.items() if size}
    weight = sum(weights[source] for source in held)

    def limited(scale: float) -> dict:
        return {s: float(min(max(scale * weights[s], size), most * size)) for s, size in held.items()}

    low, high = 0.0, most * sum(held.values()) / weight if held else 0.0
    for _ in range(60):
        middle = (low + high) / 2
        if sum(limited(middle).values()) > middle * weight * (1 + 1e-9):
            low = middle
        else:
            high = middle
    return dict.fromkeys(sizes, 0.0) | limited(high)


def connected(sets: Iterable[tuple]) -> list[list[tuple]]:
    """Sets of sources in groups that have no source in common."""
    above: dict = {}

    def top(source):
        while above.setdefault(source, source) != source:
            above[source] = source = above[above[source]]
        return source

    sets = [members for members in sets if members]
    for members in sets:
        for source in members[1:]:
            above[top(source)] = top(members[0])
    groups: dict = defaultdict(list)
    for members in sets:
        groups[top(members[0])].append(members)
    return list(groups.values())


def route(sizes: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """Words to take of each set of sources, at least cost.

    Groups of sources that share no document don't affect each other, so each has a flow of its own.
    """
    taken = dict.fromkeys(sizes, 0)
    for group in connected(sizes):
        own = {source: quotas[source] for members in group for source in members if source in quotas}
        taken |= _flow({members: sizes[members] for members in group}, own, repeats)
    return taken


def _flow(sizes: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """``sizes`` has the words of each set; each can be used ``repeats`` times, the n-th time at
    cost n - 1. Successive cheapest paths fill the quotas as far as possible.
    """
    # Arcs as [to, capacity left, cost, number of the reverse arc]
    arcs: dict = defaultdict(list)

    def link(a, b, capacity: int, cost: int) -> None:
        arcs[a].append([b, capacity, cost, len(arcs[b])])
        arcs[b].append([a, 0, -cost, len(arcs[a]) - 1])

    for members, size in sizes.items():
        for again in range(repeats):
            link("from", ("set", members), size, again)
        for source in members:
            link(("set", members), ("source", source), repeats * size, 0)
    for source, quota in quotas.items():
        link(("source", source), "to", int(round(quota)), 0)
    height: dict = defaultdict(int)  # potentials keep the costs of all arcs in use at 0 or more
    while True:
        cost, via, queue, turn = {"from": 0}, {}, [(0, 0, "from")], 0
        while queue:
            at_cost, _, node = heapq.heappop(queue)
            if at_cost > cost[node]:
                continue
            for number, (to, capacity, price, _) in enumerate(arcs[node]):
                new = at_cost + price + height[node] - height[to]
                if capacity > 0 and new < cost.get(to, 1 << 60):
                    cost[to], via[to], turn = new, (node, number), turn + 1
                    heapq.heappush(queue, (new, turn, to))
        if "to" not in via:
            break
        farthest = max(cost.values())
        for node in list(arcs):
            height[node] += cost.get(node, farthest)
        path, node = [], "to"
        while node != "from":
            node, number = via[node]
            path.append(arcs[node][number])
        amount = min(arc[1] for arc in path)
        for arc in path:
            arc[1] -= amount
            arcs[arc[0]][arc[3]][1] += amount
    taken = dict.fromkeys(sizes, 0)
    for to, capacity, _, back in arcs["from"]:
        taken[to[1]] += arcs[to][back][1]
    return taken


def mix(docs: DataFrame, quotas: dict, repeats: int = 2, seed: int = 0, leaf: int = 2000,
        most_sets: int = 1_000_000) -> DataFrame:
    """Choose how often to take each document so that its sources reach their quotas.

    ``docs`` has ``doc_id``, ``sources`` (an array; null and repeated members are allowed)
    and ``size``; other columns stay. Adds ``copies``, from 0 to ``repeats``. Rows of size 0,
    or that belong to no source, are taken 0 times. Every row gets an answer and reruns
    agree. Sets of sources, not documents, reach the driver: over ``most_sets`` is an error.
    ``leaf`` bounds the rows of a set among which the last words are matched one by one.
    """
    members = F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>"))))
    order = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 64 - HASH_BITS)
    given = F.struct(*(name for name in docs.columns if name != "copies")).alias("given")
    rows = stored(docs.select("doc_id", "size", F.to_json(members).alias("set_key"),
                              members.alias("members"), order.alias("draw"), given), "mixing")
    sums = (rows.where("size > 0").groupBy("set_key").agg(
        F.first("members").alias("members"), F.sum("size").alias("size"),
        F.count("*").alias("rows")).limit(most_sets + 1).collect())
    if len(sums) > most_sets:
        raise ValueError(f"documents belong to more than {most_sets} different sets of sources")
    flow = route({tuple(r.members): r["size"] for r in sums}, quotas, repeats)
    amounts = {r.set_key: divmod(flow[tuple(r.members)], r["size"]) for r in sums}
    # Per set: whole rounds, the words still wanted, and the cell of draws that holds the border
    cells = {r.set_key: {"rounds": amounts[r.set_key][0], "wanted": amounts[r.set_key][1],
                         "low": 0, "bits": 0, "rows": r.rows} for r in sums}
    spark = docs.sparkSession

    def bounds() -> DataFrame:
        listed = [(key, c["rounds"], c["wanted"], c["low"] << HASH_BITS - c["bits"],
                   (c["low"] + 1) << HASH_BITS - c["bits"]) for key, c in cells.items()]
        return F.broadcast(spark.createDataFrame(
            listed, "set_key string, rounds long, wanted long, low long, high long"))

    while any(c["wanted"] and c["rows"] > leaf and c["bits"] < HASH_BITS for c in cells.values()):
        bits = min(c["bits"] for c in cells.values() if c["wanted"] and c["rows"] > leaf) + DIGIT_BITS
        digit = F.shiftright("draw", HASH_BITS - bits).alias("digit")
        inside = (F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("high"))
        counts: dict = defaultdict(list)
        for r in (rows.where("size > 0").join(bounds(), "set_key").where(inside)
                  .where("wanted > 0").groupBy("set_key", digit)
                  .agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()):
            counts[r.set_key].append((r.digit, r["size"], r.rows))
        for key, cell in cells.items():
            if not (cell["wanted"] and cell["rows"] > leaf):
                continue
            for number, size, held in sorted(counts[key]):
                cell["low"], cell["bits"], cell["rows"] = number, bits, held
                if size > cell["wanted"]:
                    break
                cell["wanted"] -= size
    joined = rows.join(bounds(), "set_key", "left").drop("members")
    plain = joined.where("size <= 0 or rounds is null or wanted = 0 or draw < low or draw >= high")
    extra = F.when((F.col("size") > 0) & (F.col("draw") < F.col("low")), 1).otherwise(0)
    plain = plain.withColumn("copies", F.when(F.coalesce("size", F.lit(0)) > 0,
                                              F.coalesce("rounds", F.lit(0)) + extra)
                             .otherwise(0).cast("int"))
    border = joined.where("size > 0 and wanted > 0 and draw >= low and draw < high")
    chosen = border.withColumn("copies", F.col("rounds").cast("int"))
    chosen = chosen.groupBy("set_key").applyInArrow(_fill, chosen.schema)
    return plain.unionByName(chosen).select("given.*", "copies")


def _fill(table: pa.Table) -> pa.Table:
    """Take rows in the order of their draws, each only if the words still wanted hold it."""
    table = table.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    left, copies = table.column("wanted")[0].as_py(), table.column("copies").to_pylist()
    for k, size in enumerate(table.column("size").to_pylist()):
        if size <= left:
            copies[k] += 1
            left -= size
    at = table.schema.get_field_index("copies")
    return table.set_column(at, table.schema.field(at), pa.array(copies, pa.int32()))
