"""Personal data in texts: fixed forms, and identifiers found by bootstrapped contexts.

Addresses and numbers of known forms are the seeds. The words around them become lexical
patterns. Patterns and the identifiers they surround form a graph, which is scored in rounds:
a pattern is as credible as the share of believed identifiers among all it surrounds, and an
identifier in a credible pattern is believed from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
# What precedes a match keeps the search from starting anew inside a run of characters.
LOCAL = "[A-Za-z0-9._%+-]"
FORMS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPACE = r"\s"  # blank and \x09 to \x0D
# What may be an identifier of an unknown form, if it stands where identifiers do: numbers of 4 to
# 19 digits over one or several words, addresses spelled out, and words with four digits or more.
GAP = "[() ./-]{0,3}"
NUMBER = rf"[(]?[0-9](?<![0-9]{GAP}[(]?[0-9])(?:{GAP}+[0-9]){{3,18}}+(?!{GAP}[0-9])(?![^{SPACE}.,;:!?)])"
SPELLED = (rf"{LOCAL}++ [(\[]?at[)\]]? [A-Za-z0-9-]++"
           r"(?: [(\[]?dot[)\]]? [A-Za-z0-9-]++)++")
WORD = rf"[^{SPACE}0-9]*+(?:[0-9][^{SPACE}0-9]*+){{4}}[^{SPACE}]*+"
MENTION = rf"(?<![^{SPACE}])(?:{NUMBER}|{SPELLED}|{WORD})"

def matches(text: Column, form: str) -> Column:
    """All matches of a pattern, left to right, as ``start``, ``end`` (exclusive) and ``value``.

    The pieces between the matches give their places, in code points.
    """
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair.before)
        end = start + F.length(pair.value)
        hit = F.struct(start.alias("start"), end.alias("end"), pair.value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state.found, F.array(hit)).alias("found"))

    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, form, -1).alias("before"), found.alias("value")),
                     lambda pair: pair.value.isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add,
                       lambda state: state.found)


def luhn(value: Column) -> Column:
    """Whether the digits of a number pass the Luhn check."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def term(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                       lambda total, at: total + term(at)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")
    if kind == "card":
        return luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Spans of one known form."""
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    valid = F.filter(matches(text, FORMS[kind]), lambda m: _valid(kind, m.value))
    named = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m.start.alias("start"),
                                                  m.end.alias("end"), m.value.alias("value")))
    hint = F.contains(text, F.lit(HINTS[kind])) if HINTS[kind] else F.lit(True)
    return F.when(hint & text.rlike(FORMS[kind]), named).otherwise(nothing)


def known_forms(text: Column) -> Column:
    """Spans of all known forms, by kind and then by place."""
    return F.concat(*(_spans(text, kind) for kind in KINDS))


def contexts(text: Column, start: Column, end: Column) -> Column:
    """Patterns around a span: the two words before it, and the word on either side."""
    before = F.lower(F.substring(text, F.greatest(F.lit(1), start - 59), F.least(start, F.lit(60))))
    after = F.lower(F.substring(text, end + 1, F.lit(40)))
    two = F.regexp_extract(before, rf"([^{SPACE}]+[{SPACE}]+[^{SPACE}]+)[{SPACE}]*$", 1)
    one = F.regexp_extract(before, rf"([^{SPACE}]+)[{SPACE}]*$", 1)
    following = F.regexp_extract(after, rf"^[{SPACE}]*([^{SPACE}]+)", 1)
    return F.array_distinct(F.filter(F.array(
        F.when(two != "", F.concat(two, F.lit(" _"))),
        F.when((one != "") & (following != ""), F.concat(one, F.lit(" _ "), following))),
        lambda pattern: pattern.isNotNull()))


def discover(mentions: DataFrame, rounds: int = 3, least_seeds: int = 5,
             confidence: float = 0.8) -> DataFrame:
    """Credible patterns (``pattern``, ``kind``), from ``mentions`` (``value``, ``kind``, ``patterns``).

    ``kind`` is null where a mention isn't a seed. A pattern must surround ``least_seeds``
    different believed identifiers of its kind, and they must be at least ``confidence`` of
    all that it surrounds.
    """
    graph = stored(mentions.select("value", "kind", F.explode("patterns").alias("pattern"))
                   .groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "context-graph")
    believed = graph
    for _ in range(rounds):
        sums = believed.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        credible = stored(
            sums.groupBy("pattern").agg(F.sum("n").alias("total"), F.max(F.when(
                F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top"))
            .where((F.col("top.n") >= least_seeds) & (F.col("top.n") >= confidence * F.col("total")))
            .select("pattern", F.col("top.kind").alias("kind")), "credible-patterns")
        found = (graph.where("kind is null").join(credible.withColumnRenamed("kind", "found"), "pattern")
                 .groupBy("value").agg(F.min("found").alias("found")))
        believed = (graph.join(found, "value", "left")
                    .select("pattern", "value", F.coalesce("kind", "found").alias("kind")))
    return credible


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in the whole ``text`` of each row of ``docs``.

    Returns the columns of ``docs`` without ``text``, ``base`` (spans of the known forms) and
    ``spans`` (those and the discovered ones), arrays of ``kind``, ``start`` and ``end`` in
    code points, by kind and place. A null text has none; each repeated row gets a row;
    columns of these names are replaced.
    """
    given = [F.col(f"`{name}`") for name in docs.columns if name not in ("text", "base", "spans")]
    docs = docs.select("text", F.struct(F.lit(0).alias("_"), *given).alias("given"))
    text = F.coalesce("text", F.lit(""))
    other = F.when(text.rlike(MENTION), matches(text, MENTION)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))
    outside = F.filter("other", lambda m: ~F.exists(
        "base", lambda b: (b.start < m.end) & (m.start < b.end)))
    mentions = F.concat(F.col("base"), F.transform(outside, lambda m: F.struct(
        F.lit(None).cast("string").alias("kind"), m.start.alias("start"), m.end.alias("end"),
        m.value.alias("value"))))
    with_context = F.transform(mentions, lambda m: F.struct(
        m.kind.alias("kind"), m.start.alias("start"), m.end.alias("end"),
        F.xxhash64(m.value).alias("value"), contexts(text, m.start, m.end).alias("patterns")))
    rows = stored(docs.withColumns({"row": F.monotonically_increasing_id(), "base": known_forms(text),
                                    "other": other})
                  .withColumn("mentions", with_context).drop("text", "other"), "mentions")
    mentions = rows.select("row", F.inline("mentions"))
    credible = discover(mentions)
    found = (mentions.where("kind is null").select("row", "start", "end", F.explode("patterns").alias("pattern"))
             .join(credible, "pattern").groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found")))
    plain = F.transform("base", lambda b: F.struct(b.kind.alias("kind"), b.start.alias("start"),
                                                   b.end.alias("end")))
    order = F.array(*map(F.lit, KINDS))
    every = F.transform(F.array_sort(F.transform(
        F.concat(plain, F.coalesce("found", F.array().cast("array<struct<kind:string,start:int,end:int>>"))),
        lambda s: F.struct(F.array_position(order, s.kind).alias("place"), s.start.alias("start"),
                           s.end.alias("end"), s.kind.alias("kind")))),
        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return (rows.join(found, "row", "left").withColumns({"spans": every, "base": plain})
            .select("given.*", "base", "spans").drop("_"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
