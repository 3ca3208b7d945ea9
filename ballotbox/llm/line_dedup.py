"""Line deduplication across documents by a deletion-neighbourhood join.

A line is a repetition if the same line, or one that differs by one word (changed, added or
left out), occurs earlier in the order of document ids. Short lines must be the same, since one
word is much of them. Each longer line yields a hashed key for every variant with one word left
out; lines within the bound have equal variants. The found pairs are verified word by word. Only
lines that share their first or last half with another line can be that close, so only they yield
variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.tables import settled, stored

KEY = ["k1", "k2"]


def _place() -> Column:
    """Where a line stands, in the order in which lines are kept."""
    return F.struct("doc", "content", "line")


def order_of(doc_id: Column) -> Column:
    """The ids in the order of their lines; a null id comes last."""
    return F.coalesce(doc_id.cast("long"), F.lit((1 << 63) - 1))


def _documents(docs: DataFrame) -> DataFrame:
    """Each document under its id (null ids last) and the hash of its text."""
    return docs.select(order_of(F.col("doc_id")).alias("doc"),
                       F.xxhash64("text").alias("content"), "text")


def _lines(docs: DataFrame) -> DataFrame:
    """All lines that aren't blank, with their number of words and two independent hashes."""
    return (_documents(docs).select("doc", "content", F.posexplode(F.split("text", "\n"))
                                    .alias("line", "words"))
            .withColumn("words", F.trim("words")).where(F.col("words").rlike(r"(?U)\S"))
            .withColumn("n", F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
            .withColumns({"k1": F.xxhash64("words"), "k2": F.xxhash64(F.lit(1), "words")}))


def _halves() -> Column:
    """Hashes of the line's first and last words, so many that one edit spares one of both.

    Their number is the largest power of two up to half the length; a line also gives those
    for the length before, to meet lines with a word less.
    """
    def ends(n: str) -> str:
        k = f"cast(pow(2, floor(log2({n} / 2 + 1e-9))) as int)"
        return (f"xxhash64(1, {k}, substring_index(words, ' ', {k})), "
                f"xxhash64(2, {k}, substring_index(words, ' ', -{k}))")

    return F.expr(f"array_distinct(array({ends('n')}, {ends('greatest(n - 1, 2)')}))")


def _variants(lines: DataFrame) -> DataFrame:
    """For each word of each line: a hash of the line without it (``rest``), and of it all.

    Hashes combine each word with its place, running along the line, so their cost grows with
    the length of the line.
    """
    words = lines.select(*KEY, "first", "n", F.posexplode(F.split("words", " ")).alias("at", "word"))
    own = "partition by k1, k2"
    return words.selectExpr(*KEY, "first", "n", "at", "xxhash64(at, word) as here",
                            "xxhash64(at - 1, word) as moved").selectExpr(
        *KEY, "first", "n", "at",
        f"coalesce(bit_xor(here) over ({own} order by at rows between unbounded preceding and 1 preceding), 0L)"
        f" ^ bit_xor(moved) over ({own})"
        f" ^ bit_xor(moved) over ({own} order by at rows between unbounded preceding and current row) as rest",
        f"bit_xor(here) over ({own}) as whole")


def _near_repetitions(lines: DataFrame) -> DataFrame:
    """Keys of the distinct ``lines`` that have an earlier one within one word."""
    variants = stored(_variants(lines), "line-variants")
    changed = (variants.groupBy("rest", "at", "n").agg(F.min("first").alias("other"), F.count("*").alias("c"))
               .where("c > 1").drop("c"))
    pairs = (variants.join(stored(changed, "equal-variants"), ["rest", "at", "n"]).where("first > other")
             .select("first", "other", "at", F.expr("n - at - 1").alias("after")))
    whole = (variants.where("at = 0").select(F.col("whole").alias("rest"), (F.col("n") + 1).alias("n"),
                                             F.col("first").alias("other")))
    added = variants.join(whole, ["rest", "n"]).select(
        F.greatest("first", "other").alias("first"), F.least("first", "other").alias("other"),
        "at", F.expr("n - at - 1").alias("after"))
    texts = lines.select("first", "words")
    agree = F.expr("substring_index(words, ' ', at) = substring_index(other_words, ' ', at) and "
                   "substring_index(words, ' ', -after) = substring_index(other_words, ' ', -after)")
    return (pairs.unionByName(added).distinct().join(texts, "first")
            .join(texts.toDF("other", "other_words"), "other").where(agree).select("first").distinct())


def _repetitions(lines: DataFrame, min_words: int) -> DataFrame:
    """Keys of the lines that occur again or are ``near`` an earlier one, and where they come ``first``."""
    half = F.when(F.col("n") >= min_words, _halves())
    distinct = stored(lines.withColumn("half", half).groupBy(*KEY).agg(
        F.min(_place()).alias("first"), F.count("*").alias("copies"), F.first("half").alias("half")),
        "distinct-lines")
    halves = distinct.select(*KEY, F.explode("half").alias("half"))
    shared = stored(halves.groupBy("half").count().where("count > 1").select("half"), "shared-halves")
    close = stored(halves.join(shared, "half").select(*KEY).distinct(), "close-lines")
    texts = stored(lines.select(*KEY, _place().alias("first"), "n", "words")
                   .join(close.join(distinct.select(*KEY, "first"), KEY), [*KEY, "first"]), "line-texts")
    near = _near_repetitions(texts.dropDuplicates(["first"])).withColumn("near", F.lit(True))
    return distinct.join(near, "first", "left").where("copies > 1 or near").select(*KEY, "first", "near")


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``doc``, ``content`` and ``removed``, the sorted numbers of the lines that repeat earlier ones."""
    lines = _lines(docs)
    repeated = settled(docs.sparkSession, lambda: _repetitions(lines, min_words), "repeated-lines")
    return (lines.select("doc", "content", "line", *KEY).join(repeated, KEY)
            .where(F.coalesce("near", F.lit(False)) | (_place() != F.col("first")))
            .groupBy("doc", "content").agg(F.array_sort(F.collect_set("line")).alias("removed")))


def deduplicate_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """All rows of ``docs`` (``doc_id``, ``text`` and others) without the lines that repeat.

    Lines with fewer than ``min_words`` words, split at single spaces, go only if they are the
    same as an earlier one; blank lines always stay. The other columns stay as they are; ``removed_lines`` is added, with the numbers of the lines taken
    out, from 0. A null text stays null. Rows with the same id and text count as one document;
    among different texts with one id, or with none, the order is fixed but arbitrary.
    """
    removed = repeated_lines(docs, min_words).withColumnRenamed("removed", "removed_lines")
    doc = order_of(F.col("d.doc_id"))
    joined = docs.drop("removed_lines").alias("d").join(
        removed.alias("r"), (doc == F.col("r.doc")) & (F.xxhash64("d.text") == F.col("r.content")), "left")
    kept = F.expr("array_join(filter(split(d.text, '\\n'), "
                  "(words, line) -> not array_contains(r.removed_lines, line)), '\\n')")
    text = F.when(F.col("r.removed_lines").isNull(), F.col("d.text")).otherwise(kept)
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns
                           if c != "removed_lines"),
                         F.coalesce("r.removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
