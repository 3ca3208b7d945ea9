"""From raw documents to packed training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.llm import jaccard_join, language_id, line_dedup, mixing, packing
from ballotbox.llm.queries import read, source_weights, vocabulary_file
from ballotbox.llm.tables import settled, stored

LEAST_SCORE = 0.3  # of a text's letter runs that must belong to its language
MOST_COPIES = 2  # of a document, to bring the sources near their weights


def apart(docs: DataFrame, *own: str) -> DataFrame:
    """The columns ``own``, and all others in the struct ``given``, where no added name clashes."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in own]
    return docs.select(*own, F.struct(F.lit(0).alias("_"), *others).alias("given"))


def together(rows: DataFrame, docs: DataFrame, *own: str) -> DataFrame:
    """The columns of ``docs`` again, of ``rows`` that come from :func:`apart`."""
    return rows.select(*(F.col(name) if name in own else F.col(f"given.`{name}`") for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach.

    That includes null and empty texts. Ids and other columns don't matter.
    """
    model = language_id.learn_languages(docs)
    judged = language_id.predict_languages(apart(docs, "text"), model)
    known = (F.col("lang_pred") != language_id.UNDECIDED) & (F.col("score") >= LEAST_SCORE)
    return together(judged.where(known), docs, "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents of which nothing is left.

    Texts without repeated lines stay as they are, null and empty ones too; so do rows repeated
    with their id, which count as one document here.
    """
    lines = line_dedup.deduplicate_lines(apart(docs, "doc_id", "text"))
    lines = together(lines.where("size(removed_lines) = 0 or trim(text) <> ''"), docs, "doc_id", "text")
    return lines.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its runs of five words.

    It is the one with the smallest id; null ids come last. Each row stands for itself: of rows
    with one id only those go that are copies, and repeated rows leave one. Texts that are null
    or without words are no copies.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")),
                  "numbered-documents")
    copies = settled(spark, lambda: _near_copies(rows), "copies")
    return rows.join(copies, "row", "left_anti").select("given.*")


def _near_copies(rows: DataFrame) -> DataFrame:
    """Each ``row`` that is a copy of another one."""
    groups = stored(jaccard_join.join_similar(
        rows.select(F.col("row").alias("doc_id"), "given.text"), width=5, percent=80)
        .select(F.col("doc_id").alias("row"), "component_id"), "near-copies")
    shared = groups.where("row <> component_id").select("component_id").distinct()
    members = stored(groups.join(shared, "component_id").join(rows.select("row", "given.doc_id"), "row"), "members")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("first"))
    return members.join(first, "component_id").where("row <> first").select("row")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document once or twice, so that the sources' shares come nearest to their weights.

    A null source is a source; documents without words are taken once.
    """
    sized = docs.select("doc_id", mixing.word_count(F.col("text")).alias("size"),
                        F.array("source").alias("sources"), F.struct("*").alias("given"))
    sizes = {r.source: r["size"] for r in sized.groupBy(F.col("sources")[0].alias("source")).agg(
        F.sum("size").alias("size")).collect()}
    targets = mixing.nearest_targets(sizes, source_weights(list(sizes)), MOST_COPIES)
    mixed = mixing.mix(sized, targets, MOST_COPIES)
    times = F.array_repeat(F.lit(0), F.greatest(F.lit(1), "copies"))
    return mixed.withColumn("again", F.explode(times)).select("given.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 2048 tokens.

    A null text is an empty one, and each repeated row is packed. Other columns aren't returned.
    """
    return packing.pack_documents(docs, vocabulary_file())


STAGES = [
    ("known languages", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each but the last is written and read back.

    What a stage has written is removed once the next one is done.
    """
    def after(stages: list) -> DataFrame:
        if not stages:
            return read(spark, tables_dir, "documents")
        return settled(spark, lambda: stages[-1][1](spark, after(stages[:-1]), tables_dir), "pipeline")

    return STAGES[-1][1](spark, after(STAGES[:-1]), tables_dir)
