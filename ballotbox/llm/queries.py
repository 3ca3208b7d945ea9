"""The corpus jobs: each applies one operator to a whole table of ``<tables_dir>``."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.llm import (centroids, exact_dedup, jaccard_join, language_id, language_model, line_dedup,
                           mixing, packing, signature_forest, url_filter, vector_search, whitening)
from ballotbox.llm import personal_data as personal_data_in
from ballotbox.sources.tables import table_path

# Host, path and verdict of the rules for pages.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
             ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("net", "/fr/", "block")]
# Words in the names of hosts whose pages go on the list of single URLs.
LISTED_HOSTS = "adult|casino|pills|spam|track"
SOURCE_WEIGHTS = (3, 1, 2)


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), vocabulary_file())


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents by a model learnt without a seventh of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", language_id.fold(F.col("doc_id"), 7) == 2)
    texts = docs.where("not held_out")
    words = language_model.word_counts(texts)
    model = language_model.learn(texts, words)
    trained = words.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    return (language_model.score_texts(docs, model, words)
            .withColumn("train_tokens", F.lit(trained).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learnt without a quarter of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language_id.fold(F.col("doc_id"), 4) == 2)
    model = language_id.learn_languages(docs.where("not held_out"))
    return (language_id.predict_languages(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def source_weights(sources: list) -> dict:
    """Weights for sources in code point order, null last."""
    return dict(zip(sorted(sources, key=lambda s: (s is None, s or "")), cycle(SOURCE_WEIGHTS)))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    docs = mixing.stored(read(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long"), "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    sizes = {r.source: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mixing.weighted_targets(sizes, source_weights(list(sizes)), 1.5 * sum(sizes.values()), 2)
    mixed = mixing.mix(docs.withColumn("sources", F.array("source")), targets)
    known = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                  "of string, source_size long, target double")
    return (mixed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.deduplicate(read(spark, tables_dir, "documents"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules for hosts and a list of single URLs."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame([(h, p, False, v) for h, p, v in URL_RULES],
                                  "host string, path string, exact boolean, verdict string")
    host, path = url_filter.url_parts(F.col("url"))
    host, path = url_filter.canonical(host, path)
    listed = (pages.select(host.alias("host"), path.alias("path"))
              .where(F.col("host").rlike(LISTED_HOSTS)).distinct()
              .select("host", "path", F.lit(True).alias("exact"), F.lit("block").alias("verdict")))
    return url_filter.judge_urls(pages, rules.unionByName(listed))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their runs of three words."""
    return jaccard_join.join_similar(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of the lines of each document that repeat an earlier line."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    removed = line_dedup.repeated_lines(docs)
    lines = docs.select("doc_id", F.xxhash64("text").alias("content"),
                        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return (lines.join(removed, (line_dedup.order_of(F.col("doc_id")) == F.col("doc")) & (lines.content == removed.content), "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
                    "removed"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, and where it stands."""
    found = personal_data_in.find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [personal_data_in.count_of(F.col("base"), kind).alias(f"n_{kind}")
              for kind in personal_data_in.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data_in.written(F.col("base")), 256).alias("base_sha256"),
                        personal_data_in.written(F.col("spans")).alias("spans"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 leading components, each with a variance of 1."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding of 64 numbers, after three rounds of moving 16 centroids."""
    return centroids.cluster(read(spark, tables_dir, "embeddings"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words, and which one stays."""
    return signature_forest.near_copies(read(spark, tables_dir, "documents"), width=3, percent=85)
