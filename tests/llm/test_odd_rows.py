"""Rows that once stopped a job or took clean documents along. All texts are made up for the tests."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ballotbox.llm import language_id, personal_data, url_filter
from ballotbox.llm.queries import repeated_lines, vocabulary_file
from ballotbox.llm.tokenizer import WordTokenizer
from ballotbox.session import shared_root

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, size string, "
          "sources string, copies string, again string, removed_lines string, given string, row string")


def words(start, count=60):
    return " ".join(f"word{chr(97 + k % 26)}{k}" for k in range(start, start + count))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, repeated rows, null and clashing ids, and columns named like those that stages add."""
    texts = [(1, words(0)), (2, words(0)), (2, words(100)), (None, words(0)), (3, words(200)), (3, words(200)),
             (None, words(300)), (4, None), (5, "")]
    return spark.createDataFrame([(i, t, "en", None if i == 3 else "a", 0, *"abcdefgh") for i, t in texts], SCHEMA)


def test_near_copies_go_row_by_row(spark, documents):
    kept = corpus_pipeline.drop_near_copies(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(((r.doc_id, r.text, r.score, r.row) for r in kept.collect()), key=str) == sorted(
        [(i, t, "a", "h") for i, t in [(1, words(0)), (2, words(100)), (3, words(200)), (None, words(300)),
                                       (4, None), (5, "")]], key=str)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_given_columns_and_take_empty_tables(spark, documents, name, stage):
    kept = stage(spark, documents, "")
    assert kept.columns == documents.columns
    assert {tuple(r)[5:] for r in kept.collect()} == {tuple("abcdefgh")}
    assert stage(spark, documents.limit(0), "").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:3])
def test_stages_leave_only_the_tables_that_their_result_reads(spark, documents, name, stage):
    def tables():
        return {path.parent.name for path in Path(shared_root(spark).removeprefix("file:")).rglob("*.parquet")}

    before = tables()
    kept = stage(spark, documents, "")
    assert tables() - before == {path.split("/")[-2] for path in kept.inputFiles()}
    assert kept.count()


def test_packing_takes_repeated_and_null_ids(spark, documents):
    packed = corpus_pipeline.pack_sequences(spark, documents, "")
    assert packed.where("piece = 0").count() == documents.count()
    assert corpus_pipeline.pack_sequences(spark, documents.limit(0), "").count() == 0


def test_marks_of_the_vocabulary_are_single_tokens():
    own, plain = WordTokenizer(vocabulary_file()), Tokenizer.from_file(vocabulary_file())
    for text in ("<|endoftext|>", "a <|endoftext|> b\n<|endoftext|><|endoftext|>c.", "x  <|endoftext|>\n\ny", "<|end|>"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_repeated_lines_of_rows_without_an_id_are_reported(spark, tmp_path):
    rows = [(1, "a line that many share here\nown"), (None, "other\na line that many share here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id: r.removed for r in repeated_lines(spark, str(tmp_path)).collect()} == {1: None, None: [1]}


def test_very_many_labels_and_slashes(spark):
    text = "a@b" + ".c" * 40_000
    docs = spark.createDataFrame([(1, text + " end")], "doc_id long, text string")
    spans = personal_data.find_personal_data(docs).first().base
    assert [(s.kind, s.start, s.end) for s in spans] == [("email", 0, len(text))]
    entries = spark.createDataFrame([("a.com", "/x", True, "block")],
                                    "host string, path string, exact boolean, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/x" + "/" * 20_000)], "page_id long, url string")
    assert url_filter.judge_urls(pages, entries).first().verdict == "block"


def test_more_languages_than_a_word_has_bits(spark):
    names = [f"l{k:03d}" for k in range(200)]
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(40)), lambda at: F.translate(
        F.substring(F.md5(F.concat(F.col("lang"), (at % 7).cast("string"))), 1, 8), "0123456789", "ghijklmnop")))
    docs = spark.createDataFrame([(name,) for name in names for _ in range(2)], "lang string").withColumn("text", text)
    judged = language_id.predict_languages(docs, language_id.learn_languages(docs))
    assert judged.where("lang = lang_pred").count() == 400
