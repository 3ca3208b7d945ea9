"""Corpus operators against brute force, exact round trips and held-out texts.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ballotbox.llm import (exact_dedup, jaccard_join, language_id, language_model, line_dedup, mixing,
                           packing, personal_data, url_filter, vector_search)
from ballotbox.llm.queries import vocabulary_file

SCHEMA = "doc_id long, text string, count long, row string"
ODD = ["", None, " ", "\n\n", "a", "A", "a  b\tc", "é 汉 😀", "x" * 30_000, "word " * 8_000, "a  b c"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a null id and columns with names that operators use."""
    rows = [(k, text, k, "r") for k, text in enumerate(ODD)] + [(3, ODD[3], None, None), (None, "a", 1, "r")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def near_copies(seed: int) -> list[str]:
    """Random texts in groups that differ by a few words; some share a passage."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(2000)]
    passage, texts = draw.choices(words, k=30), []
    for _ in range(40):
        base = draw.choices(words, k=draw.choice([2, 4, 9, 40, 150])) + passage * draw.randint(0, 1)
        for _ in range(draw.choice([1, 2, 12])):
            text = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 5])):
                text[draw.randrange(len(text))] = draw.choice(words)
            texts.append(" ".join(text))
    return texts


def test_packing_covers_each_document_once(spark, odd, empty):
    pieces = packing.pack_documents(odd, vocabulary_file()).collect()
    encoder = Tokenizer.from_file(vocabulary_file())
    encoder.encode_special_tokens = True
    for doc_id, text in enumerate(ODD):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = {p.piece: p for p in pieces if p.doc_id == doc_id}
        assert sum(own[k].length for k in own) == len(ids)
        for p in own.values():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(empty, vocabulary_file()).count() == 0


def test_exact_copies_match_a_dictionary_and_survive_spilling(spark, odd, empty):
    texts = near_copies(1) * 2 + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    want = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    for memory in (1 << 26, 2000):
        assert {r[0]: tuple(r[1:]) for r in exact_dedup.deduplicate(docs, memory).collect()} == want
    assert exact_dedup.deduplicate(odd).count() == odd.count()
    assert exact_dedup.deduplicate(empty).count() == 0


@pytest.mark.parametrize("width, percent, block", [(3, 90, 2000), (5, 80, 15)])
def test_similar_documents_match_all_pairs(spark, width, percent, block):
    texts = near_copies(2) + ODD
    sets, group = [], list(range(len(texts)))
    for text in texts:
        words = re.findall("[^ \t-\r]+", (text or "").lower())
        runs = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    for i, own in enumerate(sets):
        for j in range(i):
            shared = len(own & sets[j])
            if shared and 100 * shared >= percent * len(own | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard_join.join_similar(docs, width, percent, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_similar_documents_take_odd_and_empty_tables(odd, empty):
    assert jaccard_join.join_similar(odd).count() == odd.count()
    assert jaccard_join.join_similar(empty).count() == 0


def test_repeated_lines_match_all_earlier_lines(spark, odd, empty):
    draw = random.Random(3)
    lines = [" ".join(draw.choices("abcdefgh", k=draw.randint(3, 7))) for _ in range(260)]
    texts = ["\n".join(lines[k:k + 5]) for k in range(0, len(lines), 5)]

    def close(a: list, b: list) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    seen, want = [], []
    for text in texts:
        kept = []
        for words in map(str.split, text.split("\n")):
            if words not in seen and (len(words) < 5 or not any(
                    close(words, other) for other in seen if len(other) >= 5)):
                kept.append(" ".join(words))
            seen.append(words)
        want.append("\n".join(kept))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(docs).collect()}
    assert [got[k] for k in range(len(texts))] == want
    assert line_dedup.deduplicate_lines(odd).count() == odd.count()
    assert line_dedup.deduplicate_lines(empty).count() == 0


def test_short_lines_and_lines_without_spaces_repeat(spark):
    texts = ["All rights reserved.\n\n\r\n这是一个没有空格的长句子\na\tb\tc\td\te\tf", "One\nAll rights reserved.",
             "\n\r\n这是一个没有空格的长句子\nTwo\na\tb\tc\td\te\tf", "All rights deserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got == {0: texts[0], 1: "One", 2: "\n\r\nTwo", 3: texts[3]}


def test_mix_reaches_quotas_of_overlapping_sources(spark, empty):
    rows = [(k, [["a"], ["a", "b"], ["b"], ["c"], [None]][k % 5], k % 50, "x") for k in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long, low string")
    quotas = {"a": 30_000, "b": 60_000, "c": 40_000, None: 1000}
    mixed = mixing.mix(docs, quotas, leaf=50)
    again = mixing.mix(docs, quotas, leaf=50)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    taken = {}
    for r in mixed.collect():
        assert 0 <= r.copies <= 2 and r.low == "x"
        taken[tuple(r.sources)] = taken.get(tuple(r.sources), 0) + r.copies * r["size"]
    assert mixed.count() == 5000
    assert abs(taken[("a",)] + taken[("a", "b")] + taken[("b",)] - 90_000) <= 50
    assert abs(taken[("c",)] - 40_000) < 50 and abs(taken[(None,)] - 1000) < 50  # one document
    assert mixing.mix(docs.limit(0), quotas).count() == 0


def test_many_sources_reach_their_quotas(spark):
    docs = spark.range(100_000).selectExpr("id AS doc_id", "array(CAST(id % 50000 AS string)) AS sources",
                                           "10L AS size")
    quotas = {str(k): 10 * (k % 5) for k in range(50_000)}
    taken = (mixing.mix(docs, quotas).groupBy(F.col("sources")[0].cast("long").alias("source"))
             .agg(F.sum(F.col("copies") * F.col("size")).alias("taken")))
    assert taken.count() == 50_000 and taken.where("taken <> 10 * (source % 5)").count() == 0


def test_flows_of_separate_sources_equal_one_flow():
    draw = random.Random(8)
    sizes = {tuple(sorted(draw.sample("abcdefghij", draw.choice([1, 1, 2])))): draw.randint(1, 90) for _ in range(9)}
    quotas = {source: draw.randint(0, 150) for source in "abcdefghij"}
    apart, whole = mixing.route(sizes, quotas, 2), mixing._flow(sizes, quotas, 2)
    assert sum(apart.values()) == sum(whole.values())
    again = [sum(max(0, flow[s] - sizes[s]) for s in sizes) for flow in (apart, whole)]
    assert again[0] == again[1]


def test_targets_stop_at_the_limit():
    assert mixing.weighted_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 120, 2) == {"a": 20.0, "b": 100.0}


def test_pipeline_mixes_sources_near_their_weights(spark):
    rows = [(k, "one two three four", "abc"[k % 3]) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {
        "a": 200, "b": 100, "c": 150}
    assert mixed.select("doc_id").distinct().count() == 300
    assert mixing.nearest_targets({"a": 0, "b": 10}, {"a": 3, "b": 1}, 2) == {"a": 0.0, "b": 10.0}
    assert mixing.nearest_targets({}, {}, 2) == {}


def test_personal_data_matches_plain_expressions(spark, odd, empty):
    texts = ["mail a.b@c.de_x@y.org. or +1 (555) 010-2030, 10.0.0.256 1.2.3.4.5.6.7.8",
             "é 4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111111111 12 +1 2", *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {k: [(s.start, s.end) for s in r.base if s.kind == k] for k in personal_data.KINDS}
             for r in personal_data.find_personal_data(docs).collect()}
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for doc_id, text in enumerate(texts):
        for kind, form in forms.items():
            want = [m.span() for m in re.finditer(form, text or "")
                    if kind == "email" or 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert found[doc_id][kind] == want
    assert len(found[0]["ip"]) == 2 and found[1]["card"] == [(2, 21)]
    assert personal_data.find_personal_data(odd).count() == odd.count()
    assert personal_data.find_personal_data(empty).count() == 0


def test_contexts_discover_unseen_identifiers(spark):
    rows = [(k, f"please call me at +1 555 010-{2000 + k} today") for k in range(40)]
    docs = spark.createDataFrame(rows + [(99, "please call me at 5550109999 today")], "doc_id long, text string")
    spans = personal_data.find_personal_data(docs).where("doc_id = 99").first().spans
    assert [(s.kind, s.start, s.end) for s in spans] == [("phone", 18, 28)]


def test_contexts_discover_identifiers_of_several_words(spark):
    texts = [f"please call me at +1 555 010-{2000 + k} today" for k in range(40)]
    texts += [f"so write to user{k}@example.com soon" for k in range(40)]
    unseen = {"please call me at (555) 010-9999 today": (18, 32), "please call me at 555 010 9999. Thanks": (18, 30),
              "so write to jo at example dot com soon": (12, 33), "so write to jo [at] mail dot example [dot] org": (12, 46)}
    clean = ["they met at noon dot by dot", "rows 555 010 9999 were read", "look at example dot com today",
             "1 2 3 4 " * 10_000 + "x", "(" * 20_000 + "5", "a at b" + " dot c" * 20_000, "7 ( " * 20_000]
    docs = spark.createDataFrame([(k, text, "f", "o") for k, text in enumerate(texts + [*unseen] + clean)],
                                 "doc_id long, text string, found string, other string")
    judged = personal_data.find_personal_data(docs)
    assert judged.columns == ["doc_id", "found", "other", "base", "spans"]
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in judged.where("doc_id >= 80").collect()}
    assert [spans[80 + k] for k in range(len(unseen))] == [[place] for place in unseen.values()]
    assert not any(spans[84 + k] for k in range(len(clean)))


def test_urls_follow_the_longest_entry(spark):
    entries = spark.createDataFrame(
        [("com", "/", False, "allow"), ("a.com", "/en/", False, "block"), ("b.org", "/x", True, "block")],
        "host string, path string, exact boolean, verdict string")
    urls = {"http://A.com/en/1?q": ("a.com/en/", "block"), "https://w.a.com/fr": ("com/", "allow"),
            "http://www.b.org/x/#t": (None, "block"), "http://ba.com/en/": ("com/", "allow"),
            "no url": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string")
    got = url_filter.judge_urls(pages, entries).collect()
    assert len(got) == 2 * len(urls)
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(urls.values()))


def test_languages_and_scores_of_held_out_texts(spark, odd, empty):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = language_id.fold(F.col("doc_id"), 4) == 2
    model = language_id.learn_languages(docs.where(~held))
    judged = language_id.predict_languages(docs.where(held), model)
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count()
    assert {r.lang_pred for r in language_id.predict_languages(odd.where("text = ' '"), model).collect()} == {"und"}
    assert language_id.predict_languages(odd, language_id.learn_languages(
        empty.withColumn("lang", F.lit("x")))).count() == odd.count()
    texts = docs.where(~held)
    words = language_model.word_counts(texts)
    scorer = language_model.learn(texts, words)
    scored = language_model.score_texts(docs.where(held).select("doc_id", "text"), scorer, words)
    sums = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[1] < sums[0] < 0
    assert language_model.score_texts(odd, scorer, words).count() == odd.count()


def test_scores_dont_depend_on_the_room_in_the_filters(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6))}" for _ in range(100)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words, sums = language_model.word_counts(docs.where("doc_id % 4 > 0")), []
    for room in (1 << 20, 1 << 10):
        model = language_model.learn(docs.where("doc_id % 4 > 0"), words, room)
        sums.append({r.doc_id: r.score for r in language_model.score_texts(docs, model, words, 50).collect()})
    assert model.words.skipped and model.pairs.skipped
    # The filters take about one in a hundred absent n-grams for present ones.
    assert max(abs(sums[0][k] - sums[1][k]) for k in sums[0]) < 4
    assert abs(sum(sums[0].values()) - sum(sums[1].values())) < 0.001 * -sum(sums[0].values())


def test_rare_pairs_are_sent_in_packed_blocks(spark, monkeypatch):
    draw, sent = random.Random(6), []
    texts = [" ".join(f"w{draw.randrange(3000)}" for _ in range(400)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    look_up = language_model._rare_pair_gains
    monkeypatch.setattr(language_model, "_rare_pair_gains",
                        lambda asked, *rest: sent.append(asked.agg(
                            F.sum(F.length("pairs")), F.sum(F.length("texts")), F.count("*")).first())
                        or look_up(asked, *rest))
    words = language_model.word_counts(docs)
    model = language_model.learn(docs, words, 1 << 12)
    assert model.pairs.skipped and language_model.score_texts(docs, model, words).count() == len(texts)
    pairs = [portion[0] // 8 for portion in sent]
    assert all(portion[1] == 4 * n and portion[2] < n / 2 for portion, n in zip(sent, pairs))
    assert max(pairs) < sum(pairs) / 2  # one portion of the texts at a time


def test_pairs_that_occur_once_count(spark):
    texts = [" ".join(f"w{k} v{k}" for k in range(50)), " ".join(f"w{k} v{k + 1}" for k in range(0, 48, 2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = language_model.word_counts(docs.where("doc_id = 0"))
    model = language_model.learn(docs.where("doc_id = 0"), words)
    scores = {r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(docs, model, words).collect()}
    assert scores[0] > scores[1] + 0.5


def test_neighbours_of_very_large_vectors_and_ties(spark):
    rows = [(k, [1e39 * (1 + k // 2), -1e39]) for k in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.search(table, table.where("vec_id = 0"), most=5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [38, 39, 36, 37, 34]
    assert got[0].score == 1e39 * (1e39 * 20) + 1e39 * 1e39


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(4).standard_normal((3000, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.search(table, table.where("vec_id % 50 = 0"), most=10, block=1500).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, ids in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({*np.argsort(-scores)[:10].tolist()} & {*ids})
    assert len(found) == 60 and hits >= 0.9 * 600
    assert vector_search.search(table.limit(0), table.limit(0)).count() == 0
