"""Near copies against a comparison of all pairs; all texts are made up for the test."""

import re

import pytest

from ballotbox.llm import signature_forest
from tests.llm.test_operators import ODD, near_copies


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_copies_match_all_pairs(spark, width, percent):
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
    rows = [(k, text, 1, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, own int, path string")
    got = signature_forest.near_copies(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_repeated_null_and_missing_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, "another text"), (6, None)],
                                 "doc_id long, text string")
    got = signature_forest.near_copies(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(str, got)) == sorted(map(str, [
        r for r in spark.createDataFrame([(4, 4, True), (4, 4, True), (None, 4, False), (None, None, True), (6, 6, True)],
                                         "doc_id long, component_id long, kept boolean").collect()]))
    assert signature_forest.near_copies(docs.limit(0)).count() == 0


def test_a_large_group_of_near_copies_is_one(spark):
    """Each copy changes another word, so that no two texts are equal."""
    base = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join([*base[:k % 300], f"c{k}", *base[k % 300 + 1:]])) for k in range(1500)]
    got = signature_forest.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("kept").count() == 1
