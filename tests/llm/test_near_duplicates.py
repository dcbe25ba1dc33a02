import random
import re

import pytest

from payerflow.llm.near_duplicates import drop_near_duplicates, near_duplicates

from .corpus import ODD_TEXTS, edited, sentence


def _sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def _expected(rows, size, percent=80):
    """Every pair compared, links followed until nothing changes."""
    sets = [_sets(text, size) for _, text in rows]
    label = [doc for doc, _ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return {(doc, len(s), low, doc == low) for (doc, _), s, low in zip(rows, sets, label)}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_comparing_every_pair(spark, size):
    rng = random.Random(size)
    texts = list(ODD_TEXTS) * 2
    for _ in range(25):
        base = sentence(rng, rng.choice([3, 12, 60, 400]))
        texts += [base] + [edited(rng, base, rng.choice([0, 1, 2, 4, 8])) for _ in range(rng.randint(0, 5))]
    hot = sentence(rng, 90)
    texts += [edited(rng, hot, rng.choice([0, 1, 2, 3])) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 7, None) for i, t in rows],
                                 "doc_id long, text string, set_id string, bands int, signature string")
    got = {tuple(r) for r in near_duplicates(docs, shingle_size=size).collect()}
    assert got == _expected(rows, size)


def test_large_family_on_the_edge_of_the_threshold(spark):
    """Hundreds of texts that share bands, of which many pairs just reach or just miss 80 %."""
    rng = random.Random(3)
    base = sentence(rng, 70)
    rows = list(enumerate(edited(rng, base, rng.choice([1, 2, 4, 6, 8, 10])) for _ in range(400)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = _expected(rows, 2)
    assert 20 < sum(kept for *_, kept in expected) < 380
    assert {tuple(r) for r in near_duplicates(docs, shingle_size=2).collect()} == expected


def test_repeated_and_missing_ids(spark):
    rows = [(5, "one two three four"), (5, "one two three four"), (None, "one two three four"),
            (None, "alone here"), (2, None), (2, None), (9, "one TWO three\nfour")]
    got = sorted(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect(), key=repr)
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got if r.doc_id is not None) == [
        (2, 2, True), (2, 2, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert sorted([(r.component_id, r.kept) for r in got if r.doc_id is None], key=repr) == [(5, False), (None, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("texts", [["see above"], ["w " * 300_000, "see above"], ["one"], [None, ""], []])
def test_few_words_in_a_batch(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert [r.component_id for r in near_duplicates(docs).orderBy("doc_id").collect()] == list(range(len(texts)))
    assert drop_near_duplicates(docs).count() == len(texts)


def test_drop_near_duplicates_keeps_one_of_each_group(spark):
    text = sentence(random.Random(6), 200)
    rows = [(5, text, 1, "a"), (3, text + " end", 2, "b"), (9, None, 3, "c"), (8, "one", 4, "d"), (None, "two words", 5, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id int, `set-id` string").repartition(3)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, rows[1:]))
