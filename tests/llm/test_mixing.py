import random
import re

import pytest

from payerflow.llm.mixing import mix_report, mixed_documents, mixture

from .corpus import ODD_TEXTS, sentence


def _targets(sizes, weights=(5, 2, 1), most=3):
    """Reshare the excess of sources over their limit until none is above it."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        share = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        above = {s for s in names if s not in full and share[s] > most * sizes[s]}
        if not above:
            return share
        full |= above


def _docs(spark, rng):
    rows = []
    for source, n, words in (("b", 40, 300), ("a", 400, 150), ("é", 30, 20), (None, 25, 200), ("c", 3, 5), ("B", 1, 30_000)):
        rows += [(source, sentence(rng, max(1, int(rng.gauss(words, words / 5))))) for _ in range(n)]
    rows += [("a", t) for t in ODD_TEXTS] + [("empty", None), ("empty", " ")]
    rng.shuffle(rows)
    return [(i, t, s, 3) for i, (s, t) in enumerate(rows)]


def test_sources_reach_their_targets(spark):
    rows = _docs(spark, random.Random(8))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int").repartition(5)
    got = {r.doc_id: r for r in mix_report(docs, block_words=32).collect()}
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for doc, text, source, _ in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert got[doc].size == size and 0 <= got[doc].taken <= 3 * size
        sizes[source] = sizes.get(source, 0) + size
        taken[source] = taken.get(source, 0) + got[doc].taken
    want = _targets(sizes)
    for doc, _, source, _ in rows:
        assert got[doc].source_size == sizes[source]
        assert got[doc].target == pytest.approx(want[source])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.02 * target + 32
    again = {r.doc_id: r for r in mix_report(docs.repartition(3), block_words=32).collect()}
    assert again == got


def test_every_shard_holds_about_the_same_mix(spark):
    docs = spark.createDataFrame([(i, "w " * 100, "ab"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    _, _, pieces = mixture(docs, block_words=20, shard_slots=2500)
    words = {r.shard: r["sum(n_words)"] for r in pieces.groupBy("shard").sum("n_words").collect()}
    assert len(words) == 4
    assert max(words.values()) < 1.2 * min(words.values())


def test_empty_table(spark):
    assert mix_report(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_mixed_passages_are_parts_of_their_documents(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 20))), "ab"[i % 3 == 0], 0, "x")
            for i in range(200)] + [(300 + i, t, "c", 0, "y") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, `end-date` string").repartition(4)
    mix = mixed_documents(docs, block_words=16)
    assert mix.columns == docs.columns
    texts, words, want = {r[0]: r[1] for r in rows}, {}, {r.doc_id: r.taken for r in mix_report(docs, block_words=16).collect()}
    whole = 0
    for r in mix.collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
        whole += r.text == texts[r.doc_id]
        words[r.doc_id] = words.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == {d: n for d, n in want.items() if n}
    assert whole > 50


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_documents(docs).collect() == []
