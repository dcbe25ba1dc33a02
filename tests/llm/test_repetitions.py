import hashlib
import random

import pytest

from payerflow.llm.repetitions import periodic_runs, run_report
from tests.llm.corpus import ODD_TEXTS


def _runs(words):
    """Every stretch that repeats, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(period, len(words) + 1):
            if place == len(words) or words[place] != words[place - period]:
                if place - start >= max(12, 2 * period):
                    found.setdefault((start, place - start), period)
                start = place - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _words(text):
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    return [w for w in text.split(" ") if w]


def _repetitive(rng):
    """Made-up texts full of nested, touching and broken repetitions."""
    kind = rng.randrange(6)
    if kind == 0:
        first, second = ["a"], ["a", "b"]
        for _ in range(rng.randrange(9)):
            first, second = second, second + first
        return second[rng.randrange(4):]
    if kind == 1:
        return ["ab"[bin(i).count("1") % 2] for i in range(rng.randrange(150))]
    if kind == 2:
        return [rng.choice("ab") for _ in range(rng.randrange(80))]
    base = []
    for _ in range(rng.randrange(1, 6)):
        base += [rng.choice("abc") for _ in range(rng.randrange(1, 12))] * rng.randrange(1, 9)
    words = (base * 4)[:rng.randrange(1, 4 * len(base) + 1)]
    if kind == 3:
        words[rng.randrange(len(words))] = "x"
    return words


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_trying_every_period(spark, seed):
    rng = random.Random(seed)
    texts = [" ".join(_repetitive(rng)) for _ in range(300)] + ODD_TEXTS + ["ja nein " * 3000, "A a " * 9]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1), (None, "z " * 12, "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(5)
    got = sorted((tuple(r) for r in periodic_runs(docs).collect()), key=repr)
    want = []
    for doc_id, text, *_ in rows:
        words = _words(text)
        runs = _runs(words) if len(words) < 3000 else [(0, len(words), 2)]
        want.append((doc_id, len(words), runs, _collapsed(words, runs)))
    assert got == sorted(want, key=repr)


def test_report_names_the_longest_run(spark):
    texts = ["p q " * 6 + "r " + "s t u " * 4, "one two", None, "a " * 13 + "b " * 13]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r) for r in run_report(docs).orderBy("doc_id").collect()] == [
        (0, 2, 0, 12, 2, 6000, sha("0,12,2\n13,12,3\n"), sha("p q r s t u")),
        (1, 0, None, None, None, None, sha(""), sha("one two")),
        (2, 0, None, None, None, None, sha(""), sha("")),
        (3, 2, 0, 13, 1, 13000, sha("0,13,1\n13,13,1\n"), sha("a b"))]


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
