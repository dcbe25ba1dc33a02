import random
import re

import pyarrow as pa
import pytest

from payerflow.llm.toxicity import _learn_shard, drop_toxic, learn_toxicity, score_toxicity

from .corpus import ODD_TEXTS, sentence


def _corpus(n, seed):
    """Made-up texts; toxic ones hold one of a few marked words or a marked pair."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = sentence(rng, rng.randint(20, 200)).split(" "), int(rng.random() < 0.2)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Gruk", "gruk", "vlish", "harb\tnol"]))
        else:
            words.insert(rng.randrange(len(words)), rng.choice(["harb", "nol", "plain"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_documents(spark):
    rows = _corpus(3000, 1)
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    labels = frame.where("doc_id < 2000").select("doc_id", "toxic")
    weights = learn_toxicity(frame.drop("toxic"), labels)
    assert 0 < len(weights) < 5000
    got = {r.doc_id: r for r in score_toxicity(frame.drop("toxic"), weights).collect()}
    assert len(got) == len(rows)
    held_out = [(got[i], toxic) for i, _, toxic in rows if i >= 2000]
    found = [r.predicted for r, toxic in held_out if toxic]
    assert sum(found) >= 0.95 * len(found)
    assert sum(r.predicted for r, toxic in held_out if not toxic) <= 0.01 * len(held_out)


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(ODD_TEXTS)] + [(None, "a", 1.0), (0, "b", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, None), (None, 1), (2, 0), (999, 1)], "doc_id long, toxic int")
    rows = score_toxicity(docs, learn_toxicity(docs, labels)).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert all(0 <= r.score <= 1 for r in rows)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, learn_toxicity(docs, none)).collect()] == [pytest.approx(0.5)]
    assert score_toxicity(docs.limit(0), {}).collect() == []


def test_drop_toxic_keeps_clean_documents_with_all_columns(spark):
    rows = [(i, t, "2025", 0.5) for i, t in enumerate(ODD_TEXTS + ["bad bad", "good", "good"])] + [(None, "good", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `crawl-date` string, score double").repartition(3)
    labelled = _corpus(1500, 5)
    weights = learn_toxicity(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"),
                             spark.createDataFrame([(i, toxic) for i, _, toxic in labelled], "doc_id long, toxic int"))
    docs = docs.unionByName(spark.createDataFrame([(77, "ba gruk do ki", "2025", 0.5)] * 2, docs.schema))
    left = drop_toxic(docs, weights)
    assert left.columns == docs.columns
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, rows))
    assert drop_toxic(docs.limit(0), weights).collect() == []


def test_learning_holds_one_batch_of_texts_at_a_time():
    before, held = pa.total_allocated_bytes(), []

    def batches():
        for at in range(0, 60, 10):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.RecordBatch.from_pydict({"doc_id": [*range(at, at + 10)], "toxic": [i % 2 for i in range(10)],
                                              "text": [f"{'nol' if i % 2 else 'plain'} " + "ba " * 100_000 for i in range(10)]})

    assert sum(batch.num_rows for batch in _learn_shard(batches())) > 0
    assert len(held) == 6 and max(held) < 8_000_000  # a batch holds 3 MB


def test_drop_toxic_sends_each_text_once(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = drop_toxic(docs, {})._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"MapInArrow.*\n.*Project \[\w*struct\([^()]*\) AS document#\d+\]", plan), plan
