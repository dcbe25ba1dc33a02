import math

import numpy as np
import pytest

from payerflow.llm import embeddings
from payerflow.llm.embeddings import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int, node string"


def _rows():
    """Made-up clusters, tight and loose, copies, and vectors without a direction."""
    rng, rows = np.random.default_rng(1), []
    for cluster in range(40):
        centre = rng.standard_normal(16)
        for _ in range(int(rng.integers(1, 12)) if cluster else 90):
            rows.append(((centre + rng.standard_normal(16) * rng.choice([0, 0.05, 0.12, 0.3])) * rng.uniform(0.1, 9),
                         int(rng.integers(0, 2))))
    rows = [([float(np.float32(x)) for x in v], label) for v, label in rows]
    rows += rows[:20] + [(rows[0][0], None), (None, 1), ([], 1), ([0.0] * 16, 1), ([0.0] * 16, 1), ([math.nan] * 16, 1),
                         ([math.inf] + [1.0] * 15, 0), ([None] + [1.0] * 15, 0), ([1.0], 0), ([2.0], 0), ([1.0, 1.0], 0)]
    return [(i * 2, v, label, 0, "x") for i, (v, label) in enumerate(rows)]


def _expected(rows, least=0.98):
    def unit(v):
        v = np.array([math.nan if x is None else x for x in v or []], float)
        ok = len(v) and np.isfinite(v).all() and np.linalg.norm(v) > 0
        return v / np.linalg.norm(v) if ok else None
    units = [unit(r[1]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
             and rows[i][2] is not None and rows[i][2] == rows[j][2] and units[i] @ units[j] >= least]
    count, label = [0] * len(rows), [r[0] for r in rows]
    for pair in links:
        for i in pair:
            count[i] += 1
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return sorted((r[0], n, low, r[0] == low) for r, n, low in zip(rows, count, label))


@pytest.mark.parametrize("block", [embeddings.BLOCK, 16])
def test_links_equal_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rows = _rows()
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
