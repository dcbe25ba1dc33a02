import random

from payerflow.functions.components import connected_components


def _expected(edges):
    label = {}
    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        for x in (a, b):
            label.setdefault(x, x)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in label and b in label and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def _run(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = connected_components(df).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_and_star_meet_at_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    edges = chain + star + [(539, 7), (7, 7), (7, 539), (3, None), (None, None), (9, 9)]
    assert _run(spark, edges) == _expected(edges)


def test_random_graphs(spark):
    for seed in range(3):
        rng = random.Random(seed)
        edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
        assert _run(spark, edges) == _expected(edges)


def test_no_edges(spark):
    assert _run(spark, []) == {}
    assert _run(spark, [(1, 1), (None, 2)]) == {}
