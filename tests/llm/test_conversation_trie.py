import hashlib
import random
from collections import defaultdict

import pytest

from payerflow.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node_id string"


def _rows(rng):
    """Made-up chats that fork from each other, end early, or repeat a whole chat."""
    paths = [[]]
    for _ in range(120):
        path = list(rng.choice(paths))[: rng.randrange(40)]
        path += [(rng.choice(["user", "assistant", None]), rng.choice(["ja", "né", "", None, "so " * 9]))
                 for _ in range(rng.choice([0, 0, 1, 2, 9, 17]))]
        paths.append(path)
    ids = rng.sample(range(0, 20000, 3), len(paths))
    rows = [(c, turn if turn else None, role, text, 7, "x")
            for c, path in zip(ids, paths) for turn, (role, text) in enumerate(path)]
    rows += [(9, t, "user", "lang", 7, "x") for t in range(1500)] + [(None, 0, "user", "ja", 7, "x")]
    rng.shuffle(rows)
    return rows, ids


def _expected(rows, ids):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns[c])] for c in {*turns, *ids}}
    members = defaultdict(list)
    for c, path in paths.items():
        number = hash(())
        for depth in range(len(path) + 1):
            number = hash((number, path[depth - 1])) if depth else number
            members[depth, number].append(c)
    above = {}
    for c, path in paths.items():
        number = hash(())
        for depth in range(1, len(path) + 1):
            above[depth, hash((number, path[depth - 1]))] = (depth - 1, number)
            number = hash((number, path[depth - 1]))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=lambda n: -n[0]):
        if node[0]:
            saved[node] += (len(members[node]) - 1) * len(paths[members[node][0]][node[0] - 1][1].encode())
        leaves[node] = leaves[node] or 1
        if node in above:
            children[above[node]] += 1
            leaves[above[node]] += leaves[node]
            saved[above[node]] += saved[node]
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == node[0])
        out.append((min(convs), node[0], min(members[above[node]]) if node in above else None, len(convs), children[node],
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, seed):
    rows, ids = _rows(random.Random(seed))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = conversation_trie(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _expected(rows, ids)


def test_many_copies_of_one_conversation(spark):
    rows = [(c, t, "user", "a b", 0, "") for c in range(10_000) for t in range(2)]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).orderBy("depth").collect()
    ids = hashlib.sha256(",".join(map(str, range(10_000))).encode()).hexdigest()
    none = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in got] == [(0, 0, None, 10_000, 1, 1, 9999 * 6, none), (0, 1, 0, 10_000, 1, 1, 9999 * 6, none),
                                       (0, 2, 0, 10_000, 0, 1, 9999 * 3, ids)]


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
