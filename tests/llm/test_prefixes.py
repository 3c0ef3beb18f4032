"""The tree of conversations' beginnings against one built turn by turn.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from roadlake.llm import prefixes


def tree(conversations):
    """The same rows as the operator's, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[path]]
        words = len(path[-1][1].encode().split()) if path else 0
        totals[path] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[path]) - 1) * words)
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *totals[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def found(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("cells", [1, 12, 1_000_000])
def test_tree_equals_one_built_turn_by_turn(spark, monkeypatch, cells):
    monkeypatch.setattr(prefixes, "CELLS", cells)
    rand = random.Random(cells)
    said = [("user", "a  b"), ("user", ""), ("assistant", "a b c"), ("", "é\n")]
    conversations = {i: [rand.choice(said) for _ in range(rand.choice([0, 1, 2, 3, 5]))] for i in range(150)}
    conversations |= {i: conversations[0] + [said[2]] for i in range(200, 320)}  # one of many copies
    conversations[400] = [said[0]] * 60
    rows = [(c, None if t == 0 else t, r or None, x or None, "x", 1) for c, own in conversations.items() for t, (r, x) in enumerate(own)]
    rand.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "a b", "x", 1)],
                                  "conv_id long, turn long, role string, text string, node string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefixes.prefix_tree(turns, ids)) == tree(conversations)


def test_without_turns_there_is_a_root_or_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_tree(none).count() == 0
    assert found(prefixes.prefix_tree(none, spark.createDataFrame([(3,), (2,)], "conv_id long"))) == tree({2: [], 3: []})


def test_repeated_turns_count_each(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b")] * 2 + [(2, 0, "user", "a b")], "conv_id int, turn int, role string, text string")
    assert found(prefixes.prefix_tree(turns)) == tree({1: [("user", "a b")] * 2, 2: [("user", "a b")]})
