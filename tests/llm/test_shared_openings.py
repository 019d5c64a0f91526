"""The tree of conversation openings against a dictionary of all openings; all turns are made up for the test."""

from hashlib import sha256

import numpy as np
import pytest

from starforge.llm import shared_openings as trees

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = {}, {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    below = {opening: [x for x in members if x[:len(opening)] == opening] for opening in members}
    rows = set()
    for opening, ids in members.items():
        leaves = [x for x in below[opening] if len(below[x]) == 1]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[opening] if x)
        text = ",".join(map(str, sorted(ends.get(opening, []))))
        rows.add((min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids),
                  sum(len(x) == len(opening) + 1 for x in below[opening]), len(leaves), saved, sha256(text.encode()).hexdigest()))
    return rows


def test_parentheses_find_their_partners():
    random = np.random.default_rng(2)
    for size in (1, 5, 300, 3000):
        opens, excess = [True], 1
        while len(opens) < size or excess:
            opens.append(bool(excess == 0 or len(opens) < size and random.random() < 0.55))
            excess += 1 if opens[-1] else -1
        stack, partner = [], {}
        for place, is_open in enumerate(opens):
            if is_open:
                stack.append(place)
            else:
                partner[stack.pop()] = place
        at = np.flatnonzero(opens)
        assert trees.Parentheses(np.array(opens)).find_close(at).tolist() == [partner[p] for p in at.tolist()]


@pytest.mark.parametrize("shard_turns", [trees.SHARD_TURNS, 60, 7])
def test_every_opening_is_counted(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trees, "SHARD_TURNS", shard_turns)
    random = np.random.default_rng(4)
    said = [("user", "hi"), ("user", "ñandú 🎉"), ("bot", "hi"), ("", ""), ("bot", "yes, " * 30)]
    talks = {int(i): [said[k] for k in random.choice(5, random.integers(0, 6), p=[.6, .1, .1, .1, .1])] for i in random.permutation(120)}
    talks |= {i: [said[0], said[2]] for i in range(-40, 0)}  # a large group of copies
    talks[500] = [said[i % 3] for i in range(90)]
    rows = [(i, t, r or None, x or None, "x") for i, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 0, "user", "in no conversation", "x"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    got = trees.shared_openings(turns, ids).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_tree(talks)


def test_order_of_turns_and_empty_tables(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, "user", "a", ""), (1, 2, "user", "b", ""), (2, 0, "user", "a", ""), (2, 1, "user", "b", "")]
    got = trees.shared_openings(spark.createDataFrame(rows, SCHEMA)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.saved) for r in got] == [(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 2, 1), (1, 3, 1, 0)]
    assert trees.shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0
