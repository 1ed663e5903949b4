"""The tree of conversation beginnings against one built from the rebuilt turns, on small made-up chats."""

import hashlib
import random
from collections import defaultdict

import pytest

from statloom.llm.turn_tree import turn_tree

TURNS, FORKS = "conv_id long, turn long, role string, text string, depth string", "conv_id long, base_id long, n_head long"


def tree(turns, forks):
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for *_, r, t in sorted(rows)] for c, rows in own.items()}
    full = dict(own)
    for c, base, n in forks:
        if c in own:
            full[c] = own.get(base, [])[:n] + own[c][n:]
    members, below = defaultdict(list), defaultdict(list)
    for c in sorted(full):
        for depth in range(len(full[c]) + 1):
            members[tuple(full[c][:depth])].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            below[node[:-1]].append(node)
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[k] for k in below[node])
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(full[c]) == len(node)).encode()).hexdigest()
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(below[n]), leaves[n], saved[n], digest(n))
                  for n, m in members.items())


@pytest.fixture(scope="module")
def chats():
    """Made up for the test: short chats with common beginnings, nulls, ties, repeated rows and one long chat."""
    pick = random.Random(3)
    turns = [(c, t, pick.choice(["user", "bot"]), pick.choice(["hi", "ok", "é" * 9, None]), "x")
             for c in range(-20, 60) for t in range(pick.randrange(1, 6))]
    turns += [*turns[:9], (3, None, None, "late", "x"), (4, 1, "user", "hi", None), (5, 1, "use", "rhi", None), (None, 1, "user", "hi", None)]
    turns += [(c, 5000 - i, "user", f"{i % 7}", None) for c in (1000, 1001) for i in range(2500)]
    turns += [(c, 0, "user", "the same", None) for c in range(5000, 14_000)]
    forks = [(c, c - c % 10, c * 7 % 5) for c in range(-20, 50)] + [(1001, 1000, 2100), (50, 777, 2), (888, 1, 1)]
    return turns, forks


@pytest.mark.parametrize("multipliers", [(1_000_003,), (0, 1_000_003)])
def test_tree_matches_rebuilt_turns(spark, chats, multipliers):
    turns, forks = chats
    got = turn_tree(spark.createDataFrame(turns, TURNS), spark.createDataFrame(forks, FORKS), multipliers).collect()
    key = lambda row: tuple(-1e9 if x is None else x for x in row)
    assert sorted(map(tuple, got), key=key) == sorted(tree(turns, forks), key=key)


def test_sequences_that_are_not_told_apart_are_refused(spark, chats):
    turns, forks = chats
    with pytest.raises(ValueError):
        turn_tree(spark.createDataFrame(turns[:50], TURNS), spark.createDataFrame(forks, FORKS), (0,))


def test_no_turns_have_no_tree(spark):
    assert turn_tree(spark.createDataFrame([], TURNS), spark.createDataFrame([], FORKS)).count() == 0
