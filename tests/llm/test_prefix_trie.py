"""The prefix trie against one built with dictionaries, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from paddock.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, words string"


def conversations(spark, talks):
    """Turn rows with further columns whose names the operator uses itself."""
    rows = [(c, i, role, text, "x", "y") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    return prefix_trie.conversation_turns(spark.createDataFrame(rows, TURNS))


def plain_trie(talks):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(ids), len(node), parent, len(ids), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(4)
    said = [("user", "a b"), ("user", "a"), ("assistant", "a b"), ("", ""), ("user", " c \n d e"), ("us", "er a")]
    found = {rng.randrange(10**6): [rng.choice(said) for _ in range(rng.randint(1, 6))] for _ in range(150)}
    long = [rng.choice(said) for _ in range(90)]
    found |= {5_000_000 + i: long[:rng.choice([31, 32, 33, 64, 65, 90])] + [said[0]] * (i % 3) for i in range(25)}
    return found | {7_000_000 + 900 * i: [said[0], said[2]] for i in range(60)}


@pytest.mark.parametrize("turns_per_task", [1, 60, 10_000])
def test_every_node_matches_a_plain_trie(spark, talks, turns_per_task):
    found = prefix_trie.prefix_trie(conversations(spark, talks), turns_per_task).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, plain_trie(talks)))


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 0, "user", "first"), (2, 0, "user", "first"), (None, 0, "user", "lost")]
    turns = prefix_trie.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    talks = {1: [("user", "first"), ("", "")], 2: [("user", "first")] * 2}
    assert sorted(map(str, (tuple(r) for r in prefix_trie.prefix_trie(turns).collect()))) == sorted(map(str, plain_trie(talks)))
    silent = turns.selectExpr("conv_id", "slice(turns, 1, 0) AS turns")
    assert [tuple(r) for r in prefix_trie.prefix_trie(silent).collect()] == list(plain_trie({1: [], 2: []}))
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0
