"""The conversation trie against one built in plain Python; all turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from wharfline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, digest string, parent string, path int"


def brute_force(rows, further):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in {*turns, *further}:
        said = tuple(t[2:] for t in sorted(turns[conv]))
        ends[said].append(conv)
        for i in range(len(said) + 1):
            members[said[:i]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (
            min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
            sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest(),
        )
        for n, m in members.items()
    )


def as_table(spark, rows):
    return spark.createDataFrame([(*r, "x", None, 1) for r in rows], SCHEMA)


def by_place(rows):
    return sorted(rows, key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("shard_turns", [500_000, 40, 1])
def test_trie_equals_plain_one(spark, shard_turns):
    rng = random.Random(shard_turns)
    rows = [(conv, turn, rng.choice("ua"), rng.choice(["", "é", "hello there"])) for conv in range(60) for turn in range(rng.randint(0, 5))]
    # A third of all conversations are the same.
    rows += [(100 + conv, turn, "u", f"same {turn}") for conv in range(30) for turn in range(4)]
    rows += [(70_000, None, None, None), (70_000, 0, "u", "x" * 50_000), (7, 99, None, "late")]
    further = [*range(60), 900, 200_000]
    ids = spark.createDataFrame([(i,) for i in further], "conv_id long")
    got = prefix_trie(as_table(spark, rows), ids, shard_turns).collect()
    assert by_place(map(tuple, got)) == by_place(brute_force(rows, further))


def test_repeated_turns_and_no_id(spark):
    rows = [(1, 0, "u", "a")] * 3 + [(None, 0, "u", "a")]
    got = {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie(as_table(spark, rows)).collect()}
    assert got == {(-1, 0, 2), (-1, 1, 2), (1, 2, 1), (1, 3, 1)}


def test_no_conversations(spark):
    assert prefix_trie(as_table(spark, [])).count() == 0
