"""The prefix trie against all openings counted one by one."""

import hashlib
from collections import defaultdict

import pytest

from fleetlife.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def counted(conversations):
    """Every opening of every conversation, listed in full."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((len(node), min(ids), len(ids), min(members[node[:-1]]) if node else None,
                  sum(len(n) == len(node) + 1 for n in below), len(childless),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_size", [1, 3, 4096])
def test_all_openings(spark, shard_size):
    # Made-up turns; conversation 40 has none, 31 and 32 say the same, 5 is the opening of 6.
    a, b, c, empty = ("user", "where is it"), ("assistant", "there"), ("assistant", "thére \U0001f600"), ("", "")
    conversations = {5: [a, b], 6: [a, b, a], 7: [a, c], 21: [b], 22: [empty, a], 31: [a, b, a, c], 32: [a, b, a, c], 40: [], 1000: [a] * 30}
    rows = [(i, t, role or None, text or None) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows[0] = (5, None, *a)  # a null turn number comes first
    turns = spark.createDataFrame(rows + [(None, 0, *a)], TURNS).repartition(3).selectExpr("*", "1 as n", "'x' as key", "2 as shard")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie(turns, ids, shard_size=shard_size).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == counted(conversations)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_one_turn_said_twice(spark):
    turns = spark.createDataFrame([(1, 0, "user", "again"), (1, 0, "user", "again")], TURNS)
    assert {r.depth for r in prefix_trie(turns).collect()} == {0, 1, 2}
