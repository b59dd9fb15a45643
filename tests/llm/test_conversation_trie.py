"""The prefix tree of conversations against a plain one, on made-up chat turns."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from periodix.llm import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string"


def made_up_turns():
    rng = random.Random(8)
    rows = []
    for conv in range(0, 90):
        if conv in (20, 33):
            continue
        for turn in range(rng.choice([1, 2, 3, 5, 9, 50])):
            text = rng.choice(["hello", "hallo", "été", "", None]) if turn % 7 else "hello"
            rows.append((conv, turn or None, rng.choice(["user", "user", None]), text, "x"))
    rows += [(1000, i, "user", "again", "x") for i in range(40)] + [(5001, i, "user", "again", "x") for i in range(40)]
    return rows + rows[:1]


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members = defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 9
        built = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
        for d in range(len(built) + 1):
            members[built[:d]].append((c, len(built) == d))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            convs[0][0], len(node), members[node[:-1]][0][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c, end in convs if end).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


@pytest.mark.parametrize("band, block", [(16, 4096), (3, 7)])
def test_tree_equals_a_plain_one(spark, monkeypatch, band, block):
    monkeypatch.setattr(conversation_trie, "BAND", band)
    monkeypatch.setattr(conversation_trie, "ID_BLOCK", block)
    rows = made_up_turns()
    turns = conversation_trie.turn_keys(spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], SCHEMA).repartition(4))
    found = conversation_trie.prefix_tree(conversation_trie.share_openings(turns)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == expected(rows)


def test_empty_table_has_no_tree(spark):
    turns = conversation_trie.turn_keys(spark.createDataFrame([], SCHEMA))
    assert conversation_trie.prefix_tree(conversation_trie.share_openings(turns)).count() == 0
