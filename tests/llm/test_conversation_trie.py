"""The conversation trie against a plain dictionary of prefixes, on made-up chats."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from shelfrank.llm import conversation_trie
from shelfrank.llm.double_array import DoubleArrayTrie

NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    rebuilt = {}
    for c, ts in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = turns.get(c - c % 100, [])[:h] + ts[h:]
    members, children = defaultdict(list), defaultdict(set)
    for c, ts in rebuilt.items():
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(c)
            if d:
                children[tuple(ts[: d - 1])].add(tuple(ts[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        saved[node] = sum(saved[n] for n in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(rebuilt[c]) == len(n)).encode()).hexdigest())
        for n, m in members.items()
    )


def made_up_chats(seed):
    """Families with shared openings, exact copies, one long chat, nulls, repeated rows and turn numbers."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(0, 40), *range(100, 230), *range(305, 330), 70_000, 70_001, 900_000]:
        topic = rng.choice(["hello", "hello", "a question", None])
        rows += [(conv, t, rng.choice(["user", None]) if t > 2 else "user", topic if t < 2 else f"{topic} {rng.randrange(3)}") for t in range(rng.randrange(1, 9))]
    rows += [(100 + 7, t, "user", "again") for t in range(150)]
    rows += [(c, None, "system", "long ago") for c in range(110, 120)]
    return [*rows, rows[3], rows[3], (5, 1, "user", "same number")]


@pytest.mark.parametrize(("limit", "block"), [(1 << 16, 1 << 16), (40, 16), (0, 7)])
def test_every_node_equals_the_plain_trie(spark, monkeypatch, limit, block):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", limit or 1)
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    rows = made_up_chats(limit)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    got = conversation_trie.prefix_nodes(conversation_trie.with_templates(conversation_trie.number_turns(df))).select(*NAMES).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == plain(rows)


def test_no_conversations_have_no_nodes(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie.prefix_nodes(conversation_trie.with_templates(conversation_trie.number_turns(df))).count() == 0


def test_double_array_holds_every_prefix_once():
    rng = random.Random(2)
    for labels in (3, 60):
        sequences = sorted(tuple(rng.randrange(labels) for _ in range(rng.randrange(7))) for _ in range(300))
        trie = DoubleArrayTrie(sequences)
        assert len(trie.order) == len({s[:d] for s in sequences for d in range(len(s) + 1)})
        for sequence in sequences:
            node = 0
            for label in sequence:
                node = trie.child(node, label)
        assert trie.child(0, labels) is None
