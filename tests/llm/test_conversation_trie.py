"""The trie of conversation openings against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from playmetrics.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, words int, path string"


def plain_openings(conversations: dict) -> list:
    """The nodes' figures, from every conversation's every opening."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * words
            leaves[node[:d]] += not children.get(node)
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
         children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, convs in members.items())


def _conversations() -> tuple[list, dict]:
    """Made-up chats with few different turns, many of them equal; one is very long."""
    rng = random.Random(3)
    rows, whole = [], {}
    for conv in range(400):
        count = 300 if conv == 7 else 2 if conv % 3 else rng.randint(1, 6)
        turns = [("user", "the same")] * count if conv % 3 else [
            (rng.choice(["user", None]), rng.choice(["hi there", "hi", None, " \n", "a b  c"]))
            for _ in range(count)]
        rows += [(conv, i or None, role, text, 5, "x") for i, (role, text) in enumerate(turns)]
        whole[conv] = [(role or "", text or "") for role, text in turns]
    rng.shuffle(rows)
    return [*rows, (None, 1, "user", "nobody", 5, "x")], whole


@pytest.mark.parametrize("size", [conversation_trie.SHARD_TURNS, 40])
def test_openings_equal_a_plain_trie(spark, monkeypatch, size):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", size)  # 40: many shards with long spines
    rows, whole = _conversations()
    silent = spark.createDataFrame([(3,), (900,)], "conv_id long")
    found = conversation_trie.openings(spark.createDataFrame(rows, SCHEMA), silent).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_openings(
        {**whole, 900: []})


def test_no_conversations(spark):
    for rows in ([], [(None, 1, "user", "nobody", 5, "x")]):
        assert conversation_trie.openings(spark.createDataFrame(rows, SCHEMA)).isEmpty()


def test_closing_parentheses():
    rng, stack, where, opening = random.Random(1), [], {}, []
    while len(opening) < 30_000 or stack:
        if stack and (len(opening) >= 30_000 or rng.random() < 0.49):
            where[stack.pop()] = len(opening)
            opening.append(False)
        else:
            stack.append(len(opening))
            opening.append(True)
    opens = np.array(sorted(where))
    found = conversation_trie.Parentheses(np.array(opening)).closing(opens)
    assert found.tolist() == [where[p] for p in opens.tolist()]
