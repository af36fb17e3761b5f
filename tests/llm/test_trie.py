"""The prefix trie against one built conversation by conversation.  All conversations are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from graphloom.llm import ordering, trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, prefix string"


def plain_trie(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = int(not children[node]), 0
        if node:
            saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *below(node),
         sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(node)))).encode()).hexdigest())
        for node, m in members.items())


@pytest.mark.parametrize("bits", [24, 3])
def test_trie_equals_plain_one(spark, monkeypatch, bits):
    monkeypatch.setattr(trie, "LARGEST_SKETCH_BITS", bits)  # a tiny sketch proves little and changes nothing
    rng = random.Random(bits)
    texts = ["", "a b", "a  b", "one two three", "é", "中 文", "x"]
    conversations = {}
    for conv in range(-5, 220):
        opening = [("system", "be kind")] * (conv % 3 == 0)
        conversations[conv] = opening + [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.randint(1, 5))]
    for conv in range(300, 340):
        conversations[conv] = conversations[7]
    conversations |= {400: [("user", f"line {i}") for i in range(60)], 401: [("user", f"line {i}") for i in range(45)]}
    rows = []
    for conv, turns in conversations.items():
        for n, (role, text) in enumerate(turns):
            rows.append((conv, n if n else None, role or None, text or None, "x", "y"))
    rng.shuffle(rows)
    conversations |= {500: [], 501: []}
    ids = spark.createDataFrame([(c,) for c in [*conversations, 500, None]], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", "y")], SCHEMA).repartition(6)
    found = trie.prefix_trie(turns, ids).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == plain_trie(conversations)


def test_prefixes_wrongly_taken_for_shared_stay(spark, monkeypatch):
    monkeypatch.setattr(trie, "LARGEST_SKETCH_BITS", 10)  # about half of the single prefixes meet others in the sketch
    conversations = {c: [("user", f"line {c} {i}") for i in range(8)] for c in range(200)}
    rows = [(c, i, role, text, None, None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == plain_trie(conversations)


def test_one_turn_and_nothing(spark):
    turns = spark.createDataFrame([(3, 1, "user", "hello there", None, None)], SCHEMA)
    found = trie.prefix_trie(turns).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == plain_trie({3: [("user", "hello there")]})
    assert trie.prefix_trie(turns.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("down", [False, True])
def test_running_totals_span_stretches(spark, down):
    rows = [(g, i, (i * 37 + 11 * g) % 101) for g, n in ((1, 25), (2, 3), (3, 10)) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, position long, x long")
    found = ordering.running(df, "g", "position", {"total": (F.col("x"), "sum"), "mixed": (F.col("x"), "xor")}, down, stretch=4)
    for r in found.collect():
        seen = [x for g, i, x in rows if g == r["g"] and (i >= r["position"] if down else i <= r["position"])]
        mixed = 0
        for x in seen:
            mixed ^= x
        assert (r["total"], r["mixed"]) == (sum(seen), mixed)
