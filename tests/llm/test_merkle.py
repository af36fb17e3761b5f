"""The manifest's tree against one built over plain lists.  All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from graphloom.llm import merkle

SCHEMA = "doc_id long, lang string, text string, received string, leaf string, tree int, size int"
FIELDS = ["doc_id", "lang", "text"]


def h(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root and, per leaf, its (left, right) siblings by level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at // 8 * 8
            paths[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 8])))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [p // 8 for p in places]
    return nodes[0], paths


def fold(digest, path):
    for left, right in path:
        digest = h(left, digest, right)
    return digest


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_equals_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**block_levels)
    counts = {None: 1, "": 9, "aa": 700, "z": 3, "é": 64}  # in UTF-8 order
    rows, n = [], 0
    for lang, count in counts.items():
        for _ in range(count):
            n += 1
            text = None if n % 50 == 0 else "" if n % 51 == 0 else f"Text {n} \U0001f642"
            rows.append((n * 7919 % 10007, lang, text, text and text.lower() if n % 3 else text, "x", 1, 2))
    rows += [(5, "z", "copy", "copy", None, None, None)] * 2 + [(None, "z", "no id", "no id", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest(docs, FIELDS, "doc_id", "lang", received={"text": "received"}).collect()

    subroots, expected = [], []
    for lang in counts:
        mine = sorted((r[0] is not None, r[0] or 0, leaf(*r[:3]), leaf(r[0], lang, r[3]), r[0]) for r in rows if r[1] == lang)
        subroot, paths = plain_tree([m[2] for m in mine])
        subroots.append(subroot)
        expected.append([(m[4], m[2], m[3], p) for m, p in zip(mine, paths)])
    root, tops = plain_tree(subroots)
    want = []
    for subroot, top, group in zip(subroots, tops, expected):
        for key, digest, seen, path in group:
            folded = fold(seen, path + top)
            want.append((key, digest, subroot, root, path + top, folded, folded == root))
            assert (seen == digest) == (folded == root)
    got = [(r[0], r[1], r[2], r[3], [tuple(s) for s in r[4]], r[5], r[6]) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_single_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "a", "a", None, None, None)], SCHEMA)
    row = merkle.manifest(one, FIELDS, "doc_id", "lang").first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf(1, None, "a")
    assert row["proof"] == [] and row["verified"]
    assert merkle.manifest(one.where(F.lit(False)), FIELDS, "doc_id", "lang").count() == 0
