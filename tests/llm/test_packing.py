"""Packing against best fit over single pieces, and pieces against the library's encoding."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import packing


def best_fit_decreasing(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, space in enumerate(free) if space >= length]
        if fits:
            free[min(fits, key=free.__getitem__)] -= length
        else:
            free.append(capacity - length)
    return len(free)


def assert_packed(rows, capacity):
    """``rows`` of (sequence, offset, length): sequences without gaps, overlaps or overflow."""
    sequences = defaultdict(list)
    for sequence, offset, length in rows:
        sequences[sequence].append((offset, length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(4))
def test_as_few_sequences_as_best_fit_over_single_pieces(spark, seed):
    rng = random.Random(seed)
    capacity = [7, 12, 40, 100][seed]
    lengths = [rng.randint(1, rng.choice([capacity, capacity // 2])) for _ in range(400)] + [3] * 300
    pieces = spark.createDataFrame([(n, None) for n in lengths], "length int, size string").repartition(5)
    rows = packing.best_fit(pieces, capacity).collect()
    assert Counter(r["length"] for r in rows) == Counter(lengths)
    used = assert_packed([(r["sequence_id"], r["offset"], r["length"]) for r in rows], capacity)
    assert used == best_fit_decreasing(lengths, capacity)
    assert packing.best_fit(pieces.where(F.lit(False)), capacity).count() == 0


def test_pieces_hold_the_ids_of_whole_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(2)
    parts = ["a", "th", "er", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "é", "中", "\U0001f642", "12", "'s", " 'll", "-",
             "<|endoftext|>", "　", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", " ", "word " * 5000, "中" * 3000, *["the same text"] * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = defaultdict(list)
    for r in packing.encode_pieces(docs.repartition(3), path, end=0, capacity=16).collect():
        found[r["doc_id"]].append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        pieces = sorted(found[i])
        assert b"".join(p[3] for p in pieces) == ids
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p[2] == 16 for p in pieces[1:]) and 1 <= pieces[0][2] <= 16


def test_checksum_in_spark_equals_that_of_the_bytes(spark):
    ids = np.arange(5, dtype="<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(ids)
