"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

The next word's class is predicted from the two common words read last: their
vectors add up, and the sum's product with a class's vector, plus a bias, is its
score.  Classes are the commonest words, one each, and groups of the others by
their first letters; inside a group a word has its share of the training tokens.
There are few pairs of common words, so one matrix product lists the normalised
log-probabilities of all classes after each of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, ship_module

ship_module(__name__)

#: Words that serve as context (one more symbol stands for the start of a text),
#: words with a class of their own, and groups of other words.
CONTEXT, OWN, GROUPS = 63, 384, 256
#: Words whose counts every task holds; others get theirs by a join.
LISTED = 200_000
#: The token after the last word.
END = b""
#: Added to every count.
SMOOTH = 0.1


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text (A to Z only) and the end."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def group_of(word: bytes) -> int:
    return OWN + crc32(word[:3]) % GROUPS


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, summed inside tasks before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > 1_000_000:
                    yield flushed()
        yield flushed()

    return (
        docs.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
    )


def common_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The commonest words with their counts, at most ``LISTED``.

    A histogram of counts (some hundred steps) tells how common a listed word must be,
    so only those words travel.
    """
    level = F.floor(F.log2("n") * 16)
    least, total = None, 0
    for step in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += step["count"]
        if total > LISTED:
            break
        least = step["level"]
    if least is None:
        return []
    return sorted(((bytes(r["word"]), r["n"]) for r in counts.where(level >= least).collect()), key=lambda w: (-w[1], w[0]))


def contexts_of(classes: np.ndarray) -> np.ndarray:
    """For each token the pair of context words read last before it, as one number."""
    common = classes < CONTEXT
    seen = np.concatenate([[CONTEXT, CONTEXT], classes[common]])
    before = np.cumsum(common) - common
    return seen[before] * (CONTEXT + 1) + seen[before + 1]


def train(counts: np.ndarray, size: int = 24, noise: int = 8, rounds: int = 200, seed: int = 3) -> np.ndarray:
    """Log-probabilities (natural, normalised) of every class after every context pair.

    ``counts`` (context pair x class) holds every training token.  Each seen class is
    told from ``noise`` draws of the classes' overall distribution; the loss uses
    the draws' expectation, so no sampling error enters.
    """
    n = CONTEXT + 1
    rng = np.random.default_rng(seed)
    total = max(counts.sum(), 1.0)
    seen = (counts / total).astype(np.float32)
    overall = (counts.sum(0) + 1) / (counts.sum() + counts.shape[1])
    drawn = noise * seen.sum(1, keepdims=True) * overall.astype(np.float32)
    parts = {
        "older": rng.normal(0, 0.1, (n, size)), "newer": rng.normal(0, 0.1, (n, size)),
        "target": rng.normal(0, 0.1, (counts.shape[1], size)), "bias": np.log(overall),
    }
    parts = {k: v.astype(np.float32) for k, v in parts.items()}
    first = {k: np.zeros_like(v) for k, v in parts.items()}
    second = {k: np.zeros_like(v) for k, v in parts.items()}
    level = np.log(noise * overall).astype(np.float32)

    def context_vectors() -> np.ndarray:
        return (parts["older"][:, None] + parts["newer"][None]).reshape(n * n, size)

    for step in range(1, rounds + 1):
        vectors = context_vectors()
        score = vectors @ parts["target"].T + parts["bias"]
        chance = 1 / (1 + np.exp(np.clip(level - score, -30, 30)))
        slope = (seen + drawn) * chance - seen
        back = (slope @ parts["target"]).reshape(n, n, size)
        slopes = {"older": back.sum(1), "newer": back.sum(0), "target": slope.T @ vectors, "bias": slope.sum(0)}
        for k, g in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            rate = 0.05 * (1 - step / (rounds + 1)) + 0.002
            parts[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-9)
    score = (context_vectors() @ parts["target"].T + parts["bias"]).astype(np.float64)
    top = score.max(1, keepdims=True)
    return score - top - np.log(np.exp(score - top).sum(1, keepdims=True))


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probability of every whole text, learnt from the rows where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (smoothed word frequencies) and ``score`` (the
    model).  A null text is empty: its only token is the end.  Word counts, context
    counts and group totals cover all training rows; what goes to the driver is
    bounded by the constants of this module.  With nothing to learn from, all
    tokens are unknown.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = rows.where(~F.col("held_out"))
    counts = cut_lineage(count_words(learnt))
    n_all, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    listed = common_words(counts)
    classes = {w: i if i < OWN else group_of(w) for i, (w, _) in enumerate(listed)}
    amounts = dict(listed)
    own = [w for w, _ in listed[:OWN]]

    # tokens and distinct words of each group; one unseen word more shares its smoothing
    group = (F.lit(OWN) + F.crc32(F.expr("substring(word, 1, 3)")) % GROUPS).cast("int")
    in_groups = {r["g"]: r for r in counts.groupBy(group.alias("g")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    tokens_in, words_in = np.zeros(OWN + GROUPS), np.zeros(OWN + GROUPS)
    for g, r in in_groups.items():
        tokens_in[g], words_in[g] = r["n"], r["v"]
    for w in own:
        tokens_in[group_of(w)] -= amounts[w]
        words_in[group_of(w)] -= 1
    inside = np.log10(tokens_in + SMOOTH * (words_in + 1))

    pairs, width = (CONTEXT + 1) ** 2, OWN + GROUPS

    def classed(text: bytes | None) -> tuple[list[bytes], np.ndarray, list[int]]:
        """Tokens, their classes, and the places of those not listed."""
        words = tokens(text)
        found = list(map(classes.get, words))
        others = [i for i, c in enumerate(found) if c is None] if None in found else []
        for i in others:
            found[i] = group_of(words[i])
        return words, np.array(found, np.int64), others

    def context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(pairs * width, np.int64)
        for batch in batches:
            for text in batch.column(0):
                _, found, _ = classed(text.as_py())
                np.add.at(cells, contexts_of(found) * width + found, 1)
        used = np.flatnonzero(cells)
        for at in range(0, len(used), 100_000):
            part = used[at: at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(cells[part])], names=["cell", "n"])

    summed = (
        learnt.select("text").mapInArrow(context_counts, "cell long, n long")
        .groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    cells = np.zeros(pairs * width)
    cells[summed.column("cell").to_numpy()] = summed.column("n").to_numpy()
    after = (train(cells.reshape(pairs, width)) / np.log(10)).astype(np.float32).ravel()
    amounts_log = {w: float(np.log10(n + SMOOTH)) for w, n in listed}
    base = float(np.log10(n_all + SMOOTH * (n_words + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            out = []
            for text in batch.column(1):
                words, found, others = classed(text.as_py())
                logs = np.array([amounts_log.get(w, 0.0) for w in words])
                grouped = found >= OWN
                model = after[contexts_of(found) * width + found].sum(dtype=np.float64)
                model += logs[grouped].sum() - inside[found[grouped]].sum()
                out.append((len(words), len(words) - len(others), logs.sum() - base * len(words), model,
                            np.array([digest(words[i], 42) for i in others], np.uint64).view(np.int64)))
            columns = list(zip(*out)) if out else [()] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types)), batch.column(2)],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "others", "held_out"])

    schema = ("doc_id long, n_tokens long, n_known long, base_score double, score double, "
              "others array<long>, held_out boolean")
    scored = cut_lineage(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    # words too rare to be listed: their counts come from the full table
    rare = (
        scored.select("row", F.explode("others").alias("key"))
        .join(counts.select(F.xxhash64("word").alias("key"), "n"), "key", "left")
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("log"), F.count("n").alias("known"))
    )
    log = F.coalesce("log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(n_all)).cast("long").alias("train_tokens"),
        (F.col("base_score") + log).alias("base_score"), (F.col("score") + log).alias("score"))
