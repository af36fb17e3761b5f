"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams (all lengths up to a
limit, each counted once) they have in common: the blended-spectrum presence
kernel.  Landmark texts give every text a short feature vector (Nyström), and
kernel ridge regression, one language against the rest, is fitted on those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.session import ship_module

ship_module(__name__)

UNDETERMINED = "und"


def present_ngrams(text: str, longest: int, bits: int) -> np.ndarray:
    """Which of 2**bits n-gram slots the text fills, n from 1 to ``longest``.

    Letters are lower-cased; n-grams are hashed, so distinct ones rarely share a slot.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    slots = np.zeros(1 << bits, bool)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(longest):
        if len(codes) <= n:
            break
        gram = (gram[: len(codes) - n] ^ codes[n:]) * np.uint32(2654435761)
        gram ^= gram >> np.uint32(15)
        slots[gram >> np.uint32(32 - bits)] = True
    return slots


def labelled_sample(docs: DataFrame, limit: int, seed: int, most_labels: int = 1000) -> DataFrame:
    """About ``limit`` rows, shared evenly between the ``most_labels`` commonest labels.

    Rows are picked by a hash of their id, so reruns pick the same ones; a label
    with few rows keeps them all.
    """
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_labels).collect()
    rates = {row["lang"]: limit / len(counts) / row["count"] for row in counts}
    if not rates:
        return docs
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return docs.where(draw < rate)


class LanguageModel:
    """Fitted classifier: ``weights`` (n-gram slots x languages) and ``offset``."""

    def __init__(self, languages: list[str], weights: np.ndarray, offset: np.ndarray, longest: int, bits: int):
        self.languages, self.weights, self.offset = languages, weights, offset
        self.longest, self.bits = longest, bits

    @classmethod
    def fit(cls, texts: np.ndarray, labels: list[str], longest: int, bits: int,
            landmarks: int, ridge: float, seed: int) -> LanguageModel:
        """``texts`` are presence rows.  Scores are linear in a text's presence row,
        so the landmarks fold into one weight per n-gram and language."""
        languages = sorted(set(labels))
        target = np.array([[label == name for name in languages] for label in labels], np.float64)
        rows = texts.astype(np.float32)
        rows /= np.maximum(np.sqrt(rows.sum(1, keepdims=True)), 1)
        picked = np.random.default_rng(seed).permutation(len(rows))[:landmarks]
        marks = rows[picked]
        near = (marks @ marks.T).astype(np.float64)
        values, vectors = np.linalg.eigh(near)
        kept = values > 1e-6 * values.max()
        to_features = vectors[:, kept] / np.sqrt(values[kept])
        features = (rows @ marks.T).astype(np.float64) @ to_features
        centre, share = features.mean(0), target.mean(0)
        inner = (features - centre).T @ (features - centre) + ridge * np.eye(features.shape[1])
        solved = np.linalg.solve(inner, (features - centre).T @ (target - share))
        weights = marks.T.astype(np.float64) @ (to_features @ solved)
        return cls(languages, weights.astype(np.float32), share - centre @ solved, longest, bits)

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language, about 1 for the text's own."""
        rows = np.empty((len(texts), 1 << self.bits), np.float32)
        for i, text in enumerate(texts):
            rows[i] = present_ngrams(text, self.longest, self.bits)
        rows /= np.maximum(np.sqrt(rows.sum(1, keepdims=True)), 1)
        return rows @ self.weights + self.offset


def train(docs: DataFrame, sample_rows: int = 1600, longest: int = 3, bits: int = 14,
          landmarks: int = 400, ridge: float = 0.1, seed: int = 7) -> LanguageModel | None:
    """Fit on labelled rows of ``docs`` (``doc_id, text, lang``); None without any.

    ``sample_rows`` bounds the labelled texts used, shared evenly between
    languages; each goes to the driver as ``2**bits / 8`` bytes however long the
    text is.  Rows without a language or a letter teach nothing.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, labels = [], []
            for text, lang in zip(batch.column(0), batch.column(1)):
                if regex.search(r"\p{L}", text.as_py()):
                    packed.append(np.packbits(present_ngrams(text.as_py(), longest, bits)).tobytes())
                    labels.append(lang.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), pa.array(labels, pa.string())],
                                             names=["slots", "lang"])

    sample = labelled_sample(usable, sample_rows, seed).select("text", "lang")
    packed = sample.mapInArrow(pack, "slots binary, lang string").limit(2 * sample_rows)
    rows = sorted((r.lang, bytes(r.slots)) for r in packed.collect())
    if not rows:
        return None
    texts = np.unpackbits(np.frombuffer(b"".join(s for _, s in rows), np.uint8)).reshape(len(rows), 1 << bits)
    return LanguageModel.fit(texts, [lang for lang, _ in rows], longest, bits, landmarks, ridge, seed)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (0 to 1), read from the text alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when there was nothing to learn from.  The score is the winning
    language's regression value, cut to the range.
    """
    names = ["lang_pred", "score"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [t.as_py() or "" for t in batch.column(batch.schema.get_field_index(text))]
                known = [i for i, t in enumerate(texts) if model and regex.search(r"\p{L}", t)]
                pred, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if known:
                    found = model.scores([texts[i] for i in known])
                    score[known] = np.clip(found.max(1), 0, 1)
                    for i, best in zip(known, found.argmax(1)):
                        pred[i] = model.languages[best]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(pred, pa.string()), pa.array(score, pa.float64())],
                    names=[*batch.schema.names, *names])

    rows = docs.drop(*names)
    schema = T.StructType([*rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predict, schema)
