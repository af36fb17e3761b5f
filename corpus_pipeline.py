"""Preparing a text corpus for training: documents in, token ids out.

Each stage takes ``(spark, docs, sf_dir)`` and returns what goes on to the next one,
with the columns of ``docs``; the last returns the encoded texts.  Null, empty and
repeated rows are allowed everywhere, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import bpe, langid, mixing, simhash, windows
from graphloom.llm.jobs import VOCABULARY, source_weights, table
from graphloom.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Without any labelled document there is no model, and only those are dropped too.
    """
    model = langid.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # the caller's other columns travel in one of their own, away from those that stages add
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = langid.identify(docs.select("text", others), model)
    kept = [F.col(c if c == "text" else f"row.`{c}`") for c in docs.columns]
    return found.where(F.col("lang_pred") != langid.UNDETERMINED).select(kept)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-copies, that with the smallest id."""
    return simhash.without_copies(docs, shingle=3, max_distance=2)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return windows.without_repeats(docs, windows.repeated_passages(docs))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources have their target shares; one used twice has two rows."""
    sized = docs.select("doc_id", F.struct("*").alias("row"), mixing.word_count().alias("size"), F.array("source").alias("sources"))
    mixed = mixing.mix(sized, source_weights)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("uses")))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: ``doc_id, n_tokens``, digests of ids and decoded text, and ``token_ids``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.encode_documents(docs, vocabulary, ids=True, kept=30_000)  # earlier stages left little memory


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each", one_of_each),
    ("new_passages", new_passages),
    ("weighted_sources", weighted_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
