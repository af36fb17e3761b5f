"""Corpus jobs: each applies one operator to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import bpe, kdsearch, langid, lm, mixing, packing, sharding, simhash, syncmers, windows, wrappers
from graphloom.session import cut_lineage

#: The vocabulary file that documents are encoded with, in the folder TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(divisor: int):
    """Remainder of the CRC-32 of a document's id as text, the rule that splits rows into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.main_text(table(spark, folder, "pages"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model probability of every document, learnt from nine tenths of them."""
    return lm.score_documents(table(spark, folder, "documents"), id_remainder(10) == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of near-equal size in bytes."""
    placed = sharding.shard_documents(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are."""
    return syncmers.fingerprint_documents(table(spark, folder, "documents"))


def source_weights(sizes: dict) -> dict:
    """Words per source when sources in name order (null last) weigh 1, 2, 3, 1, 2, 3, ..."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    return mixing.capped_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(names)}, sum(sizes.values()), 3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = cut_lineage(table(spark, folder, "documents").select(
        "doc_id", "source", F.array("source").alias("sources"), mixing.word_count().alias("size")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_weights({r["source"]: r["source_size"] for r in sizes.collect()})
    wanted = spark.createDataFrame([(s, float(t)) for s, t in targets.items()], "source string, target double")
    per_source = sizes.join(wanted, sizes["source"].eqNullSafe(wanted["source"])).select(
        sizes["source"].alias("_source"), "source_size", "target")
    mixed = mixing.mix(docs, targets)
    return (
        mixed.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).cast("long").alias("taken"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents by SimHash distance."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_distance=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return windows.repeated_passages(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by exact inner product."""
    return kdsearch.nearest_embeddings(table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and its decoding."""
    return bpe.encode_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    model = langid.train(docs.where(~held_out))
    return langid.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every tokenised document in training sequences of 2048 tokens; token 0 ends each."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = packing.encode_pieces(table(spark, folder, "documents"), vocabulary, end=0, capacity=2048)
    return packing.best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)
