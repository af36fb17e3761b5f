"""Packing tokenised documents into training sequences of a fixed length.

Best-fit packing is planned on the histogram of piece lengths, longest first:
all pieces of one length go to the open sequences they fill best, group by
group.  The plan has a bounded number of ranges, whatever the corpus size.
Pieces then take the planned places by their rank within their length.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.bpe import SPLIT, printable_bytes
from graphloom.session import cut_lineage, ship_module

ship_module(__name__)

#: A blank between two visible characters always starts a new word of a byte-level
#: vocabulary, so the stretches between such blanks can be encoded one by one.
STRETCHES = re.compile(r"(?<=[!-~\w])(?= [!-~\w])")
#: Latin text, whose letters, digits and blanks are the same to every encoder.
PLAIN = re.compile(r"[\t\n\r -~\xa1-\u024f]*")
#: Texts per batch of output.
TEXTS = 500


def plan(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as ranges of ranks.

    ``lengths`` counts pieces by length (1 to ``capacity``).  Each row is ``length,
    first_rank, sequence, each, offset``: from ``first_rank`` on, ``each`` pieces a
    sequence go side by side from ``offset``, starting with that ``sequence``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free places -> (first sequence, how many)
    ranges, used = [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        free = sorted(room)
        for space in [*free[bisect_left(free, length):], capacity]:
            each = space // length
            groups = room.pop(space, [])
            if space == capacity:
                groups = [(used, -(-left // each))]
                used += groups[0][1]
            while groups and left:
                sequence, n = groups.pop()
                ranges.append((length, rank, sequence, each, capacity - space))
                full, rest = divmod(min(left, n * each), each)
                rank, left = rank + full * each + rest, left - full * each - rest
                for first, count, taken in ((sequence, full, each), (sequence + full, int(rest > 0), rest),
                                            (sequence + full + (rest > 0), n - full - (rest > 0), 0)):
                    if count and space > taken * length:
                        room.setdefault(space - taken * length, []).append((first, count))
            if groups:
                room.setdefault(space, []).extend(groups)
            if not left:
                break
    return np.array(ranges, np.int64).reshape(-1, 5)


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, in as few sequences as best fit finds.

    Column ``length`` is from 1 to ``capacity``.  Pieces of a sequence lie side by side
    from offset 0.  Equal rows take places of their own; no rows give no sequences.
    """
    rows = cut_lineage(pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    counts = rows.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    planned = plan({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}, capacity)
    # ranks of all lengths on one line, so that one sorted search finds a piece's range
    starts = planned[:, 0] * 2**48 + planned[:, 1]
    planned, starts = planned[np.argsort(starts)], np.sort(starts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = planned[np.searchsorted(starts, length.to_numpy() * 2**48 + rank.to_numpy(), "right") - 1]
        at = rank.to_numpy() - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 2] + at // found[:, 3],
                             "offset": found[:, 4] + at % found[:, 3] * found[:, 0]})

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part", "length").orderBy("_row")
    return (
        rows.withColumn("_rank", F.row_number().over(inside) - 1).join(before, ["_part", "length"])
        .withColumn("_place", place(F.col("length").cast("long"), F.col("_rank") + F.col("_before")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def encoder(spec: str) -> Callable[[str], np.ndarray]:
    """The encoding of a vocabulary file's text by the tokenizers library, as an array of ids.

    Plain text goes through tiktoken, which finds the same ids several times faster.
    """
    import tiktoken
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    library.no_truncation()
    library.no_padding()
    data, to_byte = json.loads(spec), printable_bytes()
    added = {t["content"]: t["id"] for t in data.get("added_tokens") or []}
    ranks = {bytes(to_byte[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in added}
    quick = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        if PLAIN.fullmatch(text):
            return quick.encode_to_numpy(text, allowed_special="all")
        runs = groupby(STRETCHES.split(text), lambda s: PLAIN.fullmatch(s) is not None)
        return np.concatenate([
            quick.encode_to_numpy("".join(run), allowed_special="all") if plain
            else np.array(library.encode("".join(run), add_special_tokens=False).ids, np.uint32)
            for plain, run in runs])

    return encode


def encode_pieces(docs: DataFrame, vocabulary: str, end: int, capacity: int) -> DataFrame:
    """Token ids of every whole text and the id ``end``, cut into pieces of at most ``capacity``.

    ``vocabulary`` is the path of a byte-level vocabulary file (JSON, tokens numbered in the
    order of their merges) that the driver can read.  All pieces of a text but the first are
    full.  Returns ``doc_id, piece, start`` (the document's tokens before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit).  A null or empty text is one piece with ``end`` alone.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(spec)
        for part in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
            rows = []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids = np.append(ids_of(text.as_py() or ""), end).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary")
