"""Passages that repeat across documents, found by compact windows.

A text is taken as the hashes of its word shingles.  Under one hash function every
stretch of text has a smallest shingle, and all stretches that share it form one
compact window (first start, place of the smallest, last end): the nodes of a
Cartesian tree.  Two texts with a common passage have windows with the same
smallest shingle, so equal values under several functions point to the passage,
which is then compared shingle by shingle with one document that has it.  Windows
that this document does not explain meet again by all the runs of shingles around
them, so that a document with just a part of a passage hides no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, ship_module

ship_module(__name__)

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bounds of compared stretches are rounded outwards to this many words.
STEP = 32
#: Compared stretches are wider by this many words, in case some were inserted or deleted.
SLACK = 20
#: A window is one long: its place above two reaches (to the first start, to the last
#: end) of 18 bits each; longer reaches are cut, as one window never needs them.
REACH = (1 << 18) - 1
#: The commonest signatures, and the parts their windows are dealt to: any other
#: signature has less than one window in COMMON.
COMMON, PARTS = 1000, 64
#: Most word hashes that a task keeps.
KNOWN = 150_000


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: list[bytes | None], width: int, known: dict[bytes, int]) -> list[np.ndarray]:
    """For each text the hash of every run of ``width`` lower-cased words; ``known`` caches
    word hashes.  The texts are hashed as one sequence, and runs over a border are left out."""
    words: list[bytes] = []
    ends = [0]
    for text in texts:
        words += (text or b"").lower().split()
        ends.append(len(words))
    if len(known) > KNOWN:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(len(words) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = scramble(out * MIX + codes[i: i + n])
    return [out[start: max(end - width + 1, start)] for start, end in zip(ends, ends[1:])]


def portions(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    """Ids and texts of a batch of ``doc_id, text``, about a megabyte of text at a time."""
    start, held, texts = 0, 0, []
    for i, text in enumerate(batch.column(1)):
        texts.append(text.as_py())
        held += len(texts[-1] or b"")
        if held > 1_000_000:
            yield batch.column(0).slice(start, len(texts)), texts
            start, held, texts = i + 1, 0, []
    if texts:
        yield batch.column(0).slice(start), texts


def compact_windows(values: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``(first, place, last)`` of every window at least ``shortest`` long whose smallest
    value (the leftmost, among equals) stands at ``place``."""
    out = []
    parts = [(0, len(values))]
    while parts:
        low, high = parts.pop()
        if high - low < shortest:
            continue
        at = low + int(values[low:high].argmin())
        out.append((low, at, high - 1))
        parts += [(low, at), (at + 1, high)]
    return out


def matched(mine: np.ndarray, other: np.ndarray, offset: int, shortest: int, similarity: float,
            place: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches ``(start, end, start in other)`` of shingles where both texts agree.

    Shingle i of ``mine`` is met at ``i + offset`` or, after an inserted or deleted word,
    wherever ``other`` has it.  Runs of met shingles grow over gaps while at least
    ``similarity`` of the whole stretch is met in both texts; stretches of fewer than
    ``shortest`` shingles do not count.  ``place`` has a -1 for every possible code.
    """
    place[other] = np.arange(len(other))
    met = place[mine]
    place[other] = -1
    if np.count_nonzero(met >= 0) < similarity * shortest:
        return []
    low, high = max(-offset, 0), min(len(other) - offset, len(mine))
    if high > low:
        straight = np.flatnonzero(mine[low:high] == other[low + offset: high + offset]) + low
        met[straight] = straight + offset
    breaks = np.flatnonzero((np.diff(met) != 1) | (met[1:] < 0)) + 1
    starts, ends = np.r_[0, breaks], np.r_[breaks, len(met)]
    runs = (met[starts] >= 0) & (ends - starts > 1)
    joined: list[list[int]] = []  # start, end, start and end in other, shingles met
    for start, end, there in zip(starts[runs].tolist(), ends[runs].tolist(), met[starts[runs]].tolist()):
        size = end - start
        for last in joined[:-4:-1]:  # a stray run in between does not end a stretch
            if there >= last[3] and last[4] + size >= similarity * max(end - last[0], there + size - last[2]):
                last[1], last[3], last[4] = end, there + size, last[4] + size
                break
        else:
            joined.append([start, end, there, there + size, size])
    return [(start, end, there) for start, end, there, _, _ in joined if end - start >= shortest]


def meet(rows: DataFrame) -> DataFrame:
    """Each row of ``key, doc_id, place`` beside the smallest document that has its key:
    ``source_id, source_place`` and ``n``, the rows of the key.  Keys of one document go."""
    sources = cut_lineage(
        rows.groupBy("key")
        .agg(F.min("doc_id").alias("source_id"), F.min_by("place", "doc_id").alias("source_place"),
             F.max("doc_id").alias("_most"), F.count("*").alias("n"))
        .where("_most <> source_id").drop("_most")
    )
    # rows of the commonest keys are dealt over PARTS joins, each with a copy of the source
    common = F.broadcast(
        sources.where(F.col("n") > PARTS).orderBy(F.desc("n"), "key").limit(COMMON).select("key", F.lit(True).alias("_common")))
    part = F.when(F.col("_common"), F.pmod(F.hash("doc_id"), F.lit(PARTS))).otherwise(0)
    parts = F.when(F.col("_common"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(common, "key", "left").withColumn("_part", part).drop("_common")
    sources = sources.join(common, "key", "left").withColumn("_part", F.explode(parts)).drop("_common")
    return dealt.join(sources, ["key", "_part"]).drop("_part")


def block_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` codes, from differences of one running sum."""
    powers, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(len(codes), base, np.uint64)])
                       for base in (MIX, np.uint64(pow(int(MIX), -1, 1 << 64))))
    sums = np.r_[np.uint64(0), np.cumsum(scramble(codes.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
    return scramble((sums[length:] - sums[:-length]) * inverse[: max(len(codes) - length + 1, 0)])


def repeated_passages(docs: DataFrame, words: int = 50, width: int = 5, similarity: float = 0.8,
                      functions: int = 3) -> DataFrame:
    """Passages of at least ``words`` words that an earlier document has too:
    ``doc_id, first_word, last_word, source_id, source_word``.

    Words are numbered from 0; ``source_id`` is an earlier document with the passage and
    ``source_word`` where its copy starts.  Passages agree in at least ``similarity`` of
    their shingles of ``width`` words; words may be replaced, inserted or deleted.  Every
    window links to one source, so a passage in n documents gives about n rows, not n
    squared.  Where that source lacks the passage, other documents are found by runs of
    ``words`` equal words.  Null, empty and short texts have no passages.  Rows with one
    id count as one document.
    """
    shortest = words - width + 1
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = scramble(np.arange(1, functions + 1, dtype=np.uint64))
        known: dict[bytes, int] = {}
        for ids, held in (portion for batch in batches for portion in portions(batch)):
            rows, keys, places = [], [], []
            for i, codes in enumerate(shingles(held, width, known)):
                for seed in seeds if len(codes) >= shortest else ():
                    values = scramble(codes ^ seed)
                    found = np.array(compact_windows(values, shortest))
                    keys.append(values[found[:, 1]])
                    places.append(found)
                    rows += [i] * len(found)
            if rows:
                low, at, high = np.concatenate(places).T
                place = at << 36 | np.minimum(at - low, REACH) << 18 | np.minimum(high - at, REACH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), ids.take(pa.array(rows)), pa.array(place)],
                    names=["key", "doc_id", "place"])

    found = texts.mapInArrow(windows, "key long, doc_id long, place long").persist(StorageLevel.MEMORY_AND_DISK)
    # windows meet where both reach: a stretch long enough in both texts around the shared shingle
    own_before, own_after = (f"(shiftright(place, 18) & {REACH})", f"(place & {REACH})")
    before, after = (f"least({own}, {own.replace('place', 'source_place')})" for own in (own_before, own_after))
    long_enough = F.expr(f"doc_id <> source_id and {before} + {after} >= {shortest - 1}")
    at = F.shiftright("place", 36).cast("int")
    pairs = cut_lineage(
        meet(found).where(long_enough | (F.col("n") > 2) & ((F.col("doc_id") != F.col("source_id")) | (F.col("place") != F.col("source_place"))))
        .select("doc_id", "source_id", (at - F.shiftright("source_place", 36)).cast("int").alias("shift"),
                F.when(long_enough, at - F.expr(before)).alias("source_low"), F.when(long_enough, at + F.expr(after)).alias("source_high"),
                (at - F.expr(f"least({own_before}, greatest({before} + {SLACK}, {shortest}))")).alias("low"),
                (at + F.expr(f"least({own_after}, greatest({after} + {SLACK}, {shortest}))")).alias("high"),
                F.when(F.col("n") > 2, at).alias("at"))
        .groupBy("doc_id", "source_id", "shift")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min("source_low").alias("source_low"),
             F.max("source_high").alias("source_high"), F.collect_set("at").alias("places"))
        .withColumns({
            "source_low": F.expr(f"int(coalesce(greatest(floor((source_low - shift - {SLACK}) / {STEP}) * {STEP}, 0), 0))"),
            "source_high": F.expr(f"int(coalesce(ceil((source_high - shift + 1 + {SLACK}) / {STEP}) * {STEP}, 0))"),
        })
    )
    found.unpersist()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for ids, held in (portion for batch in batches for portion in portions(batch)):
            codes = [c.astype(np.uint16).tobytes() for c in shingles(held, width, known)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(codes, pa.binary())], names=["doc_id", "codes"])

    # two bytes a shingle are enough to compare texts that already meet, and less than the text
    codes = texts.mapInArrow(coded, "doc_id long, codes binary").persist(StorageLevel.DISK_ONLY)
    wanted = (
        pairs.select(F.col("source_id").alias("doc_id"), "source_low", "source_high").distinct()
    )
    theirs = codes.join(wanted, "doc_id").select(
        F.col("doc_id").alias("source_id"), "source_low", "source_high",
        F.expr("substring(codes, 2 * source_low + 1, 2 * (source_high - source_low))").alias("other"))
    half = shortest // 2 + 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.full(1 << 16, -1, np.int64)
        for batch in batches:
            out = []
            for doc, source, shift, low, source_low, places, other, mine in zip(*(c.to_pylist() for c in batch.columns)):
                raw, mine = mine, np.frombuffer(mine, np.uint16)
                stretches = []
                if other:
                    stretches = matched(mine, np.frombuffer(other, np.uint16), low - shift - source_low, shortest, similarity, table)
                for start, end, there in stretches:
                    out.append((doc, low + start, low + end + width - 2, source, source_low + there, None))
                # a passage around an unexplained place has the run of shingles before or after it
                for place in places:
                    i = place - low
                    if any(start <= i < end for start, end, _ in stretches):
                        continue
                    for side, start in enumerate((i - half + 1, i)):
                        if start >= 0 and start + half <= len(mine):
                            key = xxhash.xxh64_intdigest(raw[2 * start: 2 * (start + half)], side)
                            out.append((doc, place, None, None, None, key - (1 << 63)))
            columns = list(zip(*out)) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "first_word", "last_word", "source_id", "source_word", "key"])

    compared = cut_lineage(
        pairs.join(theirs, ["source_id", "source_low", "source_high"]).join(codes, "doc_id")
        .select("doc_id", "source_id", "shift", "low", "source_low", "places", "other",
                F.expr("substring(codes, 2 * low + 1, 2 * (high - low + 1))").alias("mine"))
        .mapInArrow(compare, "doc_id long, first_word long, last_word long, source_id long, source_word long, key long")
        .distinct()
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, places, raw in zip(*(c.to_pylist() for c in batch.columns)):
                values = block_hashes(np.frombuffer(raw, np.uint16), shortest)
                near = np.zeros(len(values), bool)
                for place in places:
                    near[max(place - shortest + 1, 0): place + 1] = True
                starts = np.flatnonzero(near)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[starts].view(np.int64)), pa.array(np.full(len(starts), doc, np.int64)), pa.array(starts)],
                    names=["key", "doc_id", "place"])

    # places inside a passage that another pair gave are explained too
    before = Window.partitionBy("doc_id").orderBy("first_word").rangeBetween(Window.unboundedPreceding, 0)
    explained = F.coalesce(F.max(F.col("last_word") - width + 1).over(before) >= F.col("first_word"), F.lit(False))
    unexplained = cut_lineage(compared.withColumn("explained", explained).where("key is not null and not explained"))
    open_places = (
        meet(unexplained.select("key", "doc_id", F.col("first_word").alias("place")))
        .groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    )
    runs = (
        open_places.join(codes, "doc_id").select("doc_id", "places", "codes")
        .mapInArrow(blocks, "key long, doc_id long, place long").persist(StorageLevel.MEMORY_AND_DISK)
    )
    shift = F.col("place") - F.col("source_place")
    order = Window.partitionBy("doc_id", "source_id", "shift").orderBy("place")
    exact = cut_lineage(
        meet(runs).where("doc_id <> source_id").select("doc_id", "source_id", shift.alias("shift"), "place").distinct()
        .withColumn("run", F.col("place") - F.row_number().over(order))
        .groupBy("doc_id", "source_id", "shift", "run").agg(F.min("place").alias("first_word"), F.max("place").alias("last"))
        .select("doc_id", "first_word", (F.col("last") + words - 1).alias("last_word"), "source_id",
                (F.col("first_word") - F.col("shift")).alias("source_word"))
    )
    runs.unpersist()
    codes.unpersist()
    return compared.where("key is null").drop("key").unionByName(exact).distinct()


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of their texts (``n_chars`` follows, if
    there is one); documents that keep no word go."""
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "last_word")).alias("_spans"))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = names.index("text")
            texts, kept = [], []
            for text, spans in zip(batch.column(column), batch.column(len(names))):
                left = text.as_py()
                if spans.as_py():
                    left = drop_words(left, [(s["first_word"], s["last_word"]) for s in spans.as_py()])
                    kept.append(bool(left.strip()))
                else:
                    kept.append(True)
                texts.append(left)
            columns = list(batch.columns[: len(names)])
            columns[column] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(kept, pa.bool_()))

    out = docs.join(spans, "doc_id", "left").select(*names, "_spans").mapInArrow(cut, docs.schema)
    if "n_chars" not in names:
        return out
    return out.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def drop_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the given spans (numbered from 0, ends included)."""
    raw = text.encode()
    places = np.frombuffer(raw, np.uint8)
    blank = (places == 32) | ((places >= 9) & (places <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, blank, True].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    out, at = [], 0
    for first, last in sorted(spans):
        if first >= len(starts):
            continue
        begin, end = int(starts[first]), int(ends[min(last, len(ends) - 1)])
        if end > at:
            out.append(raw[at: max(begin, at)])
            at = end
    return b"".join([*out, raw[at:]]).decode()
