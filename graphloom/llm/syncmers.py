"""Document fingerprints from closed syncmers.

A run of ``k`` words is chosen when its smallest word hash is that of its first
or last word.  The choice depends on those words alone, so a passage keeps its
anchors wherever it stands, and equal anchors at matching offsets align texts.
Everything here is a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters that part words.
BLANKS = " \t\n\x0b\f\r"
#: An anchor is one long: 40 bits of hash above 24 bits of position (in words).
PLACE = (1 << 24) - 1


def with_anchors(df: DataFrame, text: str, name: str, run: int = 4) -> DataFrame:
    """Add ``name``: all anchors of ``text`` in the order of their hashes, each once.

    Letters are lower-cased.  A text of fewer than ``run`` words has one anchor, the
    whole of it, and so has an empty or null one.
    """
    words, at = f"{name}_words", f"{name}_at"
    edge = f"least({words}[i], {words}[i + {run - 1}])"
    inner = f"least({', '.join(f'{words}[i + {j}]' for j in range(1, run - 1))})"
    joined = ", ".join(f"{words}[i + {j}]" for j in range(run))
    whole = f"array(xxhash64({words}) & ~{PLACE}L)"
    picked = f"""transform({at}, i -> (xxhash64({joined}) & ~{PLACE}L) | (i & {PLACE}L))"""
    split = F.split(F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(BLANKS)), "[ \\t\\n\\x0b\\f\\r]+")
    return (
        df.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
        .withColumn(at, F.expr(
            f"if(size({words}) < {run}, array(), filter(sequence(0, size({words}) - {run}), i -> {edge} <= {inner}))"))
        .withColumn(name, F.expr(f"if(size({at}) = 0, {whole}, sort_array({picked}))"))
        .withColumn(name, F.expr(
            f"filter({name}, (x, i) -> i = 0 or (x & ~{PLACE}L) <> ({name}[greatest(i - 1, 0)] & ~{PLACE}L))"))
        .drop(words, at)
    )


def as_text(anchors: str):
    """A fingerprint as hex digits, ten per anchor."""
    return F.expr(f"array_join(transform({anchors}, x -> right(lower(lpad(hex(shiftrightunsigned(x, 24)), 10, '0')), 10)), '')")


def with_likeness(df: DataFrame, left: str, right: str, name: str, slack: int = 64) -> DataFrame:
    """Add ``name``, from 0 to 1: the share of two fingerprints' anchors that both have,
    counting those whose offset lies within ``slack`` words of the middle offset.

    Both are sorted into one array, where shared anchors stand side by side.  The right
    one's positions are counted from the end of their range, so that a pair's sum gives
    its offset whichever comes first.
    """
    met, off = f"{name}_met", f"{name}_off"
    before = f"{met}[greatest(i - 1, 0)]"
    return (
        df.withColumn(met, F.expr(f"sort_array(concat({left}, transform({right}, x -> x ^ {PLACE}L)))"))
        .withColumn(off, F.expr(
            f"sort_array(filter(transform({met}, (x, i) -> if(i > 0 and (x & ~{PLACE}L) = ({before} & ~{PLACE}L), "
            f"(x & {PLACE}L) + ({before} & {PLACE}L) - {PLACE}L, null)), x -> x is not null))"))
        .withColumn(name, F.expr(
            f"size(filter({off}, x -> abs(x - {off}[cast(size({off}) / 2 as int)]) <= {slack})) / (size({met}) - size({off}))"))
        .drop(met, off)
    )


def with_next(docs: DataFrame, columns: list[str], per_block: int = 8192) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row that follows by ``doc_id`` (after the last: the first).

    Rows are dealt into blocks of neighbouring ids, about ``per_block`` rows each, and
    every block also gets the first row of the block after it, so texts move once.
    """
    n = docs.count()
    n_blocks = max(1, n // per_block)
    steps = [i / n_blocks for i in range(1, n_blocks)]
    ids = docs.select("doc_id")
    marks = ids.agg(F.percentile_approx("doc_id", steps, 10000)).first()[0] if steps else []
    marks = sorted(set(marks or []))
    block = F.size(F.filter(F.array(*map(F.lit, marks)), lambda m: m < F.col("doc_id"))) if marks else F.lit(0)
    firsts = sorted((r["block"], r["first"]) for r in
                    ids.groupBy(block.alias("block")).agg(F.min("doc_id").alias("first")).collect())
    rows = docs.withColumn("_block", block.cast("int")).withColumn("_after", F.lit(0))
    if not firsts:
        return rows.withColumn("next", F.struct(*columns)).drop("_block", "_after")
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    heads = (
        docs.where(F.col("doc_id").isin(list(before))).dropDuplicates(["doc_id"])
        .withColumn("_block", F.element_at(F.create_map(*[F.lit(x) for p in before.items() for x in p]), F.col("doc_id")).cast("int"))
        .withColumn("_after", F.lit(1))
    )
    following = Window.partitionBy("_block").orderBy("_after", F.col("doc_id").asc_nulls_first())
    return (
        rows.unionByName(heads).withColumn("next", F.lead(F.struct(*columns)).over(following))
        .where("_after = 0").drop("_block", "_after")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited copy ends in the beginning of the next document (by ``doc_id``) in
    place of its own second half.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``: the last two say how
    alike the text's fingerprint is to the edited copy's and the next document's.
    A null text counts as empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = "cast(floor(n_chars / 2) as int)"
    rows = (
        with_next(rows, ["text"])
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.expr(f"concat(left(text, cast(n_chars as int) - {half}), left(next.text, {half}))"))
        .withColumn("after", F.col("next.text")).drop("next")
    )
    # anchors are as large as the texts, so they are found where they are compared
    for text, name in (("text", "own"), ("after", "following"), ("edited", "changed")):
        rows = with_anchors(rows, text, name)
    rows = with_likeness(with_likeness(rows, "own", "changed", "near_edited"), "own", "following", "near_next")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"), "near_edited", "near_next")
