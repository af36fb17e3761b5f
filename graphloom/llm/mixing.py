"""Mixing sources to target weights by min-cost flow.

Documents are summed by the set of sources they belong to.  Each set can give
its words once for free and again at a rising cost, and each source asks for its
quota; the cheapest flow between them says how often each set is used.  Whole
documents are then taken in a seeded order until that amount is reached.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage

BUCKETS = 4096


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Targets in proportion to ``weights``, none above ``most`` times its source's
    size; what a capped source cannot take is shared by the others, again by weight."""
    targets: dict = {}
    free, rest = dict(weights), float(total)
    while free:
        share = sum(free.values())
        full = [s for s, w in free.items() if rest * w / share > most * sizes[s]]
        if not full:
            return targets | {s: rest * w / share for s, w in free.items()}
        for s in full:
            targets[s] = most * float(sizes[s])
            rest -= targets[s]
            del free[s]
    return targets


def cheapest_flow(capacity: dict[frozenset, int], quota: dict, repeats: int) -> dict[tuple, float]:
    """Words each set of sources gives to each source: ``(set, source) -> words``.

    A set's k-th use costs k - 1 per word, for at most ``repeats`` uses.  Costs are
    small whole numbers, so the cheapest free paths are found by their cost in
    order (successive shortest paths over sets and sources).
    """
    flow: dict[tuple, float] = {}
    used = dict.fromkeys(capacity, 0.0)
    need = {s: float(q) for s, q in quota.items()}
    small = 1e-6 * max(1.0, sum(need.values()))
    members = {s: [p for p in capacity if s in p] for s in quota}
    for use in range(1, repeats + 1):  # all words at one cost before any at the next
        for source in sorted(need, key=str):
            while need[source] > small:
                # walk back from the source: a set with words left ends the path; a full one
                # can be freed by moving another source's words to a different set
                came: dict = {source: None}
                queue, end = deque([source]), None
                while queue and end is None:
                    at = queue.popleft()
                    for p in members[at]:
                        if p in came:
                            continue
                        came[p] = at
                        if use * capacity[p] - used[p] > small:
                            end = p
                            break
                        for other in p:
                            if other in quota and other not in came and flow.get((p, other), 0) > small:
                                came[other] = p
                                queue.append(other)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                amount = min(need[source], use * capacity[end] - used[end])
                for given_up in zip(path[2::2], path[1::2]):
                    amount = min(amount, flow[given_up])
                used[end] += amount
                need[source] -= amount
                for p, s in zip(path[::2], path[1::2]):
                    flow[p, s] = flow.get((p, s), 0) + amount
                for p, s in zip(path[2::2], path[1::2]):
                    flow[p, s] -= amount
    return flow


def word_count(text: str = "text"):
    """Words of a text column: runs of anything but blanks, tabs and line ends; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, targets, most_repeats: int = 3, seed: int = 5) -> DataFrame:
    """``docs`` plus ``uses``, how often the mix takes each document (0 to ``most_repeats``),
    and ``_set``, the names of its sources.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources`` (an array of text; a
    document may belong to several, and a null entry is a source of its own).
    ``targets`` gives words per source, as a dict or as a function of the dict of
    source sizes.  The distinct sets of sources are planned on the driver; their
    number depends on how sources overlap, not on how many documents there are.

    Documents of a set are taken in the order of a seeded hash, so reruns agree: all
    are used equally often, but those before a cut once more.  One more document,
    the one whose size fits best, fills what the cut leaves open.
    """
    order = F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("draw"), F.col("doc_id").alias("id"))
    rows = (
        docs.withColumn("_set", F.array_sort(F.array_distinct(F.transform("sources", _named))))
        .withColumn("_order", order)
        .withColumn("_bucket", F.pmod(F.col("_order.draw"), F.lit(BUCKETS)))
    )
    slim = cut_lineage(rows.select("_set", "_order", "_bucket", "size"))
    buckets = cut_lineage(slim.groupBy("_set", "_bucket").agg(F.sum("size").alias("words")))
    sets = {tuple(r["_set"]): int(r["words"])
            for r in buckets.groupBy("_set").agg(F.sum("words").alias("words")).collect()}
    sizes: dict = {}
    for members, words in sets.items():
        for s in members:
            sizes[s] = sizes.get(s, 0) + words
    names = {s: s[1:] if s[0] == "s" else None for s in sizes}
    wanted = targets({names[s]: n for s, n in sizes.items()}) if callable(targets) else targets
    quota = {s: wanted.get(name, 0) for s, name in names.items()}
    flow = cheapest_flow({frozenset(m): w for m, w in sets.items() if w}, quota, most_repeats)

    plan = []
    for members, words in sets.items():
        amount = sum(flow.get((frozenset(members), s), 0.0) for s in members)
        full = min(int((amount + 1e-3) // words), most_repeats) if words else 0
        plan.append((list(members), full, max(amount - full * words, 0.0) if full < most_repeats else 0.0))
    plans = docs.sparkSession.createDataFrame(plan, "_set array<string>, _full int, _part double")

    # every frame below has one row per set of sources, as the plan has
    before = Window.partitionBy("_set").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        buckets.join(F.broadcast(plans), "_set")
        .withColumn("_left", F.col("_part") - F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("_left > 0").groupBy("_set")
        .agg(F.max("_bucket").alias("_cut"), F.min("_left").alias("_left"))
    )
    running = Window.partitionBy("_set").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        slim.join(F.broadcast(cuts), "_set").where("_bucket = _cut")
        .withColumn("_sum", F.sum("size").over(running)).where("_sum <= _left").groupBy("_set")
        .agg(F.max("_order").alias("_last"), F.max("_sum").alias("_sum"))
    )
    plans = cut_lineage(
        plans.join(cuts, "_set", "left").join(last, "_set", "left")
        .withColumn("_open", F.col("_left") - F.coalesce("_sum", F.lit(0))).drop("_left", "_sum", "_part")
    )
    miss = F.abs(F.col("size") - F.col("_open"))
    fills = (
        slim.join(F.broadcast(plans), "_set").where(~F.coalesce(_taken(), F.lit(False)) & (miss < F.col("_open")))
        .groupBy("_set").agg(F.min(F.struct(miss.alias("miss"), "_order")).alias("_fill"))
        .select("_set", F.col("_fill._order").alias("_fill"))
    )
    plans = cut_lineage(plans.join(fills, "_set", "left"))
    once_more = F.coalesce(_taken() | (F.col("_order") == F.col("_fill")), F.col("_order") == F.col("_fill"), F.lit(False))
    return (
        rows.join(F.broadcast(plans), "_set")
        .withColumn("uses", F.when(F.col("size") > 0, F.col("_full") + once_more.cast("int")).otherwise(0))
        .select(*docs.columns, "uses", "_set")
    )


def _taken():
    """Whether a row lies before its set's cut."""
    return (F.col("_bucket") < F.col("_cut")) | (
        (F.col("_bucket") == F.col("_cut")) & F.coalesce(F.col("_order") <= F.col("_last"), F.lit(False)))


def _named(source):
    """Sources as text that keeps a null apart from every name."""
    return F.when(source.isNull(), F.lit("~")).otherwise(F.concat(F.lit("s"), source))
