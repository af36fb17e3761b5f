"""Grouping algorithms: weak and strong components, label propagation, k-core,
community contraction.

All are loops of DataFrame rounds whose state is one row per vertex (or per
edge); only counts of changed rows reach the driver, to decide convergence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.centrality import degrees
from graphloom.operators.graph import both_ways, hot_keys, join_state, neighbours, simple_undirected, vertices_of
from graphloom.session import RoundState, cut_lineage, fits_broadcast


def _min_label_rounds(adj: DataFrame, labels: DataFrame, n_vertices: int,
                      max_iter: int | None, state: RoundState, hot: DataFrame | None = None) -> DataFrame:
    """Synchronous minimum-label propagation along ``adj`` (src -> dst).

    Only vertices whose label changed in the last round send messages, so late
    rounds touch a shrinking frontier.  Each round costs one job: counting the
    improved labels also computes the round's new label table.  Stops when
    nothing changes or after ``max_iter`` rounds.
    """
    changed = labels
    rounds = 0
    while max_iter is None or rounds < max_iter:
        rounds += 1
        offers = (
            join_state(adj, changed.select("id", F.col("label").alias("offer")), "src", n_vertices, hot=hot)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("offer").alias("offer"))
        )
        better, n_better = state.keep(
            offers.join(labels, "id").where(F.col("offer") < F.col("label")).select(
                "id", F.col("offer").alias("label")
            ),
            replaces=changed if changed is not labels else None,
        )
        if not n_better:
            break
        labels, _ = state.keep(
            labels.join(better.withColumnRenamed("label", "new"), "id", "left").select(
                "id", F.coalesce("new", "label").alias("label")
            ),
            replaces=labels,
            lazy=True,
        )
        changed = better
    return labels


def _star_rounds(pairs: DataFrame) -> DataFrame:
    """Alternating large-star and small-star steps over ``(src < dst)`` pairs.

    A large-star step links every larger neighbour of a vertex to that vertex's
    smallest neighbour; a small-star step links the smaller neighbours of a
    vertex, and the vertex itself, to the smallest of them.  Both keep
    components intact and shorten paths by a constant factor, so a chain of n
    edges collapses in O(log n) rounds.  Ends when a round changes nothing:
    every vertex then has one row ``(src = smallest id, dst = vertex)``.
    """

    def signature(df: DataFrame) -> tuple:
        row = df.agg(F.count("*"), F.sum((F.xxhash64("src", "dst") % 1000003).cast("long")),
                     F.bit_xor(F.xxhash64("src", "dst"))).first()
        return tuple(row)

    pairs = cut_lineage(pairs)
    before = signature(pairs)
    while before[0]:
        around = both_ways(pairs)
        low = around.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
        large = (
            around.where(F.col("dst") > F.col("src")).join(low, "src")
            .select(F.col("low").alias("src"), "dst").distinct()
        )
        large = cut_lineage(large)
        least = large.groupBy("dst").agg(F.min("src").alias("low"))
        below = (
            large.join(least, "dst").where(F.col("src") > F.col("low"))
            .select(F.col("low").alias("src"), F.col("src").alias("dst"))
        )
        pairs = cut_lineage(below.unionByName(least.select(F.col("low").alias("src"), "dst")).distinct())
        after = signature(pairs)
        if after == before:
            break
        before = after
    return pairs


def connected_components(edges: DataFrame, max_iter: int | None = None) -> DataFrame:
    """Weak components: ``id, component`` = the smallest id reachable ignoring direction.

    Without ``max_iter`` components are complete, found in a number of rounds
    that grows with the logarithm of the longest path.  With ``max_iter`` the
    label is the smallest id within that many hops.
    """
    if max_iter is None:
        roots = _star_rounds(simple_undirected(edges))
        return (
            vertices_of(edges).join(roots.select(F.col("dst").alias("id"), F.col("src").alias("root")), "id", "left")
            .select("id", F.coalesce("root", "id").alias("component"))
        )
    state = RoundState()
    adj = state.hold(neighbours(edges))
    vertices = state.hold(vertices_of(edges))
    n = vertices.count()
    labels = vertices.select("id", F.col("id").alias("label"))
    hot = None if fits_broadcast(edges.sparkSession, n, 24) else hot_keys(adj, "src")
    out = cut_lineage(_min_label_rounds(adj, labels, n, max_iter, state, hot))
    state.release()
    return out.select("id", F.col("label").alias("component"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Strong components: ``id, component`` = the smallest id of the component.

    Forward-backward colouring, run to convergence:

    1. trim vertices with no remaining in- or out-edge (each is alone);
    2. colour every remaining vertex with the smallest id that reaches it;
    3. each colour's root (the vertex whose id is the colour) collects, by a
       backward search inside its colour, exactly its component;
    4. remove the found components and repeat on the rest.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    state = RoundState()
    remaining = cut_lineage(vertices_of(edges))
    n = remaining.count()
    remaining_edges = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    n_left = n
    found = []

    def laid_out(edge_table: DataFrame, *keys: str) -> DataFrame:
        """Edges partitioned by the keys that rounds join on, so that no round shuffles them."""
        out = state.hold(edge_table.repartition(parts, *keys))
        out.count()  # joins know the partitioning of a cached frame only once it is filled
        return out

    def restrict(edge_table: DataFrame, alive: DataFrame) -> DataFrame:
        return (
            edge_table.join(alive.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(alive.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select("src", "dst")
        )

    while n_left:
        # 1. trimming: a vertex without a remaining in- or out-edge is alone
        while True:
            outs = remaining_edges.select(F.col("src").alias("id")).distinct()
            ins = remaining_edges.select(F.col("dst").alias("id")).distinct()
            kept = cut_lineage(outs.join(ins, "id"))
            n_kept = kept.count()
            if n_kept == n_left:
                break
            found.append(remaining.join(kept, "id", "left_anti").select("id", F.col("id").alias("component")))
            remaining, n_left = kept, n_kept
            remaining_edges = cut_lineage(restrict(remaining_edges, remaining))
        if not n_left:
            break
        # 2. forward colouring: smallest id that reaches each vertex
        colours = cut_lineage(
            _min_label_rounds(
                laid_out(remaining_edges, "src"), remaining.select("id", F.col("id").alias("label")), n, None, state
            )
        )
        # 3. backward search from each root within its colour
        same = laid_out(
            remaining_edges.join(colours.select(F.col("id").alias("src"), F.col("label").alias("cs")), "src")
            .join(colours.select(F.col("id").alias("dst"), F.col("label").alias("cd")), "dst")
            .where(F.col("cs") == F.col("cd"))
            .select("src", "dst", F.col("cs").alias("colour")),
            "dst", "colour",
        )
        reached = cut_lineage(
            colours.where(F.col("id") == F.col("label")).select("id", F.col("label").alias("colour"))
        )
        frontier = reached
        while True:
            step = (
                same.join(frontier.select(F.col("id").alias("dst"), "colour"), ["dst", "colour"])
                .select(F.col("src").alias("id"), "colour")
                .distinct()
                .join(reached, ["id", "colour"], "left_anti")
            )
            frontier, n_new = state.keep(step, replaces=frontier if frontier is not reached else None)
            if not n_new:
                break
            reached, _ = state.keep(reached.unionByName(frontier), replaces=reached, lazy=True)
        members = cut_lineage(reached.select("id", F.col("colour").alias("component")))
        found.append(members)
        # 4. remove the found components
        remaining = cut_lineage(remaining.join(members, "id", "left_anti"))
        n_left = remaining.count()
        remaining_edges = cut_lineage(restrict(remaining_edges, remaining))
    state.release()
    if not found:
        return spark.createDataFrame([], "id bigint, component bigint")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def label_propagation(edges: DataFrame, max_iter: int = 20) -> DataFrame:
    """``id, label`` after exactly ``max_iter`` synchronous rounds.

    Each vertex takes the label most frequent among its neighbours' labels
    (every edge votes both ways, parallel edges once each, a self-loop twice
    for the vertex's own label); ties go to the smallest label.

    Votes are laid out once.  While the labels fit a broadcast, votes stay with their
    receiver and rounds shuffle none of them; else they stay with their sender and each
    round shuffles them once.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    state = RoundState()
    votes = both_ways(edges.select("src", "dst")).groupBy("src", "dst").agg(F.count("*").alias("n"))
    vertices = state.hold(vertices_of(edges))
    labels = vertices.select("id", F.col("id").alias("label"))
    small = fits_broadcast(spark, vertices.count(), 24)
    if small:
        favourites = _votes_at_receivers(state.hold(votes.repartition(parts, "dst")))
    else:
        favourites = _votes_at_senders(votes, parts, state)
    for _ in range(max_iter):
        new = labels.withColumnRenamed("label", "old")
        for i, best in enumerate(favourites(labels)):
            new = new.join(best.withColumnRenamed("label", f"new{i}"), "id", "left")
        chosen = [c for c in new.columns if c.startswith("new")]
        # large rounds read the labels often, so a chain of unstored rounds would make huge plans
        labels, _ = state.keep(new.select("id", F.coalesce(*chosen, "old").alias("label")), replaces=labels, lazy=small)
    out = cut_lineage(labels)
    state.release()
    return out


def _favourite(sent: DataFrame) -> DataFrame:
    """``id, label``: the label with most of the votes ``dst, label, n`` that each vertex got."""
    tallies = sent.groupBy("dst", "label").agg(F.sum("n").alias("votes"))
    best = tallies.groupBy(F.col("dst").alias("id")).agg(F.min(F.struct((-F.col("votes")).alias("nv"), "label")).alias("b"))
    return best.select("id", F.col("b.label").alias("label"))


def _votes_at_receivers(votes: DataFrame) -> Callable[[DataFrame], list[DataFrame]]:
    """Favourite labels from votes partitioned by ``dst``; the labels are broadcast."""
    def favourites(labels: DataFrame) -> list[DataFrame]:
        return [_favourite(votes.join(F.broadcast(labels.withColumnRenamed("id", "src")), "src"))]

    return favourites


def _votes_at_senders(votes: DataFrame, parts: int, state: RoundState) -> Callable[[DataFrame], list[DataFrame]]:
    """Favourite labels from votes partitioned by ``src``, each shuffled once to its receiver.

    Hot vertices (see ``hot_keys``) are kept apart: their votes stay spread out and get the
    few labels by broadcast, and votes for them are added up before they are shuffled.
    """
    votes = state.hold(votes)
    hot = hot_keys(votes, "src")
    if hot is None:
        hot = votes.sparkSession.createDataFrame([], "id long")
    senders = F.broadcast(hot.withColumnRenamed("id", "src"))
    marked = votes.join(F.broadcast(hot.select(F.col("id").alias("dst"), F.lit(True).alias("hot"))), "dst", "left")
    of_hot = state.hold(marked.join(senders, "src", "left_semi"))
    of_rest = state.hold(marked.join(senders, "src", "left_anti").repartition(parts, "src"))

    def favourites(labels: DataFrame) -> list[DataFrame]:
        known = labels.withColumnRenamed("id", "src")
        sent = of_rest.join(known, "src").unionByName(of_hot.join(F.broadcast(known.join(senders, "src")), "src"))
        sent = sent.select("dst", "label", "n", "hot")
        return [_favourite(sent.where(F.col("hot").isNull()).repartition(parts, "dst")),
                F.broadcast(_favourite(sent.where("hot")))]

    return favourites


def k_core(edges: DataFrame, k: int = 1, max_iter: int = 10) -> DataFrame:
    """``id, degree`` of vertices surviving at most ``max_iter - 1`` peels.

    Each peel removes every vertex whose degree (in + out, parallel edges
    counted, a loop counting 2) among the remaining vertices is below ``k``,
    with its edges.  Survivors carry their degree from before the last peel,
    which is their degree inside the k-core once nothing changes.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    state = RoundState()
    alive_edges = state.hold(edges.select("src", "dst"))
    alive = state.hold(vertices_of(edges))
    result = None
    for _ in range(max(1, max_iter - 1)):
        d = degrees(alive_edges).select("id", "degree")
        deg, _ = state.keep(
            alive.join(d, "id", "left").select(
                "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
            ),
            replaces=result,
        )
        if max_iter == 1 or deg.where(F.col("degree") < k).isEmpty():
            result = deg
            break
        result = deg
        alive, n_alive = state.keep(deg.where(F.col("degree") >= k).select("id"), replaces=alive)
        alive_edges, _ = state.keep(
            alive_edges.join(alive.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(alive.withColumnRenamed("id", "dst"), "dst", "left_semi"),
            replaces=alive_edges,
        )
        if n_alive == 0:
            break
    state.release()
    return result.where(F.col("degree") >= k) if max_iter > 1 else result


def contract(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Community edges ``a, b, weight`` with ``a <= b``.

    ``membership`` maps ``id`` to ``community``.  Edges between two
    communities add their weight to that pair; an edge inside one community
    (self-loops included) adds twice its weight to the community's inner
    weight, the ``a = b`` row.
    """
    m = membership.select("id", "community")
    tagged = (
        edges.join(m.select(F.col("id").alias("src"), F.col("community").alias("cs")), "src")
        .join(m.select(F.col("id").alias("dst"), F.col("community").alias("cd")), "dst")
    )
    return tagged.groupBy(F.least("cs", "cd").alias("a"), F.greatest("cs", "cd").alias("b")).agg(
        F.sum(F.when(F.col("cs") == F.col("cd"), 2 * F.col("weight")).otherwise(F.col("weight"))).alias("weight")
    )


def _choices(incident: DataFrame, level: DataFrame, m: float, tol: float, n_vertices: int) -> DataFrame:
    """One round of simultaneous moves: ``v, c`` = the community each vertex chooses.

    ``level`` has ``v, k, c``: each vertex with its weight and community.  For every
    community ``c`` adjacent to ``v``:
    ``gain = k_in(v, c) - tot(c) * k(v) / m``, with ``k(v)`` taken out of the
    ``tot`` of ``v``'s own community.  ``v`` moves to the best community when
    the gain exceeds ``tol`` (ties to the smallest id), else stays.  Gains are
    rounded to 9 decimals so sums taken in different orders cannot break ties.
    """
    tot = level.groupBy("c").agg(F.sum("k").alias("tot"))
    owner = level.select(F.col("v").alias("id"), "c").join(tot, "c")
    k_in = (
        join_state(incident, owner, "u", n_vertices, 32)
        .groupBy("v", "c")
        .agg(F.sum("w").alias("k_in"), F.max("tot").alias("tot"))
    )
    own = level.select(F.col("v").alias("id"), "k", F.col("c").alias("cv"))
    own_tot = F.col("tot") - F.when(F.col("c") == F.col("cv"), F.col("k")).otherwise(F.lit(0.0))
    gain = F.round(F.col("k_in") - own_tot * F.col("k") / F.lit(m), 9)
    best = join_state(k_in, own, "v", n_vertices, 32).groupBy("v").agg(
        F.min(F.struct((-gain).alias("ng"), F.col("c").alias("c"))).alias("best")
    )
    return level.select("v", "c").join(best, "v", "left").select(
        "v",
        F.when(-F.col("best.ng") > F.lit(tol), F.col("best.c")).otherwise(F.col("c")).alias("c"),
    )


def _regroup(level: DataFrame, chosen: DataFrame, n_vertices: int) -> tuple[DataFrame, int]:
    """``level`` with its new communities, and how many vertices these differ for.

    The new communities are the weak components of the pairs ``(v, chosen c)``, named by
    their smallest member.  Each vertex has one choice, itself a vertex, so all members of
    a component come to the same cycle by following choices.  ``at`` is where ``v`` comes
    in a number of steps and ``low`` the smallest id on the way; a pass takes eight times
    the steps, so a path of n choices needs O(log n) passes.
    """
    def follow(rows: DataFrame, key: str, to: DataFrame, **names: str) -> DataFrame:
        return join_state(rows, to.select(F.col("v").alias("id"), *[F.col(c).alias(n) for n, c in names.items()]),
                          key, n_vertices, 32)

    paths = chosen.select("v", "c", F.col("c").alias("at"), F.col("v").alias("low"))
    while True:
        for _ in range(3):
            paths = follow(paths, "at", paths, next="at", then="low").select(
                "v", "c", F.col("next").alias("at"), F.least("low", "then").alias("low"))
        paths = cut_lineage(paths)
        cycles = follow(paths, "at", paths, cycle="low").select("v", "c", "cycle")
        # components are whole once every choice leads to a vertex of the same cycle
        ends = follow(cycles, "c", cycles, after="cycle").select("v", "cycle", (F.col("cycle") != F.col("after")).alias("split"))
        names = ends.groupBy("cycle").agg(F.min("v").alias("c"), F.max("split").alias("split"))
        regrouped = cut_lineage(
            follow(ends.select("v", "cycle").join(names, "cycle"), "v", level, k="k", old="c")
            .select("v", "k", "c", "old", "split")
        )
        split, moved = regrouped.agg(F.max("split"), F.count_if(F.col("c") != F.col("old"))).first()
        if not split:
            return regrouped.select("v", "k", "c"), moved


def louvain(edges: DataFrame, max_iter: int = 20, internal_iter: int = 10, tol: float = 0.5) -> DataFrame:
    """Multi-level modularity communities: ``id, community``.

    ``edges`` carry positive weights and are taken undirected; ``m`` is their
    total weight, fixed across levels.  Each level repeats simultaneous moves
    (``_choices``) up to ``internal_iter`` times or until the communities stay
    as they are; after each round the new labels are the connected components of
    the (vertex, chosen community) pairs, named by their smallest id, which stops
    vertices from swapping forever.  A level with moves is then contracted:
    communities become vertices, edges between them are summed, and each
    inner edge adds twice its weight to the inner weight.  At most
    ``max_iter`` contractions run; the loop stops at a level without moves.
    The community of an original vertex is its super-vertex at the last level.
    """
    e = cut_lineage(edges.select("src", "dst", "weight"))
    m = e.agg(F.sum("weight")).first()[0] or 0.0
    vertices = cut_lineage(vertices_of(e))
    members = vertices.select("id", F.col("id").alias("sv"))
    if m == 0.0:
        return members.select("id", F.col("sv").alias("community"))
    level_edges = e.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("weight").alias("w"))
    inner = vertices.select(F.col("id").alias("v"), F.lit(0.0).alias("inner"))
    contractions = 0
    while True:
        incident = cut_lineage(
            level_edges.select(F.col("a").alias("v"), F.col("b").alias("u"), "w")
            .unionByName(level_edges.select(F.col("b").alias("v"), F.col("a").alias("u"), "w"))
            .groupBy("v", "u").agg(F.sum("w").alias("w"))
        )
        strength_ = incident.groupBy("v").agg(F.sum("w").alias("s"))
        level = cut_lineage(
            inner.join(strength_, "v", "left").select(
                "v", (F.col("inner") + F.coalesce("s", F.lit(0.0))).alias("k"), F.col("v").alias("c")
            )
        )
        n_level = level.count()
        moved_rounds = 0
        for _ in range(internal_iter):
            level, moved = _regroup(level, cut_lineage(_choices(incident, level, m, tol, n_level)), n_level)
            # the same communities again would make the same choices in every later round
            if not moved:
                break
            moved_rounds += 1
        if moved_rounds == 0 or contractions >= max_iter:
            break
        # contraction: communities become the next level's vertices
        cid = level.select("v", "c")
        members = cut_lineage(
            members.join(cid.select(F.col("v").alias("sv"), "c"), "sv").select("id", F.col("c").alias("sv"))
        )
        tagged = cut_lineage(
            level_edges.join(cid.select(F.col("v").alias("a"), F.col("c").alias("ca")), "a")
            .join(cid.select(F.col("v").alias("b"), F.col("c").alias("cb")), "b")
            .groupBy(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b"))
            .agg(F.sum("w").alias("w"))
        )
        inner_edges = tagged.where(F.col("a") == F.col("b")).select(F.col("a").alias("v"), (2 * F.col("w")).alias("extra"))
        carried = inner.join(cid, "v").groupBy(F.col("c").alias("v")).agg(F.sum("inner").alias("inner"))
        inner = cut_lineage(
            carried.join(inner_edges, "v", "left").select(
                "v", (F.col("inner") + F.coalesce("extra", F.lit(0.0))).alias("inner")
            )
        )
        level_edges = tagged.where(F.col("a") != F.col("b"))
        contractions += 1
    return members.select("id", F.col("sv").alias("community"))
