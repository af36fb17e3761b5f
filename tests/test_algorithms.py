"""Graph algorithms against known answers and plain-Python models."""

from __future__ import annotations

import pytest
from graphs import (
    COMPLETE,
    label_propagation,
    random_graph,
    strong_components,
    weak_components,
)

from graphloom.operators import  communities, paths
from graphloom.operators import triangles as tri


def edges_df(spark, edges):
    if edges and len(edges[0]) == 3:
        rows = [(a, b, float(w)) for a, b, w in edges]
    else:
        rows = [(a, b, 1.0) for a, b in edges]
    return spark.createDataFrame(rows, "src bigint, dst bigint, weight double")


def as_map(df, key="id", value=None):
    cols = df.columns
    value = value or cols[1]
    return {r[key]: r[value] for r in df.collect()}


def test_triangles_complete_graph(spark):
    e = edges_df(spark, COMPLETE)
    assert as_map(tri.triangle_count(e)) == {v: 3 for v in range(1, 5)}
    assert tri.graph_triangle_count(e).first()["count"] == 4


def test_label_propagation_complete_graph(spark):
    got = as_map(communities.label_propagation(edges_df(spark, COMPLETE), max_iter=5))
    assert got == {v: 1 for v in range(1, 5)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_model(spark, seed):
    edges = random_graph(seed)
    e = edges_df(spark, edges)
    assert as_map(communities.connected_components(e)) == weak_components(edges)
    assert as_map(communities.strongly_connected_components(e)) == strong_components(edges)


@pytest.mark.parametrize("seed", [6, 7])
def test_label_propagation_matches_model(spark, seed):
    edges = random_graph(seed)
    assert as_map(communities.label_propagation(edges_df(spark, edges), 4)) == label_propagation(edges, 4)


def test_capped_components_use_hop_radius(spark):
    chain = [(5, 4), (4, 3), (3, 2), (2, 1)]
    got = as_map(communities.connected_components(edges_df(spark, chain), max_iter=2))
    assert got == {5: 3, 4: 2, 3: 1, 2: 1, 1: 1}


def test_k_core_peels_to_fixpoint(spark):
    # a triangle with a tail: the tail peels away for k = 2
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5)]
    got = as_map(communities.k_core(edges_df(spark, edges), k=2, max_iter=10))
    assert got == {1: 2, 2: 2, 3: 2}


def test_k_hop_neighbourhood(spark):
    edges = [(1, 2), (3, 2), (3, 4), (4, 5)]
    got = {(r.source, r.id): r.hops for r in paths.k_hop_neighborhood(edges_df(spark, edges), [1, 99], 2).collect()}
    assert got == {(1, 1): 0, (1, 2): 1, (1, 3): 2}


def test_louvain_keeps_two_cliques_apart(spark):
    clique = [(a, b) for a in range(1, 5) for b in range(1, 5) if a < b]
    other = [(a + 10, b + 10) for a, b in clique]
    edges = [(a, b, 1.0) for a, b in clique + other] + [(4, 11, 1.0)]
    got = as_map(communities.louvain(edges_df(spark, edges), tol=0.0))
    groups = {}
    for v, c in got.items():
        groups.setdefault(c, set()).add(v)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3, 4], [11, 12, 13, 14]]


def test_contract_sums_weights(spark):
    e = edges_df(spark, [(1, 2, 2.0), (2, 3, 1.0), (3, 3, 4.0)])
    m = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "id bigint, community bigint")
    got = {(r.a, r.b): r.weight for r in communities.contract(e, m).collect()}
    assert got == {(1, 1): 4.0, (1, 3): 1.0, (3, 3): 8.0}


def test_label_propagation_rounds_take_few_jobs(spark):
    edges, sc = edges_df(spark, random_graph(11, n=40, m=70)), spark.sparkContext

    def jobs(rounds):
        sc.setJobGroup(f"labels-{rounds}", "label propagation")
        try:
            communities.label_propagation(edges, rounds)
            return len(sc.statusTracker().getJobIdsForGroup(f"labels-{rounds}"))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    assert jobs(12) - jobs(4) <= 8 * 5  # votes are not shuffled again in every round


WEIGHTED = [(a, b, float((a * 7 + b * 3) % 5 + 1)) for a, b in random_graph(9, n=9, m=14)]


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_louvain_matches_model(spark, seed):
    import random

    from graphs import louvain as louvain_model
    from graphs import same_partition

    rng = random.Random(seed)
    edges = [(a, b, float(rng.randint(1, 4))) for a, b in random_graph(seed, n=16, m=40)]
    got = as_map(communities.louvain(edges_df(spark, edges), 20, 10, 0.5))
    assert same_partition(got, louvain_model(edges, 20, 10, 0.5))


def test_chosen_communities_join_along_long_paths_and_cycles(spark):
    chain = [(v, max(v - 1, 0)) for v in range(100)]
    cycle = [(200, 201), (201, 202), (202, 200), (203, 201)]
    chosen = chain + cycle + [(300, 300)]
    level = spark.createDataFrame([(v, 1.0, v) for v, _ in chosen], "v bigint, k double, c bigint")
    after, moved = communities._regroup(level, spark.createDataFrame(chosen, "v bigint, c bigint"), len(chosen))
    assert as_map(after, "v", "c") == weak_components(chosen)
    assert moved == 99 + 3


def test_louvain_round_takes_few_jobs(spark):
    edges = edges_df(spark, [(a, b, 1.0) for a, b in random_graph(14, n=16, m=40)])
    sc = spark.sparkContext
    sc.setJobGroup("louvain-jobs", "one round of one level")
    try:
        communities.louvain(edges, max_iter=0, internal_iter=1, tol=0.5)
        assert len(sc.statusTracker().getJobIdsForGroup("louvain-jobs")) <= 55
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_louvain_on_follow_graph_matches_model(spark, tiny):
    from graphs import louvain as louvain_model
    from graphs import same_partition

    from graphloom.plans.follow_graph import follow_louvain, weighted_follow_graph

    edges = [(r.src, r.dst, r.weight) for r in weighted_follow_graph(spark, tiny).collect()]
    got = as_map(follow_louvain(spark, tiny))
    assert same_partition(got, louvain_model(edges))


def test_long_chain_is_one_component(spark):
    n = 1000
    ids = [(i * 7919) % n for i in range(n)]
    edges = edges_df(spark, [(ids[i], ids[i + 1]) for i in range(n - 1)])
    got = communities.connected_components(edges)
    assert got.where("component = 0").count() == n
