"""Small graphs with known answers, and plain-Python models to check against."""

from __future__ import annotations

import random
from collections import defaultdict, deque

# All 16 ordered pairs over vertices 1..4 (self-loops included) with weights.
COMPLETE_WEIGHTS = {
    1: {1: 5, 2: 1, 3: 5, 4: 1},
    2: {1: 5, 2: 1, 3: 5, 4: 1},
    3: {1: 1, 2: 5, 3: 1, 4: 5},
    4: {1: 1, 2: 5, 3: 1, 4: 5},
}
COMPLETE = [(s, d, float(w)) for s, row in COMPLETE_WEIGHTS.items() for d, w in row.items()]

# A thirteen-vertex directed graph.
THIRTEEN = [
    (1, 2), (1, 7), (1, 4), (2, 0), (2, 4), (2, 5), (2, 6), (3, 0), (3, 7), (4, 0),
    (4, 10), (5, 7), (5, 11), (6, 7), (6, 11), (8, 9), (8, 10), (8, 11), (9, 12),
]

# Per vertex of THIRTEEN: degree, in, out, triangles, PageRank (10 rounds,
# 0.15), betweenness within 2 hops, unbounded betweenness, hops to 0, hops to 11.
THIRTEEN_EXPECTED = {
    0: (3, 3, 0, 1, 1.445352, 2.0, 4.0, 0, None),
    1: (3, 0, 3, 1, 0.612690, 1.333333, 2.333333, 2, 3),
    2: (5, 1, 4, 2, 0.786286, 5.833333, 9.0, 1, 2),
    3: (2, 0, 2, 0, 0.612690, 1.0, 1.0, 1, None),
    4: (4, 2, 2, 2, 0.953371, 3.5, 14.5, 1, None),
    5: (3, 1, 2, 0, 0.779776, 1.333333, 6.666667, None, 1),
    6: (3, 1, 2, 0, 0.779776, 1.333333, 6.666667, None, 1),
    7: (4, 4, 0, 0, 1.709488, 4.333333, 7.833333, None, None),
    8: (3, 0, 3, 0, 0.612690, 3.0, 22.333333, None, 1),
    9: (2, 1, 1, 0, 0.786286, 1.0, 11.0, None, None),
    10: (2, 2, 0, 0, 1.191468, 1.0, 11.333333, None, None),
    11: (3, 3, 0, 0, 1.449095, 2.333333, 14.333333, None, 0),
    12: (1, 1, 0, 0, 1.281033, 0.0, 0.0, None, None),
}


def random_graph(seed: int, n: int = 12, m: int = 24, loops: bool = True) -> list[tuple[int, int]]:
    """A random directed multigraph with negative ids, loops and parallel edges."""
    rng = random.Random(seed)
    ids = [rng.randint(-50, 50) for _ in range(n)]
    edges = []
    for _ in range(m):
        a, b = rng.choice(ids), rng.choice(ids)
        if a == b and not loops:
            continue
        edges.append((a, b))
    return edges


def vertices(edges):
    return sorted({v for e in edges for v in e[:2]})


def weak_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for v in vertices(edges):
        if v in comp:
            continue
        seen, todo = {v}, [v]
        while todo:
            x = todo.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        label = min(seen)
        for x in seen:
            comp[x] = label
    return comp


def reach(edges, start):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    seen, todo = {start}, [start]
    while todo:
        x = todo.pop()
        for y in adj[x]:
            if y not in seen:
                seen.add(y)
                todo.append(y)
    return seen


def strong_components(edges):
    vs = vertices(edges)
    fwd = {v: reach(edges, v) for v in vs}
    return {v: min(u for u in vs if u in fwd[v] and v in fwd[u]) for v in vs}


def triangles(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    out = {}
    for v in vertices(edges):
        nb = sorted(adj[v])
        out[v] = sum(1 for i, a in enumerate(nb) for b in nb[i + 1:] if b in adj[a])
    return out


def hops(adj, source, limit=None):
    dist, todo = {source: 0}, deque([source])
    while todo:
        x = todo.popleft()
        if limit is not None and dist[x] >= limit:
            continue
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    return dist


def brandes(edges, max_hops=None):
    """Unordered-pair betweenness on the simple undirected view, pairs within max_hops."""
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    vs = vertices(edges)
    score = {v: 0.0 for v in vs}
    for s in vs:
        dist = hops(adj, s, max_hops)
        sigma = defaultdict(float)
        sigma[s] = 1.0
        order = sorted(dist, key=lambda v: dist[v])
        for v in order:
            for w in adj[v]:
                if w in dist and dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
        delta = defaultdict(float)
        for w in reversed(order):
            for v in adj[w]:
                if v in dist and dist[v] == dist[w] - 1:
                    delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                score[w] += delta[w]
    return {v: x / 2 for v, x in score.items()}


def label_propagation(edges, rounds):
    vs = vertices(edges)
    label = {v: v for v in vs}
    for _ in range(rounds):
        votes = defaultdict(lambda: defaultdict(int))
        for a, b in edges:
            votes[b][label[a]] += 1
            votes[a][label[b]] += 1
        new = {}
        for v in vs:
            if votes[v]:
                best = max(votes[v].values())
                new[v] = min(lab for lab, c in votes[v].items() if c == best)
            else:
                new[v] = label[v]
        label = new
    return label


def louvain(edges, max_iter=20, internal_iter=10, tol=0.5):
    """Multi-level Louvain with simultaneous moves, as the library specifies it.

    ``edges`` are ``(a, b, w)`` with positive ``w``.  Returns id -> super-vertex.
    """
    m = sum(w for _, _, w in edges)
    members = {v: v for v in vertices(edges)}
    level_edges = list(edges)
    inner = {v: 0.0 for v in members}
    level = 0
    while True:
        verts = sorted(inner)
        strength = defaultdict(float)
        for a, b, w in level_edges:
            strength[a] += w
            strength[b] += w
        k = {v: inner[v] + strength[v] for v in verts}
        cid = {v: v for v in verts}
        moved_rounds = 0
        for _ in range(internal_iter):
            tot = defaultdict(float)
            for v in verts:
                tot[cid[v]] += k[v]
            k_in = defaultdict(lambda: defaultdict(float))
            for a, b, w in level_edges:
                k_in[a][cid[b]] += w
                k_in[b][cid[a]] += w
            chosen = {}
            for v in verts:
                best = None
                for c, x in k_in[v].items():
                    t = tot[c] - (k[v] if c == cid[v] else 0.0)
                    g = round(x - t * k[v] / m, 9)
                    if best is None or g > best[0] or (g == best[0] and c < best[1]):
                        best = (g, c)
                chosen[v] = best[1] if best is not None and best[0] > tol else cid[v]
            if all(chosen[v] == cid[v] for v in verts):
                break
            moved_rounds += 1
            pairs = [(v, chosen[v]) for v in verts]
            comp = weak_components(pairs)
            cid = {v: comp[v] for v in verts}
        if moved_rounds == 0 or level >= max_iter:
            break
        members = {o: cid[s] for o, s in members.items()}
        new_inner = defaultdict(float)
        for v in verts:
            new_inner[cid[v]] += inner[v]
        summed = defaultdict(float)
        for a, b, w in level_edges:
            ca, cb = cid[a], cid[b]
            if ca == cb:
                new_inner[ca] += 2 * w
            else:
                summed[(min(ca, cb), max(ca, cb))] += w
        inner = dict(new_inner)
        level_edges = [(a, b, w) for (a, b), w in summed.items()]
        level += 1
    return members


def same_partition(a, b):
    """True when two id -> label maps group the ids the same way."""
    if a.keys() != b.keys():
        return False
    pairs = {}
    for v in a:
        if pairs.setdefault(a[v], b[v]) != b[v]:
            return False
    return len(set(pairs.values())) == len(pairs)


def weighted_brandes(edges, max_hops):
    """Least-weight betweenness within each source's view (edges with an endpoint
    within max_hops - 1 hops of the source), halved, computed per source."""
    import heapq

    best = {}
    for a, b, w in edges:
        if a != b:
            key = (min(a, b), max(a, b))
            best[key] = min(best.get(key, w), w)
    adj = defaultdict(dict)
    for (a, b), w in best.items():
        adj[a][b] = w
        adj[b][a] = w
    vs = vertices(edges)
    score = {v: 0.0 for v in vs}
    for s in vs:
        h = hops({v: list(adj[v]) for v in vs}, s, max_hops)
        near = {v for v, d in h.items() if d <= max_hops - 1}

        def usable(u, x):
            return u in near or x in near

        dist, order, heap = {s: 0.0}, [], [(0.0, s)]
        done = set()
        while heap:
            d, u = heapq.heappop(heap)
            if u in done:
                continue
            done.add(u)
            order.append(u)
            for x, w in adj[u].items():
                if usable(u, x) and (x not in dist or d + w < dist[x]):
                    dist[x] = d + w
                    heapq.heappush(heap, (d + w, x))
        sigma = defaultdict(float)
        sigma[s] = 1.0
        for u in order:
            for x, w in adj[u].items():
                if usable(u, x) and x in dist and dist[u] + w == dist[x]:
                    sigma[x] += sigma[u]
        delta = defaultdict(float)
        for x in reversed(order):
            for u, w in adj[x].items():
                if usable(u, x) and u in dist and dist[u] + w == dist[x]:
                    delta[u] += sigma[u] / sigma[x] * (1 + delta[x])
            if x != s:
                score[x] += delta[x]
    return {v: x / 2 for v, x in score.items()}
