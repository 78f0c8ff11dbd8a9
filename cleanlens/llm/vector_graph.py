"""A robust-pruned flat graph over one bounded set of unit vectors, and range search in it."""

from __future__ import annotations

import numpy as np

SHARD = 1_000  # vectors per cluster shard, before each joins its two nearest ones
NEAR, FAR = 14, 4  # pruned neighbours, and links to random members that keep the graph connected
CANDIDATES = 40
ALPHA = 1.2
BEAM, STEPS = 24, 60
AUDITED, AUDITED_LINKS, RECALL = 100, 200, 0.95  # queries audited at a time, and links an audit needs
BLOCK = 512


def shards_of(x: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Overlapping clusters: a few rounds of k-means on a sample, then every vector joins its two nearest centres."""
    k = -(-len(x) // SHARD)
    if k == 1:
        return [np.arange(len(x))]
    sample = x[rng.permutation(len(x))[: 20 * k + 2_000]]
    centres = sample[:k].copy()
    for _ in range(5):
        nearest = (sample @ centres.T).argmax(1)
        for c in range(k):
            if (nearest == c).any():
                centres[c] = sample[nearest == c].mean(0)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    two = np.argpartition(-(x @ centres.T), 1, axis=1)[:, :2]
    return [m for c in range(k) if len(m := np.flatnonzero((two == c).any(1)))]


def pruned_neighbours(x: np.ndarray, members: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each member of a shard its neighbours: near ones no kept neighbour stands for, and random ones."""
    points = x[members]
    width = min(CANDIDATES, len(members))
    out = np.full((len(members), NEAR + FAR), -1)
    for start in range(0, len(members), BLOCK):
        sims = points[start : start + BLOCK] @ points.T
        rows = np.arange(len(sims))
        sims[rows, rows + start] = -2
        close = np.argpartition(-sims, width - 1, axis=1)[:, :width]
        close = np.take_along_axis(close, np.argsort(-np.take_along_axis(sims, close, 1), axis=1), 1)
        distance = 1 - np.take_along_axis(sims, close, 1)
        among = 1 - np.einsum("bid,bjd->bij", points[close], points[close])
        alive = distance < 2.5  # all but the vector itself
        for slot in range(NEAR):
            pick = alive.argmax(1)  # the closest one that is left
            some = alive[rows, pick]
            out[start + rows[some], slot] = members[close[rows[some], pick[some]]]
            alive &= ALPHA**2 * among[rows, pick] > distance
            alive[rows, pick] = False
    out[:, NEAR:] = members[rng.integers(0, len(members), (len(members), FAR))]
    return out


def build_graph(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Union of the shards' neighbour lists, padded with -1, and the medoid of each shard."""
    lists = np.full((len(x), 2 * (NEAR + FAR)), -1)
    filled = np.zeros(len(x), np.int64)
    medoids = []
    for members in shards_of(x, rng):
        found = pruned_neighbours(x, members, rng)
        lists[members[:, None], filled[members][:, None] * (NEAR + FAR) + np.arange(NEAR + FAR)] = found
        filled[members] += 1
        medoids.append(members[(x[members] @ x[members].mean(0)).argmax()])
    return lists, np.unique(medoids)


def greedy_search(x: np.ndarray, lists: np.ndarray, medoids: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` closest vectors that best-first search from the medoids reaches, for all queries at once."""
    ids = np.full((len(queries), beam), -1)
    ids[:, : len(medoids)] = medoids[:beam]
    points = x[queries]
    sims = np.where(ids >= 0, np.einsum("qd,qbd->qb", points, x[ids]), -3)
    open_ = ids >= 0
    for _ in range(STEPS):
        best = np.where(open_, sims, -4).argmax(1)
        rows = np.flatnonzero(open_[np.arange(len(queries)), best])
        if not len(rows):
            break
        open_[rows, best[rows]] = False
        more = lists[ids[rows, best[rows]]]
        near = np.where(more >= 0, np.einsum("qd,qbd->qb", points[rows], x[more]), -3)
        both, score = np.concatenate([ids[rows], more], 1), np.concatenate([sims[rows], near], 1)
        fresh = np.concatenate([open_[rows], more >= 0], 1)
        order = np.lexsort((fresh, both), axis=1)  # equal ids side by side, the expanded one first
        both, score, fresh = (np.take_along_axis(a, order, 1) for a in (both, score, fresh))
        again = np.zeros_like(fresh)
        again[:, 1:] = both[:, 1:] == both[:, :-1]
        score, fresh = np.where(again, -3, score), fresh & ~again
        order = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        ids[rows], sims[rows], open_[rows] = (np.take_along_axis(a, order, 1) for a in (both, score, fresh))
    return ids


def range_search(x: np.ndarray, lists: np.ndarray, medoids: np.ndarray, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
    """Codes query * n + vector of all vectors in range that are connected to the query's ball."""
    n = len(x)
    reached = greedy_search(x, lists, medoids, queries, max(beam, min(len(medoids), 4 * beam)))
    start = np.concatenate([(queries[:, None] * n + reached)[reached >= 0], queries * n + queries])
    seen, frontier = np.zeros(0, np.int64), np.unique(start)
    while len(frontier):
        keep = [c[np.einsum("id,id->i", x[c // n], x[c % n]) >= least] for c in np.array_split(frontier, len(frontier) // 200_000 + 1)]
        inside = np.concatenate(keep)
        seen = np.union1d(seen, inside)
        more = lists[inside % n]
        codes = (inside // n * n)[:, None] + more
        frontier = np.setdiff1d(np.unique(codes[more >= 0]), seen)
        # Vectors out of range end a path; they are not looked at again from the same ring.
        frontier = frontier[np.einsum("id,id->i", x[frontier // n], x[frontier % n]) >= least] if len(frontier) < 200_000 else frontier
    return seen


def all_pairs_in_blocks(x: np.ndarray, queries: np.ndarray, least: float) -> np.ndarray:
    """The same codes by comparing the queries with every vector, a block at a time."""
    found = []
    for start in range(0, len(queries), BLOCK):
        q = queries[start : start + BLOCK]
        row, other = np.nonzero(x[q] @ x.T >= least)
        found.append(q[row] * len(x) + other)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def confirmed(vectors: np.ndarray, i: np.ndarray, j: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (i, j) whose dot product is at least ``least`` in double precision, checked in slices."""
    slices = zip(*(np.array_split(c, len(i) // 200_000 + 1) for c in (i, j)))
    sure = np.concatenate([np.einsum("id,id->i", vectors[a], vectors[b]) >= least for a, b in slices])
    return i[sure], j[sure]


def neighbours_in_range(vectors: np.ndarray, least: float, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Ordered pairs (i, j), i != j, of unit vectors with a dot product of at least ``least``.

    The pairs come from a search in the graph. It is audited on queries that are compared
    with all vectors, more and more of them until they hold enough links. If the search
    finds too few of these it runs again with a wider beam, and in the end all vectors are
    compared in blocks. Links that only the audit saw are kept too, and every pair is
    verified in double precision.
    """
    n, rng = len(vectors), np.random.default_rng(seed)
    x, queries = vectors.astype(np.float32), np.arange(n)
    slack = least - 1e-5
    lists, medoids = build_graph(x, rng)
    sample, audited, true = rng.permutation(n), 0, np.zeros(0, np.int64)
    while audited < n and len(true) < AUDITED_LINKS:
        more = all_pairs_in_blocks(x, sample[audited : audited + AUDITED], slack)
        true = np.concatenate([true, more[more // n != more % n]])  # every search finds the query itself
        audited += AUDITED
    for beam in (BEAM, 4 * BEAM):
        found = range_search(x, lists, medoids, queries, slack, min(beam, n))
        found = np.union1d(found, found % n * n + found // n)
        if not len(true) or np.isin(true, found).mean() >= RECALL:
            found = np.union1d(found, np.concatenate([true, true % n * n + true // n]))
            break
    else:
        found = all_pairs_in_blocks(x, queries, slack)
    i, j = confirmed(vectors, found // n, found % n, least)
    return i[i != j], j[i != j]
