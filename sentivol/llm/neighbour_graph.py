"""A navigable graph over vectors, built and searched with NumPy for many vectors at a time.

Each vector keeps a bounded number of edges.  They are chosen by robust
pruning: of the vectors that a search finds near it, the nearest is kept and all those are dropped that lie much
nearer to the kept one.  So some long edges survive, and a search that follows the
nearest open vectors from a fixed start gets everywhere.  Vectors that no such path
reaches in the end, as may happen among near copies, get an edge of their own.
"""

from __future__ import annotations

import numpy as np

#: Edges of a vector, open vectors of a search while building, and how much nearer a dropped one must lie.
DEGREE, BUILD_WIDTH, SLACK = 28, 56, 1.2
_EXPANDED = 4
_NONE = -1


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors found for each query, nearest first, and their squared distances.

    Places that stay empty hold -1 and an infinite distance.
    """
    found = np.full((len(queries), width), _NONE)
    distance = np.full(found.shape, np.inf, np.float32)
    found[:, 0] = start
    distance[:, 0] = ((queries - vectors[start]) ** 2).sum(axis=1)
    fresh = distance < np.inf
    active = np.arange(len(queries))
    while len(active):
        at, near, new = found[active], distance[active], fresh[active]
        rows = np.arange(len(active))[:, None]
        # beams are sorted, so the first fresh places are the nearest ones
        place = np.argsort(~new, axis=1, kind="stable")[:, :_EXPANDED]
        expanded = np.where(new[rows, place], at[rows, place], _NONE)
        new[rows, place] = False
        edges = np.where(expanded[:, :, None] == _NONE, _NONE, graph[expanded]).reshape(len(active), -1)
        edges = np.sort(edges, axis=1)
        known = (edges[:, :, None] == at[:, None, :]).any(axis=2) | (edges == _NONE)
        known[:, 1:] |= edges[:, 1:] == edges[:, :-1]
        gaps = vectors[edges] - queries[active][:, None]
        reached = np.where(known, np.inf, np.einsum("qed,qed->qe", gaps, gaps))
        at, near = np.hstack((at, edges)), np.hstack((near, reached))
        new = np.hstack((new, ~known))
        best = np.argsort(near, axis=1, kind="stable")[:, :width]
        found[active], distance[active] = at[rows, best], near[rows, best]
        fresh[active] = new[rows, best] & (distance[active] < np.inf)
        active = active[fresh[active].any(axis=1)]
    return np.where(distance < np.inf, found, _NONE), distance


def robust_prune(vectors: np.ndarray, owners: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Diverse neighbours of each owner out of the candidates ``near`` (-1: none)."""
    gaps = vectors[near] - vectors[owners][:, None]
    distance = np.where((near == _NONE) | (near == owners[:, None]), np.inf, np.einsum("qcd,qcd->qc", gaps, gaps))
    order = np.argsort(distance, axis=1, kind="stable")
    near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
    candidates = np.take_along_axis(gaps, order[:, :, None], 1)    # seen from the owner, so near copies differ exactly
    norms = np.einsum("qcd,qcd->qc", candidates, candidates)
    kept = np.full((len(owners), DEGREE), _NONE)
    rows = np.arange(len(owners))
    left = distance.copy()
    for k in range(DEGREE):
        pick = left.argmin(axis=1)
        some = left[rows, pick] < np.inf
        if not some.any():
            break
        kept[some, k] = near[rows, pick][some]
        between = norms + norms[rows, pick][:, None] - 2 * np.einsum("qcd,qd->qc", candidates, candidates[rows, pick])
        left[SLACK ** 2 * between <= distance] = np.inf
        left[rows, pick] = np.inf
    return kept


def _link_back(vectors: np.ndarray, graph: np.ndarray, added: np.ndarray) -> None:
    """Give the new vectors' neighbours an edge back, and prune those that get too many."""
    source, target = np.repeat(added, DEGREE), graph[added].ravel()
    source, target = source[target != _NONE], target[target != _NONE]
    gaps = vectors[source] - vectors[target]
    order = np.lexsort((np.einsum("ed,ed->e", gaps, gaps), target))
    source, target = source[order], target[order]
    owners, first, many = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, many)
    close = place < 2 * DEGREE    # of more new edges to one vector, the nearest suffice
    incoming = np.full((len(owners), 2 * DEGREE), _NONE)
    incoming[np.repeat(np.arange(len(owners)), many)[close], place[close]] = source[close]
    for at in range(0, len(owners), 1024):
        part = slice(at, at + 1024)
        graph[owners[part]] = robust_prune(vectors, owners[part], np.hstack((graph[owners[part]], incoming[part])))


def _nearest_within(vectors: np.ndarray, added: np.ndarray) -> np.ndarray:
    """For each of the new vectors, the nearest others of them."""
    own = vectors[added] - vectors[added].mean(axis=0)
    norms = np.einsum("ed,ed->e", own, own)
    distance = norms[:, None] + norms - 2 * own @ own.T
    np.fill_diagonal(distance, np.inf)
    n = min(DEGREE, len(added) - 1)
    return added[np.argpartition(distance, n, axis=1)[:, :n]]


def _reach(graph: np.ndarray, reached: np.ndarray, start: int) -> None:
    """Mark all that can be reached from ``start``; the last place of ``reached`` is true and stands for no edge."""
    found = np.array([start])
    while len(found):
        reached[found] = True
        found = np.unique(graph[found])
        found = found[~reached[found]]


def _link_unreached(vectors: np.ndarray, graph: np.ndarray, start: int) -> np.ndarray:
    """``graph`` with one more edge per vector, used where a vector can't be reached from ``start`` without it."""
    graph = np.hstack((graph, np.full((len(graph), 1), _NONE)))
    reached = np.append(np.zeros(len(graph), bool), True)
    _reach(graph, reached, start)
    for left in np.flatnonzero(~reached):
        if not reached[left]:
            free = np.flatnonzero(reached[:-1] & (graph[:, -1] == _NONE))
            graph[free[((vectors[free] - vectors[left]) ** 2).sum(axis=1).argmin()], -1] = left
            _reach(graph, reached, left)
    return graph


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of every vector (-1: none) and the vector where searches start.

    ``vectors`` must differ from each other.  They enter in the order given, in batches that double with the graph.
    Every vector can be reached from the start.
    """
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.full((len(vectors), DEGREE), _NONE)
    order = np.concatenate(([start], np.delete(np.arange(len(vectors)), start)))
    done = 1
    while done < len(order):
        added = order[done:done + min(done, 1024)]
        near, _ = beam_search(vectors, graph, start, vectors[added], BUILD_WIDTH)
        graph[added] = robust_prune(vectors, added, np.hstack((near, _nearest_within(vectors, added))))
        _link_back(vectors, graph, added)
        done += len(added)
    return _link_unreached(vectors, graph, start), start
