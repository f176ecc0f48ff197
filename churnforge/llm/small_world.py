"""Hierarchical navigable small-world graphs (Malkov and Yashunin, 2016) in NumPy.

A graph links each vector to some near ones that lie in different directions. Every layer
holds the first nodes of the one below it, a sixteenth of them, so a search hops far first
and ever closer then. Searches run for many queries at once: in each step every query opens
the best nodes that it has not opened yet, until its beam holds only opened ones.

Vectors have length one; nearness is their inner product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Links of a node, share of nodes in the next layer, and size of a layer that is searched whole.
LINKS, THINNING, TOP = 24, 16, 256
#: Nodes that join a layer at once, and nodes that a query opens in one step.
JOINING, OPENED = 1024, 4
#: Beam while building.
BUILD_BEAM = 40


class Graph(NamedTuple):
    """Links of each layer, widest first; -1 where a node has fewer."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest in each row, largest first."""
    if scores.shape[1] > k:
        some = np.argpartition(scores, -k, axis=1)[:, -k:]
    else:
        some = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(scores, some, axis=1), axis=1, kind="stable"), axis=1)


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, scores) of the nearest nodes that each query reaches from its entries, best first;
    -1 and -inf where there are fewer than the beam holds."""
    n = len(queries)
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for missing links
    seen[:, -1] = True
    rows = np.arange(n)[:, None]
    seen[rows, entries] = True
    nodes = np.full((n, beam), -1)
    scores = np.full((n, beam), -np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    width = min(beam, entries.shape[1])
    near = np.einsum("qed,qd->qe", vectors[entries], queries)
    best = _top(near, width)
    nodes[:, :width], scores[:, :width] = np.take_along_axis(entries, best, 1), np.take_along_axis(near, best, 1)
    opened[:, :width] = False
    active = np.arange(n)
    while len(active):
        waiting = np.where(opened[active], -np.inf, scores[active])
        take = _top(waiting, min(OPENED, beam))
        good = np.take_along_axis(waiting, take, 1) > -np.inf
        going = good[:, 0]
        active, take, good = active[going], take[going], good[going]
        if not len(active):
            break
        at = active[:, None]
        opened[at, take] = True
        reached = np.where(good[:, :, None], links[nodes[at, take]], -1).reshape(len(active), -1)
        reached.sort(axis=1)
        reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
        new = ~seen[at, reached]
        row, column = np.nonzero(new)
        seen[active[row], reached[row, column]] = True
        near = np.full(reached.shape, -np.inf, np.float32)
        near[row, column] = np.einsum("ij,ij->i", vectors[reached[row, column]], queries[active[row]])
        all_scores = np.concatenate([scores[active], near], axis=1)
        best = _top(all_scores, beam)
        scores[active] = np.take_along_axis(all_scores, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], reached], axis=1), best, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~new], axis=1), best, 1)
    return np.where(scores > -np.inf, nodes, -1), scores


def _spread(vectors: np.ndarray, own: np.ndarray, nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """LINKS of the candidates for each node, best first: those nearer to it than to any taken
    before, then the nearest of the others."""
    kept = np.zeros(nodes.shape, bool)
    for a in range(0, len(own), 2048):
        part = slice(a, a + 2048)
        found = vectors[nodes[part]]
        between = found @ found.transpose(0, 2, 1)
        take = kept[part]
        take[:, 0] = True
        for j in range(1, nodes.shape[1]):
            take[:, j] = np.where(take[:, :j], between[:, j, :j], -np.inf).max(1) < scores[part, j]
    kept &= nodes >= 0
    order = np.argsort(np.where(nodes < 0, 2, ~kept), axis=1, kind="stable")[:, :LINKS]
    chosen = np.take_along_axis(nodes, order, 1)
    return np.pad(chosen, ((0, 0), (0, LINKS - chosen.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Give the nodes that new ones link to a link back, and choose again where they have too many."""
    source = np.repeat(new, LINKS)
    target = links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    score = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-score, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    source, target, rank = source[rank < LINKS], target[rank < LINKS], rank[rank < LINKS]
    own, row = np.unique(target, return_inverse=True)
    more = np.full((len(own), LINKS), -1)
    more[row, rank] = source
    known = (more[:, :, None] == links[own][:, None, :]).any(2)
    more[known] = -1
    both = np.concatenate([links[own], more], axis=1)
    few = (both >= 0).sum(1) <= LINKS
    links[own[few]] = np.take_along_axis(both[few], np.argsort(both[few] < 0, axis=1, kind="stable"), 1)[:, :LINKS]
    own, both = own[~few], both[~few]
    for a in range(0, len(own), 8192):
        part, some = own[a : a + 8192], both[a : a + 8192]
        score = np.where(some >= 0, np.einsum("ijk,ik->ij", vectors[some], vectors[part]), -np.inf)
        order = np.argsort(-score, axis=1, kind="stable")
        links[part] = _spread(vectors, part, np.take_along_axis(some, order, 1), np.take_along_axis(score, order, 1))


def nearest_of_all(vectors: np.ndarray, queries: np.ndarray, k: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The exact k nearest, without the query's own node."""
    scores = queries @ vectors.T
    if own is not None:
        scores[np.arange(len(own)), own] = -np.inf
    best = _top(scores, min(k, len(vectors)))
    found = np.take_along_axis(scores, best, 1)
    return np.where(found > -np.inf, best, -1), found


def build(vectors: np.ndarray) -> Graph:
    """A graph of all vectors, which must be float32 of length one and in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > TOP:
        sizes.append(-(-sizes[-1] // THINNING))
    layers: list[np.ndarray] = []
    for i in range(len(sizes) - 1, -1, -1):
        size, done = sizes[i], sizes[i + 1] if i + 1 < len(sizes) else sizes[i]
        links = np.full((size, LINKS), -1)
        for a in range(0, done, JOINING):  # these are few: the nodes of the layer above
            own = np.arange(a, min(done, a + JOINING))
            links[own] = _spread(vectors, own, *nearest_of_all(vectors[:done], vectors[own], BUILD_BEAM, own))
        while done < size:
            own = np.arange(done, min(size, 2 * done, done + JOINING))
            entries = descend(Graph(vectors, layers), vectors[own])
            nodes, scores = beam_search(vectors, links[:done], vectors[own], entries, BUILD_BEAM)
            beside, near = nearest_of_all(vectors[own], vectors[own], BUILD_BEAM // 2, own - done)
            nodes = np.concatenate([nodes, np.where(beside >= 0, beside + done, -1)], axis=1)
            scores = np.concatenate([scores, near], axis=1)
            best = _top(scores, BUILD_BEAM)
            links[own] = _spread(vectors, own, np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1))
            _link_back(vectors, links, own)
            done += len(own)
        layers.insert(0, links)
    return Graph(vectors, layers)


def descend(graph: Graph, queries: np.ndarray) -> np.ndarray:
    """Entries for the layer below the graph's lowest."""
    top = len(graph.layers[-1])
    entries = nearest_of_all(graph.vectors[:top], queries, 4)[0]
    for links in reversed(graph.layers[:-1]):
        entries = beam_search(graph.vectors, links, queries, entries, 8)[0][:, :4]
    return np.maximum(entries, 0)


def search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, scores) of the nearest nodes found for each query, best first."""
    if len(graph.layers) == 1:
        return nearest_of_all(graph.vectors, queries, beam)
    entries = descend(Graph(graph.vectors, graph.layers[1:]), queries)
    return beam_search(graph.vectors, graph.layers[0], queries, entries, beam)
