"""Navigable small-world graphs over the vectors of one shard, as flat arrays of neighbour numbers.

Nodes are numbered by falling level, so each layer of the hierarchy holds the first
nodes, and its links are one array with a row per node. Nodes enter the graph in
batches that are searched together; a batch is never larger than the graph so far.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BATCH = 256


class Graph(NamedTuple):
    """Vectors by node, and per layer, lowest first, the neighbours of its nodes; -1 marks a free place."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _squared(vectors: np.ndarray, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distance of each node to the point in the same place."""
    gaps = vectors[nodes] - points
    return np.einsum("...d,...d->...", gaps, gaps)


def _nearest_first(nodes: np.ndarray, gaps: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(gaps, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(gaps, order, 1)


def _search_layer(
    vectors: np.ndarray, links: np.ndarray, points: np.ndarray, entries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per point, up to ``width`` nodes near it with their squared distances, nearest first.

    A beam starts at the point's ``entries`` and follows the links of its nearest node
    that has not been visited, until it has visited all it holds.
    """
    count, given = entries.shape
    every = np.arange(count)
    nodes = np.full((count, max(width, given)), -1)
    gaps = np.full(nodes.shape, np.inf)
    visited = np.zeros(nodes.shape, bool)
    seen = np.zeros((count, len(links)), bool)
    row, place = np.nonzero(entries >= 0)
    start = entries[row, place]
    nodes[row, place], gaps[row, place], seen[row, start] = start, _squared(vectors, start, points[row]), True
    while True:
        waiting = np.where(visited, np.inf, gaps)
        best = waiting.argmin(1)
        active = np.flatnonzero(np.isfinite(waiting[every, best]))
        if not len(active):
            nodes, gaps = _nearest_first(nodes, gaps, width)
            return nodes, gaps
        best = best[active]
        visited[active, best] = True
        near = links[nodes[active, best]]
        row, place = np.nonzero((near >= 0) & ~seen[active[:, None], near])
        found = near[row, place]
        seen[active[row], found] = True
        new_gaps = np.full(near.shape, np.inf)
        new_gaps[row, place] = _squared(vectors, found, points[active[row]])
        all_gaps = np.concatenate([gaps[active], new_gaps], axis=1)
        order = np.argsort(all_gaps, axis=1)[:, : nodes.shape[1]]
        gaps[active] = np.take_along_axis(all_gaps, order, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], near], axis=1), order, 1)
        known = np.concatenate([visited[active], np.zeros(near.shape, bool)], axis=1)
        visited[active] = np.take_along_axis(known, order, 1)


def _spread(vectors: np.ndarray, nodes: np.ndarray, gaps: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` neighbours per row: each nearer to the row's centre than to all chosen before it."""
    every = np.arange(len(nodes))
    own = vectors[nodes]
    norms = np.einsum("ncd,ncd->nc", own, own)
    left = gaps.copy()
    chosen = np.full((len(nodes), most), -1)
    for place in range(most):
        best = left.argmin(1)
        some = np.isfinite(left[every, best])
        if not some.any():
            break
        chosen[some, place] = nodes[every, best][some]
        between = norms + norms[every, best][:, None] - 2 * np.einsum("ncd,nd->nc", own, own[every, best])
        left[between < gaps] = np.inf
        left[every, best] = np.inf
    return chosen


def _link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray, chosen: np.ndarray) -> None:
    """Let the chosen neighbours of the ``batch`` link to it as well; rows that overflow choose anew."""
    row, place = np.nonzero(chosen >= 0)
    new, target = batch[row], chosen[row, place]
    strange = ~(links[target] == new[:, None]).any(1)
    new, target = new[strange], target[strange]
    if not len(new):
        return
    order = np.lexsort((_squared(vectors, new, vectors[target]), target))
    new, target = new[order], target[order]
    targets, first, own = np.unique(target, return_index=True, return_inverse=True)
    place = np.arange(len(new)) - first[own]
    room = links.shape[1]
    arriving = np.full((len(targets), room), -1)
    near = place < room
    arriving[own[near], place[near]] = new[near]
    nodes = np.concatenate([links[targets], arriving], axis=1)
    gaps = np.where(nodes >= 0, _squared(vectors, nodes, vectors[targets][:, None]), np.inf)
    nodes, gaps = _nearest_first(nodes, gaps, 2 * room)
    links[targets] = nodes[:, :room]
    full = nodes[:, room] >= 0
    links[targets[full]] = _spread(vectors, nodes[full], gaps[full], room)


def build_graph(vectors: np.ndarray, links: int, width: int) -> tuple[Graph, np.ndarray]:
    """The graph over different ``vectors``, and the row of ``vectors`` that each node came from.

    A node has up to ``links`` neighbours, twice as many in the lowest layer, chosen
    from the ``width`` nearest that a search finds. Equal input gives an equal graph.
    """
    levels = np.floor(np.random.default_rng(len(vectors)).exponential(1 / np.log(links), len(vectors))).astype(int)
    origin = np.argsort(-levels, kind="stable")
    vectors, levels = vectors[origin], levels[origin]
    sizes = [int(np.searchsorted(-levels, -level, side="right")) for level in range(levels[0] + 1)]
    layers = [np.full((size, links if level else 2 * links), -1, np.int32) for level, size in enumerate(sizes)]
    done = 1
    while done < len(vectors):
        level = levels[done]
        batch = np.arange(done, min(done + min(done, BATCH), sizes[level]))
        points = vectors[batch]
        inside = ((points[:, None] - points) ** 2).sum(-1)
        np.fill_diagonal(inside, np.inf)
        mates, mate_gaps = _nearest_first(np.broadcast_to(batch, inside.shape), inside, links)
        entries = np.zeros((len(batch), 1), int)
        for own in range(len(layers) - 1, -1, -1):
            entries, gaps = _search_layer(vectors, layers[own], points, entries, width if own <= level else 1)
            if own <= level:
                nodes, gaps = np.concatenate([entries, mates], axis=1), np.concatenate([gaps, mate_gaps], axis=1)
                layers[own][batch, :links] = _spread(vectors, nodes, gaps, links)
                _link_back(vectors, layers[own], batch, layers[own][batch])
        done += len(batch)
    return Graph(vectors, layers), origin


def search_graph(graph: Graph, points: np.ndarray, most: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per point, up to ``most`` nearest nodes that a beam of ``width`` finds, with squared distances; -1 where none."""
    nodes, gaps = [np.zeros((0, most), int)], [np.zeros((0, most))]
    for first in range(0, len(points), BATCH):
        own = points[first : first + BATCH]
        found = np.zeros((len(own), 1), int)
        for layer in graph.layers[:0:-1]:
            found, _ = _search_layer(graph.vectors, layer, own, found, 1)
        found, apart = _search_layer(graph.vectors, graph.layers[0], own, found, max(width, most))
        nodes.append(found[:, :most])
        gaps.append(apart[:, :most])
    return np.concatenate(nodes), np.concatenate(gaps)
