"""Hierarchical navigable small-world (HNSW) index over unit vectors (Malkov and Yashunin, 2018).

Vectors must be in random order, since each layer contains a prefix of the layer below. A layer is
a flat adjacency array with one row of neighbours per node, padded with -1. Node 0 is the entry point.
Searches and insertions are batched so that each array operation is vectorized across the batch.
"""

import numpy as np

_BATCH_SIZE = 256

# A beam entry packs the distance bits, node ID and expanded flag into one sortable integer.
_NO_ENTRY = np.iinfo(np.int64).max


def build_graph(vectors: np.ndarray, links: int, beam_width: int) -> list[np.ndarray]:
    """Build the layers, returned bottom first. The maximum degree is `links`, doubled in the bottom layer."""
    layers = [np.full((len(vectors), 2 * links), -1, np.int32)]
    while len(layers[-1]) > links:
        layers.append(np.full((len(layers[-1]) // links, links), -1, np.int32))
    for start in range(0, len(vectors), _BATCH_SIZE):
        batch = vectors[start : start + _BATCH_SIZE]
        entry_points = np.zeros(len(batch), np.int64)
        for layer in reversed(layers):
            nodes = np.arange(start, min(start + len(batch), len(layer)))
            nearest = np.empty((len(batch), 0), np.int64)
            if start:
                nearest = _search_layer(
                    vectors, layer, batch, entry_points, beam_width if len(nodes) else 1
                )
                entry_points = nearest[:, 0]
            if len(nodes):
                candidates = np.hstack(
                    [
                        nearest[: len(nodes)],
                        _nearest_earlier_in_batch(vectors, nodes, links),
                    ]
                )
                _connect(
                    vectors,
                    layer,
                    nodes,
                    _select_diverse_neighbours(vectors, nodes, candidates, links),
                )
    return layers


def search_graph(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return `beam_width` approximate nearest neighbours per query, nearest first and padded with -1."""
    nearest = np.zeros((len(queries), 1), np.int64)
    for layer in reversed(layers):
        nearest = _search_layer(
            vectors,
            layer,
            queries,
            nearest[:, 0],
            beam_width if layer is layers[0] else 1,
        )
    return nearest


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run best-first search, expanding each beam's nearest unexpanded node until none remain."""
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = visited[active, entry_points] = True
    beams = np.full((len(queries), beam_width), _NO_ENTRY)
    beams[:, 0] = _beam_entries(vectors, entry_points, queries)
    while len(active):
        beam = np.hstack(
            [beams[active], np.full((len(active), layer.shape[1]), _NO_ENTRY)]
        )
        nearest = np.arange(len(active)), (beam & 1).argmin(axis=1)
        neighbours = layer[(beam[nearest] & 0xFFFFFFFF) >> 1]
        beam[nearest] |= 1
        rows, columns = np.nonzero(~visited[active[:, None], neighbours])
        unvisited = neighbours[rows, columns]
        visited[active[rows], unvisited] = True
        beam[rows, beam_width + columns] = _beam_entries(
            vectors, unvisited, queries.take(active[rows], axis=0)
        )
        beam.sort(axis=1)
        beams[active] = beam = beam[:, :beam_width]
        active = active[np.bitwise_and.reduce(beam, axis=1) & 1 == 0]
    return np.where(beams == _NO_ENTRY, -1, (beams & 0xFFFFFFFF) >> 1)


def _beam_entries(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Pack beam entries using squared L2 distance, since float32 dot products cannot separate near-duplicates."""
    deltas = vectors.take(nodes, axis=0)
    deltas -= queries
    return (
        np.einsum("ij,ij->i", deltas, deltas).view(np.int32).astype(np.int64) << 32
        | nodes << 1
    )


def _nearest_earlier_in_batch(
    vectors: np.ndarray, nodes: np.ndarray, k: int
) -> np.ndarray:
    """Find each node's `k` nearest earlier nodes in the batch by brute force, as they are not in the graph yet."""
    similarity = np.where(
        nodes < nodes[:, None], vectors[nodes] @ vectors[nodes].T, -np.inf
    )
    nearest = nodes[np.argsort(-similarity, axis=1, kind="stable")[:, :k]]
    return np.where(nearest < nodes[:, None], nearest, -1)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select neighbours nearest first, pruning candidates closer to a selected neighbour than to the node."""
    deltas = vectors[candidates] - vectors[nodes, None]
    distances = np.where(
        candidates >= 0, np.einsum("ijk,ijk->ij", deltas, deltas), np.inf
    )
    selected = np.full((len(nodes), k), -1)
    rows = np.arange(len(nodes))
    for slot in range(k):
        best = rows, distances.argmin(axis=1)
        selected[:, slot] = np.where(np.isfinite(distances[best]), candidates[best], -1)
        pruned = (
            2 * (deltas @ deltas[best][:, :, None])[:, :, 0] > distances[best][:, None]
        )
        distances[pruned] = distances[best] = np.inf
    return selected


def _connect(
    vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
) -> None:
    """Add bidirectional edges for new nodes, reselecting from old and new edges where the maximum degree is exceeded."""
    max_degree = layer.shape[1]
    layer[nodes, : neighbours.shape[1]] = neighbours
    rows, columns = np.nonzero(neighbours >= 0)
    order = neighbours[rows, columns].argsort(kind="stable")
    targets, starts, counts = np.unique(
        neighbours[rows, columns][order], return_index=True, return_counts=True
    )
    degrees = np.count_nonzero(layer[targets] >= 0, axis=1)
    candidates = np.hstack(
        [layer[targets], np.full((len(targets), counts.max(initial=0)), -1)]
    )
    slots = np.arange(len(order)) + np.repeat(degrees - starts, counts)
    candidates[np.repeat(np.arange(len(targets)), counts), slots] = nodes[rows[order]]
    layer[targets] = candidates[:, :max_degree]
    overflowing = np.flatnonzero(degrees + counts > max_degree)
    for start in range(0, len(overflowing), _BATCH_SIZE):
        batch = overflowing[start : start + _BATCH_SIZE]
        layer[targets[batch]] = _select_diverse_neighbours(
            vectors, targets[batch], candidates[batch], max_degree
        )
