"""A directed proximity graph over one shard of vectors, built by greedy search and robust pruning.

The method is from Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search
on a Single Node" (NeurIPS 2019). Searches run in batches so they can be vectorized with numpy.
Node lists are stored as matrix rows, padded with -1.
"""

from dataclasses import dataclass

import numpy as np

from loanflow.errors import ConfigurationError
from loanflow.llm.core.arrays import index_in_run

NO_NODE = -1

_NUM_ENTRY_POINTS = 16
_BATCH_SIZE = 256
# Beam slots pack `distance << 32 | node << 1 | expanded`; positive floats sort by bit pattern.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Maximum out-degree, construction beam width and pruning relaxation factor (alpha)."""

    degree: int = 40
    beam: int = 64
    relaxation: float = 1.2

    def __post_init__(self):
        if min(self.degree, self.beam, self.relaxation) < 1:
            raise ConfigurationError(
                f"degree, beam and relaxation must be at least 1: {self}"
            )


def build_graph(
    points: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return adjacency lists for distinct float32 points, and entry points reaching every node."""
    order = np.random.default_rng(0).permutation(len(points))
    # Spare capacity lets a node accumulate edges before it needs pruning again.
    edges = np.full((len(points), config.degree * 3 // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = order[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
        candidates = beam_search(
            points,
            edges,
            order[: min(num_inserted, _NUM_ENTRY_POINTS)],
            points[new_nodes],
            config.beam,
        )
        edges[new_nodes, : config.degree] = robust_prune(
            points, new_nodes, candidates, config
        )
        _add_reverse_edges(points, edges, new_nodes, config)
        num_inserted += len(new_nodes)
    overfull = np.flatnonzero((edges != NO_NODE).sum(axis=1) > config.degree)
    edges[overfull, : config.degree] = robust_prune(
        points, overfull, edges[overfull], config
    )
    edges = edges[:, : config.degree]
    return edges, _entries(edges, order[:_NUM_ENTRY_POINTS])


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return each query's ``width`` nearest visited nodes, using greedy best-first search."""
    beam = np.full((len(queries), width), _EMPTY_SLOT)
    # The extra last column is a sentinel for NO_NODE (-1).
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        query = np.repeat(active, is_new.sum(axis=1))
        node = candidates[is_new].astype(np.int64)
        visited[query, node] = True
        distance = _squared_norms(
            points.take(node, axis=0) - queries.take(query, axis=0)
        )
        slots = np.full(candidates.shape, _EMPTY_SLOT)
        slots[is_new] = distance.view(np.int32).astype(np.int64) << 32 | node << 1
        best = np.sort(np.hstack([beam[active], slots]), axis=1)[:, :width]
        beam[active] = best

        is_unexpanded = best & 1 == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = is_unexpanded.argmax(axis=1)[has_unexpanded]
        beam[active, nearest] |= 1
        candidates = edges[_unpack_node_ids(beam[active, nearest])]
    return np.where(beam == _EMPTY_SLOT, NO_NODE, _unpack_node_ids(beam))


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select up to ``degree`` directionally diverse neighbours from each node's candidates.

    Candidates are visited nearest first, and skipped if a selected neighbour is closer to them than
    the node is, by a given factor. A strict pass selects the long-range edges that a dense cluster
    would otherwise displace. A relaxed pass fills the remaining slots.
    """
    neighbours = np.full((len(nodes), config.degree), NO_NODE, np.int32)
    sizes = (candidates != NO_NODE).sum(axis=1)
    by_size = np.argsort(sizes)
    for start in range(0, len(nodes), _BATCH_SIZE):
        rows = by_size[start : start + _BATCH_SIZE]
        pruned = _prune_batch(
            points, nodes[rows], candidates[rows, : sizes[rows].max()], config
        )
        neighbours[rows, : pruned.shape[1]] = pruned
    return neighbours


def _prune_batch(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    rows = np.arange(len(nodes))[:, None]
    deltas = points[candidates] - points[nodes, None]
    sq_dists = _squared_norms(deltas)
    order = np.argsort(np.where(candidates == NO_NODE, np.inf, sq_dists), axis=1)
    candidates = candidates[rows, order]
    deltas = deltas[rows, order]
    sq_dists = sq_dists[rows, order]
    pairwise_sq_dists = (
        sq_dists[:, :, None]
        + sq_dists[:, None, :]
        - 2 * deltas @ deltas.transpose(0, 2, 1)
    )

    is_selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), config.degree)
    for alpha in (1.0, config.relaxation):
        occludes = pairwise_sq_dists <= (sq_dists / alpha**2)[:, None, :]
        is_excluded = (candidates == NO_NODE) | is_selected
        for rank in range(candidates.shape[1]):
            should_select = ~is_excluded[:, rank] & (free_slots > 0)
            free_slots -= should_select
            is_selected[:, rank] |= should_select
            is_excluded |= occludes[:, rank] & is_selected[:, rank, None]
    selected_idx = np.argsort(~is_selected, axis=1, kind="stable")[:, : config.degree]
    return np.where(is_selected, candidates, NO_NODE)[rows, selected_idx]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add reverse edges for the new nodes in place, pruning any node that exceeds its capacity."""
    rows, columns = np.nonzero(edges[new_nodes] != NO_NODE)
    targets = edges[new_nodes[rows], columns]
    order = np.argsort(targets, kind="stable")
    nodes, node_idx = np.unique(targets[order], return_inverse=True)
    slots = (edges[nodes] != NO_NODE).sum(axis=1)[node_idx] + index_in_run(node_idx)

    capacity = edges.shape[1]
    extended = np.full((len(nodes), max(slots.max(), capacity) + 1), NO_NODE, np.int32)
    extended[:, :capacity] = edges[nodes]
    extended[node_idx, slots] = new_nodes[rows[order]]
    overfull = np.flatnonzero(extended[:, capacity] != NO_NODE)
    pruned = robust_prune(points, nodes[overfull], extended[overfull], config)
    extended[overfull] = NO_NODE
    extended[overfull, : config.degree] = pruned
    edges[nodes] = extended[:, :capacity]


def _entries(edges: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Extend the seed entry points until every node is reachable."""
    entry_points, frontier = seeds.tolist(), seeds
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_NODE] = True
    while not visited.all():
        if not len(frontier):
            entry_points.append(int(visited.argmin()))
            frontier = np.array(entry_points[-1:])
        visited[frontier] = True
        neighbours = edges[frontier].ravel()
        frontier = np.unique(neighbours[~visited[neighbours]])
    return np.array(entry_points, np.int32)


def _unpack_node_ids(slots: np.ndarray) -> np.ndarray:
    return (slots & 0xFFFFFFFF) >> 1


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
