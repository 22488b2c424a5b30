"""A robust-pruned directed graph index over one shard's vectors (Subramanya et al., 2019), for use inside tasks.

Points lie on the unit sphere, where maximum inner product is equivalent to minimum distance. A graph is an
adjacency array with one row of out-edges per point, padded with `NO_EDGE`. Searches are batched and run in lockstep.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm import ragged

NO_EDGE = -1
BATCH_SIZE = 256

# The first points inserted serve as entry points. Every search starts from the best-scoring of them.
_NUM_ENTRY_POINTS = 128

# A beam entry packs the score, the point id and a trailing "expanded" bit into one int64 that sorts best first.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Attributes:
        degree: Maximum out-degree of a point.
        beam: Beam width of the search for candidate neighbours.
        relaxation: A candidate is pruned if a selected neighbour is this many times closer to it than the point is.
    """

    degree: int = 32
    beam: int = 64
    relaxation: float = 1.2


def project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors uniformly and append a coordinate that gives each unit norm. Queries use 0 for it."""
    vectors = vectors / np.abs(vectors).max()
    squared_norms = np.square(vectors).sum(axis=1)
    return (
        np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
        / np.sqrt(squared_norms.max())
    ).astype(np.float32)


def project_queries(vectors: np.ndarray) -> np.ndarray:
    """Project queries into the space of `project_to_unit_sphere`, preserving their inner product rankings."""
    return np.pad(
        vectors / np.abs(vectors).max(axis=1, keepdims=True), [(0, 0), (0, 1)]
    ).astype(np.float32)


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the graph by inserting points in batches that are small relative to it. Points should be in random order."""
    graph = np.full((len(points), 2 * config.degree), NO_EDGE, np.int32)

    def prune_edges(nodes: np.ndarray) -> None:
        for start in range(0, len(nodes), BATCH_SIZE):
            batch = nodes[start : start + BATCH_SIZE]
            graph[batch, : config.degree] = _robust_prune(
                points, batch, graph[batch], config
            )
            graph[batch, config.degree :] = NO_EDGE

    num_inserted = 1
    while num_inserted < len(points):
        nodes = np.arange(
            num_inserted,
            min(len(points), num_inserted + min(BATCH_SIZE, 1 + num_inserted // 4)),
        )
        _, visited = beam_search(
            points[:num_inserted], graph, points[nodes], config.beam
        )
        graph[nodes, : config.degree] = _robust_prune(points, nodes, visited, config)
        targets = _add_reverse_edges(graph, nodes)
        # Let adjacency lists exceed the maximum degree by 50% so that they rarely need to be pruned again.
        prune_edges(targets[graph[targets, config.degree * 3 // 2] != NO_EDGE])
        num_inserted += len(nodes)
    prune_edges(np.flatnonzero(graph[:, config.degree] != NO_EDGE))
    return graph[:, : config.degree]


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, return the top ``width`` points found, best first, and all points that were expanded."""
    num_entry_points = min(len(points), max(width, _NUM_ENTRY_POINTS))
    beams = np.sort(
        _pack_beam_entries(
            queries @ points[:num_entry_points].T, np.arange(num_entry_points)
        ),
        axis=1,
    )[:, :width]
    # The extra last column is a sentinel, indexed by NO_EDGE (-1).
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, :num_entry_points] = seen[:, NO_EDGE] = True

    visited = []
    while len(active := np.flatnonzero(~(beams & 1).all(axis=1))):
        best_unexpanded = (beams[active] & 1).argmin(axis=1)
        beams[active, best_unexpanded] |= 1
        visited.append(np.full(len(queries), NO_EDGE))
        visited[-1][active] = expanded = _unpack_point_ids(
            beams[active, best_unexpanded]
        )

        neighbours = graph[expanded]
        row, slot = np.nonzero(~seen[active[:, None], neighbours])
        query_ids = active[row]
        point_ids = neighbours[row, slot]
        seen[query_ids, point_ids] = True
        candidates = np.full(neighbours.shape, _EMPTY_ENTRY)
        scores = np.einsum(
            "ij,ij->i", points.take(point_ids, axis=0), queries.take(query_ids, axis=0)
        )
        candidates[row, slot] = _pack_beam_entries(scores, point_ids)
        beams[active] = np.sort(np.hstack([beams[active], candidates]), axis=1)[
            :, : beams.shape[1]
        ]
    return _unpack_point_ids(beams), np.column_stack(visited)


def _pack_beam_entries(scores: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | point_ids << 1


def _unpack_point_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select the nearest candidates that are not occluded by an already selected neighbour.

    The strict pass runs first, so that long-range edges are retained before the relaxed pass fills the list.
    """
    candidate_vectors = points[candidates]
    distance = np.where(
        candidates == NO_EDGE,
        np.inf,
        1 - np.einsum("ijk,ik->ij", candidate_vectors, points[nodes]),
    )
    pairwise_similarity = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
    )
    distance_to_selected = np.full(distance.shape, np.inf, np.float32)
    selected = np.full((len(nodes), config.degree), NO_EDGE)
    num_selected = np.zeros(len(nodes), np.int64)
    for factor in (1.0, config.relaxation**2):
        active = np.flatnonzero(num_selected < config.degree)
        while len(active):
            eligible_distance = np.where(
                factor * distance_to_selected[active] > distance[active],
                distance[active],
                np.inf,
            )
            has_eligible = eligible_distance.min(axis=1) < np.inf
            active = active[has_eligible]
            nearest = eligible_distance.argmin(axis=1)[has_eligible]
            selected[active, num_selected[active]] = candidates[active, nearest]
            num_selected[active] += 1
            distance[active, nearest] = np.inf
            distance_to_selected[active] = np.minimum(
                distance_to_selected[active], 1 - pairwise_similarity[active, nearest]
            )
            active = active[num_selected[active] < config.degree]
    return selected


def _add_reverse_edges(graph: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Add an edge back to each new node from its neighbours, where capacity allows, and return those neighbours."""
    row, slot = np.nonzero(graph[nodes] != NO_EDGE)
    order = np.lexsort([slot, graph[nodes[row], slot]])
    source = nodes[row[order]]
    target = graph[nodes[row[order]], slot[order]]
    target_bounds = ragged.group_bounds(target)
    unique_targets = target[target_bounds[:-1]]
    free_slots = ragged.expand_runs(
        (graph[unique_targets] != NO_EDGE).sum(axis=1), np.diff(target_bounds)
    )
    has_capacity = free_slots < graph.shape[1]
    graph[target[has_capacity], free_slots[has_capacity]] = source[has_capacity]
    return unique_targets
