"""Strongly connected components and reachability for a subgraph that is known to fit in one task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_cyclic_vertices(edges: pa.Table, scope_cols: Sequence[str]) -> pa.Table:
    """Return each ``vertex`` in a strongly connected component of size two or more, with its smallest vertex as ``root``."""
    key_cols = [*scope_cols, "vertex"]
    endpoints = pa.concat_tables(
        edges.select([*scope_cols, endpoint]).rename_columns(key_cols)
        for endpoint in ("src", "dst")
    )
    # Assign dense vertex ids in key order, adding one key column at a time.
    vertex_ids = np.zeros(len(endpoints), np.int64)
    for column in endpoints.columns:
        rank = (
            pc.rank(column.combine_chunks(), tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        _, first_rows, vertex_ids = np.unique(
            vertex_ids * (len(endpoints) + 1) + rank,
            return_index=True,
            return_inverse=True,
        )
    root = strongly_connected_components(
        vertex_ids[: len(edges)], vertex_ids[len(edges) :], len(first_rows)
    )
    vertices = endpoints.take(first_rows)
    return vertices.append_column("root", vertices["vertex"].take(root)).filter(
        np.bincount(root)[root] > 1
    )


def reached_vertices(arcs: pa.Table) -> pa.Table:
    """Return one row, without ``sender``, for each ``vertex`` reachable from the seed rows (those with a null sender)."""
    vertices = pc.unique(arcs["vertex"])
    sources, targets = (
        pc.index_in(arcs[endpoint], vertices).fill_null(-1).to_numpy()
        for endpoint in ("sender", "vertex")
    )
    by_source = np.argsort(sources, kind="stable")
    neighbours = targets[by_source].tolist()
    offsets = np.searchsorted(sources[by_source], np.arange(len(vertices) + 1)).tolist()
    stack = targets[arcs["sender"].is_null().to_numpy()].tolist()
    incoming_arcs = {}
    while stack:
        vertex = stack.pop()
        for arc in range(offsets[vertex], offsets[vertex + 1]):
            if neighbours[arc] not in incoming_arcs:
                incoming_arcs[neighbours[arc]] = arc
                stack.append(neighbours[arc])
    return arcs.drop_columns("sender").take(
        by_source[np.fromiter(incoming_arcs.values(), np.int64)]
    )


def strongly_connected_components(
    sources: np.ndarray, targets: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Label vertices ``0 .. n_vertices - 1`` with the smallest vertex of their component.

    Uses the path-based algorithm (Gabow, 2000), with an explicit stack to handle long cycles.
    """
    by_source = np.argsort(sources, kind="stable")
    neighbours = targets[by_source].tolist()
    offsets = np.searchsorted(sources[by_source], np.arange(n_vertices + 1)).tolist()
    cursor = offsets[:-1]
    label = [-1] * n_vertices
    stack_index = [-1] * n_vertices
    unassigned, roots = [], []

    for start in range(n_vertices):
        path = [start] if stack_index[start] < 0 else []
        while path:
            vertex = path[-1]
            if stack_index[vertex] < 0:
                stack_index[vertex] = len(unassigned)
                roots.append(len(unassigned))
                unassigned.append(vertex)
            if cursor[vertex] < offsets[vertex + 1]:
                neighbour = neighbours[cursor[vertex]]
                cursor[vertex] += 1
                if stack_index[neighbour] < 0:
                    path.append(neighbour)
                elif label[neighbour] < 0:
                    while roots[-1] > stack_index[neighbour]:
                        roots.pop()
                continue
            path.pop()
            if roots[-1] == stack_index[vertex]:
                members = unassigned[roots.pop() :]
                del unassigned[stack_index[vertex] :]
                smallest = min(members)
                for member in members:
                    label[member] = smallest
    return np.array(label, np.int64)
