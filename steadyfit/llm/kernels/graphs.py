"""Connected components of a graph that fits in one task."""

import numpy as np


def find_component_labels(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component.

    Repeatedly hooks each tree onto its smallest adjacent root and applies path compression, until
    no edge connects two different trees.
    """
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]
