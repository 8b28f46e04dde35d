"""Brute-force reference implementation of connected components."""


def expected_component_ids(n_rows, edges):
    """Return, for each row, the smallest row index in its connected component."""
    component_ids = list(range(n_rows))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids
