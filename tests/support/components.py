"""Brute-force connected components, represented as node sets so comparisons do not depend on labels."""

from collections import defaultdict
from collections.abc import Iterable


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    components = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, components.values()))


def group_nodes_by_label(node_labels: Iterable[tuple]) -> set[frozenset]:
    """Group (node, label) pairs into one set of nodes per label."""
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))
