"""Brute-force reference implementations shared by multiple test modules."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import combinations

from tests.llm.made_up import reference_split_words

_ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = (
    ("assign", re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def reference_jaccard_groups(
    rows: Iterable[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Compare all document pairs and return (document ID, shingle count, component ID) tuples."""
    shingles = {}
    for doc_id, text in rows:
        words = reference_split_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        return 100 * (overlap := len(left & right)) >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    roots = reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(shingles[pair[0]], shingles[pair[1]])
        ),
    )
    return sorted((doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles)


def reference_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each base rule match, sorted by start offset and then rule order."""
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
