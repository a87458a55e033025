"""Pure Python reference implementation of the Merkle manifest, built one tree level at a time."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256


def compute_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = (row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return compute_digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof path: its left and right siblings at every level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % fan_out
            path.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fan_out]),
                )
            )
        nodes = [
            compute_digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], paths


def audited(
    rows: list[dict], copied_rows: list[dict], fan_out: int = 3
) -> dict[int, tuple]:
    """Map each doc_id to (leaf, subroot, root, siblings digest, root recomputed from the copy, whether roots match)."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        by_source[row["source"]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree([leaf(row) for row in by_source[source]], fan_out)
        for source in sources
    ]
    root, subroot_paths = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    copied_leaves = {row["doc_id"]: leaf(row) for row in copied_rows}
    result = {}
    for source, (subroot, paths), subroot_path in zip(sources, subtrees, subroot_paths):
        for row, path in zip(by_source[source], paths):
            computed_hash = copied_leaves[row["doc_id"]]
            for left, right in path + subroot_path:
                computed_hash = compute_digest(left, computed_hash, right)
            siblings_digest = compute_digest(
                *(left + right for left, right in path + subroot_path)
            )
            result[row["doc_id"]] = (
                leaf(row),
                subroot,
                root,
                siblings_digest,
                computed_hash,
                computed_hash == root,
            )
    return result
