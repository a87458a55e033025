"""Verify a full copy of a dataset against its manifest.

An inclusion proof shows that one row belongs under a Merkle root. It cannot detect rows added to the copy, or rows
deleted from both the copy and the manifest. The manifest is therefore verified against the root first, and the
copy's leaves are then reconciled with the manifest's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.llm.manifest import build_manifest
from seatledger.llm.time_forward import TreeShape
from seatledger.operators.relational import aggregate, union_by_name

_STATUS_EXPR = """CASE
    WHEN n_intact = n_listed AND n_intact = n_received THEN 'intact'
    WHEN n_intact = n_listed THEN 'added'
    WHEN n_intact = n_received THEN 'missing'
    ELSE 'altered' END"""


def matches_merkle_root(
    entries: DataFrame, root: str | None, shape: TreeShape = TreeShape()
) -> bool:
    """Return whether the root recomputed from the entries' leaves equals ``root``, ignoring stored roots and proofs.

    Returns False if any entry has a null leaf. The root of an empty table is None.
    """
    return (
        build_manifest(
            entries.selectExpr("doc_id", "source", "coalesce(leaf, '-') AS leaf"), shape
        ).root
        == root
    )


def compare_copy_to_manifest(entries: DataFrame, copy_leaves: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` in the manifest or the copy, with its ``status`` and a ``verified`` flag.

    ``n_listed`` and ``n_received`` count the id's rows on each side, and ``n_intact`` those matched one-to-one by
    leaf. The id is ``intact``, and therefore verified, if all rows match. Otherwise it is ``added`` if only the copy
    has unmatched rows, ``missing`` if only the manifest does, and ``altered`` if both do. Duplicate rows are counted
    individually, and null ids form one group. Other columns are ignored, and two empty inputs produce no rows.
    """
    combined = union_by_name(
        *(
            df.selectExpr("doc_id", "leaf", f"{side} AS side")
            for side, df in enumerate((entries, copy_leaves))
        )
    )
    leaf_counts = aggregate(
        combined,
        ["doc_id", "leaf"],
        "count_if(side = 0) AS listed",
        "count_if(side = 1) AS received",
    )
    count_exprs = (
        "sum(listed) AS n_listed",
        "sum(received) AS n_received",
        "sum(least(listed, received)) AS n_intact",
    )
    statuses = aggregate(leaf_counts, ["doc_id"], *count_exprs).selectExpr(
        "*", f"{_STATUS_EXPR} AS status"
    )
    return statuses.selectExpr("*", "status = 'intact' AS verified")
