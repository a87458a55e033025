"""Link similar members within groups of any size without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from seatledger.llm.tasks import prepare_tasks
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.runtime import materialize

# Takes member payloads and returns a function that flags which of ``others`` are similar to ``member``.
Comparer = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]
# Filters grouped members. Must retain every member that is similar to another member of its group.
CandidateFilter = Callable[[DataFrame], DataFrame]
# Fallback linker for grouped members. Its links must connect every similar pair, directly or transitively.
Detour = Callable[[DataFrame], DataFrame]

_BLOCK_MEMBERS = 1024
# Each block of loose members costs about two copies of its group. Above this many blocks, prefiltering is cheaper.
_FEW_LOOSE_BLOCKS = 4


def link_similar_members(
    members: DataFrame,
    comparer: Comparer,
    block_bytes: int,
    prefilter: CandidateFilter | None = None,
    detour: Detour | None = None,
) -> DataFrame:
    """Return links (``node``, ``peer``) with the same connected components as all similar pairs within the groups.

    ``members`` has ``group``, ``node``, a binary ``payload`` and ``centrality``. Each group is split into blocks
    of about ``block_bytes``, and its most central member, the leader, is replicated to every block. Each block
    yields a spanning forest. This resolves a group of near duplicates of any size in linear time, because all its
    members connect to the leader. Only loose members (those not connected to the leader) are then compared with
    every block of their group. In groups with many loose members, ``prefilter`` first removes members that cannot
    match any other. If given, the ``detour`` fallback instead handles every group whose loose members span more
    than one block.
    """
    prepare_tasks(members.sparkSession)
    leader_expr = "max((centrality, node)).node AS leader"
    group_stats = aggregate(
        members,
        ["group"],
        f"{_block_count_expr('true', block_bytes)} AS blocks",
        leader_expr,
    )
    large_groups = materialize(group_stats.filter("blocks > 1"), "crowds")
    members = members.join(large_groups, "group", "left")
    block_ids_expr = "if(node = leader, sequence(0, blocks - 1), array(coalesce(pmod(xxhash64(node), blocks), 0)))"
    links = _build_spanning_forests(
        members.selectExpr("*", f"explode({block_ids_expr}) AS tile"), comparer
    )
    if large_groups.isEmpty():
        return links.select("node", "peer")

    links = materialize(links, "block-links")
    large_group_members = members.filter("leader IS NOT NULL").join(
        links, ["group", "node"], "left"
    )
    large_group_members = large_group_members.selectExpr(
        "*", "NOT (node = leader OR peer <=> leader) AS is_loose"
    )
    links = links.select("node", "peer")
    if (
        detour is not None
        and not (
            costly_groups := _find_costly_groups(large_group_members, 1, block_bytes)
        ).isEmpty()
    ):
        links = links.unionByName(
            detour(large_group_members.join(costly_groups, "group", "left_semi"))
        )
        large_group_members = large_group_members.join(
            costly_groups, "group", "left_anti"
        )
    if prefilter is not None:
        large_group_members = _prefilter_costly_groups(
            large_group_members, prefilter, block_bytes
        )
    return links.unionByName(
        _link_across_blocks(large_group_members, comparer, block_bytes).select(
            "node", "peer"
        )
    )


def _block_count_expr(condition: str, block_bytes: int) -> str:
    row_bytes_expr = f"greatest(octet_length(payload), {block_bytes // _BLOCK_MEMBERS})"
    return f"least(ceil(sum(if({condition}, {row_bytes_expr}, 0)) / {block_bytes}), count_if({condition}))"


def _find_costly_groups(
    members: DataFrame, max_loose_blocks: int, block_bytes: int
) -> DataFrame:
    block_counts = aggregate(
        members, ["group"], f"{_block_count_expr('is_loose', block_bytes)} AS loose"
    )
    return materialize(
        block_counts.filter(f"loose > {max_loose_blocks}"), "costly-groups"
    )


def _prefilter_costly_groups(
    members: DataFrame, prefilter: CandidateFilter, block_bytes: int
) -> DataFrame:
    costly_groups = _find_costly_groups(members, _FEW_LOOSE_BLOCKS, block_bytes)
    if costly_groups.isEmpty():
        return members
    return members.join(costly_groups, "group", "left_anti").unionByName(
        prefilter(members.join(costly_groups, "group", "left_semi"))
    )


def _link_across_blocks(
    members: DataFrame, comparer: Comparer, block_bytes: int
) -> DataFrame:
    """Link loose members by comparing them with the rest of their group, one pair of blocks at a time."""
    loose_blocks_expr, linked_blocks_expr = (
        _block_count_expr(condition, block_bytes)
        for condition in ("is_loose", "NOT is_loose")
    )
    block_counts = aggregate(
        members,
        ["group"],
        f"{loose_blocks_expr} AS loose",
        f"{linked_blocks_expr} AS led",
    )
    # Loose blocks are numbered first, and each tile pairs one of them with a later block. A group left with
    # a single loose block after prefiltering still gets a tile.
    block_counts = block_counts.filter("loose > 0").withColumn(
        "led", expr("greatest(led, 2 - loose)")
    )
    with_blocks = join_skewed(members, block_counts, "group", "inner").selectExpr(
        "*",
        "if(is_loose, pmod(xxhash64(node), loose), loose + pmod(xxhash64(node), led)) AS block",
    )
    tiles = with_blocks.selectExpr(
        "*", "explode(sequence(0, if(is_loose, loose + led, loose) - 1)) AS other"
    )
    tiles = tiles.filter("other <> block").selectExpr(
        "*", "least(block, other) * (loose + led) + greatest(block, other) AS tile"
    )
    return _build_spanning_forests(tiles, comparer)


def _build_spanning_forests(tiles: DataFrame, comparer: Comparer) -> DataFrame:
    ordered = tiles.select(
        "group", "tile", "centrality", "node", "payload"
    ).repartition("group", "tile")
    ordered = ordered.sortWithinPartitions(
        "group", "tile", desc("centrality"), desc("node")
    )
    return ordered.drop("centrality").mapInArrow(
        partial(_link_tiles, comparer), "group long, node long, peer long"
    )


def _link_tiles(
    comparer: Comparer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_links() -> Iterator[tuple[int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (group, _), members in groupby(rows, itemgetter(0, 1)):
            _, _, nodes, payloads = zip(*members)
            for member, root in _find_components(len(nodes), comparer(list(payloads))):
                yield group, nodes[member], nodes[root]

    for chunk in batched(iter_links(), 10_000):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)],
            ["group", "node", "peer"],
        )


def _find_components(
    n_members: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Pair each non-root member with its component's root (first member). Visited members are not tested again."""
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = is_similar(frontier.pop(), unvisited)
            neighbours, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
            frontier += neighbours
            yield from ((member, root) for member in neighbours)
