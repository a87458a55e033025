"""Greedy circle selection within one tile, using a lazily updated priority queue over region weights."""

from __future__ import annotations

from bisect import bisect_right
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHOICES_SCHEMA = "region string, centre long, move long"

_MAX_BID = np.iinfo(np.int64).max


class _DisjointRegions:
    """A tile's nested regions, split into disjoint parts: each region minus its subregions.

    When sorted by name, a region is followed by its subregions, so its parts form a contiguous index range.
    """

    def __init__(self, links: pa.Table):
        names = pc.unique(links["region"]).sort()
        self.of_link = pc.index_in(links["region"], names).to_numpy()
        self.weight, self.rival_weight, self.rival_turn = np.zeros(
            (3, len(names)), np.int64
        )
        for column in ("weight", "rival_weight", "rival_turn"):
            getattr(self, column)[self.of_link] = links[column].to_numpy()

        self._names = names.to_pylist()
        self._parent = []
        self._end = np.full(len(names), len(names))
        parent = None
        for index, name in enumerate(self._names):
            while parent is not None and not name.startswith(self._names[parent]):
                self._end[parent], parent = index, self._parent[parent]
            if parent is not None:
                self.weight[parent] -= self.weight[index]
            self._parent.append(parent)
            parent = index

    def holding(self, address: str) -> int:
        """Return the index of the part that contains the point at ``address``."""
        part = bisect_right(self._names, address) - 1
        while not address.startswith(self._names[part]):
            part = self._parent[part]
        return part

    def left_of(self, links: slice) -> np.ndarray:
        """Return the indices of the uncovered parts of these links' regions."""
        starts = self.of_link[links]
        sizes = self._end[starts] - starts
        parts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )
        return parts[self.weight[parts] > 0]

    def outbid(self, parts: np.ndarray, weight: int, centre_id: int) -> bool:
        rival_weights = self.rival_weight[parts]
        return bool(
            np.any(
                (rival_weights > weight)
                | (rival_weights == weight) & (self.rival_turn[parts] < centre_id)
            )
        )


def choose_circles(links: pa.Table) -> pa.Table:
    """Return the regions of the circles this tile can safely select, with each ``centre``'s selection order as ``move``.

    A link connects a circle (its ``centre`` address and tie-breaking id, ``turn``) to a ``region`` with a ``weight``.
    ``rival_weight`` (0 if none) and ``rival_turn`` describe the best circle from another tile covering any point there.

    A circle's weight never increases, so queue entries can be updated lazily: the top circle's weight is recomputed,
    and it is the best candidate if unchanged. It is selected unless a circle from another tile outranks it. In that
    case its points are unresolved, so lower-priority circles are blocked from covering them too.
    """
    links = links.sort_by("turn")
    parts = _DisjointRegions(links)
    centre_ids, starts = np.unique(links["turn"].to_numpy(), return_index=True)
    weights = np.add.reduceat(links["weight"].to_numpy(), starts)
    centre_parts = map(parts.holding, links["centre"].take(starts).to_pylist())
    queue = list(
        zip(
            (-weights).tolist(),
            centre_ids.tolist(),
            centre_parts,
            map(slice, starts, [*starts[1:], len(links)]),
        )
    )
    heapify(queue)

    selection_order = np.zeros(len(links), np.int64)
    selected_count = 0
    while queue:
        neg_weight, centre_id, centre_part, link_slice = heappop(queue)
        if not parts.weight[centre_part]:
            continue
        uncovered = parts.left_of(link_slice)
        weight = int(parts.weight[uncovered].sum())
        if weight < -neg_weight:
            heappush(queue, (-weight, centre_id, centre_part, link_slice))
        elif parts.outbid(uncovered, weight, centre_id):
            parts.rival_weight[uncovered] = _MAX_BID
        else:
            selected_count += 1
            parts.weight[uncovered], selection_order[link_slice] = 0, selected_count
    return pa.table(
        {"region": links["region"], "centre": links["turn"], "move": selection_order}
    ).filter(selection_order > 0)
