"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016).

The algorithm processes suffix groups sequentially. This implementation vectorizes across many texts, so each step
is a few array operations.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import runs, spans


class _FinalizedGroups(NamedTuple):
    """One finalized group per text. The suffixes in a group share the same longest Lyndon prefix."""

    slots: np.ndarray
    members: np.ndarray
    # The group's first slot, plus the number of times the Lyndon prefix repeats after the member's own occurrence.
    tiers: np.ndarray
    # The suffix that follows those repetitions, which belongs to a lower group.
    remainders: np.ndarray


class _SuffixGroups:
    """A partition of suffixes into groups. Each covers a range of suffix array slots and uses the first as its id.

    Member lists are written once, in position order. Members promoted since then are filtered out on read.
    """

    def __init__(self, first_symbols: np.ndarray):
        n = len(first_symbols)
        self.of, self._end, self._list_start, self._list_length = np.empty(
            (4, n), np.int32
        )
        self.ending_at = np.empty(n + 1, np.int32)
        self._lists = np.empty(2 * n, np.int32)
        self._n_listed = 0
        suffixes = first_symbols.argsort(kind="stable")
        starts, sizes = runs(first_symbols[suffixes])
        self._open(starts, suffixes, starts, sizes)

    def _open(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        ends = groups + sizes
        self.of[suffixes] = groups.repeat(sizes)
        self._end[groups], self.ending_at[ends] = ends, groups
        self._list_start[groups], self._list_length[groups] = (
            starts + self._n_listed,
            sizes,
        )
        self._lists[self._n_listed : self._n_listed + len(suffixes)] = suffixes
        self._n_listed += len(suffixes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        lengths = self._list_length.take(groups)
        candidates = self._lists.take(spans(self._list_start.take(groups), lengths))
        return candidates[self.of.take(candidates) == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, n_repeats: np.ndarray) -> None:
        """Move suffixes into new groups in the highest slots of their old groups, ordered by ``n_repeats``."""
        keys = self.of.take(suffixes).astype(np.int64) << 32 | n_repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, n_promoted = runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self._end[old_groups] = ends = self._end[old_groups] - n_promoted
        is_nonempty = ends > old_groups
        self.ending_at[ends[is_nonempty]] = old_groups[is_nonempty]
        starts, sizes = runs(keys)
        self._open(spans(ends, n_promoted)[starts], suffixes[order], starts, sizes)


def _lyndon_groups(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[_FinalizedGroups]:
    """Finalize and yield each text's groups in descending order.

    Unprocessed suffixes form a doubly linked list by position, so a member's predecessor is its previous smaller
    suffix. That suffix extends its prefix with the members' Lyndon word and is promoted above the rest of its group.
    """
    sentinel = len(data)
    text_ids = np.arange(len(ends), dtype=np.min_scalar_type(len(ends) << 8))
    groups = _SuffixGroups(text_ids.repeat(ends - starts) << 8 | data)
    prev_links = np.arange(-1, sentinel, dtype=np.int32)
    next_links = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_links[starts] = next_links[ends - 1] = sentinel
    while len(ends):
        current_groups = groups.ending_at.take(ends)
        members = groups.members(current_groups)
        # Consecutive repetitions of the Lyndon word share the same previous smaller suffix.
        predecessors = prev_links.take(members)
        (bounds,) = np.concatenate(
            [[True], predecessors[1:] != members[:-1], [True]]
        ).nonzero()
        last_indices = bounds[1:] - 1
        n_repeats = bounds[1:] - bounds[:-1]
        prev_smaller = predecessors[bounds[:-1]]
        remainders = next_links.take(members[last_indices])
        next_links[prev_smaller], prev_links[remainders] = remainders, prev_smaller

        sizes = ends - current_groups
        tiers = (
            current_groups.repeat(sizes)
            + last_indices.repeat(n_repeats)
            - np.arange(len(members))
        )
        slots = spans(current_groups, sizes).astype(np.int32)
        yield _FinalizedGroups(
            slots, members, tiers.astype(np.int32), remainders.repeat(n_repeats)
        )

        has_prev_smaller = prev_smaller != sentinel
        groups.promote(prev_smaller[has_prev_smaller], n_repeats[has_prev_smaller])
        has_more_groups = current_groups > starts
        starts = starts[has_more_groups]
        ends = current_groups[has_more_groups]


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text delimited by ``offsets``, as positions in ``data``."""
    bounds = np.unique(offsets)
    # Preallocate one buffer: a long text takes nearly a step per byte, so per-step arrays would be mostly overhead.
    finalized = np.empty((len(_FinalizedGroups._fields), len(data)), np.int32)
    step_offsets = array("i", [0])
    for group in _lyndon_groups(data, bounds[:-1], bounds[1:]):
        step_offsets.append(step_offsets[-1] + len(group.slots))
        finalized[:, step_offsets[-2] : step_offsets[-1]] = group

    # Ranks are 1-based. The empty suffix, at the extra last position, keeps rank 0.
    ranks = np.zeros(len(data) + 1, np.int32)
    order = np.empty(len(data), np.int32)
    for end, start in pairwise(reversed(step_offsets)):
        slots, members, tiers, remainders = finalized[:, start:end]
        members = members[
            (tiers.astype(np.int64) << 32 | ranks.take(remainders)).argsort()
        ]
        order[slots], ranks[members] = members, slots + 1
    return order
