"""Non-recursive suffix array construction with GSACA (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are initially grouped by first byte, and groups are processed in descending order. Each
member points to the nearest preceding suffix in a lower group, whose context is then extended by
the member's. Afterwards, the suffixes in a group share their longest Lyndon prefix, and a single
ascending pass follows the pointers to rank each suffix within its group.

Many short texts are sorted in lockstep, one group per text at a time, so NumPy can vectorize it.
"""

import numpy as np

from laneledger.llm.arrays import concat_ranges, find_runs, find_runs_from_boundaries


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text ``data[offsets[i]:offsets[i + 1]]``, at the same offsets.

    Entries are positions in ``data``. A suffix stops at the end of its text and sorts before any
    longer suffix that it is a prefix of.
    """
    size = sentinel = len(data)
    non_empty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][non_empty]
    stops = offsets[1:][non_empty]
    previous = np.arange(-1, size)
    previous[starts] = sentinel
    groups = _SuffixGroups(
        np.repeat(256 * np.arange(len(starts)), stops - starts) + data
    )
    prev_smaller = _refine_groups(groups, previous.copy(), starts, stops)

    suffix_array = np.empty(size, np.int64)
    next_slot = np.arange(size)
    pending = np.arange(size + 1) != sentinel
    # The empty suffix sorts first, so start each text at its predecessor, the last byte.
    suffix, rank = stops - 1, starts
    while len(rank):
        should_insert = pending[suffix]
        inserted = suffix[should_insert]
        group = groups.of[inserted]
        suffix_array[next_slot[group]] = inserted
        next_slot[group] += 1
        pending[inserted] = False
        suffix = np.where(should_insert, prev_smaller[suffix], sentinel)
        chain_ended = ~pending[suffix]
        suffix[chain_ended] = previous[suffix_array[rank[chain_ended]]]
        rank = rank + chain_ended
        if not (active := rank < stops).all():
            suffix = suffix[active]
            rank = rank[active]
            stops = stops[active]
    return suffix_array


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is identified by its starting rank."""

    def __init__(self, keys: np.ndarray) -> None:
        size = len(keys)
        self.of, self._end, self._list_start, self._list_size = np.empty(
            (4, size), np.int64
        )
        self.ending_at = np.empty(size + 1, np.int64)
        # Member lists are append-only, so a suffix that changes group leaves a stale entry.
        self._lists = np.empty(2 * size, np.int64)
        self._listed = 0
        order = np.argsort(keys, kind="stable")
        self._create(order, np.arange(size), keys[order])

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, ordered by position within each group."""
        sizes = self._list_size[groups]
        entries = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return entries[self.of[entries] == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, counts: np.ndarray) -> None:
        """Move suffixes into new groups at the top of their old ones, in ascending count order."""
        keys = self.of[suffixes] * len(self.ending_at) + counts
        order = keys.argsort(kind="stable")
        suffixes = suffixes[order]
        old_groups = self.of[suffixes]
        run_starts, moved_counts = find_runs(old_groups)
        old_groups = old_groups[run_starts]
        self._end[old_groups] = ends = self._end[old_groups] - moved_counts
        non_empty = ends > old_groups
        self.ending_at[ends[non_empty]] = old_groups[non_empty]
        self._create(suffixes, concat_ranges(ends, moved_counts), keys[order])

    def _create(
        self, suffixes: np.ndarray, ranks: np.ndarray, keys: np.ndarray
    ) -> None:
        run_starts, sizes = find_runs(keys)
        groups = ranks[run_starts]
        self.of[suffixes] = groups.repeat(sizes)
        self._end[groups] = ends = groups + sizes
        self.ending_at[ends] = groups
        self._list_start[groups], self._list_size[groups] = (
            self._listed + run_starts,
            sizes,
        )
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _refine_groups(
    groups: _SuffixGroups, left: np.ndarray, starts: np.ndarray, cursors: np.ndarray
) -> np.ndarray:
    """Refine the groups by longest Lyndon prefix and return the previous-smaller pointers.

    ``left`` and ``right`` form a doubly linked list of unprocessed suffixes. These are all in lower
    groups, so each run of members points to the suffix on its left.
    """
    sentinel = len(groups.of)
    right = np.arange(1, sentinel + 2)
    prev_smaller = np.full(sentinel + 1, sentinel)
    right[cursors - 1] = sentinel
    while len(cursors):
        cursors = groups.ending_at[cursors]
        members = groups.members(cursors)
        predecessors = left[members]
        run_starts, counts = find_runs_from_boundaries(
            predecessors[1:] != members[:-1], len(members)
        )
        parents = predecessors[run_starts]
        successors = right[members[run_starts + counts - 1]]
        prev_smaller[members] = parents.repeat(counts)
        right[parents], left[successors] = successors, parents
        has_parent = parents != sentinel
        groups.promote(parents[has_parent], counts[has_parent])
        active = cursors > starts
        cursors, starts = cursors[active], starts[active]
    return prev_smaller
