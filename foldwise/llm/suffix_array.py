"""Non-recursive suffix array construction by grouping suffixes with equal Lyndon prefixes (Baier, 2016).

The first phase visits the groups in descending order. Each visited suffix appends its prefix to that of its previous
smaller suffix, which moves up into a new group of suffixes with the same extended prefix. The second phase visits
the groups in ascending order and sorts each by the suffixes that follow its prefix. Both phases are vectorized,
batching as many consecutive, mutually independent groups as possible.
"""

import numpy as np

from foldwise.llm.hashing import sizes_to_offsets, find_run_starts

MIN_REACH = 64


def suffix_array(text: bytes) -> np.ndarray:
    """Return the offsets of all suffixes of ``text`` in lexicographic order."""
    groups = LyndonGroups(text)
    groups.refine()
    return groups.emit()


class LyndonGroups:
    """Suffixes in ``order``, partitioned into groups that are identified by their start index in it.

    Unvisited suffixes form a doubly linked list in text order, through ``before`` and ``after``. By the time a suffix
    is visited, all larger ones have been unlinked, so ``before`` points to its previous smaller suffix.
    The empty suffix is the sentinel at both ends of the list and belongs to group -1.
    """

    def __init__(self, text: bytes):
        symbols = np.frombuffer(text, np.uint8)
        self.length = length = len(symbols)
        counts = np.bincount(symbols, minlength=256)
        bucket_starts = sizes_to_offsets(counts)[:-1]
        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        self.place = np.full(length + 1, -1, np.int32)
        self.place[self.order] = np.arange(length, dtype=np.int32)
        self.group = np.append(bucket_starts.astype(np.int32)[symbols], np.int32(-1))
        self.group_end = np.zeros(length, np.int32)
        self.group_end[bucket_starts[counts > 0]] = (bucket_starts + counts)[counts > 0]
        self.before = np.roll(np.arange(length + 1, dtype=np.int32), 1)
        self.after = np.roll(self.before, -2)
        self.repeats = np.zeros(length, np.int32)

    def refine(self) -> None:
        """Split the groups until all suffixes in each group share the same longest Lyndon prefix."""
        top, window_size = self.length, MIN_REACH
        while top:
            members = self._highest_groups(top, window_size)
            top = top - len(members)
            window_size = max(
                MIN_REACH, (window_size + 3 * min(window_size, len(members))) // 2
            )
            self._promote(*self._unlink(members, top))

    def emit(self) -> np.ndarray:
        """Sort each group by prefix repeat count, then by the following suffix, and return the suffix array."""
        is_tied = np.append(
            self.group_end[self.group[:-1]] - self.group[:-1] > 1, False
        )
        positions = np.flatnonzero(is_tied[self.order])
        members = self.order[positions]
        group = self.group[members]
        successors = self.after[members]
        repeats = self.repeats[members]
        max_dependency = np.maximum.accumulate(
            np.where(is_tied[successors], self.group[successors], -1)
        )
        start = 0
        while start < len(positions):
            first_blocked = max_dependency.searchsorted(group[start])
            end = (
                group.searchsorted(group[first_blocked])
                if first_blocked < len(positions)
                else first_blocked
            )
            batch = slice(start, end)
            sorted_members = members[batch][
                np.lexsort(
                    (self.place[successors[batch]], repeats[batch], group[batch])
                )
            ]
            self.order[positions[batch]], self.place[sorted_members] = (
                sorted_members,
                positions[batch],
            )
            start = end
        return self.order

    def _highest_groups(self, top: int, window_size: int) -> np.ndarray:
        """Return the members of the next groups below ``top`` in text order, stopping before two are list neighbors."""
        bottom = min(int(self.group[self.order[top - 1]]), max(0, top - window_size))
        members = self.order[bottom:top][::-1].astype(np.intp)
        group = self.group[members]
        left = self.group.take(self.before[members])
        right = self.group.take(self.after[members])
        left[left >= group] = right[right >= group] = -1
        neighbor_group = np.maximum(left, right)
        neighbor_group[0] = max(neighbor_group[0], bottom - 1)
        members = members[
            : np.count_nonzero(np.maximum.accumulate(neighbor_group) < group)
        ]
        members.sort()
        return members

    def _unlink(self, members: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Unlink runs of members. Return their previous smaller suffixes and the prefix extension for each of those."""
        predecessors = self.before[members]
        run_starts = (self.group.take(predecessors) < top).nonzero()[0]
        run_ends = np.concatenate((run_starts[1:], [len(members)]))
        sizes = run_ends - run_starts
        tails = members[run_ends - 1]
        parents = predecessors[run_starts].astype(np.intp)
        successors = self.after[tails]
        self.after[parents], self.before[successors] = successors, parents
        if len(run_starts) < len(members):
            self.after[members] = successors.repeat(sizes)
            self.repeats[members] = run_ends.repeat(sizes) - np.arange(
                1, len(members) + 1
            )
        extensions = self.group[tails].astype(np.int64) << 32 | sizes
        start = int(parents[0] == self.length)
        return parents[start:], extensions[start:]

    def _promote(self, parents: np.ndarray, extensions: np.ndarray) -> None:
        """Move suffixes to the top of their groups, forming a new group for each distinct prefix extension."""
        if not len(parents):
            return
        old_group = self.group[parents].astype(np.intp)
        sort_idx = np.lexsort((extensions, old_group))
        parents = parents[sort_idx]
        extensions = extensions[sort_idx]
        old_group = old_group[sort_idx]
        shift = self.group_end[old_group] - old_group.searchsorted(old_group, "right")
        targets = shift + np.arange(len(old_group))
        boundary = shift + old_group.searchsorted(old_group)
        run_starts = find_run_starts(old_group, extensions)
        group_starts = targets[run_starts]
        sizes = np.concatenate((run_starts[1:], [len(old_group)])) - run_starts
        self.group_end[old_group] = boundary
        self.group_end[group_starts] = group_starts + sizes
        self.group[parents] = group_starts.repeat(sizes)

        vacated = self.place[parents]
        displaced = self.order[targets]
        vacated = vacated[vacated < boundary]
        displaced = displaced[self.group.take(displaced) < boundary]
        self.order.put(vacated, displaced)
        self.place.put(displaced, vacated)
        self.order[targets], self.place[parents] = parents, targets
