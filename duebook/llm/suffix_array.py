"""Batched suffix array construction with GSACA (Baier, "Linear-time suffix sorting", 2016).

Phase 1 groups suffixes by their longest Lyndon prefix, processing groups in descending order and following
previous-smaller-suffix pointers. Phase 2 sorts the suffixes within each group. No renaming or recursion is needed.

Both phases are sequential within a text, so they are vectorized across texts: each array operation advances every text
by one step. Text positions and suffix array slots are indexed globally across the batch.
"""

import numpy as np

from duebook.llm.arrays import lengths_to_offsets, concat_ranges, find_runs


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of texts, given their concatenated bytes `data` and their `lengths`."""
    # Prefix each text with a sentinel smaller than any byte. It roots the pointer tree and ends the previous text.
    roots = lengths_to_offsets(lengths + 1)
    text_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths + 1)
    is_byte = np.ones(roots[-1], bool)
    is_byte[roots[:-1]] = False
    symbols = np.zeros(roots[-1], np.uint16)
    symbols[is_byte] = data + np.uint16(1)
    suffix_array = _fill_groups(roots, *_LyndonGroups(symbols, text_ids).refine(roots))
    return (suffix_array - text_ids - 1)[is_byte]


class _LyndonGroups:
    """Suffixes grouped by their longest Lyndon prefix found so far. A group's ID is the index of its first slot."""

    def __init__(self, symbols: np.ndarray, text_ids: np.ndarray):
        size = len(symbols)
        self.group_of, self.size_of, self.ending_at, self.listed_at, self.n_listed = (
            np.zeros((5, size), np.int32)
        )
        # Members are stored in text order when a group is created. Those that change group leave stale entries.
        self.lists = np.zeros(2 * size, np.int32)
        self.used = 0
        by_symbol = np.lexsort((symbols, text_ids))
        run_starts, sizes = find_runs(text_ids, symbols[by_symbol])
        self._form(by_symbol, run_starts, run_starts, sizes)

    def refine(self, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Refine groups in descending order. Return each position's final group, previous and next smaller suffix."""
        # Unprocessed positions form a doubly linked list. Each node's current prefix extends to the next node.
        prev_pos = np.arange(-1, roots[-1], dtype=np.int32)
        next_pos = np.arange(1, roots[-1] + 2, dtype=np.int32)
        previous_smaller = np.zeros(roots[-1], np.int32)
        lower, upper = roots[:-1], roots[1:]
        while (active := upper > lower + 1).any():
            lower = lower[active]
            upper = self.ending_at[upper[active] - 1].astype(np.intp)
            members = self._members(upper)
            # Members adjacent in the list repeat the same Lyndon word and share their previous smaller suffix.
            is_chain_start = np.ones(len(members), bool)
            is_chain_start[1:] = prev_pos[members[1:]] != members[:-1]
            starts, repeats = find_runs(is_chain_start.cumsum())
            parents = prev_pos[members[starts]].astype(np.intp)
            successors = next_pos[members[starts + repeats - 1]]
            previous_smaller[members] = parents.repeat(repeats)
            next_pos[parents], prev_pos[successors] = successors, parents
            self._promote(parents, repeats)
        next_pos[roots] = -1
        return self.group_of, previous_smaller, next_pos

    def _members(self, groups: np.ndarray) -> np.ndarray:
        n_entries = self.n_listed[groups]
        entries = self.lists[concat_ranges(self.listed_at[groups], n_entries)].astype(
            np.intp
        )
        return entries[self.group_of[entries] == groups.repeat(n_entries)]

    def _promote(self, parents: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes with extended prefixes to new groups directly above their old one, ordered by repeat count."""
        keys = self.group_of[parents].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        parents, keys = parents[order], keys[order]
        run_starts, n_moved = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        n_remaining = self.size_of[old_groups] - n_moved
        self.size_of[old_groups] = n_remaining
        self.ending_at[old_groups + np.maximum(n_remaining - 1, 0)] = old_groups
        slots = concat_ranges(old_groups + n_remaining, n_moved)
        run_starts, sizes = find_runs(keys)
        self._form(parents, run_starts, slots[run_starts], sizes)

    def _form(
        self,
        members: np.ndarray,
        run_starts: np.ndarray,
        groups: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.group_of[members] = groups.repeat(sizes)
        self.size_of[groups] = self.n_listed[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self.listed_at[groups] = self.used + run_starts
        self.lists[self.used : self.used + len(members)] = members
        self.used += len(members)


def _fill_groups(
    roots: np.ndarray,
    group_ids: np.ndarray,
    previous_smaller: np.ndarray,
    next_smaller: np.ndarray,
) -> np.ndarray:
    """Induce the final order in one ascending scan: each suffix inserts those that have it as next smaller suffix."""
    suffix_array = np.zeros(roots[-1], np.int32)
    free_slot = np.arange(roots[-1], dtype=np.int32)
    non_empty = roots[1:] > roots[:-1] + 1
    slot, last_slot, suffix = (
        roots[:-1][non_empty],
        roots[1:][non_empty] - 1,
        roots[1:][non_empty],
    )
    candidate = suffix - 1
    while len(slot):
        (ready,) = (next_smaller[candidate] == suffix).nonzero()
        induced = candidate[ready]
        groups = group_ids[induced].astype(np.intp)
        target_slots = free_slot[groups]
        suffix_array[target_slots], free_slot[groups] = induced, target_slots + 1
        candidate[ready] = previous_smaller[induced]
        (exhausted,) = (next_smaller[candidate] != suffix).nonzero()
        slot[exhausted] += 1
        suffix[exhausted] = suffix_array[slot[exhausted]]
        candidate[exhausted] = suffix[exhausted] - 1
        if not (active := slot < last_slot).all():
            slot, last_slot, suffix, candidate = (
                state[active] for state in (slot, last_slot, suffix, candidate)
            )
    return suffix_array
