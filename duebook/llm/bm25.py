"""A BM25 inverted index that retrieves all entries above a score threshold with block-max WAND (Ding & Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from duebook.llm.arrays import concat_ranges, find_runs

K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 16
# Scores are rounded up to integers so that upper bounds hold exactly. This is an entry's approximate self-match score.
FULL_SCORE = 2**20
POSTING_BITS = 32


@dataclass(frozen=True)
class CollectionStats:
    """Global statistics for an index shard. `n_listed` is the document frequency of its terms, by ascending hash."""

    n_entries: int
    mean_length: float
    n_listed: np.ndarray


class Bm25Index:
    """An inverted index with BM25 weights normalized by each entry's self-match score.

    Postings are numbered by entry and then term, so sorting cursors by posting sorts them by entry.
    """

    def __init__(
        self,
        entries: np.ndarray,
        hashes: np.ndarray,
        global_stats: CollectionStats | None = None,
    ):
        """Build the index from parallel arrays of entry ids (0, 1, ...) and word hashes.

        Weights use `global_stats` if given, and otherwise statistics computed from these entries.
        """
        self.vocabulary, terms = np.unique(hashes, return_inverse=True)
        postings, term_freqs = np.unique(
            entries * len(self.vocabulary) + terms, return_counts=True
        )
        self.entry, self.term = np.divmod(postings, len(self.vocabulary))
        lengths = np.bincount(entries)
        doc_freqs = np.bincount(self.term)
        self.n_entries = len(lengths)
        stats = global_stats or CollectionStats(
            self.n_entries, lengths.mean(), doc_freqs
        )
        idf = np.log1p(
            (stats.n_entries - stats.n_listed + 0.5) / (stats.n_listed + 0.5)
        )
        length_norm = K1 * (1 - B + B * lengths / stats.mean_length)
        weights = (
            idf[self.term]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[self.entry])
        )
        self.score = np.ceil(
            FULL_SCORE * weights / np.bincount(self.entry, weights)[self.entry]
        ).astype(np.int64)
        self.entry_end = np.bincount(self.entry).cumsum()

        # Concatenated posting lists, with the maximum score per list and per block.
        self.lists = np.argsort(self.term, kind="stable")
        self.list_keys = (
            self.term[self.lists] * (self.n_entries + 1) + self.entry[self.lists]
        )
        self.list_end = doc_freqs.cumsum()
        self.list_head = self.lists[self.list_end - doc_freqs]
        self.list_max = np.maximum.reduceat(
            self.score[self.lists], self.list_end - doc_freqs
        )[self.term]
        block_starts, sizes = find_runs(
            self.term[self.lists], concat_ranges(0, doc_freqs) // POSTINGS_PER_BLOCK
        )
        self.block_max = np.maximum.reduceat(
            self.score[self.lists], block_starts
        ).repeat(sizes)
        self.block_last_entry = self.entry[self.lists[block_starts + sizes - 1]].repeat(
            sizes
        )

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is out of vocabulary."""
        terms = np.searchsorted(self.vocabulary[:-1], hashes)
        return np.where(self.vocabulary[terms] == hashes, terms, -1)

    def score_of(self, entry: int, terms: np.ndarray) -> int:
        """Score a single entry against the terms of one query."""
        postings = slice(
            self.entry_end[entry - 1] if entry else 0, self.entry_end[entry]
        )
        return int(self.score[postings][np.isin(self.term[postings], terms)].sum())

    def search(
        self, queries: np.ndarray, terms: np.ndarray, min_score_ratio: float
    ) -> np.ndarray:
        """Return (query, entry, score) rows for entries that reach at least `min_score_ratio` of their full score.

        Queries are sets of terms, given as (query, term) in parallel arrays. Each step is vectorized over all queries.
        """
        threshold = max(1, int(np.ceil(min_score_ratio * FULL_SCORE)))
        results = [np.zeros((0, 3), np.int64)]
        cursors = np.sort(queries << POSTING_BITS | self.list_head[terms])
        cursors = cursors[find_runs(cursors)[0]]
        while len(cursors):
            query = cursors >> POSTING_BITS
            posting = cursors & 2**POSTING_BITS - 1
            starts, sizes = find_runs(query)
            # The pivot is the first cursor whose cumulative bound reaches the threshold. No earlier entry can qualify.
            bounds = self.list_max[posting]
            cum_bounds = bounds.cumsum()
            pivots = np.searchsorted(
                cum_bounds, cum_bounds[starts] - bounds[starts] + threshold
            )
            active = pivots < starts + sizes
            if not active.any():
                break
            keep = active.repeat(sizes)
            ends = (starts + sizes)[active]
            starts = starts[active]
            query = query[starts]
            pivot = self.entry[posting[pivots[active]]]
            cutoffs = np.searchsorted(
                cursors, query << POSTING_BITS | self.entry_end[pivot]
            )
            leading = concat_ranges(starts, cutoffs - starts)
            counts = cutoffs - starts
            term = self.term[posting[leading]]
            offsets = counts.cumsum() - counts

            # Blocks that may contain the pivot give a tighter upper bound, valid until the first of them ends.
            pos, valid = self._seek(term, pivot.repeat(counts))
            is_candidate = (
                np.add.reduceat(self.block_max[pos] * valid, offsets) >= threshold
            )
            blocks_end = np.minimum.reduceat(
                np.where(valid, self.block_last_entry[pos] + 1, self.n_entries), offsets
            )
            next_entry = np.where(
                cutoffs < ends,
                self.entry[posting[np.minimum(cutoffs, ends - 1)]],
                self.n_entries,
            )
            target = np.where(
                is_candidate, pivot + 1, np.minimum(blocks_end, next_entry)
            ).repeat(counts)

            current_postings = self.lists[pos]
            on_pivot = valid & (
                self.entry[current_postings]
                == np.where(is_candidate, pivot, -1).repeat(counts)
            )
            scores = np.add.reduceat(self.score[current_postings] * on_pivot, offsets)
            results.append(np.column_stack([query, pivot, scores])[scores >= threshold])

            (to_advance,) = (valid & (self.entry[current_postings] < target)).nonzero()
            pos[to_advance], valid[to_advance] = self._seek(
                term[to_advance], target[to_advance]
            )
            cursors[leading], keep[leading] = (
                query.repeat(counts) << POSTING_BITS | self.lists[pos],
                valid,
            )
            cursors = np.sort(cursors[keep])
        return np.concatenate(results)

    def _seek(
        self, terms: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each term's first posting at or after the given entry, and whether one exists."""
        pos = np.searchsorted(self.list_keys, terms * (self.n_entries + 1) + entries)
        return np.minimum(pos, len(self.lists) - 1), pos < self.list_end[terms]
