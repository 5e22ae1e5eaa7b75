"""Batched threshold retrieval with block-max WAND (Ding and Suel, 2011).

Blocks are ranges of entry ids, aligned across all posting lists. Blocks where the sum of a query's block maxima is
below the threshold can therefore be pruned in one step (Dimopoulos, Nepomnyachiy and Suel, 2013). Cursors are
opened only in the remaining blocks, where WAND pivoting uses the block maxima as upper bounds.
"""

from collections.abc import Iterator

import numpy as np

from closebook.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    runs,
    slice_by_size,
    sums,
)

_BLOCK_SIZE = 8
_BOUNDS_BATCH_SIZE = 1 << 17
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An inverted index from term ids to entry ids. An entry's score is the sum of its matching impacts."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        self._blocks = int(entries.max(initial=0)) // _BLOCK_SIZE + 1
        order = np.lexsort((entries, terms))
        keys = terms[order] * self._blocks + entries[order] // _BLOCK_SIZE
        self._places = entries[order] % _BLOCK_SIZE
        self._impacts = impacts[order]
        self._firsts, lengths = runs(keys)
        self._ends = self._firsts + lengths
        self._maxima = np.maximum.reduceat(self._impacts, self._firsts)
        block_terms, self._block_numbers = np.divmod(keys[self._firsts], self._blocks)
        self._term_blocks = np.bincount(block_terms)
        self._term_starts = lengths_to_offsets(self._term_blocks)

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for scores at or above a positive ``threshold``. Query terms must be distinct."""
        offsets = lengths_to_offsets(lengths)
        for batch in slice_by_size(
            sums(self._term_blocks[terms], lengths) + self._blocks, _BOUNDS_BATCH_SIZE
        ):
            batch_terms = terms[offsets[batch.start] : offsets[batch.stop]]
            block_counts = self._term_blocks[batch_terms]
            blocks = ranges(self._term_starts[batch_terms], block_counts)
            keys = (
                np.repeat(parent_indices(lengths[batch]) * self._blocks, block_counts)
                + self._block_numbers[blocks]
            )
            is_active = (
                np.bincount(keys, self._maxima[blocks])
                >= threshold - _ROUNDING_TOLERANCE
            )
            active = np.flatnonzero(is_active[keys])
            active_keys = np.flatnonzero(is_active)
            for lane, position, score in self._pivot(
                (np.cumsum(is_active) - 1)[keys[active]], blocks[active], threshold
            ):
                query, block = divmod(int(active_keys[lane]), self._blocks)
                yield batch.start + query, block * _BLOCK_SIZE + position, score

    def _pivot(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND on all lanes in lockstep. A lane is a (query, block) pair with one cursor per term."""
        cursors = self._firsts[blocks]
        ends = self._ends[blocks]
        bounds = self._maxima[blocks]
        num_lanes = lanes.max(initial=0) + 1
        while len(lanes):
            positions = self._places[cursors]
            bound_sums = np.bincount(
                positions * num_lanes + lanes, bounds, _BLOCK_SIZE * num_lanes
            ).reshape(_BLOCK_SIZE, num_lanes)
            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            lane_pivots = (
                bound_sums.cumsum(axis=0) < threshold - _ROUNDING_TOLERANCE
            ).sum(axis=0)
            pivots = lane_pivots[lanes]
            is_aligned = (
                np.bincount(lanes[positions < pivots], minlength=num_lanes) == 0
            )
            scored = np.flatnonzero(is_aligned[lanes] & (positions == pivots))
            scores = np.bincount(
                lanes[scored], self._impacts[cursors[scored]], num_lanes
            )
            hits = np.flatnonzero(scores >= threshold - _ROUNDING_TOLERANCE)
            yield from zip(
                hits.tolist(), lane_pivots[hits].tolist(), scores[hits].tolist()
            )

            cursors[scored] += 1
            lagging = np.flatnonzero((positions < pivots) & (pivots < _BLOCK_SIZE))
            while len(lagging):
                cursors[lagging] += 1
                lagging = lagging[cursors[lagging] < ends[lagging]]
                lagging = lagging[self._places[cursors[lagging]] < pivots[lagging]]
            active = np.flatnonzero((cursors < ends) & (pivots < _BLOCK_SIZE))
            lanes = lanes[active]
            cursors = cursors[active]
            ends = ends[active]
            bounds = bounds[active]
