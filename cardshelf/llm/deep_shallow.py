"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across suffix buckets.

Multikey quicksort orders suffixes by their leading bytes. It is slow on long common prefixes, so
groups that are still tied at the shallow depth limit are sorted with blind tries instead.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardshelf.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    sliding_uint64_view,
    run_bounds,
)

SHALLOW_DEPTH = 16

# Size of each quicksort comparison key.
_KEY_BYTES = 8
_COMPARISON_BATCH_BYTES = 2**19


def rank_suffixes(data: np.ndarray, buckets: Ragged, depth: int) -> np.ndarray:
    """Return the suffix array rank of each suffix in ``buckets``, which holds start offsets into ``data``.

    Bucket order is preserved, and suffixes within a bucket are sorted by their first ``depth`` bytes.
    Every suffix must be at least that long. Tied suffixes share the lowest rank in their group.
    """
    ranks = np.zeros(len(data), np.int64)
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % _KEY_BYTES)
    ties = _multikey_quicksort(data, buckets, shallow_depth, ranks)
    if shallow_depth < depth and len(ties):
        _sort_by_blind_tries(
            sliding_window_view(data[shallow_depth:], depth - shallow_depth),
            ties,
            ranks,
        )
    return ranks[buckets.values]


def _multikey_quicksort(
    data: np.ndarray, buckets: Ragged, depth: int, ranks: np.ndarray
) -> Ragged:
    """Populate ``ranks`` in place from the first ``depth`` bytes, and return the groups of tied suffixes.

    Each pass does a three-way partition of every active group, using its middle key as the pivot.
    Only the equal partition advances to the next key.
    """
    key_at = sliding_uint64_view(data).byteswap()
    cursors, sizes, base_ranks = buckets.values, buckets.lengths, buckets.bounds[:-1]
    depths = np.zeros_like(sizes)
    tied_suffixes = [cursors[:0]]
    tied_sizes = [sizes[:0]]
    while len(cursors):
        is_done = (sizes <= 1) | (depths == depth)
        done_mask = np.repeat(is_done, sizes)
        done_sizes = sizes[is_done]
        suffixes = cursors[done_mask] - np.repeat(depths[is_done], done_sizes)
        ranks[suffixes] = np.repeat(base_ranks[is_done], done_sizes)
        tied_suffixes.append(suffixes[np.repeat(done_sizes > 1, done_sizes)])
        tied_sizes.append(done_sizes[done_sizes > 1])

        active = np.flatnonzero(~is_done)
        cursors, sizes, base_ranks, depths = (
            cursors[~done_mask],
            sizes[active],
            base_ranks[active],
            depths[active],
        )
        bounds, keys = lengths_to_bounds(sizes), key_at.take(cursors)
        pivots = np.repeat(keys[bounds[:-1] + sizes // 2], sizes)
        less, equal, greater = (
            np.flatnonzero(mask)
            for mask in (keys < pivots, keys == pivots, keys > pivots)
        )
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        n_less, n_equal = (
            np.bincount(group_ids[indices], minlength=len(sizes))
            for indices in (less, equal)
        )
        cursors = np.concatenate(
            [cursors[less], cursors[equal] + _KEY_BYTES, cursors[greater]]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + n_less, base_ranks + n_less + n_equal]
        )
        depths = np.concatenate([depths, depths + _KEY_BYTES, depths])
    return Ragged(
        np.concatenate(tied_suffixes), lengths_to_bounds(np.concatenate(tied_sizes))
    )


def _sort_by_blind_tries(
    tails: np.ndarray, subtrees: Ragged, ranks: np.ndarray
) -> None:
    """Refine ``ranks`` in place by sorting each group of suffixes by their ``tails``.

    A blind trie stores only a position and a byte per branch, skipping the text between branches.
    All tries are built together, with each pass adding one root-to-leaf path per subtree. The other
    suffixes attach where they diverge from that path, and those on the same branch form a new subtree.
    A left-to-right traversal of the branches gives the sort order.
    """
    width = tails.shape[1]
    while len(subtrees):
        suffixes = subtrees.values
        subtree_ids = subtrees.rows()
        leaves = suffixes[subtrees.bounds[:-1] + subtrees.lengths // 2][subtree_ids]
        mismatch_offsets = _find_first_mismatches(tails, suffixes, leaves)
        branch_bytes = tails[suffixes, mismatch_offsets].astype(np.int64)
        signs = np.sign(branch_bytes - tails[leaves, mismatch_offsets])
        # Earlier mismatches sort first to the left of the path and last to the right. Ties with the leaf get key 0.
        branch_keys = signs * (width - mismatch_offsets) * 256 + branch_bytes * np.abs(
            signs
        )
        order = np.argsort(subtree_ids * (width + 1) * 512 + branch_keys, kind="stable")
        suffixes = suffixes[order]
        branch_keys = branch_keys[order]
        runs = run_bounds(subtree_ids, branch_keys)
        sizes = np.diff(runs)
        ranks[suffixes] += np.repeat(runs[:-1], sizes) - subtrees.bounds[subtree_ids]
        is_active = (sizes > 1) & (branch_keys[runs[:-1]] != 0)
        subtrees = Ragged(
            suffixes[np.repeat(is_active, sizes)], lengths_to_bounds(sizes[is_active])
        )


def _find_first_mismatches(
    tails: np.ndarray, suffixes: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Return the first offset at which each suffix's tail differs from its leaf's, or 0 if they are equal."""
    mismatch_offsets = np.zeros(len(suffixes), np.int64)
    to_compare = np.flatnonzero(suffixes != leaves)
    for batch in np.array_split(
        to_compare, len(to_compare) * tails.shape[1] // _COMPARISON_BATCH_BYTES + 1
    ):
        mismatch_offsets[batch] = (
            tails[suffixes[batch]] != tails[leaves[batch]]
        ).argmax(axis=1)
    return mismatch_offsets
