"""K-way merge of sorted string runs using longest common prefix (LCP) loser trees.

Each candidate tracks its LCP length with the last output string, as does every loser on its path
to the root. If two LCPs differ, the longer one wins without reading any bytes. If they are equal,
comparison starts at the 64-bit word where the prefix ends (Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting", 2017).

A single tree would be slow in Python, so splitters range-partition the runs. Each partition has
its own tree, and NumPy vectorizes the comparisons across all trees.
"""

import numpy as np

from mendwork.llm.suffixes import as_strings

_ROWS_PER_PARTITION = 96
_SAMPLES_PER_PARTITION = 8

# Sentinel LCP that makes an exhausted run lose every comparison.
_EXHAUSTED = -1


def merge_runs(
    rows: np.ndarray, run_lcp: np.ndarray, run_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in merged order and each merged row's LCP with its predecessor.

    `rows` holds the concatenated sorted runs as byte rows whose width is a multiple of eight.
    `run_lcp` is each row's LCP with the previous row in its run.
    """
    words = rows.view("<u8")
    heads, ends = _partition_runs(rows, run_ends)
    n_partitions, n_leaves = heads.shape
    lengths = (ends - heads).sum(axis=1)
    offsets = np.cumsum(lengths) - lengths

    # Sort partitions longest first so the active ones always form a prefix of the arrays.
    by_length = np.argsort(-lengths)
    heads, ends, lengths, offsets = (
        a[by_length] for a in (heads, ends, lengths, offsets)
    )
    winners, lcp, losers, loser_lcp = _build_trees(words, heads, ends)
    leaf_by_row = np.repeat(
        np.arange(len(run_ends)) + n_leaves, np.diff(run_ends, prepend=0)
    )
    next_lcp = np.append(run_lcp[1:], _EXHAUSTED).astype(np.int16)
    next_lcp[ends[ends > heads] - 1] = _EXHAUSTED

    order = np.empty(len(rows), np.int64)
    merged_lcp = np.empty(len(rows), np.int16)
    trees = np.arange(n_partitions) * n_leaves
    for step, n_active in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        winners = winners[:n_active]
        trees = trees[:n_active]
        out_idx = offsets[:n_active] + step
        order[out_idx], merged_lcp[out_idx] = winners, lcp[:n_active]
        node = leaf_by_row[winners]
        lcp = next_lcp[winners]
        winners = winners + 1
        for _ in range(n_leaves.bit_length() - 1):
            node >>= 1
            idx = trees + node
            winners, lcp, losers[idx], loser_lcp[idx] = _select_winners(
                words, winners, lcp, losers[idx], loser_lcp[idx]
            )

    bounds = offsets[(offsets > 0) & (lengths > 0)]
    merged_lcp[bounds] = _compare_rows(
        words, order[bounds], order[bounds - 1], np.zeros_like(bounds)
    )[0]
    return order, merged_lcp


def _partition_runs(
    rows: np.ndarray, run_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each partition's start and end per run, padded with empty runs to a power of two."""
    strings = as_strings(rows)
    n_leaves = 1 << (len(run_ends) - 1).bit_length()
    n_partitions = len(rows) // max(_ROWS_PER_PARTITION, n_leaves // 2) + 1
    sample = np.sort(
        np.random.default_rng(0).choice(strings, n_partitions * _SAMPLES_PER_PARTITION)
    )
    splitters = sample[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION]
    bounds = np.zeros((n_partitions + 1, n_leaves), np.int64)
    for run, (start, end) in enumerate(zip(np.append(0, run_ends), run_ends)):
        bounds[:, run] = (
            start
            + np.r_[0, np.searchsorted(strings[start:end], splitters), end - start]
        )
    return bounds[:-1], bounds[1:]


def _build_trees(
    words: np.ndarray, heads: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build loser trees from the run heads. Return the winners and flattened trees, with LCPs."""
    n_partitions, n_nodes = heads.shape
    losers = np.zeros_like(heads)
    loser_lcp = np.zeros(heads.shape, np.int16)
    winners = heads.ravel()
    lcp = np.where(heads < ends, 0, _EXHAUSTED).astype(np.int16).ravel()
    while n_nodes := n_nodes // 2:
        winners, lcp, level_losers, level_lcp = _select_winners(
            words, winners[::2], lcp[::2], winners[1::2], lcp[1::2]
        )
        losers[:, n_nodes : 2 * n_nodes] = level_losers.reshape(n_partitions, n_nodes)
        loser_lcp[:, n_nodes : 2 * n_nodes] = level_lcp.reshape(n_partitions, n_nodes)
    return winners, lcp, losers.ravel(), loser_lcp.ravel()


def _select_winners(
    words: np.ndarray,
    left: np.ndarray,
    left_lcp: np.ndarray,
    right: np.ndarray,
    right_lcp: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each pair's winner and its LCP, then the loser and its LCP with the winner."""
    right_wins = right_lcp > left_lcp
    lcp = np.maximum(left_lcp, right_lcp)
    loser_lcp = np.minimum(left_lcp, right_lcp)
    tied = np.flatnonzero((left_lcp == right_lcp) & (lcp != _EXHAUSTED))
    loser_lcp[tied], right_wins[tied] = _compare_rows(
        words, left[tied], right[tied], lcp[tied]
    )
    swap = (left ^ right) * right_wins
    return left ^ swap, lcp, right ^ swap, loser_lcp


def _compare_rows(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP and whether right < left, for rows that share their first `min_lcp` bytes."""
    words_per_row = words.shape[1]
    flat = words.ravel()
    left = left * words_per_row
    right = right * words_per_row
    word_idx = np.minimum(min_lcp >> 3, words_per_row - 1)
    left_word = flat[left + word_idx]
    right_word = flat[right + word_idx]
    equal = np.flatnonzero(left_word == right_word)
    while len(equal := equal[word_idx[equal] < words_per_row - 1]):
        word_idx[equal] += 1
        left_word[equal] = flat[left[equal] + word_idx[equal]]
        right_word[equal] = flat[right[equal] + word_idx[equal]]
        equal = equal[left_word[equal] == right_word[equal]]
    difference = left_word ^ right_word
    equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
    return (
        8 * word_idx + (equal_bits >> 3),
        right_word.byteswap() < left_word.byteswap(),
    )
