import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from mendwork.llm.loser_trees import merge_runs
from mendwork.llm.suffixes import as_strings, common_prefix_lengths


@pytest.mark.parametrize("runs", [1, 2, 5, 64])
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(runs):
    rng = np.random.default_rng(runs)
    sizes = rng.integers(1, 200, runs)
    parts = [(rng.random((size, 24)) < 0.05).astype(np.uint8) * 255 for size in sizes]
    parts = [part[np.argsort(as_strings(part))] for part in parts]
    rows = np.concatenate(parts)
    lcp = np.concatenate([common_prefix_lengths(part) for part in parts])

    order, merged_lcp = merge_runs(rows, lcp, np.cumsum([len(part) for part in parts]))
    merged = [row.tobytes() for row in rows[order]]
    assert sorted(order) == list(range(len(rows))) and merged == sorted(merged)
    assert merged_lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]
