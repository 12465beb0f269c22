import random

import numpy as np
import pytest
from mendwork.llm.vantage import find_near_pairs, find_spanning_edges
from tests.llm import brute_force
from tests.support import make_df


def flip_random_bits(rng, value, num_bits, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def make_hash_chains(rng, count, max_distance):
    """Generate chains of four hashes, with each step flipping `max_distance` bits or one more."""
    values = []
    for _ in range(count):
        values.append(rng.getrandbits(64))
        for _ in range(3):
            values.append(
                flip_random_bits(rng, values[-1], max_distance + (rng.random() < 0.2))
            )
    return values


def groups_from_links(edges):
    component_by_node = {}
    for edge in edges:
        left, right = (component_by_node.get(node, {node}) for node in edge)
        if left is not right:
            component_by_node |= dict.fromkeys(left | right, left | right)
    return {frozenset(component) for component in component_by_node.values()}


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_sharding_and_tiling_preserve_connected_components(spark, max_distance):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    cluster = [
        flip_random_bits(rng, centre, rng.randrange(9), among=14) for _ in range(700)
    ]
    values = np.unique(
        np.array(make_hash_chains(rng, 300, max_distance) + cluster, np.uint64)
    )
    points = make_df(
        spark, "point long", [(value,) for value in values.view(np.int64).tolist()]
    )

    rows = find_spanning_edges(
        points, len(values), max_distance, shard_size=60
    ).collect()
    edges = [(left % 2**64, right % 2**64) for left, right in rows]
    expected = brute_force.hamming_components(values.tolist(), max_distance)
    assert groups_from_links(edges) == {
        frozenset(group) for group in expected if len(group) > 1
    }
    assert len(edges) < 30 * len(values)


def test_vantage_point_tree_finds_exactly_the_near_pairs():
    values = np.array(make_hash_chains(random.Random(1), 600, 4), np.uint64)
    leaves = list(find_near_pairs(values, 4, np.uint64(2**64 - 1), 4))
    is_near = np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1)
    assert len(leaves) > 16
    assert {pair for leaf in leaves for pair in zip(*leaf)} == set(
        zip(*is_near.nonzero())
    )
