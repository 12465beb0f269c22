"""Near-duplicate search over 64-bit fingerprints, using vantage-point trees.

Each node assigns a fingerprint to its inner or outer branch by Hamming distance from a vantage
point. By the triangle inequality, two fingerprints within `radius` of each other differ by at most
`radius` in that distance. Replicating a boundary band of that width to both branches therefore
puts every near pair in a common branch, so no cross-branch comparisons are needed.

Random fingerprints concentrate around the median distance, so a band of width four would replicate
38% of them at every level. Instead, the bits are split into subsets with one tree each, using
enough subsets that a near pair differs by at most one bit in one of them. A band of width one
replicates 17%.

Spark routes fingerprints through the upper levels, whose leaves are the shards. Each task then
builds the subtree for its shard locally.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwork.llm.documents import broadcast_if_small

SHARD_SIZE = 16_384

_ALL_BITS = np.uint64(2**64 - 1)
_LEAF_SIZE = 256
_VANTAGE_TRIES = 3
_COMPARISON_BATCH_SIZE = 1 << 20

# Fraction of a node's fingerprints per branch: the typical value, and the cutoff for a useful split.
_USUAL_BRANCH, _USELESS_BRANCH = 0.59, 0.72

# A shard is split into tiles once it exceeds its target size by this factor.
_SKEW_FACTOR = 4


def find_spanning_edges(
    points: DataFrame, num_points: int, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`point`, `other`) spanning the connected components of the near-pair graph.

    Near pairs are those within `max_distance`. `points` holds `num_points` distinct longs in the
    `point` column. Each task finds every near pair in its shard but emits at most one edge per
    point, so the output stays linear in size even for dense clusters.
    """
    num_trees = max_distance // 2 + 1
    radius = max_distance // num_trees
    depth = math.ceil(
        math.log(max(num_points / shard_size, 1)) / -math.log(_USUAL_BRANCH)
    )
    shards = _route_points(points, num_trees, radius, min(depth, 64 // num_trees))

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["point"].to_numpy())
        mask = shard["mask"].to_numpy().view(np.uint64)[0]
        roots = np.arange(len(values))
        for left, right in find_near_pairs(
            values.view(np.uint64), max_distance, mask, radius
        ):
            _union_components(roots, left, right)
        is_child = roots != np.arange(len(values))
        return pa.table({"point": values[is_child], "other": values[roots[is_child]]})

    tiles = _tile_skewed_shards(shards, _SKEW_FACTOR * shard_size)
    return tiles.groupBy("mask", "node", "tile").applyInArrow(
        find_shard_edges, "point long, other long"
    )


def _route_points(
    points: DataFrame, num_trees: int, radius: int, depth: int
) -> DataFrame:
    """Route each point to at least one `node` in every tree. The bit `mask` identifies the tree.

    An upper node uses a hash of its ID as the vantage point, so the median distance is half the
    bit count. The upper levels therefore need no sampling or broadcast, regardless of depth.
    """
    # Assign bits to trees in pairs, because an even bit count splits evenly around the band.
    masks = [
        sum(3 << bit for bit in range(2 * tree, 64, 2 * num_trees))
        for tree in range(num_trees)
    ]
    signed_masks = [
        F.lit(int(mask)).cast("long")
        for mask in np.array(masks, np.uint64).view(np.int64)
    ]
    routed = points.select("point", F.explode(F.array(*signed_masks)).alias("mask"))
    routed = routed.withColumn("node", F.lit(1).cast("long"))
    diff_bits = F.col("point").bitwiseXOR(F.xxhash64("mask", "node"))
    distance = F.bit_count(diff_bits.bitwiseAND(F.col("mask")))
    threshold = F.shiftright(F.bit_count("mask") - radius, 1)
    first_child = 2 * F.col("node") + (distance > threshold + radius).cast("long")
    last_child = 2 * F.col("node") + (distance > threshold).cast("long")
    for _ in range(depth):
        routed = routed.select(
            "point",
            "mask",
            F.explode(F.sequence(first_child, last_child)).alias("node"),
        )
    return routed


def _tile_skewed_shards(shards: DataFrame, max_rows: int) -> DataFrame:
    """Hash each skewed shard into buckets and assign a `tile` to every pair of buckets."""
    sizes = shards.groupBy("mask", "node").count().filter(F.col("count") > max_rows)
    skewed_shards = sizes.select(
        "mask", "node", F.ceil(2 * F.col("count") / max_rows).alias("parts")
    )
    num_buckets = F.col("parts")
    bucket = F.pmod(F.xxhash64("point"), num_buckets)
    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), num_buckets - 1), bucket),
        lambda other: F.least(bucket, other) * num_buckets + F.greatest(bucket, other),
    )
    return shards.join(
        broadcast_if_small(skewed_shards), ["mask", "node"], "left"
    ).select("mask", "node", "point", F.explode_outer(tiles).alias("tile"))


def find_near_pairs(
    points: np.ndarray, max_distance: int, mask: np.uint64, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for points within `max_distance` of each other.

    Only pairs that are also within `radius` on the masked bits are guaranteed to be found.
    """
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        branches = len(indices) > _LEAF_SIZE and (
            _split_node(values, mask, radius)
            or _split_node(values, _ALL_BITS, max_distance)
        )
        if branches:
            stack += [indices[branch] for branch in branches]
            continue
        step = max(1, _COMPARISON_BATCH_SIZE // len(indices))
        for start in range(0, len(indices), step):
            distances = np.bitwise_count(
                values[start : start + step, None] ^ values[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), distances.shape[1]
            )
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _split_node(
    values: np.ndarray, mask: np.uint64, radius: int
) -> tuple[np.ndarray, ...] | None:
    """Return boolean masks for the inner and outer branches, or None if no useful split is found."""
    for vantage_point in values[:: len(values) // _VANTAGE_TRIES + 1]:
        distances = np.bitwise_count((values ^ vantage_point) & mask)
        cum_counts = np.cumsum(np.bincount(distances, minlength=65 + radius))
        max_branch_sizes = np.maximum(
            cum_counts[radius : 65 + radius], len(values) - cum_counts[:65]
        )
        threshold = int(max_branch_sizes.argmin())
        if max_branch_sizes[threshold] < _USELESS_BRANCH * len(values):
            return distances <= threshold + radius, distances > threshold
    return None


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, pointing every index at its component's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
