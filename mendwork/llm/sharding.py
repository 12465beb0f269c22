"""Document sharding with Maglev consistent hashing.

The lookup table has a prime number of slots, and each shard has its own permutation of them. In
round-robin order, each shard claims its first free slot (Eisenbud et al., NSDI 2016). Slot counts
therefore differ by at most one, and adding or removing a shard moves few documents between the
other shards.
"""

import json
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = range(64)
TABLE_SIZE = 65_537

# The lookup table is broadcast. Its size is configured and does not grow with the corpus.
MAX_TABLE_SIZE = 1 << 21


def assign_slots(shards: Iterable[int] = SHARDS, size: int = TABLE_SIZE) -> list[int]:
    """Return the shard that owns each slot. Listing a shard twice doubles its weight."""
    shard_order = sorted(shards)
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}: {size}"
        )
    if not 0 < len(shard_order) <= size:
        raise ValueError(f"there must be from 1 to {size} shards")
    preferences = {shard: _preferred_slots(shard, size) for shard in shard_order}
    owners: dict[int, int] = {}
    for shard in islice(cycle(shard_order), size):
        owners[next(slot for slot in preferences[shard] if slot not in owners)] = shard
    return [owners[slot] for slot in range(size)]


def build_lookup_table(
    spark: SparkSession, shards: Iterable[int] = SHARDS, size: int = TABLE_SIZE
) -> DataFrame:
    """Build the Maglev lookup table as a DataFrame of `slot` and `shard`."""
    owners = F.from_json(F.lit(json.dumps(assign_slots(shards, size))), "array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(owners).alias("slot", "shard")
    )


def assign_shards(
    docs: DataFrame, shards: Iterable[int] = SHARDS, size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the `shard` column without a shuffle.

    The shard key is `doc_id` alone, so rows with the same id are colocated regardless of text, and
    large sources or duplicate texts do not cause skew. Rows with a null id are sharded by text.
    """
    df = docs.drop("shard")
    lookup = build_lookup_table(docs.sparkSession, shards, size)
    key_hash = F.xxhash64(df["doc_id"], F.when(df["doc_id"].isNull(), df["text"]))
    sharded = df.join(
        F.broadcast(lookup), F.pmod(key_hash, F.lit(size)) == lookup["slot"]
    )
    return sharded.drop(lookup["slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    # Rebalancing coalesces a small shard into one file and still splits a large one across tasks.
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _preferred_slots(shard: int, size: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any step visits every slot because `size` is prime."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))
