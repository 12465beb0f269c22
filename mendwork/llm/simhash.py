"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mendwork.llm.documents import wrap_rows, document_key, text_or_empty
from mendwork.llm.vantage import SHARD_SIZE, find_spanning_edges
from mendwork.operators.columns import project
from mendwork.operators.graphs import connected_components
from mendwork.operators.joins import lookup_join
from mendwork.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42

# Maximum shingles per batch, so that per-bit vote counts do not overflow uint16.
_VOTE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half its shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle is counted. A text with fewer
    than `shingle_words` words is a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return F.arrow_udf(fingerprint_batch, "long")(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are connected components, with edges between fingerprints at a Hamming distance of at
    most `max_distance`. Null and empty texts share fingerprint zero. Grouping depends only on text,
    so a duplicate id may appear in several groups. A group with only null ids has a null
    `component_id`.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    points = _group_fingerprints(fingerprints, max_distance, shard_size)
    components = lookup_join(
        points.drop("first"), _get_first_rows(points, "group"), ["group"]
    )
    return project(
        lookup_join(fingerprints, components, ["point"]),
        doc_id="key.doc_id",
        fingerprint="point",
        component_id="first.key.doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `group_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties are broken deterministically by the
    hash of the text and then of the whole row.
    """
    points = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, shard_size
    )
    canonical_keys = _get_first_rows(points, "group").select("first.key")
    # Partial aggregation deduplicates rows before the single shuffle, which the join then reuses.
    # Spark would push a semi join below the aggregate and shuffle the texts twice.
    deduplicated = (
        wrap_rows(docs, key=document_key())
        .withColumn("tie", F.xxhash64(F.to_json(F.col("row").dropFields("text"))))
        .groupBy("key")
        .agg(F.min_by("row", "tie").alias("row"))
    )
    return deduplicated.join(canonical_keys, "key").select("row.*")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    point = fingerprint(text_or_empty(), shingle_words)
    return materialize(project(docs, key=document_key(), point=point))


def _get_first_rows(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("first").alias("first"))


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct fingerprint as `point`, with its `first` row and its `group`."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("without_id"), "key")
    points, metrics = materialize_with_metrics(
        _get_first_rows(fingerprints.withColumn("first", sort_key), "point"),
        count=F.count("*"),
    )
    edges = find_spanning_edges(
        points.select("point"), metrics["count"], max_distance, shard_size
    )
    components = connected_components(edges).toDF("point", "group")
    grouped = points.join(components, "point", "left")
    return materialize(grouped.withColumn("group", F.coalesce("group", "point")))
