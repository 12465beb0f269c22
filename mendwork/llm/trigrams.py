"""An inverted index of byte trigrams, and Boolean trigram queries derived from regexes.

ASCII letters are indexed in lowercase, so one index serves patterns of either case. Queries may
produce false positives but never false negatives.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from re import _parser as pattern_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.functions.logic import all_true, any_true
from mendwork.llm.blocks import iter_text_blocks

_BLOCK_BYTES = 1 << 20

# A subpattern that can match more strings than this is not expanded into required trigrams.
_MAX_LITERALS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigram codes and subqueries: AND if `needs_all`, otherwise OR."""

    needs_all: bool
    terms: tuple["int | TrigramQuery", ...]

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, int) else t.trigrams() for t in self.terms)
        )

    def admits(self, doc_trigrams: Column) -> Column:
        """Build a predicate that tests whether a document's trigram array satisfies the query."""
        return (all_true if self.needs_all else any_true)(
            (
                F.array_contains(doc_trigrams, term)
                if isinstance(term, int)
                else term.admits(doc_trigrams)
            )
            for term in self.terms
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query for the trigrams an ASCII-mode regex requires, or `MATCH_ALL` if none."""
    return _analyze_sequence(pattern_parser.parse(pattern, re.ASCII))[1]


def posting_key() -> Column:
    """Return the row key used in posting lists. Hash collisions only add extra candidates."""
    return F.xxhash64("doc_id", "text")


def build_postings(
    docs: DataFrame, trigrams: Collection[int] | None = None
) -> DataFrame:
    """Build posting lists (`trigram`, `keys`) for the given trigrams, or for all by default.

    A trigram gets one row per 1 MB text block containing it, which bounds the list size for
    frequent trigrams.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(1 << 24, trigrams is None)
        is_indexed[list(trigrams or ())] = True
        for block in iter_text_blocks(batches, _BLOCK_BYTES, window=3):
            data = block.data.lower() + b"\0"
            codes = np.ndarray(len(data) - 3, ">u4", data, strides=1) >> 8
            positions = np.flatnonzero(is_indexed[codes] & block.window_fits(3))
            pairs = np.sort(
                codes[positions].astype(np.int64) << 32 | block.pieces_at(positions)
            )
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            unique_codes, starts = np.unique(pairs >> 32, return_index=True)
            offsets = np.append(starts, len(pairs)).astype(np.int32)
            keys = pa.ListArray.from_arrays(offsets, block.keys[pairs & 0xFFFFFFFF, 0])
            yield pa.record_batch(
                {"trigram": unique_codes.astype(np.int32), "keys": keys}
            )

    texts = docs.select(posting_key().alias("key"), F.col("text").cast("binary"))
    return texts.mapInArrow(index_partition, "trigram int, keys array<long>")


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write a full trigram index, reusable by future rules, to a new directory and read it back."""
    postings = build_postings(docs).sortWithinPartitions("trigram")
    postings.write.parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def _all_of(terms: Iterable["int | TrigramQuery"]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _query_from_literals(literals: set[bytes]) -> TrigramQuery:
    return _any_of(
        _all_of(int.from_bytes(literal[i : i + 3]) for i in range(len(literal) - 2))
        for literal in sorted(literals)
    )


# The literals a subpattern can match (None if too many to enumerate) and its trigram query.
_Analysis = tuple[set[bytes] | None, TrigramQuery]


def _analyze_sequence(nodes: Iterable[tuple]) -> _Analysis:
    """Concatenate adjacent nodes' literals, up to `_MAX_LITERALS`, so trigrams can span nodes."""
    required, prefixes = [], {b""}
    for operator, argument in nodes:
        literals, query = _analyze_node(operator.name, argument)
        if literals and len(prefixes) * len(literals) <= _MAX_LITERALS:
            prefixes = {left + right for left in prefixes for right in literals}
        else:
            required += [_query_from_literals(prefixes), query]
            prefixes = (
                literals if literals and len(literals) <= _MAX_LITERALS else {b""}
            )
    return None if required else prefixes, _all_of(
        [*required, _query_from_literals(prefixes)]
    )


def _analyze_node(operator: str, argument: object) -> _Analysis:
    match operator, argument:
        case "LITERAL", code:
            return {chr(code).encode().lower()}, MATCH_ALL
        case "RANGE", (low, high) if high - low < _MAX_LITERALS:
            return {
                chr(code).encode().lower() for code in range(low, high + 1)
            }, MATCH_ALL
        case "IN", members:
            return _analyze_alternation(
                [_analyze_node(kind.name, value) for kind, value in members]
            )
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case ("SUBPATTERN", (_, _, _, nodes)) | ("ATOMIC_GROUP", nodes):
            return _analyze_sequence(nodes)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            nodes,
        ):
            # Three repetitions produce every trigram that further repetitions would.
            mandatory = _analyze_sequence(list(nodes) * min(min_repeats, 3))
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([mandatory, _analyze_sequence(nodes)])
            return (
                mandatory if min_repeats == max_repeats <= 3 else (None, mandatory[1])
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}, MATCH_ALL
    return None, MATCH_ALL


def _analyze_alternation(alternatives: list[_Analysis]) -> _Analysis:
    literal_sets, queries = zip(*alternatives)
    return set().union(*literal_sets) if all(literal_sets) else None, _any_of(queries)
