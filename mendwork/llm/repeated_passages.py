"""Exact substring deduplication across documents using a distributed sparse suffix sort.

Tasks sort the sparse suffixes of their texts into runs (`suffixes`), partition each run into
buckets by anchor and shuffle the front-coded segments. Each bucket merges its segments with loser
trees (`loser_trees`) into its part of the suffix array, where longest common prefix (LCP) lengths
identify equal windows. Matching always compares bytes; hashes only decide where that happens.

Frequent passages do not cause skew. Equal suffixes are deduplicated before each shuffle, the
windows around a hot anchor are partitioned individually, and a large corpus is shuffled in several
levels so that every merge has a bounded number of runs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwork.llm.blocks import iter_text_blocks
from mendwork.llm.documents import text_or_empty
from mendwork.llm.loser_trees import merge_runs
from mendwork.llm.suffixes import (
    ANCHOR_CELLS,
    Suffixes,
    SuffixLayout,
    anchor_cells,
    as_strings,
    common_prefix_lengths,
    concat_suffixes,
)
from mendwork.operators.columns import project
from mendwork.operators.joins import lookup_join, union_all
from mendwork.sources.scratch import materialize

WINDOW_BYTES = 50

# Target suffix count per sort or merge, and the maximum number of segments per run.
RUN_SUFFIXES = 300_000
FAN_OUT = 1024

_BLOCK_BYTES = 1 << 16
_SAMPLE_ONE_IN = 64
_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A range of windows, starting at offsets `first` to `last`, that also occur in an earlier document.
_MATCH_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("first", "<i4"),
        ("last", "<i4"),
        ("recurs", "?"),
    ]
)
_MATCH_COLUMNS = "doc long, variant long, first int, last int, recurs boolean"
_PIECE_COLUMNS = "task int, run binary, matches binary"
_RESULT_COLUMNS = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    run_suffixes: int = RUN_SUFFIXES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every span of `window` UTF-8 bytes that also occurs in a document with a smaller id.

    For each row, returns `doc_id`, `n_bytes`, the maximal `removed` byte ranges (end exclusive) and
    the `kept` bytes. A removal may split a multi-byte character. Windows are matched against the
    original input and never cross text boundaries. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and a null id counts as the largest.
    """
    layout = SuffixLayout(window)
    texts, total_bytes = _keyed_texts(docs)
    # On average, a suffix covers half as many windows as there are anchor positions in a window.
    num_buckets = math.ceil(total_bytes / (layout.max_lead / 2 + 1) / run_suffixes) or 1
    levels = math.ceil(math.log(num_buckets, fan_out)) or 1
    # Every level rewrites its suffixes, so split them over `levels` passes to bound disk usage.
    level_fan_out = math.ceil((num_buckets / levels) ** (1 / levels))
    hot_cells = _find_hot_cells(texts, layout, run_suffixes, num_buckets)
    sorters = (
        _MultilevelMergeSort(layout, run_suffixes, levels, level_fan_out, hot_cells, i)
        for i in range(levels)
    )
    matches = (
        union_all(
            _materialize_with_shuffle_cleanup(sorter.find_matches(texts))
            for sorter in sorters
        )
        .groupBy("doc", "variant")
        .agg(F.collect_list(F.struct("first", "last", "recurs")).alias("matches"))
    )
    joined = lookup_join(texts, matches, ["doc", "variant"]).select(
        "doc_id", "text", "matches"
    )
    return joined.mapInArrow(
        lambda batches: (_remove_matched_ranges(b, window) for b in batches),
        _RESULT_COLUMNS,
    )


def _materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and eagerly delete its shuffle files to free disk space for the texts."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _keyed_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts keyed by `doc` and `variant`, and their total size in bytes."""
    texts = project(
        docs,
        doc_id=F.col("doc_id").cast("long"),
        doc=F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)),
        variant=F.xxhash64(text_or_empty()),
        text=text_or_empty().cast("binary"),
    )
    total_bytes, has_duplicate_ids = (
        texts.groupBy("doc")
        .agg(F.sum(F.length("text")).alias("size"), F.count("*").alias("rows"))
        .agg(F.sum("size"), F.max("rows") > 1)
        .first()
    )
    # When ids are unique, a constant variant saves eight bytes per suffix.
    return (
        texts
        if has_duplicate_ids
        else texts.withColumn("variant", F.lit(0).cast("long"))
    ), total_bytes or 0


def _find_hot_cells(
    texts: DataFrame, layout: SuffixLayout, run_suffixes: int, num_buckets: int
) -> list[int]:
    """Return the hash cells with an anchor frequent enough to add a quarter run to its bucket.

    The number of cells is fixed, which bounds the collected result. Sampling only affects
    partitioning: dense and sparse suffixes find the same matches.
    """

    def extract_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES, layout.window):
            cells = anchor_cells(layout.suffixes_of(block).rows)
            yield pa.record_batch({"cell": cells})

    threshold = run_suffixes / 4 + 2 * run_suffixes * num_buckets / ANCHOR_CELLS
    sample = texts.select("doc", "variant", "text").sample(1 / _SAMPLE_ONE_IN, seed=0)
    cell_counts = sample.mapInArrow(extract_cells, "cell int").groupBy("cell").count()
    return [
        row.cell
        for row in cell_counts.filter(
            F.col("count") * _SAMPLE_ONE_IN > threshold
        ).collect()
    ]


@dataclass(frozen=True)
class _MultilevelMergeSort:
    """A merge sort with `levels` levels, each of which partitions a run into `fan` segments.

    A task id has one base-`fan` digit per level. Each level replaces one digit with a digit of the
    suffix's partition hash, so a task merges about `fan` segments, and the last level's tasks are
    the buckets. The rest of the hash assigns the suffix to one of `levels` passes, and `share`
    selects the pass that this instance runs.
    """

    layout: SuffixLayout
    run_suffixes: int
    levels: int
    fan: int
    common_cells: list[int]
    share: int

    def find_matches(self, texts: DataFrame) -> DataFrame:
        # Sort so that a retried task builds the same runs regardless of input row order.
        sorted_texts = texts.select("doc", "variant", "text").sortWithinPartitions(
            "doc", "variant"
        )
        segments = sorted_texts.mapInArrow(
            lambda batches: self._sort(batches), _PIECE_COLUMNS
        )
        for level in range(1, self.levels + 1):
            segments = self._merge_level(segments, level)
        return segments

    def _merge_level(self, segments: DataFrame, level: int) -> DataFrame:
        def merge_and_partition(group: pa.Table) -> pa.Table:
            run, lcp, matches = self._merge(group)
            task_id = group["task"][0].as_py()
            return pa.Table.from_batches(
                [self._deal(run, lcp, matches, task_id, level)]
            )

        def merge_and_match(group: pa.Table) -> pa.Table:
            run, lcp, matches = self._merge(group)
            matches = np.concatenate(
                [matches, _find_matching_windows(self.layout, run, lcp)]
            )
            return pa.table(
                {
                    name: np.ascontiguousarray(matches[name])
                    for name in _MATCH_DTYPE.names
                }
            )

        grouped = segments.repartitionById(self.fan**self.levels, "task").groupBy(
            "task"
        )
        if level < self.levels:
            return grouped.applyInArrow(merge_and_partition, _PIECE_COLUMNS)
        return grouped.applyInArrow(merge_and_match, _MATCH_COLUMNS)

    def _sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_cell_mask = (
            np.isin(np.arange(ANCHOR_CELLS), self.common_cells)
            if self.common_cells
            else None
        )
        buffer, count = [], 0
        for block in iter_text_blocks(
            batches, min(_BLOCK_BYTES, self.run_suffixes), self.layout.window
        ):
            suffixes = self.layout.suffixes_of(block, hot_cell_mask)
            pass_ids = (
                self.layout.routes(suffixes) // self.fan**self.levels % self.levels
            )
            buffer.append(suffixes.take(np.flatnonzero(pass_ids == self.share)))
            if (count := count + len(buffer[-1].rows)) >= self.run_suffixes:
                yield self._first_pieces(buffer)
                count = 0
        if count:
            yield self._first_pieces(buffer)

    def _first_pieces(self, buffer: list[Suffixes]) -> pa.RecordBatch:
        """Sort and partition the buffered suffixes, clearing `buffer` early to free memory."""
        run = concat_suffixes(buffer)
        buffer.clear()
        task_id = hash(run.origins[0].item()) % self.fan**self.levels
        run = run.take(np.argsort(as_strings(run.rows), kind="stable"))
        return self._deal(
            run, common_prefix_lengths(run.rows), np.zeros(0, _MATCH_DTYPE), task_id, 0
        )

    def _deal(
        self,
        run: Suffixes,
        lcp: np.ndarray,
        matches: np.ndarray,
        task_id: int,
        level: int,
    ) -> pa.RecordBatch:
        """Partition a sorted run for the next level, forwarding the matches found so far."""
        distinct_indices, new_matches = _deduplicate_suffixes(run, lcp)
        run, place_value = run.take(distinct_indices), self.fan**level
        digits = (self.layout.routes(run) // place_value % self.fan).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        unique_digits, starts = np.unique(digits[order], return_index=True)
        target_tasks = (
            task_id
            + (unique_digits.astype(np.int32) - task_id // place_value % self.fan)
            * place_value
        )
        match_chunks = np.array_split(
            _merge_adjacent_matches(np.concatenate([matches, new_matches])),
            len(target_tasks),
        )
        return pa.record_batch(
            {
                "task": target_tasks,
                "run": [
                    self.layout.encode(run.take(indices))
                    for indices in np.split(order, starts[1:])
                ],
                "matches": [
                    zstandard.compress(chunk.tobytes(), 1) for chunk in match_chunks
                ],
            }
        )

    def _merge(self, segments: pa.Table) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        runs, lcp = zip(
            *(self.layout.decode(segment.as_py()) for segment in segments["run"])
        )
        run_ends = np.cumsum([len(run_lcp) for run_lcp in lcp])
        runs = concat_suffixes(runs)
        order, lcp = merge_runs(runs.rows, np.concatenate(lcp), run_ends)
        match_bytes = b"".join(
            map(zstandard.decompress, segments["matches"].to_pylist())
        )
        return runs.take(order), lcp, np.frombuffer(match_bytes, _MATCH_DTYPE)


def _build_matches(
    origins: np.ndarray, max_leads: np.ndarray, min_leads: np.ndarray
) -> np.ndarray:
    matches = np.zeros(len(origins), _MATCH_DTYPE)
    for name in ("doc", "variant", "recurs"):
        matches[name] = origins[name]
    matches["first"], matches["last"] = (
        origins["place"] - max_leads,
        origins["place"] - min_leads,
    )
    return matches


def _merge_adjacent_matches(matches: np.ndarray) -> np.ndarray:
    """Merge adjacent matches within each text. Assumes that no two matches share a window."""
    matches = matches[
        np.lexsort([matches[name] for name in ("first", "variant", "doc")])
    ]
    is_adjacent = matches["first"][1:] == matches["last"][:-1] + 1
    for name in ("doc", "variant", "recurs"):
        is_adjacent &= matches[name][1:] == matches[name][:-1]
    merged = matches[np.append(True, ~is_adjacent)[: len(matches)]]
    merged["last"] = matches["last"][np.append(~is_adjacent, True)[: len(matches)]]
    return merged


def _deduplicate_suffixes(
    run: Suffixes, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate equal suffixes, keeping one for each text that has the smallest id.

    Returns the retained indices and the matches for texts with larger ids. Sets `recurs` in place
    on a suffix that replaces duplicates within its own text.
    """
    origins = run.origins
    is_duplicate = lcp == run.rows.shape[1]
    group_ids = np.cumsum(~is_duplicate) - 1
    members = np.flatnonzero(is_duplicate | np.append(is_duplicate[1:], False))
    keys = np.stack(
        [origins["variant"][members], origins["doc"][members], group_ids[members]]
    )
    order = np.lexsort(keys)
    members = members[order]
    repeats_in_text = ~np.diff(keys[:, order]).any(axis=0)
    origins["recurs"][members[:-1][repeats_in_text]] = True
    is_representative = np.ones(len(origins), bool)
    is_representative[members[1:][repeats_in_text]] = False
    min_doc_ids = np.minimum.reduceat(origins["doc"], np.flatnonzero(~is_duplicate))
    in_later_doc = origins["doc"] > min_doc_ids[group_ids]
    matched = run.take(np.flatnonzero(is_representative & in_later_doc))
    return np.flatnonzero(is_representative & ~in_later_doc), _build_matches(
        matched.origins, *matched.leads()
    )


def _find_matching_windows(
    layout: SuffixLayout, run: Suffixes, lcp: np.ndarray
) -> np.ndarray:
    """Find the matches within one bucket of the suffix array.

    Windows that start `lead` bytes before their anchors are equal if their suffixes have an LCP of
    at least `window - lead` and their reversed leading bytes, sorted separately, have an LCP of at
    least `lead`.
    """
    max_leads, min_leads = run.leads()
    min_leads = np.maximum(
        min_leads, layout.window - np.maximum(lcp, np.append(lcp[1:], 0))
    )
    candidates = np.flatnonzero(min_leads <= max_leads)
    if not len(candidates):
        return np.zeros(0, _MATCH_DTYPE)
    lcp = np.minimum.reduceat(
        lcp[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
    )
    run = run.take(candidates)
    max_leads = max_leads[candidates]
    min_leads = min_leads[candidates]
    leading = layout.lead_bytes(run.rows)
    doc_ids = np.ascontiguousarray(run.origins["doc"])
    leading_order = np.argsort(as_strings(leading), kind="stable")
    leading_lcp = common_prefix_lengths(leading[leading_order])
    leading_rank = np.argsort(leading_order)

    matched = np.zeros((len(candidates), layout.max_lead + 3), bool)
    for lead in range(layout.max_lead + 1):
        members = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        suffix_groups = np.cumsum(lcp < layout.window - lead)[members]
        leading_groups = np.cumsum(leading_lcp < lead)[leading_rank[members]]
        _, group_ids = np.unique(
            suffix_groups << 32 | leading_groups, return_inverse=True
        )
        min_doc_ids = np.full(len(members), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[members])
        matched[members, lead + 1] = doc_ids[members] > min_doc_ids[group_ids]
    suffix_indices, boundaries = np.nonzero(matched[:, 1:] != matched[:, :-1])
    return _build_matches(
        run.origins[suffix_indices[::2]], boundaries[1::2] - 1, boundaries[::2]
    )


def _remove_matched_ranges(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    sizes, removed, kept = [], [], []
    for value, matches in zip(batch["text"], batch["matches"]):
        text = value.as_py()
        removed_bounds = (
            _find_removal_boundaries(text, matches.values, window)
            if matches.is_valid
            else []
        )
        kept_bounds = [0, *removed_bounds, len(text)]
        sizes.append(len(text))
        removed.append(list(zip(removed_bounds[::2], removed_bounds[1::2])))
        kept.append(
            b"".join(
                text[start:end]
                for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
            )
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(sizes, pa.int64()),
            "removed": pa.array(removed, _SPANS),
            "kept": pa.array(kept, pa.binary()),
        }
    )


def _find_removal_boundaries(
    text: bytes, matches: pa.StructArray, window: int
) -> list[int]:
    """Return alternating start and end offsets of the maximal ranges covered by the matches."""
    firsts, lasts, recurs = (
        field.to_numpy(zero_copy_only=False) for field in matches.flatten()
    )
    if recurs.any():
        repeated_windows = {
            text[start : start + window]
            for first, last in zip(firsts[recurs], lasts[recurs])
            for start in range(first, last + 1)
        }
        starts = [
            i
            for i in range(len(text) - window + 1)
            if text[i : i + window] in repeated_windows
        ]
        firsts, lasts = np.append(firsts, starts), np.append(lasts, starts)
    starts = np.sort(firsts)
    ends = np.sort(lasts) + window
    gaps = starts[1:] > ends[:-1]
    ranges = np.column_stack(
        [starts[np.append(True, gaps)], ends[np.append(gaps, True)]]
    )
    return ranges.ravel().tolist()
