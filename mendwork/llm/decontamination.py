"""Detect benchmark passages in training documents using winnowing fingerprints.

Winnowing selects the minimum from each run of consecutive k-gram hashes. A run spans at most one
benchmark window, so a document containing the window selects the same k-gram as the benchmark and
there are no false negatives. Matching fingerprints are then expanded to full windows and compared
word by word to eliminate false positives.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.functions.logic import first_match
from mendwork.llm.documents import (
    wrap_rows,
    document_key,
    broadcast_if_small,
    let,
    map_sliding_windows,
    text_or_empty,
)
from mendwork.operators.columns import project
from mendwork.operators.joins import lookup_join
from mendwork.sources.scratch import materialize_with_metrics

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Java regexes use a lookup table for single characters, which is several times faster than ranges.
_WORD = "[^" + "".join(rf"\x{ord(separator):02x}" for separator in _SEPARATORS) + "]+"

# Pack the k-gram's position into the low bits of its hash, so a single minimum yields both.
_BIT_POSITION_MASK = (1 << 31) - 1

# Longer k-grams would barely improve selectivity and would produce more fingerprints.
_MAX_GRAM_WORDS = 6

# Maximum number of 64-bit rows in the bitmap filter, regardless of benchmark size.
_BITMAP_ROWS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Report where word windows from the benchmark (`item_id`, `text`) occur in each document.

    An item shorter than `window` words forms a single window; an item with no words is skipped.
    Returns `doc_id`, `n_words`, `n_hit` (words covered by a match), `spans` (zero-based word
    offsets of the matches, end exclusive), the distinct `item_ids`, and `contaminated` (`n_hit`
    is positive and at least `threshold_percent` percent of `n_words`).

    Null text has no words. Items with a null id count as matches but are omitted from `item_ids`.
    Rows with null or duplicate ids are each evaluated on their own text.
    """
    word_counts = project(
        docs, key=document_key(), n_words=F.regexp_count(text_or_empty(), F.lit(_WORD))
    )
    matches = _find_matches(docs, benchmark, window).drop("n_words")
    return project(
        lookup_join(word_counts, matches, ["key"]),
        doc_id="key.doc_id",
        n_words=F.col("n_words").cast("long"),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        spans=F.coalesce("spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
    ).withColumn("contaminated", _is_contaminated(threshold_percent))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        _find_matches(docs, benchmark, window)
        .filter(_is_contaminated(threshold_percent))
        .select("key")
    )
    keyed_docs = wrap_rows(docs, key=document_key())
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def winnow(texts: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return one row per k-gram selected from `words`, adding its 1-based position `at` and `k`.

    For each length in `spans`, every run of that many words contains a selected k-gram. Runs are
    exploded into rows because Spark generates code for row expressions but interprets lambdas.
    """
    start, columns = F.col("start"), texts.columns
    exploded = texts.withColumn("hashes", _hash_words("words")).select(
        # A plain `posexplode` would make Spark tokenize the text again to filter out empty arrays.
        "*",
        F.posexplode_outer("hashes").alias("start", "hash"),
    )
    min_hash_columns, gram_structs = {}, []
    for span in spans:
        gram_hashes = _hash_grams(start, span, first=-1)
        min_hash_columns |= {
            f"before_{span}": _least(gram_hashes[:-1]),
            f"least_{span}": _least(gram_hashes[1:]),
        }
        min_hash = F.col(f"least_{span}")
        is_new = (start == 0) | (min_hash != F.col(f"before_{span}"))
        position = F.when(
            is_new & (start + span <= F.size("hashes")), _bit_position(min_hash)
        )
        gram_structs.append(
            F.struct(position.alias("at"), F.lit(_gram_size(span)).alias("k"))
        )
    selected_grams = exploded.withColumns(min_hash_columns).select(
        *columns, F.inline(F.array(*gram_structs))
    )
    return selected_grams.filter(F.col("at").isNotNull())


def _gram_size(span: int) -> int:
    return min(span, max(3, span // 2), _MAX_GRAM_WORDS)


def _hash_words(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_grams(start: Column, span: int, first: int = 0) -> list[Column]:
    """Combine word `hashes` into k-gram hashes, from `start + first` to the end of the span."""
    k = _gram_size(span)
    word_hashes = {
        n: F.coalesce(F.get("hashes", start + n), F.lit(0)) for n in range(first, span)
    }
    gram_hashes = []
    for offset in range(first, span - k + 1):
        gram_hash = word_hashes[offset]
        for word_offset in range(offset + 1, offset + k):
            gram_hash = F.shiftleft(gram_hash, 1).bitwiseXOR(word_hashes[word_offset])
        gram_hashes.append(
            gram_hash.bitwiseAND(~_BIT_POSITION_MASK).bitwiseOR(start + (offset + 1))
        )
    return gram_hashes


def _least(values: Sequence[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _bit_position(gram_hash: Column) -> Column:
    return gram_hash.bitwiseAND(_BIT_POSITION_MASK).cast("int")


def _is_contaminated(threshold_percent: int) -> Column:
    n_hit = F.col("n_hit").cast("long")
    n_words = F.col("n_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= threshold_percent * n_words)


def _tokenize() -> Column:
    normalized = F.translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _fingerprint(words: str) -> Column:
    return F.xxhash64(F.slice(words, F.col("at"), F.col("k")))


def _find_matches(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row for each distinct document that contains a benchmark window."""
    windows, spans = _build_benchmark_windows(benchmark, window)
    window_offsets = windows.select(
        "fingerprint", "lead", F.size("window").alias("length")
    ).distinct()
    candidates = _find_candidate_fingerprints(docs, windows, spans, window)
    start = F.col("at") - F.col("lead")
    window_words = F.slice("context", start - F.col("context_at") + 1, F.col("length"))
    candidate_windows = project(
        lookup_join(candidates, window_offsets, ["fingerprint"], "inner"),
        key="key",
        n_words="n_words",
        start=start - 1,
        window=F.when(start >= 1, window_words),
    )
    span = F.struct("start", (F.col("start") + F.size("window")).alias("end"))
    return (
        candidate_windows.join(windows.select("window", "item_id"), "window")
        .groupBy("key", "n_words")
        .agg(
            F.sort_array(F.collect_set(span)).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", _count_covered_positions(F.col("spans")))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return each item's windows, fingerprinted at word offset `lead`, and the span lengths used.

    Fingerprints selected for a full window could miss a short item, so its span length is found
    by repeatedly halving `window` until it fits within the item.
    """
    spans = [window >> shift for shift in range(window.bit_length())]

    def build_windows(words: Column) -> Column:
        full_windows = map_sliding_windows(
            words, window, lambda window_words, _: window_words
        )
        return F.when(F.size(words).between(1, window), F.array(words)).otherwise(
            full_windows
        )

    def select_by_span(values: Sequence[Column]) -> Column:
        return first_match(
            [(F.size("window") >= s, value) for s, value in zip(spans, values)]
        )

    windows, metrics = materialize_with_metrics(
        benchmark.select(
            "item_id", F.explode(let(_tokenize(), build_windows)).alias("window")
        )
        .distinct()
        .withColumn("span", select_by_span([F.lit(span) for span in spans]))
        .withColumn("k", select_by_span([F.lit(_gram_size(span)) for span in spans]))
        .withColumn("hashes", _hash_words("window"))
        .withColumn(
            "at",
            _bit_position(
                select_by_span([_least(_hash_grams(F.lit(0), s)) for s in spans])
            ),
        )
        .withColumns({"fingerprint": _fingerprint("window"), "lead": F.col("at") - 1})
        .drop("hashes", "at", "k"),
        spans=F.collect_set("span"),
    )
    return windows, sorted(metrics["spans"]) or [window]


def _find_candidate_fingerprints(
    docs: DataFrame, windows: DataFrame, spans: Sequence[int], window: int
) -> DataFrame:
    """Return document fingerprints that may match the benchmark, with their surrounding words.

    A fixed-size broadcast bitmap filters out nearly all non-matches before any shuffle.
    """
    bucket = F.pmod(F.shiftright("fingerprint", 6), F.lit(_BITMAP_ROWS))
    bit_index = F.col("fingerprint").bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = windows.groupBy(bucket.alias("cell")).agg(F.bit_or(bit_mask).alias("bits"))

    words = F.col("words")
    grams = winnow(project(docs, key=document_key(), words=_tokenize()), spans)
    fingerprints = grams.withColumn("fingerprint", _fingerprint("words"))
    in_bitmap = (bucket == F.col("cell")) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    context_start = F.greatest(F.col("at") - (window - 1), F.lit(1))
    return project(
        fingerprints.join(F.broadcast(bitmap), in_bitmap, "left_semi"),
        key="key",
        n_words=F.size(words),
        fingerprint="fingerprint",
        at="at",
        context_at=context_start,
        context=F.slice(words, context_start, 2 * window - 1),
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by the sorted spans."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.alias("covered"), max_end.alias("reached"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        newly_covered = max_end - F.greatest(acc["reached"], span["start"])
        return make_state(acc["covered"] + newly_covered, max_end)

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["covered"]
