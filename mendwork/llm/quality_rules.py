"""Heuristic quality rules, with failures stored as a bitmask in a metrics table.

Each text is read once to compute its metrics and set one bit per failed rule. A policy is a mask
over those bits, so new policies and ablations read only the metrics table, not the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.llm.documents import WORD_PATTERN, let, map_sliding_windows, text_or_empty
from mendwork.sources.scratch import create_scratch_folder

REPEAT_WINDOW = 8


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * F.col(count_col) > percent * F.col(total_col)


# Failure conditions. A rule's index is its bit in stored metrics, so append new rules at the end.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: F.col("n_words") < 20,
    "repeated_windows": lambda: _exceeds_percent("n_repeat_words", 30, "n_words"),
    "many_symbols": lambda: _exceeds_percent("n_symbols", 20, "n_words"),
    "repeated_lines": lambda: _exceeds_percent("n_dup_lines", 50, "n_lines"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
    "shouting": lambda: _exceeds_percent("n_capitals", 40, "word_chars"),
    "mostly_digits": lambda: _exceeds_percent("n_digits", 50, "word_chars"),
    # The vocabulary of prose grows faster than the square root of its length.
    "small_vocabulary": lambda: F.col("n_distinct_words") ** 2 < F.col("n_words"),
    "bullet_list": lambda: _exceeds_percent("n_bullet_lines", 90, "n_lines"),
    "cut_off_lines": lambda: _exceeds_percent("n_ellipsis_lines", 30, "n_lines"),
}

RULE_BITS = {name: 1 << idx for idx, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        """Return a predicate for metrics rows that fail any of this policy's rules."""
        return F.col("failed_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy(1, ("too_short", "repeated_windows"))
CURRENT_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "shouting",
        "mostly_digits",
        "small_vocabulary",
        "bullet_list",
        "cut_off_lines",
    ),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's `doc_id`, metrics and `failed_bits` to Parquet and read them back.

    Output goes to `path`, which must not exist, or to scratch storage by default. Null or empty
    text has all-zero metrics and fails `too_short`. Rows are processed independently, so null and
    duplicate IDs are preserved. Other columns are dropped.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    counts_df = docs.select(
        "doc_id",
        let(words, _measure_words).alias("words"),
        let(lines, _measure_lines).alias("lines"),
        _measure_characters(text).alias("characters"),
    ).select("doc_id", "words.*", "lines.*", "characters.*")
    bits = sum(
        F.when(fails(), RULE_BITS[name]).otherwise(0) for name, fails in RULES.items()
    )
    metrics_df = counts_df.withColumn("failed_bits", bits.cast("long"))
    path = path or f"{create_scratch_folder(docs.sparkSession)}/ledger"
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag and the applied `policy_version` to each metrics row."""
    return metrics_df.withColumns(
        {"kept": ~policy.rejects(), "policy_version": F.lit(policy.version)}
    )


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy.

    `n_failed` counts the documents that fail the rule. `n_regained` and `words_regained` count the
    documents and words rejected by that rule alone, which the policy would keep without it.
    `implied_bits` is the bitmask of rules failed by all `n_failed` documents, which helps identify
    redundant rules. It is null if no document fails the rule.
    """
    outcomes = metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(RULE_BITS[rule]).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    bits = F.col("failed_bits")
    fails = bits.bitwiseAND(F.col("bit")) != 0
    is_only_failure = bits.bitwiseAND(F.col("mask")) == F.col("bit")
    return (
        outcomes.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_only_failure, F.col("documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(F.when(fails, bits)).alias("implied_bits"),
        )
    )


def _counts_struct(**values: Column) -> Column:
    return F.struct(*(value.cast("long").alias(name) for name, value in values.items()))


def _measure_words(words: Column) -> Column:
    windows = map_sliding_windows(
        words, REPEAT_WINDOW, lambda window, _: F.array_join(window, " ")
    )
    return _counts_struct(
        n_words=F.size(words),
        word_chars=F.length(F.array_join(words, "")),
        n_distinct_words=F.size(F.array_distinct(words)),
        n_repeat_words=let(windows, _count_words_in_repeats),
    )


def _measure_lines(lines: Column) -> Column:
    return _counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_bullet_lines=F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•]\s"))
        ),
        n_ellipsis_lines=F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    )


def _measure_characters(text: Column) -> Column:
    return _counts_struct(
        n_symbols=F.regexp_count(text, F.lit("[#*$%&|<>]")),
        n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")),
        n_digits=F.regexp_count(text, F.lit("[0-9]")),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams, skipping the sort if there are none."""
    sorted_windows = F.sort_array(
        F.transform(
            windows,
            lambda window, start: F.struct(window.alias("w"), start.alias("at")),
        )
    )
    all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_unique, 0).otherwise(
        let(let(sorted_windows, _find_repeated_starts), _count_covered_words)
    )


def _find_repeated_starts(in_order: Column) -> Column:
    def is_duplicate(window: Column, idx: Column) -> Column:
        return window["w"].isin(
            F.get(in_order, idx - 1)["w"], F.get(in_order, idx + 1)["w"]
        )

    return F.sort_array(F.filter(in_order, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    non_overlapping_counts = F.transform(
        starts,
        lambda start, idx: F.least(
            F.get(starts, idx + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(non_overlapping_counts, F.lit(0), lambda acc, words: acc + words)
