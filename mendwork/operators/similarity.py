"""Near-duplicate text detection within a time window, without an all-pairs comparison."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.functions.times import time_bucket
from mendwork.operators.columns import project
from mendwork.operators.joins import lookup_join, hint_sort_merge
from mendwork.operators.ordered import as_of_join
from mendwork.sources.scratch import materialize

_BLOCKING_KEYS = ["group", "period"]

_SIGNATURE_WORDS = 3
_MAX_SHORT_SIZE = 20
_WORD_LISTS_TYPE = "array<array<string>>"


def find_earliest_similar(
    df: DataFrame, lookback: timedelta, min_jaccard: Fraction
) -> DataFrame:
    """Find each row's earliest preceding near-duplicate in the same group within `lookback`.

    `df` has a unique `id`, a `group`, a `time` and distinct `words`; rows are ordered by time, then
    id. Two rows match if the Jaccard similarity of their words is at least `min_jaccard`. Returns
    `id`, `first_id` and `overlap` (the similarity) for each row with an earlier match.

    Rows are never compared pairwise. Similar rows have a common signature, their rarest shared
    words (the prefix filter of set-similarity joins), and share no rarer word. Their similarity
    therefore depends only on their suffixes: the signature and the more frequent words. Many copies
    of one message with varying tags yield one suffix without a tag and a small group per tag, so
    comparing distinct suffixes stays linear. The suffixes similar to a given suffix form its
    neighborhood, and an as-of join finds the earliest row in that neighborhood.

    Both sides of every join grow with the input, so neither is broadcast.
    """
    word_sets = materialize(_build_word_sets(df, lookback, min_jaccard))
    suffixes = _build_suffixes(word_sets, min_jaccard)
    neighborhoods, members = _build_neighborhoods(
        materialize(_find_similar_suffixes(suffixes, min_jaccard))
    )
    suffix_index = materialize(suffixes.select("tail_id", "period", "id", "time"))
    in_own_period = suffix_index.filter(
        F.col("period") == time_bucket("time", lookback)
    )
    probes = project(
        in_own_period.join(hint_sort_merge(neighborhoods), "tail_id"),
        circle="circle",
        id="id",
        time="time",
        since=F.col("time") - lookback,
    )
    candidates = project(
        lookup_join(suffix_index, hint_sort_merge(members), ["tail_id"], "inner"),
        circle="circle",
        first_time="time",
        first_id="id",
    )
    match_order = F.struct(
        F.col("first_time").alias("time"), F.col("first_id").alias("id")
    )
    earliest_matches = (
        as_of_join(probes, candidates, ["circle"], "since", "first_time", forward=True)
        .filter(
            F.col("first_time").isNotNull() & (match_order < F.struct("time", "id"))
        )
        .groupBy("id")
        .agg(F.min(match_order)["id"].alias("first_id"))
    )
    intersection_size = F.size(F.array_intersect("words", "first_words"))
    return (
        earliest_matches.join(hint_sort_merge(df.select("id", "words")), "id")
        .join(
            hint_sort_merge(project(df, first_id="id", first_words="words")), "first_id"
        )
        .withColumn(
            "overlap", intersection_size / F.size(F.array_union("words", "first_words"))
        )
        .select("id", "first_id", "overlap")
    )


def _fingerprint(*columns: str) -> Column:
    """Return a 128-bit fingerprint of the columns as an array of two 64-bit hashes."""
    return F.array(*(F.xxhash64(F.lit(salt), *columns) for salt in (0, 1)))


def _build_neighborhoods(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the neighborhood ID (`circle`) of each `tail_id`, and each neighborhood's members.

    The ID is a fingerprint of the members, so suffixes with the same neighbors share one
    neighborhood and their rows are listed only once.
    """
    members_hash = F.array(*(F.bit_xor(F.col("other_id")[i]) for i in (0, 1)))
    neighborhoods = materialize(
        pairs.groupBy("tail_id").agg(members_hash.alias("circle"))
    )
    labeled_pairs = pairs.join(hint_sort_merge(neighborhoods), "tail_id")
    members = project(labeled_pairs, circle="circle", tail_id="other_id")
    return neighborhoods, members.distinct()


def _build_word_sets(
    df: DataFrame, lookback: timedelta, min_jaccard: Fraction
) -> DataFrame:
    """Emit each row's word set in its own period and in the next, so later rows can match it.

    The word set (`wording`) holds the row's word count and the words it shares with other rows in
    the block, rarest first. Texts that differ only in unique words, such as a serial number, thus
    have the same word set. Rows with too few shared words to match anything are dropped.
    """
    period = time_bucket("time", lookback)
    bucketed = df.withColumn("period", F.explode(F.array(period, period + 1)))
    multi_row_blocks = (
        bucketed.groupBy(*_BLOCKING_KEYS).count().filter(F.col("count") > 1)
    )
    tokens = lookup_join(
        bucketed, hint_sort_merge(multi_row_blocks), _BLOCKING_KEYS, "left_semi"
    ).select(
        *_BLOCKING_KEYS,
        "id",
        "time",
        F.size("words").alias("size"),
        F.explode("words").alias("word")
    )
    shared_words = (
        tokens.groupBy(*_BLOCKING_KEYS, "word").count().filter(F.col("count") > 1)
    )
    words_by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    return (
        lookup_join(
            tokens, hint_sort_merge(shared_words), [*_BLOCKING_KEYS, "word"], "inner"
        )
        .groupBy(*_BLOCKING_KEYS, "id", "time", "size")
        .agg(words_by_frequency.alias("words"))
        .select(
            *_BLOCKING_KEYS, "id", "time", F.struct("size", "words").alias("wording")
        )
        .filter(F.size("wording.words") >= _min_shared_words(min_jaccard))
    )


def _min_shared_words(min_jaccard: Fraction) -> Column:
    """Return the minimum number of words a word set must share with another to match it."""
    size = F.col("wording.size")
    return F.ceil(size * min_jaccard.numerator / min_jaccard.denominator).cast("int")


def _prefix_signatures(min_jaccard: Fraction) -> Column:
    """Return every possible prefix of the words shared with a similar word set.

    Two short word sets are matched on their first three shared words, which is highly selective.
    A long word set would produce too many triples, so it is matched on the first shared word.
    """
    min_shared = _min_shared_words(min_jaccard)
    size = F.col("wording.size")
    max_unmatched = F.size("wording.words") - min_shared
    empty_array = F.array().cast(_WORD_LISTS_TYPE)
    combos = _word_combinations(
        F.slice("wording.words", 1, max_unmatched + _SIGNATURE_WORDS)
    )
    triples = F.filter(
        combos, lambda c: F.size(c) >= F.least(min_shared, F.lit(_SIGNATURE_WORDS))
    )
    singles = F.transform(
        F.slice("wording.words", 1, max_unmatched + 1), lambda word: F.array(word)
    )
    may_match_long = (
        size * min_jaccard.denominator > _MAX_SHORT_SIZE * min_jaccard.numerator
    )
    return F.concat(
        F.when(size <= _MAX_SHORT_SIZE, triples).otherwise(empty_array),
        F.when(may_match_long, singles).otherwise(empty_array),
    )


def _word_combinations(words: Column) -> Column:
    """Return all combinations of up to three words, preserving their input order."""

    def extend_combinations(acc: Column, word: Column) -> Column:
        extendable = F.filter(acc, lambda c: F.size(c) < _SIGNATURE_WORDS)
        return F.concat(acc, F.transform(extendable, lambda c: F.array_append(c, word)))

    return F.aggregate(
        words, F.array(F.array()).cast(_WORD_LISTS_TYPE), extend_combinations
    )


def _build_suffixes(word_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Explode word sets by `signature`, adding `size` and the words after it (`rest`)."""
    words = F.col("wording.words")
    start = F.array_position(words, F.element_at("signature", -1)).cast("int") + 1
    return (
        word_sets.withColumn("signature", F.explode(_prefix_signatures(min_jaccard)))
        .withColumns(
            {
                "size": F.col("wording.size"),
                "rest": F.slice(words, start, F.size(words)),
            }
        )
        .withColumn("signed", F.size("signature"))
        .withColumn(
            "tail_id",
            _fingerprint(*_BLOCKING_KEYS, "size", "signed", "signature", "rest"),
        )
    )


def _find_similar_suffixes(suffixes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return similar (`tail_id`, `other_id`) pairs that share a signature, including self-pairs."""
    keys = [*_BLOCKING_KEYS, "signature"]
    left = suffixes.select(*keys, "tail_id", "size", "rest").distinct()
    right = left.toDF(*keys, "other_id", "other_size", "other_rest")
    intersection_size = F.size("signature") + F.size(
        F.array_intersect("rest", "other_rest")
    )
    union_size = F.col("size") + F.col("other_size") - intersection_size
    return (
        left.join(hint_sort_merge(right), keys)
        .filter(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select("tail_id", "other_id")
    )
