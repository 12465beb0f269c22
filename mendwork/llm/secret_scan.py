"""Secret detection: prefilter candidates with a trigram index, then verify them by regex."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.llm.documents import wrap_rows, broadcast_if_small
from mendwork.llm.spans import redact_spans
from mendwork.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    posting_key,
    build_trigram_query,
)

_MAX_RULES = 63

_SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects the leftmost, non-overlapping matches of an ASCII-mode regex.

    A match is dropped if its `group` has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def find(self, text: str) -> Iterator[dict]:
        """Yield the full span of each match in `text`."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield {"kind": self.kind, "start": match.start(), "end": match.end()}


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    # Starting the pattern with a single unquantified character makes search several times faster.
    SecretRule("hex", r"[0-9a-f][0-9a-f]{15,}"),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with spans sorted by start and then by rule.

    `index` is the output of `trigrams.write_index` for these documents. If omitted, only the
    postings that the rules need are built. A rule with no required trigrams runs on every text.
    Null or empty text has no spans, and rows with null or duplicate ids each get their own spans.
    """
    return _scan_documents(docs, rules, index).select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return all rows, replacing each span found by `find_secrets` with `[kind]` in the text."""
    redacted_row = F.col("row").withField(
        "text", redact_spans(F.col("row.text"), F.col("spans"))
    )
    return (
        _scan_documents(docs, rules, index)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def find_candidates(postings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Evaluate each rule's trigram query against the posting lists.

    Returns each candidate row's posting `key` and a `rules` bitmask of the queries it satisfies.
    """
    rule_bits = [
        F.when(query.admits(F.col("present")), 1 << i).otherwise(0).cast("long")
        for i, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    ]
    return (
        postings.filter(F.col("trigram").isin(sorted(_collect_rule_trigrams(rules))))
        .select("trigram", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("present"))
        .select("key", sum(rule_bits, F.lit(0).cast("long")).alias("rules"))
        .filter(F.col("rules") != 0)
    )


def _collect_rule_trigrams(rules: Sequence[SecretRule]) -> set[int]:
    return set().union(
        *(build_trigram_query(rule.pattern).trigrams() for rule in rules)
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    if len(rules) > _MAX_RULES:
        raise ValueError(f"one scan takes at most {_MAX_RULES} rules")
    postings = (
        build_postings(docs, _collect_rule_trigrams(rules)) if index is None else index
    )
    candidates = broadcast_if_small(find_candidates(postings, rules))
    joined = wrap_rows(docs, key=posting_key()).join(candidates, "key", "left")
    full_scan_mask = sum(
        1 << i
        for i, rule in enumerate(rules)
        if build_trigram_query(rule.pattern) == MATCH_ALL
    )
    rule_mask = F.coalesce("rules", F.lit(0)).bitwiseOR(full_scan_mask)
    return joined.select(
        "row", _verify_candidates(F.col("row.text"), rule_mask, rules).alias("spans")
    )


def _verify_candidates(
    text: Column, rule_mask: Column, rules: Sequence[SecretRule]
) -> Column:
    def scan_text(text: str, mask: int) -> list[dict]:
        spans = [
            span
            for i, rule in enumerate(rules)
            if mask >> i & 1
            for span in rule.find(text)
        ]
        return sorted(spans, key=lambda span: span["start"])

    def scan_batch(texts: pa.Array, masks: pa.Array) -> pa.Array:
        pairs = zip(texts, masks.to_pylist())
        return pa.array(
            [scan_text(text.as_py() or "", mask) for text, mask in pairs], _SPANS
        )

    return F.arrow_udf(scan_batch, _SPANS_DDL)(F.make_valid_utf8(text), rule_mask)
