"""PII detection using regex matching, validators and context-based confidence scores."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.llm.spans import redact_spans

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")

_SPANS_DDL = "array<struct<kind: string, start: long, end: long, score: double>>"
_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Detector:
    """Detector for one type of PII.

    Leftmost, non-overlapping matches of `pattern` that pass the `confirms` validator get the base
    `score`. A `supporting` word within 40 characters adds 0.3 and an `opposing` word subtracts 0.3.
    Spans scoring below `floor` are dropped. `hint` is a cheap prefilter regex that must occur in
    every match; texts without it are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    floor: float = 0.0
    hint: str = "[0-9]"

    def find(self, text: str) -> Iterator[dict]:
        """Yield the validated spans in `text` with their confidence scores."""
        for match in (
            regex.finditer(self.pattern, text) if re.search(self.hint, text) else ()
        ):
            start, end = match.span()
            if (
                self.confirms(match[0])
                and (score := self._score(text, start, end)) >= self.floor
            ):
                yield {"kind": self.kind, "start": start, "end": end, "score": score}

    def _score(self, text: str, start: int, end: int) -> float:
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[end : end + _CONTEXT_CHARS]
        words = set(_CONTEXT_WORD.findall(f"{before} {after}".lower()))
        evidence = words.isdisjoint(self.opposing) - words.isdisjoint(self.supporting)
        return round(min(1.0, max(0.0, self.score + _CONTEXT_WEIGHT * evidence)), 6)


def _extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if character.isdigit()]


def is_ip_address(span: str) -> bool:
    """Check that every octet is at most 255."""
    octets = (octet.lstrip("0") or "0" for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card_number(span: str) -> bool:
    """Check that the span has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(span)
    total = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and total % 10 == 0


def is_phone_number(span: str) -> bool:
    """Check that the span has 10 to 15 digits."""
    return 10 <= len(_extract_digits(span)) <= 15


def is_iban(span: str) -> bool:
    """Validate the length and mod-97 checksum of an international bank account number (IBAN)."""
    account = span.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in account[4:] + account[:4])
    return 15 <= len(account) <= 34 and int(number) % 97 == 1


def is_cpf(span: str) -> bool:
    """Validate the two mod-11 check digits of a Brazilian taxpayer number (CPF)."""
    digits = _extract_digits(span)
    sums = (
        sum(digit * (n + 1 - idx) for idx, digit in enumerate(digits[:n]))
        for n in (9, 10)
    )
    return (
        digits[9:] == [total * 10 % 11 % 10 for total in sums] and len(set(digits)) > 1
    )


def is_ssn(span: str) -> bool:
    """Check that a US Social Security number (SSN) is in a valid range."""
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# The lookbehinds and possessive quantifiers in the first four patterns do not affect the matches.
# They avoid rescanning a long run of letters or digits from every position.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=bool,
        score=0.9,
        supporting=("email", "mail", "mailto", "contact"),
        opposing=("git", "ssh", "npm"),
        hint="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        score=0.6,
        supporting=("ip", "address", "host", "client", "server"),
        opposing=("version", "release", "build", "section"),
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_card_number,
        score=0.7,
        supporting=("card", "credit", "debit", "visa", "mastercard", "cvv", "cartão"),
        opposing=("imei", "serial", "tracking"),
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_phone_number,
        score=0.7,
        supporting=("phone", "tel", "call", "mobile", "fax", "telefone"),
        opposing=("total", "balance"),
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        is_iban,
        score=0.9,
        supporting=("iban", "account", "bank", "transfer"),
        hint="[A-Z][A-Z][0-9]",
    ),
    Detector(
        "cpf",
        r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        is_cpf,
        score=0.8,
        supporting=("cpf", "contribuinte"),
        hint="-[0-9]",
    ),
    # SSNs have no check digit, so they are reported only near a supporting context word.
    Detector(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        is_ssn,
        score=0.3,
        supporting=("ssn", "social", "security"),
        floor=MIN_SCORE,
        hint="-[0-9]",
    ),
)


def detect_pii_spans(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return an array of all PII spans (`kind`, `start`, `end`, `score`), empty for null text.

    Spans are sorted by start offset, then detector order. Spans of different kinds may overlap.
    """

    def scan_text(text: str | None) -> list[dict]:
        spans = (
            [span for detector in detectors for span in detector.find(text)]
            if text
            else []
        )
        return sorted(spans, key=lambda span: span["start"])

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], _SPANS)

    has_hint = text.rlike(
        "|".join(dict.fromkeys(detector.hint for detector in detectors))
    )
    return F.arrow_udf(scan_batch, _SPANS_DDL)(
        F.when(has_hint, F.make_valid_utf8(text))
    )


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return `doc_id` and PII `spans` for every row, including rows with null or duplicate IDs."""
    return docs.select(
        "doc_id", detect_pii_spans(F.col("text"), detectors).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` scoring at least `min_score` with a `[kind]` placeholder."""
    spans = F.filter(
        detect_pii_spans(F.col("text"), detectors), lambda span: span.score >= min_score
    )
    return docs.withColumn("text", redact_spans(F.col("text"), spans))
