"""Tests for secret and PII detection. All credentials, addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mendwork.llm.personal_data import DETECTORS
from mendwork.llm.secret_scan import RULES, redact_secrets
from mendwork.llm.trigrams import MATCH_ALL, build_trigram_query
from tests.llm import brute_force
from tests.support import make_df, collect_sorted

SECRETS = {
    "assign": "API_key : 'made-up-for-tests",
    "access": "AKIA" + "EXAMPLE" * 2,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN TEST " + "PRIVATE KEY-----\nbWFkZSB1cA==",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 10,
    "web_token": ".".join(["eyJ" + "X" * 8] * 3),
    "url_password": "://user:madeup@",
}


def text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=25).map("".join)


def admits(query, text):
    data = text.encode().lower()
    return (all if query.needs_all else any)(
        term.to_bytes(3) in data if isinstance(term, int) else admits(term, text)
        for term in query.terms
    )


PATTERNS = st.recursive(
    st.sampled_from(r"a B ab abc é [ab] [^a] [a-c] . \w \b (?=a)".split()),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.tuples(children, children).map(lambda pair: f"({pair[0]}|{pair[1]})"),
        st.tuples(
            children, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}?", "{0}"])
        ).map(lambda repeat: f"(?i:{repeat[0]}){repeat[1]}"),
    ),
    max_leaves=6,
)


@given(
    PATTERNS,
    st.lists(
        text_strategy("a", "b", "B", "c", "abc", "é", " "), min_size=8, max_size=8
    ),
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    for text in texts:
        assert all(
            admits(query, match[0])
            for match in re.finditer(pattern, text[:14], re.ASCII)
        )


def test_only_rules_without_required_trigrams_need_a_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    query = build_trigram_query("api_?key=[0-9]+|token")
    assert all(admits(query, text) for text in ("APIKEY=", "api_key=", "toke ken"))
    assert not any(admits(query, text) for text in ("api key=", "tok"))


def test_redacts_every_secret_type(spark):
    rows = [(n, f"é {secret} é", "other") for n, secret in enumerate(SECRETS.values())]
    docs = make_df(
        spark, "doc_id long, text string, spans string", [*rows, (9, None, "other")]
    )
    expected = [(n, f"é [{kind}] é", "other") for n, kind in enumerate(SECRETS)]
    assert collect_sorted(redact_secrets(docs)) == [*expected, (9, None, "other")]


@given(text_strategy(*"a_@.- +(01", "255", "256", "@b.c", "1.1", "4111", "1111"))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_pii_detectors_match_reference_patterns(text):
    for detector, (pattern, is_valid) in zip(DETECTORS, brute_force.PII_KINDS.values()):
        expected = [
            match.span() for match in re.finditer(pattern, text) if is_valid(match)
        ]
        assert [
            (span["start"], span["end"]) for span in detector.find(text)
        ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111", [("card", 0.7)]),
        ("Credit card: 4111 1111 1111 1111", [("card", 1.0)]),
        ("4111 1111 1111 1111 is its serial", [("card", 0.4)]),
        (f"card{' ' * 41}4111 1111 1111 1111", [("card", 0.7)]),
        ("card 4111 1111 1111 1112", []),
        ("GB82 WEST 1234 5698 7654 32", [("iban", 0.9)]),
        ("GB82WEST12345698765432", [("iban", 0.9)]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("123.456.789-09", [("cpf", 0.8)]),
        ("123.456.789-08 111.111.111-11", []),
        ("SSN 123-45-6789", [("ssn", 0.6)]),
        ("123-45-6789", []),
        ("version 1.2.3.4", [("ip", 0.3)]),
    ],
)
def test_pii_detectors_validate_checksums_and_score_by_context(text, expected):
    spans = [span for detector in DETECTORS for span in detector.find(text)]
    assert [(span["kind"], span["score"]) for span in spans] == expected
