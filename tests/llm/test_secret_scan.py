"""Test the secret scanner's DFA against Python regular expressions. All credentials here are fake test data."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.secret_scan import (
    RULES,
    SecretScanner,
    compile_patterns,
    document_secrets,
    find_secrets,
)

# Each rule is (kind, pattern, capture group, minimum length of that group).
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "ApiKey",
    "api_key",
    "PASSWD",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "ABCD1234",
    "abc",
]
FRAGMENTS += ["0123456789ab", "é", "😀", "\n", "x" * 1010]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner(RULES)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + ["token="] * 3), max_size=25).map("".join),
        max_size=5,
    )
)
def test_spans_match_regex_reference(scanner, texts):
    assert scanner.spans([text.encode() for text in texts]) == [
        reference_spans(text) for text in texts
    ]


def test_discarded_match_suppresses_overlapping_matches(scanner):
    assert scanner.spans([b"token=token: abcdefgh", b"token=", b"abcdefgh"]) == [
        [],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        ),
        ("private_key", "-----BEGIN PRIVATE KEY-----"),
        ("forge_token", "ghp_" + "Z" * 36),
        ("chat_token", "xoxb-" + "Z" * 20),
        ("payment_key", "sk_live_" + "Z" * 24),
        ("web_token", "eyJZZZZ.eyJZZZZ.ZZZZ"),
        ("url_password", "://someone:mädeup@"),
    ],
)
def test_detects_additional_secret_types(scanner, kind, secret):
    assert scanner.spans([f"née {secret} ghp_short".encode()]) == [
        [(kind, 4, 4 + len(secret))]
    ]


def test_equivalent_patterns_minimise_to_the_same_dfa():
    first_dfa = compile_patterns(["(a|b)*abb"])
    second_dfa = compile_patterns(["(a*b*)+ab{2}|[ab]{1,3}abb"])
    assert len(first_dfa.transitions) == 5 and np.array_equal(
        first_dfa.transitions, second_dfa.transitions
    )


@pytest.mark.parametrize(
    "pattern", ["a*", "(a", "a)", "a+?", r"\bword", "^a", "(?=a)b"]
)
def test_unsupported_patterns_are_rejected(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_corpus_secrets_match_regex_reference(spark, shared_tables, corpus):
    expected = []
    for doc_id, text in corpus.items():
        spans = reference_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert sorted(
        tuple(row)[:5] for row in document_secrets(spark, shared_tables).collect()
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "secret: abcdef",
        "secret: abcdef",
        "ü" * 5_000_000 + "token=" + "a" * 5_000,
    ]
    documents_df = spark.createDataFrame(
        [(None, text, 1) for text in texts], "doc_id long, text string, secrets int"
    )
    actual = find_secrets(documents_df).select("secrets").collect()
    assert [list(map(tuple, row.secrets)) for row in actual] == [
        reference_spans(text or "") for text in texts
    ]
    assert find_secrets(documents_df.limit(0)).collect() == []
