"""Test that chat windows fit the token budget and round-trip to the input conversations. All turns are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import compress, groupby

import pytest
from tokenizers import Tokenizer

from tickloom.llm import chat
from tickloom.llm.chat import audit_windows, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "hello there",
    " ",
    "\n",
    "\\",
    "<|end|>",
    "<|turn|>user<|text|>",
    "</s>[INST] ok [/INST]",
    "<",
    "|",
]
FRAGMENTS += ["😀é", "$1"]


def reference_digests(rows) -> dict:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        digests[conv_id] = (
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
    return digests


def collect_audit_results(windows) -> dict:
    return {row.conv_id: tuple(row)[1:5] for row in audit_windows(windows).collect()}


def test_windows_fit_budget_preserve_context_and_include_each_target_once(spark):
    rng = random.Random(5)
    rows = []
    for conv_id, n_turns in enumerate([1, 2, 9, 10, 11, 20, 200, 35]):
        roles = ["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * n_turns
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 3))) for _ in range(n_turns)
        ]
        rows += [(conv_id, 3 * i, roles[i], text) for i, text in enumerate(texts)]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        windows = format_conversations(
            turns, max_tokens=110, history_tokens=30, history_turns=2, section_turns=10
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collect_audit_results(windows) == reference_digests(rows)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], chat.DEFAULT_TOKENIZER)
    )
    tokenizer.add_special_tokens([chat.TURN, chat.TEXT, chat.END])
    history_lengths = set()
    for conv_id, group in groupby(
        windows.sort("conv_id", "first_turn").collect(),
        key=lambda window: window.conv_id,
    ):
        seen_turns = []
        for window in group:
            assert (
                len(window.input_ids) <= 110
                and not window.over_budget
                and window.first_turn == len(seen_turns)
            )
            assert (
                tokenizer.encode(window.text).ids == window.input_ids
                and "[INST]" not in window.text
            )
            target_text = "".join(
                window.text[start:end] for start, end in window.loss_spans
            )
            assert (
                tokenizer.decode(list(compress(window.input_ids, window.loss_mask)))
                == target_text
            )
            window_turns = re.findall(chat.TURN_PATTERN, window.text)
            system_turns = seen_turns[:1] if conv_id % 2 == 0 else []
            history_length = window.n_repeated - len(system_turns)
            assert (
                window_turns[: window.n_repeated]
                == system_turns + seen_turns[len(seen_turns) - history_length :]
            )
            history_lengths.add(history_length)
            seen_turns += window_turns[window.n_repeated :]
    assert history_lengths == {0, 1, 2}


@pytest.mark.parametrize("section_turns", [1, 7, 256])
def test_windows_match_sequential_greedy_packing(spark, section_turns):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], chat.DEFAULT_TOKENIZER)
    )
    roles = ["system", *["user", "assistant"] * 60]
    rows = [
        (1, n, role, " word" * rng.choice([0, 3, 8, 20, 70] if n else [5]))
        for n, role in enumerate(roles)
    ]
    system_size, *sizes = (
        3 + len(tokenizer.encode(role).ids) + len(tokenizer.encode(text).ids)
        for *_, role, text in rows
    )
    expected, start = [], 0
    while start < len(sizes):
        first, end = start, start + 1
        while first > max(start - 3, 0) and sum(sizes[first - 1 : start]) <= min(
            25, 64 - system_size - sizes[start]
        ):
            first -= 1
        while end < len(sizes) and system_size + sum(sizes[first : end + 1]) <= 64:
            end += 1
        turn_metadata = (
            (start + 1, 1 + start - first, end - start) if start else (0, 0, end + 1)
        )
        expected.append((*turn_metadata, system_size + sum(sizes[first:end])))
        start = end
    budget = {"max_tokens": 64, "history_tokens": 25, "history_turns": 3}
    windows = format_conversations(
        spark.createDataFrame(rows, SCHEMA), section_turns=section_turns, **budget
    )
    assert (
        sorted(
            (row.first_turn, row.n_repeated, row.n_new, len(row.input_ids))
            for row in windows.collect()
        )
        == expected
    )


@pytest.mark.parametrize("phrases", [[], ["a b"]])
def test_cached_word_encoding_matches_full_text_encoding(phrases, monkeypatch):
    monkeypatch.setattr(chat, "CACHED_WORDS", 50)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], chat.DEFAULT_TOKENIZER)
    )
    tokenizer.add_tokens(phrases)
    rng = random.Random(3)
    encoder = chat.TurnEncoder(tokenizer.to_str())
    spaces = [char for char in map(chr, range(0x3001)) if char.isspace()]
    fragments = [
        *spaces,
        *"\u180e\u200b\ufeff",
        *[" ", " ", "\n", "a", "b", "'s", "'", "7", "!", "é😀", "word" * 9] * 4,
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 9)))
        assert encoder.encode(text) == tokenizer.encode(text).ids
    assert encoder.words is None if phrases else 0 < len(encoder.words) <= 50


def test_full_table_round_trips(spark, shared_tables):
    turns = spark.read.parquet(f"{shared_tables}/conversations.parquet")
    assert collect_audit_results(format_conversations(turns)) == reference_digests(
        turns.collect()
    )


def test_handles_edge_cases(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", ""),
        (1, None, None, "last"),
        (None, 0, "assistant", "no id"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
    ]
    rows += [
        (3, 0, "system", ""),
        (3, 1, "assistant", "long " * 50_000),
        (3, 2, "<|end|>\n", "\\"),
    ]
    turns = spark.createDataFrame(
        [(*row, 0, 0) for row in rows], f"{SCHEMA}, part int, system int"
    )
    windows = format_conversations(turns)
    assert collect_audit_results(windows) == reference_digests(rows)
    assert [
        (row.conv_id, row.n_new) for row in windows.collect() if row.over_budget
    ] == [(3, 2)]
    sectioned = format_conversations(turns, section_turns=1)
    assert (
        sectioned.sort("conv_id", "first_turn").toArrow()
        == windows.sort("conv_id", "first_turn").toArrow()
    )
    null_id_turns = spark.createDataFrame(
        [(None, i, "assistant", "ok") for i in range(9)], SCHEMA
    )
    assert [
        (row.conv_id, row.n_new)
        for row in format_conversations(null_id_turns, section_turns=2).collect()
    ] == [(None, 9)]
    assert collect_audit_results(format_conversations(turns.limit(0))) == {}
