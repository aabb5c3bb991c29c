"""Test token counts against generated token files with known document lengths."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest

from tickloom.llm.token_counts import count_document_tokens, count_folder_tokens


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 16), (">u4", 7), ("<u2", 1 << 22)]
)
def test_round_trip_at_any_block_size(spark, tmp_path, dtype, block_tokens):
    rng = random.Random(block_tokens)
    expected = []
    for name in ("first part.bin", "second.bin"):
        lengths = rng.choices([0, 0, 1, 6, 15, 16, 17, 100], k=40)
        # A read misaligned by one byte could mistake two adjacent tokens for the separator 0x0101.
        tokens = [
            token
            for length in lengths
            for token in [*rng.choices([0x0100, 0x0001], k=length), 0x0101]
        ]
        np.array(tokens, dtype).tofile(tmp_path / name)
        starts = accumulate((length + 1 for length in lengths), initial=0)
        expected += [
            (doc_index, start, length, True)
            for doc_index, (start, length) in enumerate(zip(starts, lengths))
        ]
    (tmp_path / "notes.txt").write_text("not tokens")
    counts_df = count_folder_tokens(
        spark, str(tmp_path), separator=0x0101, dtype=dtype, block_tokens=block_tokens
    )
    assert [
        tuple(row)[1:] for row in counts_df.sort("path", "doc_index").collect()
    ] == expected


def test_handles_edge_case_files(spark, tmp_path):
    contents = {
        "a": b"",
        "b": b"\x07",
        "c": b"\x05\0\0\0\x05\0\x05\0\x09",
        "d": b"\x05\0" * 300_000,
        "e": b"\0\0",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = [
        (str(tmp_path / name), len(content), 0) for name, content in contents.items()
    ]
    rows += [rows[2], (None, 8, 0), ("/nowhere", None, 0)]
    files_df = spark.createDataFrame(rows, "path string, length long, end int")
    actual = (
        count_document_tokens(files_df, separator=0, block_tokens=1000)
        .sort("path", "doc_index")
        .collect()
    )
    assert [(row.path[-1], *tuple(row)[1:]) for row in actual] == [
        ("c", 0, 0, 1, True),
        ("c", 1, 2, 2, False),
        ("d", 0, 0, 300_000, False),
        ("e", 0, 0, 0, True),
    ]
    assert count_document_tokens(files_df.limit(0)).collect() == []
