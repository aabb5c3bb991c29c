"""Format conversations as training windows that fit a token budget.

Conversations are split at turn boundaries using prefix sums of per-turn token counts. Every window after the first
repeats the system turn and recent history as context. The loss mask covers only assistant text that is new in the
window, so each assistant turn is a training target exactly once.

A turn is serialised as ``<|turn|>role<|text|>text<|end|>``. Roles and texts are escaped to prevent turn injection:
backslashes are doubled, and a backslash is inserted after the first character of anything resembling a special token.
To unescape, replace each backslash and the character after it with that character.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, batched, chain, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.batches import WorkerCache
from tickloom.runtime import get_shared_dir

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
TURN_PATTERN = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"
# Matches a backslash, or the first character of a special token from this or another common chat template.
ESCAPE_PATTERN = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ROWS_PER_BATCH = 256
# Matches a word with its leading whitespace. Unlike Python, tokenizers don't treat the four ASCII separators as spaces.
SPACED_WORD = re.compile(r"\s*[\S\x1c-\x1f]+|\s+")
CACHED_WORDS, CACHED_WORD_CHARS = 400_000, 32

WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "n_new": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
SECTION_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "first_turn": pa.int64(), "end_turn": pa.int64()}
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits on total tokens and on the tokens and turns of repeated history."""

    max_tokens: int
    history_tokens: int
    history_turns: int

    def window(
        self, prefix_sums: Sequence[int], start: int, system_tokens: int
    ) -> tuple[int, int]:
        """Return the bounds of the window whose new turns begin at ``start``, given prefix sums of token counts."""
        # Trim history to make room for the first new turn, which is included even if it exceeds the budget.
        capacity = self.max_tokens - system_tokens
        min_end = min(start + 1, len(prefix_sums) - 1)
        min_start = bisect_left(
            prefix_sums,
            max(
                prefix_sums[start] - self.history_tokens,
                prefix_sums[min_end] - capacity,
            ),
        )
        history_start = min(start, max(min_start, start - self.history_turns))
        return history_start, max(
            min_end,
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
        )


class WordTokenCache(dict):
    """Bounded cache of token ids by word. Long words are encoded but not cached."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_WORD_CHARS:
            self[word] = ids
        return ids


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class TurnEncoder:
    """Encode turns as token ids, adding the chat template's special tokens to the vocabulary."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.add_special_tokens([TURN, TEXT, END])
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.markers = [
            self.tokenizer.token_to_id(marker) for marker in (TURN, TEXT, END)
        ]
        self.words = (
            WordTokenCache(self.tokenizer)
            if _encodes_words_independently(self.tokenizer)
            else None
        )

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``, using the word cache when the tokenizer allows it."""
        if self.words is None:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return list(
            chain.from_iterable(map(self.words.__getitem__, SPACED_WORD.findall(text)))
        )

    def turn(self, role: str, text: str) -> dict:
        """Return the turn with its token ``ids`` and ``text_tokens``, the token count of its text alone."""
        (turn_id, text_id, end_id), text_ids = self.markers, self.encode(text)
        ids = [turn_id, *self.encode(role), text_id, *text_ids, end_id]
        return {"role": role, "text": text, "ids": ids, "text_tokens": len(text_ids)}


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    history_turns: int = 4,
    section_turns: int = 256,
) -> DataFrame:
    """Pack ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into training windows, one row per window.

    A window contains ``n_repeated`` context turns and ``n_new`` turns starting at the zero-based ``first_turn``. It is
    returned both as ``text`` with ``loss_spans`` in code points and as ``input_ids`` with a ``loss_mask``. The context
    is the leading system turn, if any, plus up to ``history_turns`` preceding turns totalling at most
    ``history_tokens``. Turns are never split: one that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Null roles and texts become empty strings,
    duplicate rows are kept as separate turns, rows with a null ``conv_id`` form one conversation, and other columns
    are ignored. Empty input returns no rows. Long conversations are distributed across tasks in sections of about
    ``section_turns`` turns. Sections align with window boundaries, so this setting does not affect the result.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file. The default is loaded from ``TOKENIZER_DIR``.
    """
    get_shared_dir(turns.sparkSession)
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoder = WorkerCache(
        turns.sparkSession, TurnEncoder, tokenizer_path.read_text(encoding="utf-8")
    )
    budget = TokenBudget(max_tokens, history_tokens, history_turns)

    # Derive positions from a global sort so that no conversation has to fit in a single task.
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role", "text"]
    sorted_turns = (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .fillna("", ["role", "text"])
        .orderBy(*sort_keys)
        .select(
            F.struct("conv_id").alias("conversation"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("role", ESCAPE_PATTERN, r"$0\\").alias("role"),
            F.regexp_replace("text", ESCAPE_PATTERN, r"$0\\").alias("text"),
        )
        .checkpoint()
    )
    running_window = Window.partitionBy("conversation").orderBy("part")
    system_text = F.when(F.col("role") == "system", F.col("text"))
    partition_offsets = (
        sorted_turns.groupBy("conversation", "part")
        .agg(
            F.count("*").alias("rows"),
            F.min("serial").alias("base"),
            F.min_by(system_text, "serial").alias("system"),
        )
        .select(
            "conversation",
            "part",
            (F.sum("rows").over(running_window) - F.col("rows") - F.col("base")).alias(
                "offset"
            ),
            F.first("system").over(running_window).alias("system"),
            (
                F.sum("rows").over(Window.partitionBy("conversation")) > section_turns
            ).alias("is_long"),
        )
        .checkpoint()
    )
    indexed_turns = sorted_turns.join(
        partition_offsets, ["conversation", "part"]
    ).withColumn("position", F.col("serial") + F.col("offset"))
    position = F.col("position")
    first_turn = F.col("first_turn")
    sectioned_turns = indexed_turns.where(~F.col("is_long")).withColumn(
        "first_turn", F.lit(0).cast("long")
    )
    if not partition_offsets.where("is_long").isEmpty():
        long_conv_turns = indexed_turns.where("is_long").withColumn(
            "block", F.floor(position / section_turns)
        )
        # Replicate the last turns of each section into the next one as history.
        first_pos = F.greatest(first_turn - history_turns, F.lit(0))
        last_pos = F.col("end_turn") - 1
        block_ids = F.sequence(
            F.floor(first_pos / section_turns), F.floor(last_pos / section_turns)
        )
        section_bounds = _split_sections(long_conv_turns, encoder, budget).withColumn(
            "block", F.explode(block_ids)
        )
        assigned_turns = long_conv_turns.join(
            section_bounds, ["conversation", "block"]
        ).where(position.between(first_pos, last_pos))
        sectioned_turns = sectioned_turns.unionByName(
            assigned_turns.select(*sectioned_turns.columns)
        )
    sections = sectioned_turns.groupBy("conversation.conv_id", "first_turn").agg(
        F.max(F.when(position == first_turn, F.col("system"))).alias("system"),
        F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias(
            "turns"
        ),
    )

    def render_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            window
            for section in _iter_rows(batches)
            for window in _pack_section_windows(section, encoder.get(), budget)
        )
        for batch_rows in batched(windows, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, WINDOW_SCHEMA)

    return sections.mapInArrow(render_windows, from_arrow_schema(WINDOW_SCHEMA))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _split_sections(
    turns: DataFrame, encoder: WorkerCache[TurnEncoder], budget: TokenBudget
) -> DataFrame:
    """Split conversations into window-aligned sections ``[first_turn, end_turn)``, about one per ``block``.

    Tokens are counted in parallel. Each window starts where the previous one ends, so a conversation's token counts
    (four bytes per turn) are then streamed in order through a single task, without loading them all into memory.
    """

    @F.arrow_udf("int")
    def count_tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encoded_turns = map(encoder.get().turn, roles.to_pylist(), texts.to_pylist())
        return pa.array([len(turn["ids"]) for turn in encoded_turns], pa.int32())

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = (
            {"conv_id": conv_id, "first_turn": first_turn, "end_turn": end_turn}
            for conv_id, conv_blocks in groupby(
                _iter_rows(batches), key=lambda row: row["conv_id"]
            )
            for first_turn, end_turn in _iter_section_bounds(conv_blocks, budget)
        )
        for batch_rows in batched(sections, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, SECTION_SCHEMA)

    return (
        turns.select(
            "conversation.conv_id",
            "block",
            "position",
            "role",
            count_tokens("role", "text").alias("size"),
        )
        .groupBy("conv_id", "block")
        .agg(
            F.bool_or((F.col("position") == 0) & (F.col("role") == "system")).alias(
                "has_system"
            ),
            F.array_sort(F.collect_list(F.struct("position", "size")))["size"].alias(
                "sizes"
            ),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInArrow(compute_bounds, from_arrow_schema(SECTION_SCHEMA))
        .select(F.struct("conv_id").alias("conversation"), "first_turn", "end_turn")
    )


def _iter_section_bounds(
    blocks: Iterable[dict], budget: TokenBudget
) -> Iterator[tuple[int, int]]:
    """Yield one conversation's section bounds, each spanning the windows completed by a block of token counts."""
    # ``token_counts`` buffers turns from position ``offset``; ``start`` indexes the current window's first new turn.
    token_counts = []
    offset = 0
    start = 0
    section_start = 0
    system_tokens = 0
    for block in blocks:
        token_counts += block["sizes"]
        if block["has_system"]:
            system_tokens, offset = token_counts.pop(0), 1
        prefix_sums = [0, *accumulate(token_counts)]
        prev_start = start
        while (end := budget.window(prefix_sums, start, system_tokens)[1]) < len(
            token_counts
        ):
            start = end
        if start > prev_start:
            yield section_start, offset + start
            section_start = offset + start
        n_evicted = max(0, start - budget.history_turns)
        token_counts = token_counts[n_evicted:]
        offset = offset + n_evicted
        start = start - n_evicted
    yield section_start, offset + len(token_counts)


def _pack_section_windows(
    section: dict, encoder: TurnEncoder, budget: TokenBudget
) -> Iterator[dict]:
    """Greedily pack a section's turns into windows. Turns before ``first_turn`` are used only as history."""
    system_turns = (
        [] if section["system"] is None else [encoder.turn("system", section["system"])]
    )
    dialogue_turns = [
        turn for turn in section["turns"] if turn["position"] >= len(system_turns)
    ]
    turns = [encoder.turn(turn["role"], turn["text"]) for turn in dialogue_turns]
    prefix_sums = [0, *accumulate(len(turn["ids"]) for turn in turns)]
    system_tokens = sum(len(turn["ids"]) for turn in system_turns)

    start = sum(turn["position"] < section["first_turn"] for turn in dialogue_turns)
    is_first_window = section["first_turn"] == 0
    while start < len(turns) or is_first_window:
        history_start, end = budget.window(prefix_sums, start, system_tokens)
        n_repeated = 0 if is_first_window else len(system_turns) + start - history_start
        yield _render_window(system_turns + turns[history_start:end], n_repeated) | {
            "conv_id": section["conv_id"],
            "first_turn": 0 if is_first_window else dialogue_turns[start]["position"],
            "over_budget": system_tokens + prefix_sums[end] - prefix_sums[history_start]
            > budget.max_tokens,
        }
        start, is_first_window = end, False


def _render_window(turns: Sequence[dict], n_repeated: int) -> dict:
    """Render a window's text and tokens, with loss only on assistant text after the first ``n_repeated`` turns."""
    text = ""
    loss_spans = []
    input_ids = []
    loss_mask = []
    for index, turn in enumerate(turns):
        is_target = index >= n_repeated and turn["role"] == "assistant"
        text += TURN + turn["role"] + TEXT
        if is_target:
            loss_spans.append((len(text), len(text) + len(turn["text"])))
        text += turn["text"] + END
        input_ids += turn["ids"]
        loss_mask += (
            [False] * (len(turn["ids"]) - turn["text_tokens"] - 1)
            + [is_target] * turn["text_tokens"]
            + [False]
        )
    return {
        "n_repeated": n_repeated,
        "n_new": len(turns) - n_repeated,
        "text": text,
        "loss_spans": loss_spans,
        "input_ids": input_ids,
        "loss_mask": loss_mask,
    }


def audit_windows(windows: DataFrame) -> DataFrame:
    """Parse the rendered windows and checksum each conversation to verify that formatting lost and added nothing.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for each turn, excluding
    repeated context), ``loss_chars`` and ``loss_sha256`` (over all text in loss spans), ``formatted_chars``,
    ``n_windows`` and ``n_tokens``. SHA-256 cannot be computed in parallel, so a conversation's windows are streamed in
    order through a single task, without loading them all into memory.
    """

    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    roles, texts = (
        F.regexp_extract_all("text", F.lit(TURN_PATTERN), group) for group in (1, 2)
    )
    turns = F.zip_with(
        roles,
        texts,
        lambda role, text: unescape(F.concat(role, F.lit("\n"), text, F.lit("\n"))),
    )
    new_turns = F.filter(turns, lambda _, index: index >= F.col("n_repeated"))
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(
            F.col("text").substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    parsed_windows = windows.withColumns(
        {"turns": new_turns, "targets": F.array_join(targets, "")}
    ).select(
        "conv_id",
        "first_turn",
        F.array_join("turns", "").cast("binary").alias("turns"),
        F.col("targets").cast("binary"),
        F.struct(
            F.size("turns").alias("n_turns"),
            F.length("targets").alias("loss_chars"),
            F.length("text").alias("formatted_chars"),
            F.lit(1).alias("n_windows"),
            F.size("input_ids").alias("n_tokens"),
        ).alias("counts"),
    )

    def iter_audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, conv_windows in groupby(
            _iter_rows(batches), key=lambda row: row["conv_id"]
        ):
            turns_digest = sha256()
            loss_digest = sha256()
            counts = Counter()
            for window in conv_windows:
                turns_digest.update(window["turns"])
                loss_digest.update(window["targets"])
                counts.update(window["counts"])
            digests = {
                "turns_sha256": turns_digest.hexdigest(),
                "loss_sha256": loss_digest.hexdigest(),
            }
            yield {"conv_id": conv_id, **digests, **counts}

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_rows in batched(iter_audit_rows(batches), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, AUDIT_SCHEMA)

    sorted_windows = parsed_windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(audit_partition, from_arrow_schema(AUDIT_SCHEMA))
