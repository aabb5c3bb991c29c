"""Detect credentials in documents with a single deterministic finite automaton (DFA) for all rules.

The rule patterns are compiled into one DFA by subset construction, minimised, and stored as a transition table. The
DFA matches the reversed patterns, so one backward pass over the bytes finds the start offset of every match, at one
table lookup per byte regardless of the number of rules. Each rule's own DFA then scans forward from only those few
offsets to find the longest match. The scan needs no backtracking and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# This byte never occurs in UTF-8 and no pattern matches it, so it safely delimits the texts in a batch.
SEPARATOR = b"\xff"
LANE_BYTES = 1024
SLICE_BYTES = 8 << 20
MAX_STATES = 50_000

PATTERN_TOKEN = re.compile(
    r"\[(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|\(\?i?:|.", re.DOTALL
)
QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class Rule(NamedTuple):
    """A detection rule: ``pattern`` finds candidates, which must also fully match ``confirm`` if it is set.

    Patterns match bytes and support character classes, groups, ``(?i:...)``, alternation and greedy quantifiers.
    """

    kind: str
    pattern: str
    confirm: str | None = None


ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Credential assignments, cloud access key IDs, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        ASSIGNMENT + r"[A-Za-z0-9+/_.=-]+",
        ASSIGNMENT + r"[A-Za-z0-9+/_.=-]{6,}",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", r"[A-Z0-9]{20,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]+", r"\w{40,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", r"[\w-]{15,}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]+", r"\w{28,}"),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule("url_password", r"://[\w.%-]+:[^\s/:@]+@"),
)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those matches, and the spans for all rules."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(documents_df).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def find_secrets(documents_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace ``secrets``: the (kind, start, end) of each rule's leftmost-longest, non-overlapping matches.

    Offsets are in code points and ends are exclusive. Spans are ordered by start, then by rule; spans from different
    rules may overlap. Null and empty texts produce no spans, and long texts are never truncated. Duplicate rows get
    identical results, all other columns are preserved, and empty input returns no rows.
    """
    scanner = SecretScanner(rules)
    span_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_texts(texts: pa.Array) -> pa.Array:
        spans, buffer, buffered_bytes = [], [], 0
        for text in texts:
            buffer.append(text.as_py() or b"")
            buffered_bytes += len(buffer[-1])
            if buffered_bytes >= SLICE_BYTES:
                spans += scanner.spans(buffer)
                buffer, buffered_bytes = [], 0
        return pa.array(spans + scanner.spans(buffer), span_type)

    return documents_df.withColumn("secrets", scan_texts(F.col("text").cast("binary")))


@dataclass(frozen=True)
class Automaton:
    """A minimal DFA with initial state 0."""

    transitions: np.ndarray
    """Transition table, indexed by state and byte."""
    accepts: np.ndarray
    """Accepting-state flags, indexed by state and pattern."""

    def longest_match(self, data: bytes, start: int = 0) -> int | None:
        """Return the end offset of the first pattern's longest match at ``start``, or None if there is no match."""
        get_next_state = self.transitions.item
        dead_state = self.transitions.item(0, SEPARATOR[0])
        state, end = 0, None
        for position in range(start, len(data)):
            state = get_next_state(state, data[position])
            if state == dead_state:
                break
            if self.accepts.item(state, 0):
                end = position + 1
        return end

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into vectorised lanes, each speculatively starting in state 0. If the previous lane ended in
        a different state, the lane is rescanned until both runs converge, which usually takes a few bytes.
        """
        lanes = np.frombuffer(
            data + SEPARATOR * (-len(data) % LANE_BYTES), np.uint8
        ).reshape(-1, LANE_BYTES)
        table = self.transitions.ravel()
        states_by_step = np.empty((LANE_BYTES, len(lanes)), np.uint16)
        lane_states = np.zeros(len(lanes), np.uint16)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states = states_by_step[step] = table.take(
                lane_states.astype(np.intp) << 8 | column
            )
        states = states_by_step.T.ravel()[: len(data)]

        states_view = memoryview(states)
        table_view = memoryview(table)
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            for position in range(lane_start, len(data)):
                state = table_view[states_view[position - 1] << 8 | data[position]]
                if state == states_view[position]:
                    break
                states_view[position] = state
        return states


class SecretScanner:
    """Compiles detection rules into DFAs and scans texts for matches."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.kinds = [rule.kind for rule in rules]
        self.beginnings = compile_patterns(
            [rule.pattern for rule in rules], backward_search=True
        )
        self.matchers = [compile_patterns([rule.pattern]) for rule in rules]
        self.confirmers = [
            rule.confirm and compile_patterns([rule.confirm]) for rule in rules
        ]

    def spans(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans found in each UTF-8 text, with offsets in code points."""
        data = SEPARATOR.join(texts)
        states = self.beginnings.states(data[::-1])[::-1]
        starts = np.flatnonzero(self.beginnings.accepts.any(axis=1)[states])
        matches = []
        for rule_idx, (matcher, validator) in enumerate(
            zip(self.matchers, self.confirmers)
        ):
            rule_starts = starts[self.beginnings.accepts[states[starts], rule_idx]]
            end = 0
            while (next_idx := rule_starts.searchsorted(end)) < len(rule_starts):
                start = int(rule_starts[next_idx])
                end = matcher.longest_match(data, start)
                if (
                    not validator
                    or validator.longest_match(data[start:end]) == end - start
                ):
                    matches.append((start, rule_idx, end))

        spans = [[] for _ in texts]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        byte_offset = offset = 0
        for start, rule_idx, end in sorted(matches):
            text_idx = text_starts.searchsorted(start, side="right") - 1
            if not spans[text_idx]:
                byte_offset, offset = text_starts[text_idx], 0
            offset += len(data[byte_offset:start].decode(errors="replace"))
            byte_offset = start
            spans[text_idx].append(
                (
                    self.kinds[rule_idx],
                    offset,
                    offset + len(data[start:end].decode(errors="replace")),
                )
            )
        return spans


def compile_patterns(
    patterns: Sequence[str], backward_search: bool = False
) -> Automaton:
    """Compile patterns into one DFA, anchored at the first byte unless ``backward_search`` is set.

    With ``backward_search``, the DFA reads reversed input and matches at any offset.
    """
    epsilon_transitions: list[list[int]] = [[]]
    byte_transitions: list[list[tuple[str, int]]] = [[]]

    def add_state(*sources: int) -> int:
        epsilon_transitions.append([])
        byte_transitions.append([])
        for source in sources:
            epsilon_transitions[source].append(len(epsilon_transitions) - 1)
        return len(epsilon_transitions) - 1

    def build_nfa(node: tuple, state: int) -> int:
        """Build the NFA fragment for ``node`` starting at ``state``, and return its end state."""
        match node:
            case "byte", symbol:
                byte_transitions[state].append((symbol, end_state := add_state()))
                return end_state
            case "either", branches:
                return add_state(*(build_nfa(branch, state) for branch in branches))
            case "sequence", children:
                for child in reversed(children) if backward_search else children:
                    state = build_nfa(child, state)
                return state
            case "repeat", child, min_repeats, max_repeats:
                for _ in range(min_repeats):
                    state = build_nfa(child, state)
                if max_repeats is None:
                    loop_state = add_state(state)
                    epsilon_transitions[build_nfa(child, loop_state)].append(loop_state)
                    return add_state(loop_state)
                for _ in range(max_repeats - min_repeats):
                    state = add_state(state, build_nfa(child, state))
                return state

    final_states = [build_nfa(_parse(pattern), 0) for pattern in patterns]

    # Bytes that match the same symbols form an equivalence class, so transitions are computed once per class.
    symbols = sorted(
        {symbol for transitions in byte_transitions for symbol, _ in transitions}
    )
    mask = np.array(
        [
            [bool(re.fullmatch(symbol.encode(), b"%c" % byte)) for symbol in symbols]
            for byte in range(256)
        ]
    )
    mask[SEPARATOR[0]] = False
    byte_classes, byte_to_class = np.unique(mask, axis=0, return_inverse=True)
    class_symbols = [
        {symbol for symbol, is_match in zip(symbols, row) if is_match}
        for row in byte_classes
    ]

    def epsilon_closure(states: list[int]) -> frozenset[int]:
        visited = set()
        while states:
            if (state := states.pop()) not in visited:
                visited.add(state)
                states += epsilon_transitions[state]
        return frozenset(visited)

    subsets = [epsilon_closure([0])]
    restart = subsets[0] if backward_search else frozenset()
    state_ids, table = {subsets[0]: 0}, []
    for subset in subsets:
        transitions = [
            transition for state in subset for transition in byte_transitions[state]
        ]
        table.append([])
        for symbol_set in class_symbols:
            next_subset = (
                epsilon_closure(
                    [target for symbol, target in transitions if symbol in symbol_set]
                )
                | restart
            )
            if state_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                subsets.append(next_subset)
            table[-1].append(state_ids[next_subset])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the rules need more than {MAX_STATES} states; move counted repeats into `confirm`"
            )
    accepts = np.array(
        [[final_state in subset for final_state in final_states] for subset in subsets]
    )
    if accepts[0].any():
        raise ValueError("a pattern matches the empty text")
    table, accepts = _minimise(np.array(table), accepts)
    return Automaton(np.ascontiguousarray(table[:, byte_to_class], np.uint16), accepts)


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states by partition refinement: group by accepted patterns, then split by transitions."""
    signatures, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        state_to_group = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures]
        )
        if len(group_ids) == num_groups:
            _, representatives = np.unique(state_to_group, return_index=True)
            return state_to_group[table[representatives]], accepts[representatives]
        signatures, num_groups = np.column_stack(
            [state_to_group, state_to_group[table]]
        ), len(group_ids)


def _parse(pattern: str) -> tuple:
    """Parse a pattern into a syntax tree whose leaves are single-byte patterns."""
    tokens = PATTERN_TOKEN.findall(pattern)[::-1]

    def parse_alternation(flags: str) -> tuple:
        branches = [[]]
        while tokens and tokens[-1] != ")":
            token, nodes = tokens.pop(), branches[-1]
            can_repeat = bool(nodes) and nodes[-1][0] != "repeat"
            if token == "|":
                branches.append([])
            elif token.startswith("("):
                nodes.append(parse_alternation("(?i)" if token == "(?i:" else flags))
                if not tokens:
                    raise ValueError(f"unclosed group in {pattern!r}")
                tokens.pop()
            elif token in QUANTIFIERS and can_repeat:
                nodes.append(("repeat", nodes.pop(), *QUANTIFIERS[token]))
            elif token.startswith("{") and len(token) > 1 and can_repeat:
                bounds = token[1:-1].split(",")
                nodes.append(
                    (
                        "repeat",
                        nodes.pop(),
                        int(bounds[0]),
                        int(bounds[-1]) if bounds[-1] else None,
                    )
                )
            elif (
                token in QUANTIFIERS
                or re.fullmatch(r"[\^$]|\\[AbBZ1-9]", token)
                or not token.isascii()
            ):
                raise ValueError(f"unsupported {token!r} in {pattern!r}")
            else:
                nodes.append(("byte", flags + token))
        return "either", [("sequence", nodes) for nodes in branches]

    tree = parse_alternation("")
    if tokens:
        raise ValueError(f"unopened group in {pattern!r}")
    return tree
