"""Window expressions over a bounded number of bars, and :class:`Formulas` to compose them.

Windows are measured in bars, not minutes. They are partitioned by symbol and chunk to distribute a
long series across tasks; :func:`tickloom.operators.series.with_formulas` pads each chunk with the
lookback and lookahead rows that the formulas declare.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from tickloom.functions.running import RunningAggregate

_CHUNK_WINDOW = "PARTITION BY chunk, symbol ORDER BY seq"

CHUNK_ROW_NUMBER = f"row_number() OVER ({_CHUNK_WINDOW})"


@dataclass(frozen=True)
class Rolling:
    """A rolling aggregate of the SQL expression ``value`` over the last ``bars`` bars.

    ``sum``, ``mean``, ``min``, ``max``, ``sd``, ``population_sd`` and ``slope`` are null unless the
    window is full and has no nulls. ``mean_of_known`` and ``median_of_known`` need only one non-null value.
    """

    function: str
    value: str
    bars: int
    ago: int = 0
    """Offset of the window's end, in bars before the current one; negative values look ahead."""

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input SQL expressions."""
        return (self.value,)

    @property
    def reach(self) -> int:
        """An upper bound on the lookback or lookahead, in bars."""
        return self.bars + abs(self.ago)


@dataclass(frozen=True)
class Touch:
    """The number of bars until price first reaches the SQL expression ``level``; null if not within ``horizon``."""

    level: str
    horizon: int
    upward: bool
    """If true, match a high at or above the level; otherwise match a low at or below it."""

    @property
    def inputs(self) -> tuple[str, ...]:
        """The price and level expressions, negated if necessary so that the search is always upward."""
        return ("high", self.level) if self.upward else ("-low", f"-({self.level})")

    @property
    def reach(self) -> int:
        """The maximum lookahead, in bars."""
        return self.horizon


Step = Mapping[str, str | Rolling | Touch]


@dataclass(frozen=True)
class Formulas:
    """Derived column definitions, grouped into steps that can reference columns from earlier steps.

    Columns prefixed with ``_`` are intermediate and are dropped from the output. Adding two instances
    merges them step by step, so they share one shuffle, one sort and any identical intermediates.
    By convention lags and leads go in the first step and :class:`Rolling` aggregates in the second,
    where they are evaluated together; a SQL window in a later step would cost another shuffle.
    """

    steps: Sequence[Step] = ()
    lookback: int = 0
    lookahead: int = 0
    carried: Sequence[Mapping[str, RunningAggregate]] = ()
    """Full-history aggregates, evaluated before ``steps``."""

    def __add__(self, other: Formulas) -> Formulas:
        return Formulas(
            _merge_steps(self.steps, other.steps),
            max(self.lookback, other.lookback),
            max(self.lookahead, other.lookahead),
            _merge_steps(self.carried, other.carried),
        )

    def then(self, *steps: Step, lookback: int = 0, lookahead: int = 0) -> Formulas:
        """Return a copy with ``steps`` appended and the lookback and lookahead extended by the given amounts."""
        return Formulas(
            [*self.steps, *steps],
            self.lookback + lookback,
            self.lookahead + lookahead,
            self.carried,
        )

    @property
    def names(self) -> list[str]:
        """The output column names, excluding intermediates."""
        all_names = (name for step in (*self.carried, *self.steps) for name in step)
        return [name for name in dict.fromkeys(all_names) if not name.startswith("_")]


def combine(formulas: Iterable[Formulas]) -> Formulas:
    """Merge several :class:`Formulas` into one."""
    return sum(formulas, Formulas())


def _merge_steps(left: Sequence[Mapping], right: Sequence[Mapping]) -> list[dict]:
    left_defs, right_defs = (
        {name: formula for step in side for name, formula in step.items()}
        for side in (left, right)
    )
    if conflicts := [
        name
        for name in left_defs
        if right_defs.get(name, left_defs[name]) != left_defs[name]
    ]:
        raise ValueError(f"Two different formulas define {', '.join(conflicts)}.")
    return [{**a, **b} for a, b in zip_longest(left, right, fillvalue={})]


def lag(value: str, offset: int = 1) -> str:
    """Build SQL for the value ``offset`` bars before the current bar."""
    return f"lag({value}, {offset}) OVER ({_CHUNK_WINDOW})"


def lead(value: str, offset: int = 1) -> str:
    """Build SQL for the value ``offset`` bars after the current bar."""
    return f"lead({value}, {offset}) OVER ({_CHUNK_WINDOW})"


def next_value(value: str) -> str:
    """Build SQL that backward-fills nulls with the next non-null value within the padded chunk."""
    return f"coalesce({value}, lead({value}) IGNORE NULLS OVER ({_CHUNK_WINDOW}))"


def trailing(agg_expr: str, bars: int) -> str:
    """Apply an aggregate over a trailing window of up to ``bars`` bars. Use :class:`Rolling` for large windows."""
    return f"{agg_expr} OVER ({_CHUNK_WINDOW} ROWS BETWEEN {bars - 1} PRECEDING AND CURRENT ROW)"


def cumulative_in_chunk(agg_expr: str) -> str:
    """Apply an aggregate from the start of the chunk through the current bar, including padding rows."""
    return f"{agg_expr} OVER ({_CHUNK_WINDOW} ROWS UNBOUNDED PRECEDING)"
