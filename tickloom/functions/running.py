"""Aggregates over the full history of a series, such as running sums and exponential moving averages.

Each is defined in three parts so that a series can be split into blocks and processed in parallel:
a partial aggregate per block, the state carried in from other blocks, and a per-row expression that
combines that state with the current block. :func:`tickloom.operators.series.accumulate` evaluates them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates that define one full-history aggregate.

    ``{order}`` is the row's sort key. ``{ordered}``, ``{so_far}``, ``{earlier}`` and ``{whole}`` are
    window specifications: over a series' blocks in ``carry``, and over a block's rows elsewhere.
    """

    summary: str
    """Partial aggregate over the rows of one block."""
    carry: str | Callable = field(compare=False)
    """State carried into a block: SQL over ``{summary}``, or a fold function ``(carry, summary) -> next carry``."""
    value: str
    """Per-row result expression, computed from ``{carry}``."""
    helper: str | None = None
    """Intermediate per-row column that ``summary`` and ``value`` can reference as ``{helper}``."""
    memory: float | None = None
    """Decay factor for sums and averages: the fraction of a row's result retained in the next row's."""


_SUM_BEFORE = "coalesce(sum({summary}) {earlier}, 0)"


def position() -> RunningAggregate:
    """Return the zero-based row index within the series."""
    return RunningAggregate(
        "count(*)", _SUM_BEFORE, "{carry} + row_number() {ordered} - 1", memory=1
    )


def series_length() -> RunningAggregate:
    """Count the rows in the series."""
    return RunningAggregate("count(*)", "sum({summary}) {whole}", "{carry}")


def series_total(value: str) -> RunningAggregate:
    """Sum ``value`` over the entire series."""
    return RunningAggregate(f"sum({value})", "sum({summary}) {whole}", "{carry}")


def running_sum(value: str) -> RunningAggregate:
    """Compute the cumulative sum, treating nulls as 0."""
    sum_expr = f"sum(coalesce({value}, 0))"
    return RunningAggregate(
        sum_expr, _SUM_BEFORE, f"{{carry}} + {sum_expr} {{so_far}}", memory=1
    )


def running_step_sum(term: str, value: str, weight: str) -> RunningAggregate:
    """Compute the cumulative sum of ``term``, a SQL template over consecutive rows.

    ``{now}`` and ``{before}`` are the current and previous ``value``; ``{weight}`` is the current ``weight``.
    The predecessor of a block's first row is in another block, so that term is computed from the summaries.
    """
    block_sum = (
        f"sum(coalesce({term.format(now=value, weight=weight, before='{helper}')}, 0))"
    )
    boundary_term = term.format(
        now="{summary}.first",
        weight="{summary}.weight",
        before="lag({summary}.last) {ordered}",
    )
    return RunningAggregate(
        summary=f"named_struct('inner', {block_sum}, 'first', min_by({value}, {{order}}),"
        f" 'weight', min_by({weight}, {{order}}), 'last', max_by({value}, {{order}}))",
        carry=f"coalesce(sum({{summary}}.inner) {{earlier}}, 0) + sum(coalesce({boundary_term}, 0)) {{so_far}}",
        value=f"{{carry}} + {block_sum} {{so_far}}",
        helper=f"lag({value}) {{ordered}}",
        memory=1,
    )


def running_max(value: str) -> RunningAggregate:
    """Compute the cumulative maximum, ignoring nulls."""
    return RunningAggregate(
        f"max({value})",
        "max({summary}) {earlier}",
        f"greatest({{carry}}, max({value}) {{so_far}})",
    )


def previous(value: str) -> RunningAggregate:
    """Return the value from the previous row."""
    return RunningAggregate(
        f"max_by({value}, {{order}})",
        "lag({summary}) {ordered}",
        f"lag({value}, 1, {{carry}}) {{ordered}}",
    )


def _known(agg_func: str, value: str) -> str:
    return f"{agg_func}({value}, IF(({value}) IS NULL, NULL, {{order}}))"


def last_non_null(value: str) -> RunningAggregate:
    """Forward-fill with the latest non-null value up to and including the current row."""
    return RunningAggregate(
        _known("max_by", value),
        "last({summary}, true) {earlier}",
        f"coalesce(last({value}, true) {{so_far}}, {{carry}})",
    )


def previous_non_null(value: str) -> RunningAggregate:
    """Return the latest non-null value before the current row."""
    return RunningAggregate(
        _known("max_by", value),
        "last({summary}, true) {earlier}",
        f"coalesce(last({value}, true) {{earlier}}, {{carry}})",
    )


def next_non_null(value: str) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(
        _known("min_by", value),
        "lead({summary}) IGNORE NULLS {ordered}",
        f"coalesce(lead({value}) IGNORE NULLS {{ordered}}, {{carry}})",
    )


def first_non_null(value: str) -> RunningAggregate:
    """Return the first non-null value in the entire series."""
    return RunningAggregate(
        _known("min_by", value), "first({summary}, true) {whole}", "{carry}"
    )


def streak(condition: str) -> RunningAggregate:
    """Count the consecutive rows that satisfy ``condition``, ending at the current row."""
    offset = "coalesce(sum({summary}.count) {earlier}, 0)"
    last_reset = f"IF({{summary}}.tail < {{summary}}.count, {offset} + {{summary}}.count - {{summary}}.tail, NULL)"
    return RunningAggregate(
        summary="named_struct('count', count(*), 'tail', max_by({helper}, {order}))",
        carry=f"{offset} - coalesce(max({last_reset}) {{earlier}}, 0)",
        value="{helper} + IF({helper} = row_number() {ordered}, {carry}, 0)",
        helper=f"row_number() {{ordered}} - max(IF({condition}, 0, row_number() {{ordered}})) {{so_far}}",
    )


def equity(value: str) -> RunningAggregate:
    """Compute an equity curve starting from 0, as a struct of the running sum, ``peak`` and ``max_drawdown``."""
    block_equity = f"sum({value}) {{so_far}}"
    opening_equity = "coalesce(sum({summary}.total) {earlier}, 0)"
    prior_peak = f"greatest(0, max({opening_equity} + {{summary}}.top) {{earlier}})"
    block_drawdown = f"greatest({{summary}}.fall, {prior_peak} - ({opening_equity} + {{summary}}.bottom))"
    current_equity = "({carry}.base + {helper}.level)"
    peak = "greatest({carry}.peak, {carry}.base + {helper}.top)"
    return RunningAggregate(
        summary=f"named_struct('total', sum({value}), 'top', max({{helper}}.level), 'bottom', min({{helper}}.level),"
        " 'fall', max({helper}.top - {helper}.level))",
        carry=f"named_struct('base', {opening_equity}, 'peak', {prior_peak}, 'fall', max({block_drawdown}) {{earlier}})",
        value=f"named_struct('equity', {current_equity}, 'peak', {peak},"
        f" 'max_drawdown', greatest({{carry}}.fall, max({peak} - {current_equity}) {{so_far}}))",
        helper=f"named_struct('level', {block_equity}, 'top', max({block_equity}) {{so_far}})",
    )


def running_ewma(value: str, alpha: float, from_zero: bool = False) -> RunningAggregate:
    """Compute an untruncated exponentially weighted moving average with smoothing factor ``alpha``, skipping nulls.

    The average is seeded with the first value, or with 0 if ``from_zero`` is set. Within a block the
    recurrence is a running sum with geometrically growing weights. These are centred on the block's
    ``{middle}`` to avoid overflow, which requires a series with at most one row per slot.
    """
    if not 0 < alpha <= 2 / 3:
        raise ValueError(
            f"alpha must lie in (0, 2/3], that is a span of at least 2; got {alpha}"
        )
    decay = 1 - alpha
    weighted_sum = (
        f"{alpha!r}D * sum(({value}) * pow({decay!r}D, {{middle}} - {{helper}}))"
    )
    block_seed = "0D" if from_zero else _known("min_by", value)
    row_seed = "0D" if from_zero else f"first({value}, true) {{so_far}}"

    def update_carry(carry: float | None, summary: dict) -> float | None:
        if not math.isfinite(summary["added"] or 0):
            raise ValueError(
                "An exponential average needs finite values and at most one row per slot."
            )
        seed = summary["start"] if carry is None else carry
        return (
            seed * decay ** summary["count"] + summary["added"]
            if summary["count"]
            else carry
        )

    average = (
        f"coalesce({weighted_sum} {{so_far}}, 0) * pow({decay!r}D, {{helper}} - {{middle}})"
        f" + coalesce({{carry}}, {row_seed}) * pow({decay!r}D, {{helper}})"
    )
    return RunningAggregate(
        summary=f"named_struct('count', count({value}), 'start', {block_seed},"
        f" 'added', {weighted_sum} * pow({decay!r}D, count({value}) - {{middle}}))",
        carry=update_carry,
        value=(
            average
            if from_zero
            else f"IF({{carry}} IS NULL AND {{helper}} = 1, {row_seed}, {average})"
        ),
        helper=f"count({value}) {{so_far}}",
        memory=decay,
    )


def span_alpha(span: float) -> float:
    """Convert an EWMA span to its smoothing factor."""
    return 2 / (span + 1)
