"""Searches along a path: an array with one element per bar after an event. Steps count from 1."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_PATHS = {"times": "ts", "highs": "high", "lows": "low", "closes": "close"}
"""The usual paths, by the bar column that each is made of."""

Step = Column | int


def find_first_step(
    path: Column | str, test: Callable, after: Step = 0, until: Step | None = None
) -> Column:
    """The first step in ``(after, until]`` whose element passes ``test``, else null."""
    if isinstance(after, Column) or after or until is not None:
        path = between(path, after, F.size(path) if until is None else until)
    return after + F.nullif(
        F.array_position(F.transform(path, test), True).cast("int"), F.lit(0)
    )


def find_first_touch(
    path: Column | str,
    level: Column,
    sign: Column,
    after: Step = 0,
    until: Step | None = None,
) -> Column:
    """The first step at or above ``level`` for sign 1, and at or below it for sign -1.

    Lambdas are interpreted for every element, so sign and level are settled outside them.
    """

    def search(wanted: Column) -> Column:
        rising = find_first_step(path, lambda price: price >= wanted, after, until)
        falling = find_first_step(path, lambda price: price <= wanted, after, until)
        return F.when(sign > 0, rising).when(sign < 0, falling)

    return F.transform(F.array(level), search)[0]


def between(path: Column | str, after: Step, until: Step) -> Column:
    """The steps in ``(after, until]``."""
    return F.slice(path, after + 1, F.greatest(F.lit(until - after), F.lit(0)))


def select_by_direction(
    direction: Column, up: str = "highs", down: str = "lows"
) -> Column:
    """What lies furthest in a direction: ``up`` for 1 and ``down`` for -1."""
    return F.when(direction > 0, F.col(up)).otherwise(F.col(down))


def earliest_event(steps: Mapping[str, Column]) -> tuple[Column, Column]:
    """The least of several nullable steps, and its name; the first listed wins a tie."""
    first = F.least(*steps.values())
    return first, F.coalesce(
        *(F.when(step == first, name) for name, step in steps.items())
    )
