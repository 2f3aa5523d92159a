"""Aggregate functions a feature can ask for, by name.

Every function ignores NULL values, so ``f(when(pass, value))`` over all rows
of an entity equals ``f(value)`` over the rows that pass. The extractor uses
that to evaluate every combination in one aggregation.

Functions fall into three kinds, which decide how they are computed:

* decomposable: count, exist, sum, avg, min, max, first, last, any_value, and
  approx_count_distinct as a mergeable HyperLogLog sketch. Partial results per
  (entity, filter pattern) merge, so they aggregate in two stages.
* frequency: sumDistinct, countDistinct, median, mode. They follow from how
  often each value of an entity occurs, which never needs a per-entity set in
  memory. Of several most frequent values, mode takes the smallest (text by
  code points).
* other: any further one-argument aggregate from ``pyspark.sql.functions`` by
  name (stddev, skewness, collect_set, ...) or a ``Column -> Column`` callable;
  they see the raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default function set, in its output order. It has no "exist".
DEFAULT_FUNCTIONS = ("count", "max", "avg", "min", "sum", "sumDistinct")

ALIASES = {
    "mean": "avg",
    "sum_distinct": "sumDistinct",
    "sumdistinct": "sumDistinct",
    "count_distinct": "countDistinct",
    "countdistinct": "countDistinct",
    "approxCountDistinct": "approx_count_distinct",
}

DECOMPOSABLE = ("count", "exist", "sum", "avg", "min", "max", "first", "last", "any_value", "approx_count_distinct")
FREQUENCY = ("sumDistinct", "countDistinct", "median", "mode")
# Functions that read the raw column; for the others text is read as a number.
RAW_INPUT = (
    *("count", "exist", "first", "last", "any_value", "approx_count_distinct", "countDistinct", "mode"),
    *("array_agg", "collect_list", "collect_set", "listagg", "listagg_distinct", "string_agg", "string_agg_distinct"),
)


@dataclass(frozen=True, eq=False)
class Aggregate:
    """A resolved aggregate: its name, kind and, for other functions, how to build it."""

    name: str
    kind: str
    build: Callable[[Column], Column] | None = None
    column: str | None = None

    @property
    def raw_input(self) -> bool:
        return self.name in RAW_INPUT


def _named(name: str) -> Callable[[Column], Column]:
    fn = getattr(F, name, None)
    if fn is None or not callable(fn):
        raise ValueError(f"unknown aggregate function {name!r}")
    return fn


def resolve(function) -> Aggregate:
    """Turn a function name or callable into an :class:`Aggregate`.

    A ``(function, column)`` pair applies the function to another column than
    the declaration's source, so one declaration can mix columns per
    combination.
    """
    if isinstance(function, tuple):
        fn, column = function
        base = resolve(fn)
        return Aggregate(base.name, base.kind, base.build, column)
    if callable(function):
        label = getattr(function, "__name__", "custom")
        return Aggregate(label, "other", function)
    name = ALIASES.get(function, function)
    if name in DECOMPOSABLE:
        return Aggregate(name, "decomposable")
    if name in FREQUENCY:
        return Aggregate(name, "frequency")
    return Aggregate(name, "other", _named(name))


def resolve_all(functions) -> tuple[Aggregate, ...]:
    if functions is None or list(functions) == ["all"]:
        functions = DEFAULT_FUNCTIONS
    return tuple(resolve(f) for f in functions)
