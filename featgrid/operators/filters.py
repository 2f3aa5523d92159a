"""Row filters for feature declarations.

A :class:`Filter` is a boolean Spark expression plus a readable label. Filters
are plain expressions, so Catalyst can fold, merge and push them like any other
predicate; a filter that evaluates to NULL counts as false. Bounds of range
filters are strict on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any, Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from featgrid.functions.scalars import finite, text_day_number

KeyFn = Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class Filter:
    """A named row predicate."""

    label: str
    column: Column

    @cached_property
    def key(self) -> str:
        """Identity of the predicate: equal expressions share one flag."""
        return str(self.column)

    def __repr__(self) -> str:
        return f"Filter({self.label!r})"


@dataclass(frozen=True)
class ColumnBound:
    """A bound read from the same row: ``key(column) <op> value``."""

    column: str
    op: str = "+"
    value: float | int = 0

    def resolve(self, key: KeyFn) -> Column:
        base = key(F.col(self.column))
        if self.op == "+":
            return base + F.lit(self.value) if self.value else base
        if self.op == "-":
            return base - F.lit(self.value) if self.value else base
        if self.op == "*":
            return base * F.lit(self.value)
        if self.op == "/":
            return base / F.lit(self.value)
        raise ValueError(f"unknown bound operator {self.op!r}")

    def text(self) -> str:
        if self.op in "+-" and not self.value:
            return self.column
        return f"{self.column} {self.op} {self.value}"


def col_bound(column: str, op: str = "+", value: float | int = 0) -> ColumnBound:
    """A range bound taken from another column of the row, shifted by a constant."""
    return ColumnBound(column, op, value)


def _fmt(value: Any) -> str:
    return f"'{value}'" if isinstance(value, str) else str(value)


def equal(column: str, value: Any) -> Filter:
    """``column = value``."""
    return Filter(f"{column} = {_fmt(value)}", F.col(column) == F.lit(value))


def same(column: str, other: str) -> Filter:
    """``column = other``, both read from the same row (such as a purchase and its offer)."""
    return Filter(f"{column} = {other}", F.col(column) == F.col(other))


def sql(text: str) -> Filter:
    """Any SQL boolean expression over the row, such as ``purchasequantity < 0``."""
    return Filter(text, F.expr(text))


def _identity(c: Column) -> Column:
    return c


def _number(c: Column) -> Column:
    return finite(c.try_cast("double"))


def _bound(bound: Any, key: KeyFn) -> tuple[Column, str]:
    if isinstance(bound, ColumnBound):
        return bound.resolve(key), bound.text()
    if isinstance(bound, Column):
        return bound, str(bound)
    return key(F.lit(bound)), str(bound)


def range_filter(column: str, low: Any = None, high: Any = None, key: KeyFn | None = None, label: str | None = None) -> Filter:
    """``key(low) < key(column) < key(high)``, either bound optional.

    ``key`` maps a column to its comparable value; it is applied to the tested
    column, to literal bounds and to :func:`col_bound` columns before their
    arithmetic. Without a key, a column whose bound is a number or a column is
    compared as a number, text included (what is not a number is outside), and
    other values compare as they are. With no bounds the filter keeps every row.
    """
    numeric = any(isinstance(bound, (int, float, ColumnBound)) and not isinstance(bound, bool) for bound in (low, high))
    key = key or (_number if numeric else _identity)
    value = key(F.col(column))
    parts: list[Column] = []
    texts: list[str] = []
    if low is not None:
        lo, lo_text = _bound(low, key)
        parts.append(value > lo)
        texts.append(f"{column} > {lo_text}")
    if high is not None:
        hi, hi_text = _bound(high, key)
        parts.append(value < hi)
        texts.append(f"{column} < {hi_text}")
    if not parts:
        return Filter(label or "true", F.lit(True))
    pred = parts[0]
    for p in parts[1:]:
        pred = pred & p
    return Filter(label or " and ".join(texts), pred)


def python_key(fn: Callable[[Any], Any], return_type: str = "double") -> KeyFn:
    """A range key from a plain Python function of one value.

    The function runs as an Arrow-batched UDF. Prefer a ``Column -> Column``
    key built from Spark functions, which stays inside generated code; this is
    for logic that only exists in Python.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return lambda c: udf(c)


def lookback(column: str, anchor: str, days: int, key: KeyFn = text_day_number) -> Filter:
    """``column > anchor - days``: rows in the ``days`` days before the anchor, open above.

    Both columns hold day text and compare as day numbers. A day exactly
    ``days`` back does not pass. There is no upper bound, so rows on or after
    the anchor pass as well; use :func:`between_anchor` to stop at the anchor.
    """
    return range_filter(column, low=col_bound(anchor, "-", days), key=key, label=f"{column} > {anchor} - {days}")


def between_anchor(column: str, anchor: str, before: int, after: int = 0, key: KeyFn = text_day_number) -> Filter:
    """``anchor - before < column < anchor + after``, both bounds strict.

    With ``after=0`` this is the leak-free look-back: nothing on or after the
    anchor day passes.
    """
    high = col_bound(anchor, "+", after)
    label = f"{anchor} - {before} < {column} < {high.text()}"
    return range_filter(column, low=col_bound(anchor, "-", before), high=high, key=key, label=label)


def conjunction(filters: tuple[Filter, ...] | list[Filter]) -> Column:
    """AND of the filters, NULL counting as false; no filters keeps every row."""
    pred = F.lit(True)
    for f in filters:
        pred = pred & F.coalesce(f.column, F.lit(False))
    return pred


def entity_rows(df, id_column: str, value: Any):
    """The rows of one entity, unchanged."""
    return df.where(F.col(id_column) == F.lit(value))
