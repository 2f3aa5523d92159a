"""Immutable feature declarations.

A :class:`FeatureSpec` holds named filter groups and feature declarations.
Every builder method returns a new spec, so two extractors never share state.

Column order, which is what the fields of a headerless matrix mean:

* declarations in call order; within one, combinations are the outer loop and
  functions the inner;
* grid declarations: the first group varies slowest, and within a group its
  members come in list order followed by "no filter";
* power-set declarations: filter i is applied in combination j when bit i of
  j is 0, so ``[a, b]`` gives ``a and b``, ``b``, ``a``, all rows.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featgrid.operators.aggregates import Aggregate, resolve_all
from featgrid.operators.filters import Filter

# Refuse declarations wider than this unless the caller raises the limit.
DEFAULT_MAX_FEATURES = 100_000
MAX_FEATURES_CONF = "spark.featgrid.maxFeatures"

Combination = tuple[Filter, ...]


@dataclass(frozen=True, eq=False)
class Declaration:
    """One ``add_feature`` call: a source column, its combinations and functions."""

    source: str
    combinations: tuple[Combination, ...]
    functions: tuple[Aggregate, ...]

    @property
    def width(self) -> int:
        return len(self.combinations) * len(self.functions)


@dataclass(frozen=True)
class Feature:
    """One output column and what it means."""

    name: str
    declaration: int
    combination: int
    filters: Combination
    function: Aggregate
    source: str


def feature_name(index: int) -> str:
    return "feature_%05d" % index


def grid_combinations(groups: list[tuple[Filter, ...]]) -> tuple[Combination, ...]:
    """Pick at most one member from every group; first group slowest, "none" last."""
    options = [list(members) + [None] for members in groups]
    combos = []
    for picked in itertools.product(*options):
        combos.append(tuple(f for f in picked if f is not None))
    return tuple(combos)


def powerset_combinations(filters: list[Filter]) -> tuple[Combination, ...]:
    """All subsets of a flat list; filter i is on in combination j when bit i of j is 0."""
    n = len(filters)
    return tuple(tuple(f for i, f in enumerate(filters) if not (j >> i) & 1) for j in range(2**n))


@dataclass(frozen=True)
class FeatureSpec:
    """Filter groups (in registration order) and feature declarations."""

    groups: tuple[tuple[str, tuple[Filter, ...]], ...] = ()
    declarations: tuple[Declaration, ...] = field(default_factory=tuple)

    def group_names(self) -> list[str]:
        return [name for name, _ in self.groups]

    def group(self, name: str) -> tuple[Filter, ...]:
        for g, members in self.groups:
            if g == name:
                return members
        raise KeyError(f"no filter group named {name!r}")

    def with_group(self, name: str, filters) -> "FeatureSpec":
        """Register a named group of alternative filters; reusing a name replaces it in place."""
        members = tuple(filters)
        if not members:
            raise ValueError("a filter group needs at least one filter")
        groups = list(self.groups)
        for i, (g, _) in enumerate(groups):
            if g == name:
                groups[i] = (name, members)
                break
        else:
            groups.append((name, members))
        return FeatureSpec(tuple(groups), self.declarations)

    def with_feature(self, source: str, groups=None, functions=None) -> "FeatureSpec":
        """Declare features crossing the named groups (all registered so far by default).

        ``groups=[]`` declares the unfiltered combination only.
        """
        names = self.group_names() if groups is None or list(groups) == ["all"] else list(groups)
        combos = grid_combinations([self.group(n) for n in names])
        return self._declare(Declaration(source, combos, resolve_all(functions)))

    def with_powerset_feature(self, source: str, filters, functions=None) -> "FeatureSpec":
        """Declare features over every subset of a flat list of filters."""
        combos = powerset_combinations(list(filters))
        return self._declare(Declaration(source, combos, resolve_all(functions)))

    def _declare(self, declaration: Declaration) -> "FeatureSpec":
        return FeatureSpec(self.groups, self.declarations + (declaration,))

    @property
    def width(self) -> int:
        return sum(d.width for d in self.declarations)

    def features(self) -> list[Feature]:
        out: list[Feature] = []
        for di, d in enumerate(self.declarations):
            for ci, combo in enumerate(d.combinations):
                for fn in d.functions:
                    out.append(Feature(feature_name(len(out)), di, ci, combo, fn, fn.column or d.source))
        return out

    def check_width(self, limit: int | None = None) -> None:
        """Fail before any scan when the declaration is wider than the limit."""
        limit = DEFAULT_MAX_FEATURES if limit is None else limit
        if self.width > limit:
            raise ValueError(f"declaration has {self.width} features, above the limit of {limit}")

    def source_columns(self) -> set[str]:
        return {f.source for f in self.features()}

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """One row per feature: name, combination, function, source and active filter labels."""
        rows = [(f.name, f.combination, f.function.name, f.source, [x.label for x in f.filters]) for f in self.features()]
        schema = T.StructType(
            [
                T.StructField("feature", T.StringType(), False),
                T.StructField("combination", T.IntegerType(), False),
                T.StructField("function", T.StringType(), False),
                T.StructField("source", T.StringType(), False),
                T.StructField("filters", T.ArrayType(T.StringType(), False), False),
            ]
        )
        return spark.createDataFrame(rows, schema)


def limit_from(spark: SparkSession | None) -> int:
    """The configured feature limit of a session, or the default."""
    if spark is None:
        return DEFAULT_MAX_FEATURES
    return int(spark.conf.get(MAX_FEATURES_CONF, str(DEFAULT_MAX_FEATURES)))
