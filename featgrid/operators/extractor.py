"""One-scan evaluation of a :class:`FeatureSpec`.

The plain formula is "for every feature, filter, group by entity and
aggregate, then left-join the result onto the entity list". Running it as
written costs one aggregation and one join per feature. Because every
aggregate here ignores NULLs, the same numbers come out of

    groupBy(id).agg(f(when(pass_c, value)) for every feature)

and each entity appears exactly when it has rows, which is the left join onto
the distinct ids. The plan below evaluates that form in stages:

1. Project every distinct filter once as a flag (NULL is false), packed as
   the bits of one pattern column, and the typed measures.
2. Group by (id, pattern) for decomposable functions (count, exist, sum, avg,
   min, max, first, sketches), and in the same pass over the rows by (id,
   value) for functions of value frequencies (distinct sums and counts,
   median, mode). Map-side partial aggregation shrinks every entity, hot ones
   included, to one row per pattern and one per value before any shuffle.
3. Other named functions read the projected rows directly.
4. One final ``groupBy(id)`` over those parts evaluates every combination with
   conditional aggregates; a projection names, types and zero-fills the
   features.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featgrid.functions.scalars import split_cents, to_numeric
from featgrid.operators.spec import Feature, FeatureSpec, limit_from

# Up to this many filters are packed as bits of one BIGINT pattern column, so
# the first stage groups by (id, pattern) rather than by one column per filter.
MAX_PACKED_FLAGS = 62
PATTERN = "__pat"

# Functions whose result has the type of their column.
SAME_TYPE = ("first", "last", "any_value", "mode")

# Combinations whose rows hold a value are remembered as bits of BIGINT columns, so many in one.
SEEN_BITS = 62

# HyperLogLog sketches for approximate distinct counts: 2^12 buckets, about 1.6 % error.
SKETCH_LG_K = 12


@dataclass
class _Source:
    index: int
    name: str
    dtype: T.DataType

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, T.StringType)

    @property
    def is_integral(self) -> bool:
        return isinstance(self.dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))

    def value_type(self) -> T.DataType:
        if isinstance(self.dtype, T.NumericType):
            return self.dtype
        return T.DoubleType()


def _and(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(True)
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


class _Plan:
    """Names every intermediate column and collects the expressions of each stage."""

    def __init__(self, df: DataFrame, spec: FeatureSpec, ids: list[str]):
        self.df = df
        self.spec = spec
        self.ids = ids
        self.features = spec.features()
        schema = {f.name: f.dataType for f in df.schema.fields}
        missing = sorted(s for s in spec.source_columns() if s not in schema)
        if missing:
            raise ValueError(f"source columns not in the input: {missing}")
        absent = [c for c in ids if c not in schema]
        if absent:
            raise ValueError(f"id columns not in the input: {absent}")
        self.sources: dict[str, _Source] = {}
        for f in self.features:
            if f.source not in self.sources:
                self.sources[f.source] = _Source(len(self.sources), f.source, schema[f.source])
        self.flags: dict[str, tuple[str, Column]] = {}
        self.combos: dict[tuple[str, ...], str] = {}
        self._combo_keys: dict[int, tuple[str, ...]] = {}
        for f in self.features:
            for flt in f.filters:
                if flt.key not in self.flags:
                    self.flags[flt.key] = (f"__f{len(self.flags)}", F.coalesce(flt.column, F.lit(False)))
            ck = self.combo_key(f)
            if ck not in self.combos:
                self.combos[ck] = f"__p{len(self.combos)}"

    def combo_key(self, f: Feature) -> tuple[str, ...]:
        key = self._combo_keys.get(id(f.filters))
        if key is None:
            key = tuple(sorted({flt.key for flt in f.filters}))
            self._combo_keys[id(f.filters)] = key
        return key

    def pass_col(self, f: Feature) -> str:
        return self.combos[self.combo_key(f)]

    def value_col(self, f: Feature) -> str:
        """The column with the values that a feature's function reads."""
        return f"__{'w' if f.function.raw_input else 'v'}{self.sources[f.source].index}"

    def seen_sql(self, f: Feature, frequency: list[Feature]) -> str:
        """Whether a value occurs on a row that passes the feature's filters."""
        at = list(dict.fromkeys(map(self.pass_col, frequency))).index(self.pass_col(f))
        return f"(__s{at // SEEN_BITS} & {1 << at % SEEN_BITS}L) <> 0"

    @property
    def packed(self) -> bool:
        """Whether every flag fits as one bit of a single pattern column."""
        return len(self.flags) <= MAX_PACKED_FLAGS

    def flag_columns(self) -> dict[str, Column]:
        """The projected filter columns: one packed pattern, or one boolean per filter."""
        if not self.packed:
            return {name: expr for name, expr in self.flags.values()}
        bits = [F.when(expr, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, (_, expr) in enumerate(self.flags.values())]
        pattern = bits[0] if bits else F.lit(0).cast("long")
        for b in bits[1:]:
            pattern = pattern.bitwiseOR(b)
        return {PATTERN: pattern}

    def _mask(self, key: tuple[str, ...]) -> int:
        order = {k: i for i, k in enumerate(self.flags)}
        mask = 0
        for k in key:
            mask |= 1 << order[k]
        return mask

    def pass_expr(self, key: tuple[str, ...]) -> Column:
        if not self.packed:
            return _and([F.col(self.flags[k][0]) for k in key])
        if not key:
            return F.lit(True)
        mask = F.lit(self._mask(key)).cast("long")
        return F.col(PATTERN).bitwiseAND(mask) == mask

    def pass_sql(self, key: tuple[str, ...]) -> str:
        """Whether a partial row passes; rows that hold a value's frequency have no pattern and never do."""
        if not key:
            return f"{PATTERN if self.packed else next(iter(self.flags.values()))[0]} IS NOT NULL"
        if not self.packed:
            return " AND ".join(self.flags[k][0] for k in key)
        mask = self._mask(key)
        return f"({PATTERN} & {mask}L) = {mask}L"

    def kinds(self, src: _Source) -> set[str]:
        return {f.function.name for f in self.features if f.source == src.name}


def extract(
    df: DataFrame,
    spec: FeatureSpec,
    id_col: str | list[str] = "id",
    fill: bool = True,
    exist_as: str = "int",
    max_features: int | None = None,
    two_stage: bool = True,
    _partials: DataFrame | None = None,
    _want_partials: bool = False,
) -> DataFrame:
    """Evaluate every declared feature for every distinct value of ``id_col``.

    ``id_col`` is one column or a list of them (an entity per distinct tuple).
    Returns the id columns followed by ``feature_00000``, ``feature_00001``, ...
    in declaration order. With ``fill`` (the default) a feature over no rows is
    0; without it, it is NULL. ``exist_as`` is ``"int"`` (0/1) or
    ``"boolean"``. A NULL id is an ordinary entity. The declaration is checked
    against the feature limit before anything is scanned.

    ``two_stage=False`` skips the partial aggregation by flag pattern and
    aggregates rows by id directly. Streaming queries need it, because they
    allow one aggregation only; it supports decomposable functions only.
    """
    limit = max_features if max_features is not None else limit_from(df.sparkSession)
    spec.check_width(limit)
    if not spec.declarations:
        raise ValueError("the spec declares no features")
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    plan = _Plan(df, spec, ids)
    keys = [F.col(c) for c in ids]

    # Stage 1: one projection with the flags and typed measures.
    source = df
    measures: dict[str, Column] = {}
    money: dict[str, Column] = {}
    for src in plan.sources.values():
        k, kinds = src.index, plan.kinds(src)
        raw = F.col(src.name)
        if kinds & {"count", "exist"}:
            measures[f"__r{k}"] = raw.isNotNull()
        functions = [f.function for f in plan.features if f.source == src.name]
        if any(not fn.raw_input for fn in functions):
            measures[f"__v{k}"] = to_numeric(raw, src.dtype)
        if kinds & {"sum", "avg"} and src.is_text:
            # From the number, so that each text is read once.
            money[f"__c{k}"], money[f"__e{k}"] = split_cents(F.col(f"__v{k}"))
        if any(fn.raw_input and fn.name not in ("count", "exist") for fn in functions):
            measures[f"__w{k}"] = raw
    flag_exprs = plan.flag_columns()
    flag_cols = list(flag_exprs)
    base = source.select(
        *keys,
        *[expr.alias(name) for name, expr in flag_exprs.items()],
        *[expr.alias(name) for name, expr in measures.items()],
    )
    if money:
        base = base.withColumns(money)

    parts: list[DataFrame] = []
    decomposable = [f for f in plan.features if f.function.kind == "decomposable"]
    frequency = [f for f in plan.features if f.function.kind == "frequency"]
    other = [f for f in plan.features if f.function.kind == "other"]

    # Stage 2: partial aggregates by (id, flag pattern), and value frequencies by (id, value).
    flags = [F.col(c) for c in flag_cols]
    if decomposable or frequency:
        # Each partial: its aggregate by flag pattern, and one row's own share of it.
        aggs: dict[str, tuple[Column, Column]] = {}
        for f in decomposable:
            src = plan.sources[f.source]
            k = src.index
            name = f.function.name
            v = F.col(f"__v{k}")
            if name in ("count", "exist"):
                r = F.col(f"__r{k}")
                aggs[f"__n{k}"] = (F.count_if(r), r.cast("long"))
            if name == "avg" or (name == "sum" and not fill):
                aggs[f"__nn{k}"] = (F.count(v), v.isNotNull().cast("long"))
            if name in ("sum", "avg"):
                if src.is_text:
                    c, e = F.col(f"__c{k}"), F.col(f"__e{k}")
                    aggs[f"__sc{k}"] = (F.sum(c), c)
                    aggs[f"__se{k}"] = (F.sum(e), e)
                else:
                    aggs[f"__sc{k}"] = (F.sum(v), v)
            if name == "min":
                aggs[f"__mn{k}"] = (F.min(v), v)
            if name == "max":
                aggs[f"__mx{k}"] = (F.max(v), v)
            if name == "approx_count_distinct":
                if not two_stage:
                    raise ValueError("single-stage extraction cannot merge distinct-count sketches")
                aggs[f"__hs{k}"] = (F.hll_sketch_agg(_sketchable(F.col(f"__w{k}"), src), SKETCH_LG_K), None)
            if name in ("first", "last", "any_value"):
                w = F.col(f"__w{k}")
                aggs[f"__a{name}{k}"] = (getattr(F, name)(w, ignorenulls=True), w)
        if frequency:
            parts.append(_with_frequencies(base, plan, frequency, keys, flags, {n: agg for n, (agg, _) in aggs.items()}))
        elif two_stage:
            parts.append(base.groupBy(*keys, *flags).agg(*[agg.alias(n) for n, (agg, _) in aggs.items()]))
        else:
            parts.append(base.select(*keys, *flags, *[row.alias(n) for n, (_, row) in aggs.items()]))

    # Stage 3: rows for functions that must see every value.
    if other:
        cols = [*keys, *[F.col(c) for c in flag_cols]]
        for src in plan.sources.values():
            k = src.index
            for kind in {"w" if f.function.raw_input else "v" for f in other if f.source == src.name}:
                cols.append(F.col(f"__{kind}{k}").alias(f"__h{kind}{k}"))
        parts.append(base.select(*cols))

    if (not two_stage or _partials is not None or _want_partials) and (frequency or other):
        raise ValueError("single-stage and partial extraction support decomposable functions only")
    if _want_partials:
        return parts[0]
    merged = parts[0] if _partials is None else _partials
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)

    # Stage 4: one conditional aggregate per (combination, partial), then features.
    # The wide expression lists are passed as SQL text: one parse on the JVM
    # side per expression instead of a round trip per Column node.
    used_combos = {plan.pass_col(f): plan.combo_key(f) for f in decomposable + other}
    staged = merged.selectExpr("*", *[f"{plan.pass_sql(ck)} AS {p}" for p, ck in used_combos.items()])
    totals: dict[str, str] = {}
    built: dict[str, Column] = {}
    outputs: list[tuple[str, str]] = []
    for f in plan.features:
        src = plan.sources[f.source]
        k = src.index
        name = f.function.name
        out_type: str | None
        if f.function.kind == "decomposable":
            p = plan.pass_col(f)
            suffix = f"{k}_{p}"

            def total(part: str, fn: str = "sum") -> str:
                alias = f"__t{part}{suffix}"
                totals.setdefault(alias, f"{fn}(CASE WHEN {p} THEN __{part}{k} END)")
                return alias

            if name == "count":
                expr, out_type = total("n"), "BIGINT"
            elif name == "exist":
                expr = f"({total('n')} > 0)"
                out_type = "BOOLEAN" if exist_as == "boolean" else "INT"
            elif name in ("sum", "avg"):
                if src.is_text:
                    s = _combine_sql(total("sc"), total("se"))
                else:
                    s = f"CAST({total('sc')} AS DOUBLE)"
                if name == "avg":
                    nn = total("nn")
                    expr = f"CASE WHEN {nn} > 0 THEN {s} / {nn} END"
                elif fill:
                    # Zero-filled sums: a sum over no values and a zero sum both print 0.
                    expr = s
                else:
                    expr = f"CASE WHEN {total('nn')} > 0 THEN {s} END"
                out_type = "DOUBLE"
            elif name == "approx_count_distinct":
                expr, out_type = f"hll_sketch_estimate({total('hs', 'hll_union_agg')})", "BIGINT"
            elif name in ("first", "last", "any_value"):
                alias = f"__t{name}{suffix}"
                totals.setdefault(alias, f"{name}(CASE WHEN {p} THEN __a{name}{k} END, true)")
                expr, out_type = alias, src.dtype.simpleString()
            elif name == "min":
                expr, out_type = total("mn", "min"), src.value_type().simpleString()
            else:
                expr, out_type = total("mx", "max"), src.value_type().simpleString()
        elif f.function.kind == "frequency":
            value = plan.value_col(f)
            p, suffix = plan.pass_col(f), f"{value}{plan.pass_col(f)}"
            hit = f"{value} IS NOT NULL AND {plan.seen_sql(f, frequency)}"
            if name == "countDistinct":
                totals.setdefault(f"__td{suffix}", f"count_if({hit})")
                expr, out_type = f"nullif(__td{suffix}, 0)", "BIGINT"
            elif name == "sumDistinct":
                if src.is_text:
                    totals.setdefault(f"__tc{suffix}", f"sum(CASE WHEN {hit} THEN __dc{k} END)")
                    totals.setdefault(f"__te{suffix}", f"sum(CASE WHEN {hit} THEN __de{k} END)")
                    expr = _combine_sql(f"__tc{suffix}", f"__te{suffix}")
                else:
                    totals.setdefault(f"__ts{suffix}", f"sum(CASE WHEN {hit} THEN {value} END)")
                    expr = f"__ts{suffix}"
                out_type = "DOUBLE"
            elif name == "median":
                totals.setdefault(f"__tm{suffix}", f"percentile({value}, 0.5, __q{p})")
                expr, out_type = f"__tm{suffix}", "DOUBLE"
            else:
                totals.setdefault(f"__to{suffix}", f"min(CASE WHEN __q{p} > 0 AND {value} IS NOT NULL THEN struct(-__q{p} AS n, {value} AS v) END).v")
                expr, out_type = f"__to{suffix}", src.dtype.simpleString()
        else:
            p = F.col(plan.pass_col(f))
            col = F.col(f"__hw{k}") if f.function.raw_input else F.col(f"__hv{k}")
            alias = f"__to{len(built)}"
            built[alias] = f.function.build(F.when(p, col))
            expr, out_type = alias, None
        if out_type is not None:
            expr = f"CAST({expr} AS {out_type})"
            if fill and out_type == "BOOLEAN":
                expr = f"coalesce({expr}, false)"
            elif fill and (name not in SAME_TYPE or isinstance(src.dtype, T.NumericType)):
                expr = f"coalesce({expr}, CAST(0 AS {out_type}))"
        outputs.append((expr, f.name))

    if built:
        aggregated = staged.groupBy(*keys).agg(
            *[F.expr(f"{e} AS {n}") for n, e in totals.items()],
            *[c.alias(n) for n, c in built.items()],
        )
    else:
        # One statement for the whole aggregation: a single call into the JVM.
        id_list = ", ".join(f"`{c}`" for c in ids)
        aggs = ",\n  ".join(f"{e} AS {n}" for n, e in totals.items())
        aggregated = staged.sparkSession.sql(f"SELECT {id_list},\n  {aggs}\nFROM {{staged}}\nGROUP BY {id_list}", staged=staged)
    if fill:
        # Only numbers have a zero: text, days and arrays over nothing stay NULL.
        numbers = {name for name in built if isinstance(aggregated.schema[name].dataType, T.NumericType)}
        outputs = [(f"coalesce({expr}, 0)" if expr in numbers else expr, name) for expr, name in outputs]
    return aggregated.selectExpr(*[f"`{c}`" for c in ids], *[f"{expr} AS {name}" for expr, name in outputs])


def _sketchable(value: Column, src: _Source) -> Column:
    """A value as one of the types that sketches take; equal values stay equal."""
    if src.is_text or isinstance(src.dtype, T.BinaryType):
        return value
    if src.is_integral:
        return value.cast("long")
    if isinstance(src.dtype, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0.0)  # -0.0 becomes 0.0
    return value.cast("string")


def _with_frequencies(base: DataFrame, plan: _Plan, frequency: list[Feature], keys: list[Column], flags: list[Column], aggs: dict[str, Column]) -> DataFrame:
    """Partials by (id, pattern) and value frequencies by (id, value), from one pass over the rows.

    A row of the second sort has one value column and no pattern. Its bits tell
    which combinations the value occurs in; a count per combination is added
    only where a median or a mode needs it.
    """
    values = sorted({plan.value_col(f) for f in frequency})
    combos = {plan.pass_col(f): plan.combo_key(f) for f in frequency}
    counted = {plan.pass_col(f) for f in frequency if f.function.name in ("median", "mode")}
    bits = [F.when(plan.pass_expr(key), F.lit(1 << at % SEEN_BITS)).otherwise(F.lit(0)).cast("long") for at, key in enumerate(combos.values())]
    seen = {f"__s{at // SEEN_BITS}": reduce(Column.bitwiseOR, bits[at : at + SEEN_BITS]) for at in range(0, len(bits), SEEN_BITS)}
    base = base.withColumns(seen)
    found = base.groupingSets([[*keys, *flags], *[[*keys, F.col(value)] for value in values]], *keys, *flags, *map(F.col, values)).agg(
        *[agg.alias(name) for name, agg in aggs.items()],
        *[F.bit_or(name).alias(name) for name in seen],
        *[F.count_if(plan.pass_expr(key)).alias(f"__q{name}") for name, key in combos.items() if name in counted],
    )
    split = {}
    for src in plan.sources.values():
        if src.is_text and f"__v{src.index}" in values:
            split[f"__dc{src.index}"], split[f"__de{src.index}"] = split_cents(F.col(f"__v{src.index}"))
    return found.withColumns(split) if split else found


def _combine_sql(cents: str, fine: str) -> str:
    """SQL text of :func:`combine_cents`."""
    return f"(CAST({cents} AS DOUBLE) / 100.0 + coalesce({fine}, 0.0))"


def to_long(wide: DataFrame, keys: list[str], features: list[str] | None = None, value_type: str = "double") -> DataFrame:
    """Unpivot a wide matrix into (keys..., feature, value) rows, one per feature."""
    features = features or [c for c in wide.columns if c not in keys]
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in features)
    return wide.select(*[F.col(k) for k in keys], F.expr(f"stack({len(features)}, {pairs}) AS (feature, value)"))


def partial_aggregates(df: DataFrame, spec: FeatureSpec, id_col: str | list[str] = "id", fill: bool = True) -> DataFrame:
    """The first stage alone: partial aggregates per (id, filter pattern).

    Partials of disjoint sets of rows can be stored and combined later:
    :func:`features_from_partials` over their union equals :func:`extract`
    over all the rows. Decomposable functions only.
    """
    return extract(df, spec, id_col, fill=fill, _want_partials=True)


def features_from_partials(partials: DataFrame, like: DataFrame, spec: FeatureSpec, id_col: str | list[str] = "id", fill: bool = True, exist_as: str = "int") -> DataFrame:
    """Finish extraction from stored partials; ``like`` is any input with the source schema."""
    return extract(like, spec, id_col, fill=fill, exist_as=exist_as, _partials=partials)


def merge_partials(partials: DataFrame, keys: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Combine partial rows that share the keys and filter pattern (sums add, extremes fold)."""
    flags = [c for c in partials.columns if c.startswith("__f") or c == PATTERN]
    names = [c for c in partials.columns if c.startswith("__") and c not in flags]

    def fold(c: str) -> Column:
        if c.startswith("__hs"):
            return F.hll_union_agg(c)
        if c.startswith("__mn"):
            return F.min(c)
        if c.startswith("__mx"):
            return F.max(c)
        if c.startswith("__a"):
            return F.first(c, ignorenulls=True)
        return F.sum(c)

    aggs = [fold(c).alias(c) for c in names] + [e.alias(n) for n, e in (extra or {}).items()]
    return partials.groupBy(*keys, *flags).agg(*aggs)
