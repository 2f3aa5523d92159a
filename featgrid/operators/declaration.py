"""Feature declarations written as plain data (a dict, or JSON text).

Lets a job take its filters and features from configuration instead of code::

    {
      "groups": [
        {"name": "category", "filters": [{"equal": ["category", 5824]}]},
        {"name": "recent", "filters": [{"lookback": ["date", "offerdate", 60]}]},
        {"name": "returns", "filters": [{"sql": "purchasequantity < 0"}]}
      ],
      "features": [
        {"column": "purchaseamount", "groups": ["category", "recent"],
         "functions": ["count", "sum", "median"]},
        {"column": "brand", "groups": ["returns"], "functions": ["countDistinct"]},
        {"column": "purchaseamount", "powerset": [{"sql": "productsize >= 16"}],
         "functions": ["exist"]}
      ]
    }

Filter kinds: ``equal`` [column, value]; ``same`` [column, other column];
``sql`` text; ``range`` {column, low, high, key}; ``lookback`` [column,
anchor, days]; ``between`` [column, anchor, before, after]. Range bounds are
literals or ``{"column": c, "op": "-", "value": n}``. Keys: ``day`` and
``week`` read day text, ``number`` reads decimal text; without a key, bounds
that are numbers or columns compare as numbers. A function is a name,
or ``[name, column]`` to aggregate another column.
"""

from __future__ import annotations

import json

from featgrid.functions.scalars import parse_decimal, text_day_number, text_week_number
from featgrid.operators import filters as flt
from featgrid.operators.spec import FeatureSpec

KEYS = {"day": text_day_number, "week": text_week_number, "number": parse_decimal}


def _bound(b):
    if isinstance(b, dict):
        return flt.col_bound(b["column"], b.get("op", "+"), b.get("value", 0))
    return b


def build_filter(d: dict) -> flt.Filter:
    """One filter from its data form."""
    if len(d) != 1:
        raise ValueError(f"a filter has exactly one kind, got {sorted(d)}")
    kind, arg = next(iter(d.items()))
    if kind == "equal":
        return flt.equal(*arg)
    if kind == "same":
        return flt.same(*arg)
    if kind == "sql":
        return flt.sql(arg)
    if kind == "lookback":
        return flt.lookback(*arg)
    if kind == "between":
        return flt.between_anchor(*arg)
    if kind == "range":
        key = KEYS[arg["key"]] if arg.get("key") else None
        return flt.range_filter(arg["column"], _bound(arg.get("low")), _bound(arg.get("high")), key=key)
    raise ValueError(f"unknown filter kind {kind!r}")


def _function(f):
    return tuple(f) if isinstance(f, list) else f


def spec_from_declaration(declaration: dict | str) -> FeatureSpec:
    """A :class:`FeatureSpec` from a dict or JSON text, groups and features in their given order."""
    if isinstance(declaration, str):
        declaration = json.loads(declaration)
    spec = FeatureSpec()
    for g in declaration.get("groups", []):
        spec = spec.with_group(g["name"], [build_filter(f) for f in g["filters"]])
    for feat in declaration.get("features", []):
        functions = [_function(f) for f in feat.get("functions", ["all"])]
        if "powerset" in feat:
            spec = spec.with_powerset_feature(feat["column"], [build_filter(f) for f in feat["powerset"]], functions)
        else:
            spec = spec.with_feature(feat["column"], feat.get("groups"), functions)
    return spec
