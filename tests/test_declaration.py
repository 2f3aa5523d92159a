"""Declarations given as data build the same spec as the builder calls."""

from __future__ import annotations

import json

from featgrid import FeatureSpec, equal, lookback, sql
from featgrid.operators.declaration import spec_from_declaration


def describe(spec):
    return [(f.name, f.source, f.function.name, tuple(x.label for x in f.filters)) for f in spec.features()]


def test_dict_and_json_match_builder(spark):
    declaration = {
        "groups": [
            {"name": "category", "filters": [{"equal": ["category", 5824]}]},
            {"name": "recent", "filters": [{"lookback": ["date", "offerdate", 30]}]},
        ],
        "features": [
            {"column": "purchaseamount", "functions": ["count", "exist"]},
            {"column": "purchaseamount", "powerset": [{"sql": "purchasequantity < 0"}], "functions": [["sum", "purchasequantity"]]},
        ],
    }
    built = (
        FeatureSpec()
        .with_group("category", [equal("category", 5824)])
        .with_group("recent", [lookback("date", "offerdate", 30)])
        .with_feature("purchaseamount", functions=["count", "exist"])
        .with_powerset_feature("purchaseamount", [sql("purchasequantity < 0")], [("sum", "purchasequantity")])
    )
    assert describe(spec_from_declaration(declaration)) == describe(built)
    assert describe(spec_from_declaration(json.dumps(declaration))) == describe(built)
