"""Column order of grid, subset and power-set declarations."""

from __future__ import annotations

from featgrid import FeatureSpec, equal, sql


def labels(spec):
    return [tuple(f.label for f in feat.filters) for feat in spec.features()]


def test_grid_first_group_slowest_none_last():
    a = equal("a", 1)
    d1, d2 = sql("d > 1"), sql("d > 2")
    spec = FeatureSpec().with_group("a", [a]).with_group("d", [d1, d2]).with_feature("x", functions=["count"])
    assert labels(spec) == [("a = 1", "d > 1"), ("a = 1", "d > 2"), ("a = 1",), ("d > 1",), ("d > 2",), ()]


def test_powerset_bit_zero_means_applied():
    a, b = sql("a"), sql("b")
    spec = FeatureSpec().with_powerset_feature("x", [a, b], functions=["count"])
    assert labels(spec) == [("a", "b"), ("b",), ("a",), ()]


def test_subset_in_given_order_and_unfiltered_only():
    spec = (
        FeatureSpec()
        .with_group("c", [sql("c")])
        .with_group("d", [sql("d1"), sql("d2")])
        .with_group("b", [sql("b")])
        .with_feature("q", groups=["b", "d"], functions=["sum"])
        .with_feature("p", groups=[], functions=["count"])
    )
    assert labels(spec) == [("b", "d1"), ("b", "d2"), ("b",), ("d1",), ("d2",), (), ()]
    assert [f.name for f in spec.features()][-1] == "feature_00006"


def test_functions_inner_combinations_outer_and_declarations_append():
    spec = (
        FeatureSpec()
        .with_group("g", [sql("g")])
        .with_feature("x", functions=["count", "exist"])
        .with_feature("y", functions=["sum"])
    )
    got = [(f.source, f.function.name, f.combination) for f in spec.features()]
    assert got == [("x", "count", 0), ("x", "exist", 0), ("x", "count", 1), ("x", "exist", 1), ("y", "sum", 0), ("y", "sum", 1)]


def test_declaration_sees_only_earlier_groups_and_reused_name_replaces():
    spec = FeatureSpec().with_group("g", [sql("g1")]).with_feature("x", functions=["count"])
    spec = spec.with_group("h", [sql("h")]).with_group("g", [sql("g2")]).with_feature("x", functions=["count"])
    assert labels(spec)[:2] == [("g1",), ()]
    assert labels(spec)[2:] == [("g2", "h"), ("g2",), ("h",), ()]
    assert spec.group_names() == ["g", "h"]


def test_default_functions_have_no_exist():
    spec = FeatureSpec().with_feature("x", groups=[])
    assert [f.function.name for f in spec.features()] == ["count", "max", "avg", "min", "sum", "sumDistinct"]
