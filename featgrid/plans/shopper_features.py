"""Per-shopper feature jobs over the offered purchases.

Each job is one :class:`FeatureSpec` evaluated by the one-scan extractor over
purchases joined to the offer history, returning ``id`` and its features.
They cover the ways a declaration can be written: single groups, crossed
groups, chosen subsets of groups, power sets of flat filters, SQL predicate
text, numeric and day ranges with literal or same-row bounds, user key
functions, and every kind of aggregate. Beside each job is a SQL statement of
the same result, one filtered aggregate per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.functions.scalars import parse_decimal, text_day_number, text_week_number
from featgrid.operators.extractor import extract
from featgrid.operators.joins import spread_narrow
from featgrid.operators.filters import between_anchor, col_bound, equal, lookback, range_filter, sql
from featgrid.operators.declaration import spec_from_declaration
from featgrid.operators.spec import FeatureSpec
from featgrid.plans import sqltext
from featgrid.plans.common import offered_purchases
from featgrid.plans.offer_matrix import OFFER_BRAND, OFFER_CATEGORY, OFFER_COMPANY
from featgrid.sources import tables

# A second category used by the examples.
OTHER_CATEGORY = 7205

C, AMT, QTY = sqltext.count_, sqltext.sum_, lambda c: sqltext.sum_(c, "purchasequantity")


def _features(spark: SparkSession, base_dir: str, spec: FeatureSpec, **kwargs) -> DataFrame:
    return extract(offered_purchases(spark, base_dir), spec, "id", **kwargs)


def _sql(exprs: list[str]) -> str:
    return sqltext.with_joined(sqltext.wide_select(exprs))


def _lookbacks(days) -> list:
    return [lookback("date", "offerdate", n) for n in days]


def _lookback_conds(days) -> list[str]:
    return [f"day > offer_day - {n}" for n in days]


# --- the interactive example -------------------------------------------------


def example_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six counts per shopper: category 7205 or not, crossed with 30/60-day look-backs or none."""
    spec = (
        FeatureSpec()
        .with_group("category", [equal("category", OTHER_CATEGORY)])
        .with_group("date", _lookbacks((30, 60)))
        .with_feature("category", functions=["count"])
    )
    return _features(spark, base_dir, spec)


EXAMPLE_FEATURE_MATRIX_SQL = _sql(
    [C(c, "category") for c in sqltext.grid([[f"category = {OTHER_CATEGORY}"], _lookback_conds((30, 60))])]
)


# --- groups: single, crossed in part, power sets ------------------------------


def single_group_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One group of two categories gives three feature sets: each category, then all rows."""
    spec = (
        FeatureSpec()
        .with_group("category", [equal("category", OFFER_CATEGORY), equal("category", OTHER_CATEGORY)])
        .with_feature("purchaseamount", functions=["count", "exist", "sum"])
    )
    return _features(spark, base_dir, spec)


SINGLE_GROUP_FEATURES_SQL = _sql(
    [
        e
        for c in sqltext.grid([[f"category = {OFFER_CATEGORY}", f"category = {OTHER_CATEGORY}"]])
        for e in (C(c), sqltext.exist_(c), AMT(c))
    ]
)


def group_subset_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity sums crossing only brand then look-back, and a count over all rows."""
    spec = (
        FeatureSpec()
        .with_group("category", [equal("category", OFFER_CATEGORY)])
        .with_group("date", _lookbacks((30, 60, 90)))
        .with_group("brand", [equal("brand", OFFER_BRAND)])
        .with_feature("purchasequantity", groups=["brand", "date"], functions=["sum"])
        .with_feature("purchaseamount", groups=[], functions=["count"])
    )
    return _features(spark, base_dir, spec)


GROUP_SUBSET_FEATURES_SQL = _sql(
    [QTY(c) for c in sqltext.grid([[f"brand = {OFFER_BRAND}"], _lookback_conds((30, 60, 90))])] + [C("TRUE")]
)


def powerset_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and amount over every subset of {category 5824, last 30 days}."""
    spec = FeatureSpec().with_powerset_feature(
        "purchaseamount",
        [equal("category", OFFER_CATEGORY), lookback("date", "offerdate", 30)],
        functions=["count", "sum"],
    )
    return _features(spark, base_dir, spec)


POWERSET_FEATURES_SQL = _sql(
    [e for c in sqltext.powerset([f"category = {OFFER_CATEGORY}", "day > offer_day - 30"]) for e in (C(c), AMT(c))]
)


def per_entity_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subset of {category, company, brand}: boolean exist, count and sum, no zero fill."""
    spec = FeatureSpec().with_powerset_feature(
        "purchaseamount",
        [equal("category", OFFER_CATEGORY), equal("company", OFFER_COMPANY), equal("brand", OFFER_BRAND)],
        functions=["exist", "count", "sum"],
    )
    return _features(spark, base_dir, spec, fill=False, exist_as="boolean")


def _unfilled(c: str) -> list[str]:
    n = f"CASE WHEN COUNT(*) FILTER (WHERE {c}) > 0 THEN COUNT(purchaseamount) FILTER (WHERE {c}) END"
    return [f"({n}) > 0", n, sqltext.sum_(c, fill=False)]


PER_ENTITY_FEATURE_MATRIX_SQL = _sql(
    [
        e
        for c in sqltext.powerset([f"category = {OFFER_CATEGORY}", f"company = {OFFER_COMPANY}", f"brand = {OFFER_BRAND}"])
        for e in _unfilled(c)
    ]
)


def offer_exist_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the shopper bought the offered category, company, brand and each combination."""
    spec = (
        FeatureSpec()
        .with_group("category", [equal("category", OFFER_CATEGORY)])
        .with_group("company", [equal("company", OFFER_COMPANY)])
        .with_group("brand", [equal("brand", OFFER_BRAND)])
        .with_feature("purchaseamount", functions=["exist"])
    )
    return _features(spark, base_dir, spec)


OFFER_EXIST_FLAGS_SQL = _sql(
    [
        sqltext.exist_(c)
        for c in sqltext.grid([[f"category = {OFFER_CATEGORY}"], [f"company = {OFFER_COMPANY}"], [f"brand = {OFFER_BRAND}"]])
    ]
)


# --- predicates and ranges ---------------------------------------------------


def sql_predicate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and amount of returns, and of ounce packs of 16 or more, given as SQL text."""
    spec = (
        FeatureSpec()
        .with_group("kind", [sql("purchasequantity < 0"), sql("productmeasure = 'OZ' AND productsize >= 16")])
        .with_feature("purchaseamount", functions=["count", "sum"])
    )
    return _features(spark, base_dir, spec)


SQL_PREDICATE_FEATURES_SQL = _sql(
    [
        e
        for c in sqltext.grid([["purchasequantity < 0", "productmeasure = 'OZ' AND productsize >= 16"]])
        for e in (C(c), AMT(c))
    ]
)


def amount_range_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend bands with strict bounds: (0, 5), (5, 20) and above 20."""
    spec = (
        FeatureSpec()
        .with_group(
            "band",
            [
                range_filter("purchaseamount", low=0, high=5, key=parse_decimal),
                range_filter("purchaseamount", low=5, high=20, key=parse_decimal),
                range_filter("purchaseamount", low=20, key=parse_decimal),
            ],
        )
        .with_feature("purchaseamount", functions=["count", "sum"])
    )
    return _features(spark, base_dir, spec)


AMOUNT_RANGE_FEATURES_SQL = _sql(
    [
        e
        for c in sqltext.grid([["amount > 0 AND amount < 5", "amount > 5 AND amount < 20", "amount > 20"]])
        for e in (C(c), AMT(c))
    ]
)


def relative_window_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases strictly within 30 days either side of the shopper's own offer date."""
    spec = (
        FeatureSpec()
        .with_group("window", [between_anchor("date", "offerdate", 30, 30)])
        .with_feature("purchaseamount", functions=["count", "sum"])
    )
    return _features(spark, base_dir, spec)


RELATIVE_WINDOW_FEATURES_SQL = _sql(
    [e for c in sqltext.grid([["day > offer_day - 30 AND day < offer_day + 30"]]) for e in (C(c), AMT(c))]
)


def calendar_window_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed calendar windows given as literal dates: Nov-Dec 2014, and after 2015-01-01."""
    spec = (
        FeatureSpec()
        .with_group(
            "window",
            [
                range_filter("date", low="2014-11-01", high="2015-01-01", key=text_day_number),
                range_filter("date", low="2015-01-01", key=text_day_number),
            ],
        )
        .with_feature("purchaseamount", functions=["count", "sum"])
    )
    return _features(spark, base_dir, spec)


CALENDAR_WINDOW_FEATURES_SQL = _sql(
    [
        e
        for c in sqltext.grid([["day > DATE '2014-11-01' AND day < DATE '2015-01-01'", "day > DATE '2015-01-01'"]])
        for e in (C(c), AMT(c))
    ]
)


def week_lookback_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look-backs of 4 and 13 weeks through a week-number key applied to date and offer date."""
    spec = (
        FeatureSpec()
        .with_group(
            "weeks",
            [
                range_filter("date", low=col_bound("offerdate", "-", 4), key=text_week_number),
                range_filter("date", low=col_bound("offerdate", "-", 13), key=text_week_number),
            ],
        )
        .with_feature("purchaseamount", functions=["count"])
    )
    return _features(spark, base_dir, spec)


_WEEK = "floor((day - DATE '2000-01-01') / 7)"
_OFFER_WEEK = "floor((offer_day - DATE '2000-01-01') / 7)"
WEEK_LOOKBACK_FEATURES_SQL = _sql(
    [C(c) for c in sqltext.grid([[f"{_WEEK} > {_OFFER_WEEK} - 4", f"{_WEEK} > {_OFFER_WEEK} - 13"]])]
)


# --- look-backs --------------------------------------------------------------

LOOKBACK_FUNCTIONS = ["count", "sum", ("sum", "purchasequantity")]


def _amount_quantity(c: str) -> tuple[str, str, str]:
    return C(c), AMT(c), QTY(c)


def lookback_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, amount and units in the last 7, 30, 90 and 180 days before the offer, open above."""
    spec = FeatureSpec().with_group("date", _lookbacks((7, 30, 90, 180))).with_feature(
        "purchaseamount", functions=LOOKBACK_FUNCTIONS
    )
    return _features(spark, base_dir, spec)


LOOKBACK_FEATURES_SQL = _sql(
    [e for c in sqltext.grid([_lookback_conds((7, 30, 90, 180))]) for e in _amount_quantity(c)]
)

SWEEP_DAYS = (7, 14, 30, 60, 90, 120, 180, 270, 365)


def lookback_sweep_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, amount and units over nine look-backs from a week to a year."""
    spec = FeatureSpec().with_group("date", _lookbacks(SWEEP_DAYS)).with_feature(
        "purchaseamount", functions=LOOKBACK_FUNCTIONS
    )
    return _features(spark, base_dir, spec)


LOOKBACK_SWEEP_FEATURES_SQL = _sql([e for c in sqltext.grid([_lookback_conds(SWEEP_DAYS)]) for e in _amount_quantity(c)])


def guarded_lookback_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak-free look-backs: strictly between n days before the offer and the offer day."""
    spec = FeatureSpec().with_group(
        "date", [between_anchor("date", "offerdate", n) for n in (30, 90, 180)]
    ).with_feature("purchaseamount", functions=LOOKBACK_FUNCTIONS)
    return _features(spark, base_dir, spec)


GUARDED_LOOKBACK_FEATURES_SQL = _sql(
    [
        e
        for c in sqltext.grid([[f"day > offer_day - {n} AND day < offer_day" for n in (30, 90, 180)]])
        for e in _amount_quantity(c)
    ]
)


def positive_purchase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with a positive amount, in the last 30 days and overall."""
    joined = offered_purchases(spark, base_dir).withColumn(
        "positive_line", F.when(parse_decimal("purchaseamount") > 0, F.lit(1))
    )
    spec = FeatureSpec().with_group("date", _lookbacks((30,))).with_feature("positive_line", functions=["count"])
    return extract(joined, spec, "id")


POSITIVE_PURCHASE_COUNTS_SQL = _sql([f"COUNT(*) FILTER (WHERE ({c}) AND amount > 0)" for c in sqltext.grid([_lookback_conds((30,))])])


def lookback_average_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average amount per line in the last 30 and 90 days, and overall."""
    spec = FeatureSpec().with_group("date", _lookbacks((30, 90))).with_feature("purchaseamount", functions=["avg"])
    return _features(spark, base_dir, spec)


LOOKBACK_AVERAGE_AMOUNT_SQL = _sql([sqltext.agg_("AVG", c) for c in sqltext.grid([_lookback_conds((30, 90))])])


def recency_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest and earliest purchase day number before the offer, and overall."""
    joined = offered_purchases(spark, base_dir).withColumn("purchase_day", text_day_number("date"))
    spec = (
        FeatureSpec()
        .with_group("date", [range_filter("date", high=col_bound("offerdate"), key=text_day_number)])
        .with_feature("purchase_day", functions=["max", "min"])
    )
    return extract(joined, spec, "id")


_DAYNUM = "(day - DATE '2000-01-01')"
RECENCY_FEATURES_SQL = _sql(
    [
        e
        for c in sqltext.grid([["day < offer_day"]])
        for e in (sqltext.agg_("MAX", c, _DAYNUM, "INTEGER"), sqltext.agg_("MIN", c, _DAYNUM, "INTEGER"))
    ]
)


# --- aggregate functions -----------------------------------------------------


def shopper_amount_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default function set over all of a shopper's lines: count, max, avg, min, sum, distinct sum."""
    spec = FeatureSpec().with_feature("purchaseamount", groups=[], functions=["all"])
    return _features(spark, base_dir, spec)


SHOPPER_AMOUNT_PROFILE_SQL = _sql(
    [
        C("TRUE"),
        sqltext.agg_("MAX", "TRUE"),
        sqltext.agg_("AVG", "TRUE"),
        sqltext.agg_("MIN", "TRUE"),
        AMT("TRUE"),
        sqltext.agg_("SUM", "TRUE", "DISTINCT amount"),
    ]
)


def category_min_max_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest single amount, within category 5824 and overall."""
    spec = (
        FeatureSpec()
        .with_group("category", [equal("category", OFFER_CATEGORY)])
        .with_feature("purchaseamount", functions=["min", "max"])
    )
    return _features(spark, base_dir, spec)


CATEGORY_MIN_MAX_AMOUNT_SQL = _sql(
    [e for c in sqltext.grid([[f"category = {OFFER_CATEGORY}"]]) for e in (sqltext.agg_("MIN", c), sqltext.agg_("MAX", c))]
)


def distinct_amount_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the distinct amounts, for brand 28417 and overall."""
    spec = (
        FeatureSpec()
        .with_group("brand", [equal("brand", OFFER_BRAND)])
        .with_feature("purchaseamount", functions=["sumDistinct"])
    )
    return _features(spark, base_dir, spec)


DISTINCT_AMOUNT_SUM_SQL = _sql(
    [sqltext.agg_("SUM", c, "DISTINCT amount") for c in sqltext.grid([[f"brand = {OFFER_BRAND}"]])]
)


def named_aggregate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregates picked by name: distinct brands and median amount, last 90 days and overall."""
    spec = (
        FeatureSpec()
        .with_group("date", _lookbacks((90,)))
        .with_feature("purchaseamount", functions=[("countDistinct", "brand"), "median"])
    )
    return _features(spark, base_dir, spec)


NAMED_AGGREGATE_FEATURES_SQL = _sql(
    [
        e
        for c in sqltext.grid([_lookback_conds((90,))])
        for e in (f"COUNT(DISTINCT brand) FILTER (WHERE {c})", sqltext.agg_("MEDIAN", c, "CAST(amount AS DOUBLE)"))
    ]
)


def approx_distinct_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct brands per shopper, last 90 days and overall."""
    spec = (
        FeatureSpec()
        .with_group("date", _lookbacks((90,)))
        .with_feature("brand", functions=["approx_count_distinct"])
    )
    return _features(spark, base_dir, spec)


# --- another entity ----------------------------------------------------------


def company_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per manufacturer over the raw log: returns crossed with ounce packs, count and amount."""
    spec = (
        FeatureSpec()
        .with_group("returns", [sql("purchasequantity < 0")])
        .with_group("ounces", [equal("productmeasure", "OZ")])
        .with_feature("purchaseamount", functions=["count", "sum"])
    )
    return extract(spread_narrow(tables.purchases(spark, base_dir)), spec, "company")


_TYPED_PURCHASES = r"""WITH typed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(purchaseamount), '-?[0-9]+(\.[0-9]+)?')
                 THEN CAST(trim(purchaseamount) AS DECIMAL(38, 18)) END AS amount
  FROM purchases
)
"""
COMPANY_FEATURE_MATRIX_SQL = _TYPED_PURCHASES + sqltext.wide_select(
    [e for c in sqltext.grid([["purchasequantity < 0"], ["productmeasure = 'OZ'"]]) for e in (C(c), AMT(c))],
    id_col="company",
    source="typed",
)


# --- a declaration given as data ---------------------------------------------

# Categories by offered and alternative category, crossed with a 60-day
# look-back; returns; and pack sizes switched on and off.
DECLARED_FEATURES = {
    "groups": [
        {"name": "category", "filters": [{"equal": ["category", OFFER_CATEGORY]}, {"equal": ["category", OTHER_CATEGORY]}]},
        {"name": "recent", "filters": [{"lookback": ["date", "offerdate", 60]}]},
        {"name": "returns", "filters": [{"sql": "purchasequantity < 0"}]},
    ],
    "features": [
        {"column": "purchaseamount", "groups": ["category", "recent"], "functions": ["count", "sum", "max", "median"]},
        {"column": "brand", "groups": ["returns"], "functions": ["countDistinct"]},
        {
            "column": "purchaseamount",
            "powerset": [{"range": {"column": "productsize", "low": 15.99}}, {"equal": ["productmeasure", "OZ"]}],
            "functions": ["exist", ["avg", "purchaseamount"]],
        },
    ],
}


def declared_feature_extract(
    spark: SparkSession, base_dir: str, declaration: dict | str | None = None, id_col: str | list[str] = "id", table: str | None = None
) -> DataFrame:
    """Evaluate any declaration given as data (default: ``DECLARED_FEATURES``) per value of ``id_col``.

    ``table`` names a file or folder in ``base_dir`` that ends in ``.parquet`` or
    ``.csv`` (headered, every column text); by default the offered purchases are read.
    """
    spec = spec_from_declaration(declaration or DECLARED_FEATURES)
    rows = tables.read_any(spark, base_dir, table) if table else offered_purchases(spark, base_dir)
    return extract(rows, spec, id_col)


DECLARED_FEATURE_EXTRACT_SQL = _sql(
    [
        e
        for c in sqltext.grid([[f"category = {OFFER_CATEGORY}", f"category = {OTHER_CATEGORY}"], _lookback_conds((60,))])
        for e in (C(c), AMT(c), sqltext.agg_("MAX", c), sqltext.agg_("MEDIAN", c, "CAST(amount AS DOUBLE)"))
    ]
    + [f"COUNT(DISTINCT brand) FILTER (WHERE {c})" for c in sqltext.grid([["purchasequantity < 0"]])]
    + [
        e
        for c in sqltext.powerset(["productsize > 15.99", "productmeasure = 'OZ'"])
        for e in (sqltext.exist_(c), sqltext.agg_("AVG", c))
    ]
)
