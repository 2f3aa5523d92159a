"""Profiles of logs that arrive as headered CSV, where every field is text.

The same extractor serves any business: these jobs profile markets from the
purchase log, and customers from order lines. The tables are saved as CSV
first, as their owners would deliver them, and read back by column name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featgrid.functions.scalars import parse_decimal, parse_number
from featgrid.operators.extractor import extract, to_long
from featgrid.operators.filters import col_bound, equal, range_filter
from featgrid.operators.joins import join_history, skew_safe_join, spread_narrow
from featgrid.operators.spec import FeatureSpec
from featgrid.plans import sqltext
from featgrid.session import fresh_dir
from featgrid.sources import matrix_io, tables

# Purchases of more than this count as large.
LARGE_AMOUNT = 20


def delivered_csv(spark: SparkSession, base_dir: str, out_dir: str, name: str) -> DataFrame:
    """A table of the folder as its CSV delivery: saved with a header, and read back as text."""
    path = tables.table_path(out_dir, name, "csv")
    tables.write_csv_table(spread_narrow(tables.read_any(spark, base_dir, f"{name}.parquet")), path)
    return tables.read_csv_table(spark, path)


def market_profile_from_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per market, for large purchases and for all: how many, the largest, the usual unit of measure, and how many brands."""
    out = out_dir or fresh_dir(spark, "market_profile_from_csv")
    purchases, history = (delivered_csv(spark, base_dir, out, name) for name in ("purchases", "offer_history"))
    spec = (
        FeatureSpec()
        .with_group("large", [range_filter("purchaseamount", low=LARGE_AMOUNT, key=lambda c: parse_decimal(c.cast("string")))])
        .with_feature("purchaseamount", functions=["count", "max", ("mode", "productmeasure"), ("countDistinct", "brand")])
    )
    wide = extract(join_history(purchases, history, ["market"]), spec, "market")
    saved = os.path.join(out, "profile")
    matrix_io.write_matrix_csv(wide, saved)
    kinds = [T.LongType(), T.DoubleType(), T.StringType(), T.LongType()] * 2
    fields = [("market", T.LongType()), *[(f.name, kind) for f, kind in zip(spec.features(), kinds, strict=True)]]
    return matrix_io.read_matrix_csv(spark, saved, matrix_io.positional_schema(fields), line_breaks=True)


def _market_features(cond: str, at: int) -> str:
    return f"""COUNT(purchaseamount) FILTER (WHERE {cond}) AS feature_{at:05d},
       COALESCE(CAST(MAX(amount) FILTER (WHERE {cond}) AS DOUBLE), 0) AS feature_{at + 1:05d},
       (SELECT arg_min(productmeasure, {{'n': -n, 'v': productmeasure}}) FROM (
          SELECT productmeasure, COUNT(*) AS n FROM typed t
          WHERE t.market = typed.market AND productmeasure <> '' AND ({cond}) GROUP BY productmeasure)) AS feature_{at + 2:05d},
       COUNT(DISTINCT brand) FILTER (WHERE {cond}) AS feature_{at + 3:05d}"""


MARKET_PROFILE_SQL = rf"""WITH typed AS (
  SELECT h.market, NULLIF(p.purchaseamount, '') AS purchaseamount, p.productmeasure, p.brand,
         CASE WHEN regexp_full_match(trim(p.purchaseamount), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(p.purchaseamount) AS DECIMAL(38, 18)) END AS amount
  FROM purchases p JOIN offer_history h ON p.id = h.shopperid
)
SELECT market, {_market_features(f"amount > {LARGE_AMOUNT}", 0)},
       {_market_features("TRUE", 4)}
FROM typed GROUP BY market"""


def customer_order_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per customer: the default functions of line prices, for returned lines, and for those above half of their order's total."""
    out = out_dir or fresh_dir(spark, "customer_order_features")
    orders, lines = (delivered_csv(spark, base_dir, out, name) for name in ("orders", "lineitem"))
    lines = lines.select("l_orderkey", "l_returnflag", "l_extendedprice", parse_number("l_extendedprice").alias("price"))
    orders = orders.select("o_orderkey", F.col("o_custkey").cast("long").alias("o_custkey"), parse_number("o_totalprice").alias("o_totalprice"))
    spec = (
        FeatureSpec()
        .with_group("returned", [equal("l_returnflag", "R")])
        .with_group("main line", [range_filter("price", low=col_bound("o_totalprice", "/", 2))])
        .with_feature("price", functions=[("count", "l_extendedprice"), "max", "avg", "min", "sum", "sumDistinct"])
    )
    return to_long(extract(skew_safe_join(lines, orders, "l_orderkey", "o_orderkey"), spec, "o_custkey"), ["o_custkey"])


_PRICES = [
    f"CAST(COALESCE({function.format('l_extendedprice')} FILTER (WHERE {cond}), 0) AS DOUBLE)"
    for cond in sqltext.grid([["l_returnflag = 'R'"], ["l_extendedprice > o_totalprice / 2"]])
    for function in ("COUNT({})", "MAX({})", "AVG({})", "MIN({})", "SUM({})", "SUM(DISTINCT {})")
]
CUSTOMER_ORDER_FEATURES_SQL = f"""WITH joined AS (SELECT * FROM orders JOIN lineitem ON o_orderkey = l_orderkey), wide AS (
{sqltext.wide_select(_PRICES, id_col="o_custkey")}
)
SELECT o_custkey, feature, value FROM wide UNPIVOT (value FOR feature IN ({", ".join(f"feature_{i:05d}" for i in range(len(_PRICES)))}))"""
