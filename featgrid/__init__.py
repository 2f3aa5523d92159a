"""featgrid: combinatorial feature extraction on Spark.

Declare groups of row filters and the aggregates you want; featgrid computes
every combination of at most one filter per group, for every entity, in one
scan of the data, and hands back a wide, model-ready matrix.
"""

from featgrid.operators.filters import Filter, equal, sql, range_filter, lookback, between_anchor, col_bound
from featgrid.operators.spec import FeatureSpec, Declaration
from featgrid.operators.extractor import extract, to_long

__all__ = [
    "Filter",
    "equal",
    "sql",
    "range_filter",
    "lookback",
    "between_anchor",
    "col_bound",
    "FeatureSpec",
    "Declaration",
    "extract",
    "to_long",
]
