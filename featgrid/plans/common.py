"""Inputs shared by the offer-response jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featgrid.operators.joins import join_history, spread_narrow
from featgrid.sources import tables

# History columns the feature jobs use beside the join key.
HISTORY_COLUMNS = ["offer", "offerdate", "repeater"]


def offered_purchases(spark: SparkSession, base_dir: str, history_columns: list[str] | None = None) -> DataFrame:
    """Every purchase row of a shopper with an offer, beside that shopper's offer.

    This is the input of every per-shopper feature job: purchases inner-joined
    to the offer history on ``id = shopperid``. Repeated purchase rows each
    count; shoppers absent from either table contribute nothing.
    """
    purchases = spread_narrow(tables.purchases(spark, base_dir))
    history = tables.offer_history(spark, base_dir)
    return join_history(purchases, history, history_columns or HISTORY_COLUMNS)
