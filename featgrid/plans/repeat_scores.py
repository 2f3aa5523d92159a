"""Scores for the next campaign: which shoppers will buy again, and which offer suits each shopper.

The repeater classifier learns from the 128 features that compare a shopper's
purchases with the offer the shopper received. Only purchases before the
offer count, so a score uses nothing that was unknown on the day.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featgrid.functions.scalars import parse_day, parse_decimal, text_day_number
from featgrid.ml import ranking, repeater
from featgrid.operators.extractor import extract
from featgrid.operators.joins import broadcast_if_small, join_history, spread_narrow
from featgrid.plans.offer_matrix import LOOKBACK_DAYS, combination_letters, per_offer_spec
from featgrid.session import checkpoint_root, fresh_dir
from featgrid.sources import tables

log = logging.getLogger(__name__)

# Shoppers offered something from this day on are scored by what earlier offers taught.
FIRST_SCORED_DAY = "2015-04-01"
# The day of the next campaign.
CAMPAIGN_DAY = "2015-07-01"


def catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offers with the attributes of their products as offer_category, offer_company and offer_brand."""
    return tables.offers(spark, base_dir).select("offer", *[F.col(name).alias(f"offer_{name}") for name in ("category", "company", "brand")])


def history_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row per offered shopper: id, offer, day, label and the features known before the offer date.

    Shoppers without earlier purchases have zeros throughout. The rows are
    checkpointed, as a fit reads them many times.
    """
    checkpoint_root(spark)
    history = tables.offer_history(spark, base_dir).join(broadcast_if_small(catalogue(spark, base_dir)), "offer")
    purchases = spread_narrow(tables.purchases(spark, base_dir))
    joined = join_history(purchases, history, ["offer", "offerdate", "offer_category", "offer_company", "offer_brand"])
    known = joined.where(text_day_number("date") < text_day_number("offerdate"))
    spec = per_offer_spec()
    names = [feature.name for feature in spec.features()]
    features = extract(known, spec, ["offer", "id"]).select("offer", "id", F.array(*[F.col(name).cast("double") for name in names]).alias("features"))
    shoppers = history.select(
        F.col("shopperid").alias("id"), "offer", parse_day("offerdate").alias("day"), F.when(F.col("repeater") == "t", 1.0).otherwise(0.0).alias("label")
    )
    none = F.array_repeat(F.lit(0.0), len(names))
    return shoppers.join(features, ["offer", "id"], "left").select("id", "offer", "day", "label", F.coalesce("features", none).alias("features")).checkpoint()


def chance(margin: Column) -> Column:
    """1 / (1 + exp(-margin)), without overflow."""
    return (F.lit(1.0) + F.tanh(margin / 2)) / 2


def later_offer_repeat_scores(spark: SparkSession, base_dir: str, first_day: str = FIRST_SCORED_DAY, out_dir: str | None = None) -> DataFrame:
    """The chance of repeating for each shopper offered something from ``first_day`` on, learnt from earlier offers.

    How well the scores rank the shoppers whose outcome is known, as the area
    under the ROC curve, is logged and saved as the table ``auc``.
    """
    points = history_points(spark, base_dir)
    first = F.lit(first_day).cast("date")
    weights = repeater.fit_logistic(points.where(F.col("day") < first))
    scored = points.where(F.col("day") >= first).select("id", "offer", "label", chance(repeater.margin("features", weights)).alias("score"))
    report = os.path.join(out_dir or fresh_dir(spark, "later_offer_repeat_scores"), "auc")
    ranking.roc_area(scored).write.mode("overwrite").parquet(report)
    log.info("area under the ROC curve of later offers: %s", spark.read.parquet(report).first()["auc"])
    return scored.select(F.col("id").alias("shopperid"), "offer", "score")


def next_best_offers(spark: SparkSession, base_dir: str, campaign_day: str = CAMPAIGN_DAY) -> DataFrame:
    """Every shopper's score for every offer of the catalogue, and the offers' ranks for the shopper.

    The classifier learns from all past offers. One scan of the purchases sums
    them up per shopper, recency and product, where products outside the
    catalogue are one; what an offer's filters pass follows from these sums.
    """
    weights = [float(w) for w in repeater.fit_logistic(history_points(spark, base_dir))]
    sums = purchase_sums(spark, base_dir, campaign_day).checkpoint()
    offers = catalogue(spark, base_dir).dropDuplicates(["offer"])
    listed = offers.agg(F.sort_array(F.collect_list(F.struct(*offers.columns))).alias("offers"))

    everything = [c for c in range(32) if not product_filters(c)]
    shared = sums.groupBy("id").agg(margin_of_sums(weights, everything).alias("shared"))
    # The catalogue is one row here, a list of its few offers.
    beside = sums.where("category IS NOT NULL OR company IS NOT NULL OR brand IS NOT NULL").join(F.broadcast(listed))
    alike = F.filter("offers", lambda o: (F.col("category") == o.offer_category) | (F.col("company") == o.offer_company) | (F.col("brand") == o.offer_brand))
    matched = beside.withColumn("o", F.explode(alike)).select("*", "o.*").drop("offers", "o")
    own = matched.groupBy("id", "offer").agg(margin_of_sums(weights, [c for c in range(32) if product_filters(c)]).alias("own"))

    pairs = shared.join(F.broadcast(listed)).select("id", "shared", F.explode("offers.offer").alias("offer"))
    scored = pairs.join(own, ["id", "offer"], "left").select("id", "offer", chance(F.col("shared") + F.coalesce("own", F.lit(0.0))).alias("score"))
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "offer")))


def purchase_sums(spark: SparkSession, base_dir: str, campaign_day: str) -> DataFrame:
    """Lines, amount and quantity before the campaign, per shopper, recency and product of the catalogue.

    ``recency`` is the first look-back window that a purchase lies in, or their
    number. Attributes that no offer has are NULL. Every shopper has a row.
    """
    day, campaign = parse_day("date"), F.lit(campaign_day).cast("date")
    recency = sum((F.when(F.datediff(campaign, day) < days, 0).otherwise(1) for days in LOOKBACK_DAYS), F.lit(0))
    purchases = spread_narrow(tables.purchases(spark, base_dir)).withColumn("before", F.coalesce(day < campaign, F.lit(False)))
    offers = catalogue(spark, base_dir)
    known = offers.agg(*[F.collect_set(f"offer_{name}").alias(f"all_{name}") for name in ("category", "company", "brand")])
    product = [F.when(F.col("before") & F.array_contains(f"all_{name}", F.col(name)), F.col(name)).alias(name) for name in ("category", "company", "brand")]
    rows = purchases.join(F.broadcast(known)).select(
        "id",
        F.when(F.col("before"), recency).alias("recency"),
        *product,
        (F.col("before") & F.col("purchaseamount").isNotNull()).alias("line"),
        F.when(F.col("before"), parse_decimal("purchaseamount")).alias("amount"),
        F.when(F.col("before"), F.col("purchasequantity")).alias("quantity"),
    )
    return rows.groupBy("id", "recency", "category", "company", "brand").agg(F.count_if("line").alias("lines"), F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))


def product_filters(combination: int) -> list[str]:
    """The attributes in which a purchase must equal the offer to pass a combination of filters."""
    a, _, k, b = combination_letters(combination)
    return [name for name, off in (("category", a), ("company", k), ("brand", b)) if not off]


def margin_of_sums(weights: list[float], combinations: list[int]) -> Column:
    """The share of these filter combinations in w.x, from the purchase sums of one shopper (and offer)."""
    terms = []
    for c in combinations:
        passing = " AND ".join([f"recency <= {combination_letters(c)[1]}", *[f"{name} = offer_{name}" for name in product_filters(c)]])
        lines, amount, quantity = (f"coalesce(sum(CASE WHEN {passing} THEN {name} END), 0)" for name in ("lines", "amount", "quantity"))
        terms += [f"{weights[2 * c]!r}D * {lines}", f"{weights[2 * c + 1]!r}D * CAST({lines} > 0 AS INT)", f"{weights[64 + c]!r}D * {amount}", f"{weights[96 + c]!r}D * {quantity}"]
    return F.expr(" + ".join(terms))
