"""The offer-response matrix kept current while purchase rows stream in.

Each micro-batch of purchases is joined to the static offer history and
reduced to partial aggregates per shopper and filter pattern, which are folded
into the stored ones; the stored matrix rows of the shoppers' buckets follow
from these. A purchase row thus costs a few sums, not one for each of the 128
features. Late rows still count: there is no watermark. Shoppers are stamped with
the last micro-batch folded in, so a micro-batch repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featgrid.operators.joins import join_history
from featgrid.plans.offer_matrix import offer_spec
from featgrid.sources import tables
from featgrid.streaming.incremental import fold_partials, stored_matrix_long
from featgrid.streaming.totals import purchase_stream, run_batches


def run_feature_matrix_stream(
    spark: SparkSession,
    base_dir: str,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the stored matrix up to date with the landed purchase files; return it in long form."""
    spec = offer_spec()

    def fold(batch: DataFrame, batch_id: int) -> None:
        history = tables.offer_history(batch.sparkSession, base_dir)
        fold_partials(batch.sparkSession, store_dir, join_history(batch, history, ["offer", "offerdate"]), spec, batch_id)

    run_batches(purchase_stream(spark, landing_dir, max_files_per_trigger), fold, checkpoint_dir, "append")
    return stored_matrix_long(spark, store_dir)
