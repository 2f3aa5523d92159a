"""Jobs over delivered matrix lines and labelled matrices: parse, merge, train, score.

A delivered training matrix is headerless text: an id, the features, then a
0/1 repeater label, comma-separated, spread over many part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.ml import repeater
from featgrid.operators.joins import spread_narrow
from featgrid.plans import offer_matrix
from featgrid.session import checkpoint_root, job_dir
from featgrid.sources import matrix_io, tables

# Number of files a merged matrix is written into by default.
COMPACT_FILES = 16
# A delivered line has the id, 32 features and the label.
DELIVERED_FIELDS = 34


def delivered_points(spark: SparkSession, base_dir: str, spread: bool = True) -> DataFrame:
    """(id, features, label) of every non-blank delivered line, repeats kept.

    Iterative fits pass ``spread=False``: they run one job per iteration, and
    on a small matrix the stored splits are cheaper than many tiny tasks.
    """
    lines = tables.feature_lines(spark, base_dir)
    return matrix_io.parse_matrix_lines(spread_narrow(lines) if spread else lines, width=DELIVERED_FIELDS)


def feature_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the delivered lines into id, a feature array and the label; bad numbers fail the job."""
    return delivered_points(spark, base_dir)


_SPLIT = "string_split(line, ',')"
FEATURE_LINES_PARSE_SQL = f"""SELECT CAST(trim({_SPLIT}[1]) AS BIGINT) AS id,
       list_transform({_SPLIT}[2:len({_SPLIT}) - 1], lambda x: CAST(trim(x) AS DOUBLE)) AS features,
       CAST(trim({_SPLIT}[len({_SPLIT})]) AS DOUBLE) AS label
FROM feature_lines WHERE trim(line) <> ''"""


def compact_feature_parts(spark: SparkSession, base_dir: str, out_dir: str | None = None, num_files: int = COMPACT_FILES) -> DataFrame:
    """Write every non-blank line, repeats kept, into ``num_files`` text files; return the lines written."""
    out = out_dir or job_dir(spark, "compact_feature_parts")
    matrix_io.compact_lines(tables.feature_lines(spark, base_dir), out, num_files)
    return matrix_io.read_lines(spark, out)


COMPACT_FEATURE_PARTS_SQL = "SELECT line FROM feature_lines WHERE line <> ''"


def _fitted_on_lines(spark: SparkSession, base_dir: str):
    points = delivered_points(spark, base_dir, spread=False)
    return points, repeater.fit_logistic(points)


def logreg_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repeater classifier fitted on the delivered lines: one weight per feature."""
    _, weights = _fitted_on_lines(spark, base_dir)
    return repeater.weights_frame(spark, weights)


def logreg_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered line scored: id, label and the 0/1 prediction."""
    points, weights = _fitted_on_lines(spark, base_dir)
    return repeater.score(points, weights)


def repeater_model_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the delivered lines and report training accuracy and mean squared error."""
    points, weights = _fitted_on_lines(spark, base_dir)
    return repeater.prediction_metrics(repeater.score(points, weights))


def repeater_sgd_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original trainer's 100 full-batch gradient steps on the delivered lines: final weights."""
    return repeater.weights_frame(spark, repeater.sgd_weights(delivered_points(spark, base_dir, spread=False)))


def prediction_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of a fixed rule on the delivered lines: predict 1 when the third field is 1."""
    points = delivered_points(spark, base_dir)
    scored = points.select("label", F.when(F.col("features").getItem(1) == 1.0, 1.0).otherwise(0.0).alias("prediction"))
    return repeater.prediction_metrics(scored)


PREDICTION_METRICS_SQL = f"""WITH p AS (
  SELECT CAST(trim({_SPLIT}[len({_SPLIT})]) AS DOUBLE) AS label,
         CASE WHEN CAST(trim({_SPLIT}[3]) AS DOUBLE) = 1 THEN 1.0 ELSE 0.0 END AS prediction
  FROM feature_lines WHERE trim(line) <> ''
)
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE label = prediction) AS correct,
       (COUNT(*) FILTER (WHERE label = prediction)) / COUNT(*) AS accuracy,
       AVG((label - prediction) * (label - prediction)) AS mse
FROM p"""


def repeater_model_from_purchases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: the labelled offer matrix from purchases, the classifier fitted and scored on it.

    The labelled matrix is saved (headerless CSV) and then checkpointed, so the
    fit's many passes and the scoring pass read stored rows instead of
    recomputing the features, and a lost executor costs a re-read, not a
    recomputation from the purchase log.
    """
    checkpoint_root(spark)
    saved = offer_matrix.save_training_matrix(spark, base_dir, out_dir or job_dir(spark, "repeater_model_from_purchases"))
    features = [c for c in saved.columns if c.startswith("feature_")]
    points = repeater.matrix_points(saved, features).checkpoint()
    weights = repeater.fit_logistic(points)
    return repeater.prediction_metrics(repeater.score(points, weights))


# One shopper in this many is held out of training, chosen by a hash of the id.
HOLDOUT_EVERY = 10


def repeater_model_holdout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate the repeater classifier on shoppers it did not see.

    The labelled offer matrix is split by a hash of the shopper id (one in
    ten held out, the same split on every run), the classifier is fitted on
    the training shoppers, and every shopper is scored. One row per split
    (``train``, ``holdout``): total, correct, accuracy and mean squared error.
    """
    checkpoint_root(spark)
    saved = offer_matrix.save_training_matrix(spark, base_dir, out_dir or job_dir(spark, "repeater_model_holdout"))
    features = [c for c in saved.columns if c.startswith("feature_")]
    held_out = F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_EVERY)) == 0
    points = (
        repeater.matrix_points(saved, features)
        .withColumn("split", F.when(held_out, F.lit("holdout")).otherwise(F.lit("train")))
        .checkpoint()
    )
    weights = repeater.fit_logistic(points.where(F.col("split") == "train"))
    scored = repeater.score(points, weights, keep=("id", "label", "split"))
    return repeater.prediction_metrics(scored, by=["split"])
