"""A toxicity classifier that does not hold a mentioned group against a text.

Logistic regression on the words of a text. Each labelled text that names a group of
people is also read with the group swapped for another of its kind, and the fit pays
for every difference between the two scores: the label has to come from other words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.llm.shingles import word_hashes
from featgrid.llm.text import read_table

#: Groups of people by kind, as texts name them.
IDENTITIES = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
)
#: Labelled texts to fit on, at most; chosen by hash.
SAMPLE = 20_000
FEATURES = 1 << 20
#: A word counts if so many labelled texts have it.
LEAST_TEXTS = 8
LETTERS = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id. Rows without an id are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_features(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct words of each text as feature numbers; a word is a run of letters."""
    return [np.unique(words % np.uint64(FEATURES)).astype("int32") for words in word_hashes(texts, ~LETTERS)]


def swaps() -> dict[int, int]:
    """For the feature of each group, that of the next of its kind."""
    return {int(word_features([a])[0][0]): int(word_features([b])[0][0]) for kind in IDENTITIES for a, b in zip(kind, kind[1:] + kind[:1], strict=True)}


def fit(features: list[np.ndarray], labels: np.ndarray, fairness: float = 1.0, ridge: float = 10.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weight of each feature, and the intercept.

    ``fairness`` weighs the squared score changes of the swapped texts, ``ridge`` the
    squared weights. Without labels of both kinds the weights are 0.
    """
    weights = np.zeros(FEATURES, "float32")
    if len(set(labels)) < 2:
        return weights, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    swapped = swaps()
    changes = []
    for own in features:
        named = [x for x in own.tolist() if x in swapped]
        other = [swapped[x] for x in named]
        changes.append(([x for x in named if x not in other], [x for x in other if x not in named]))
    # Toxic texts are few: each counts for more, so that both kinds weigh the same and 0.5 lies between them.
    counts = np.where(labels > 0, (len(labels) - labels.sum()) / labels.sum(), 1.0)
    texts = np.bincount(np.concatenate(features), minlength=FEATURES)
    kept = texts >= LEAST_TEXTS
    kept[[x for pair in changes for side in pair for x in side]] = True
    used = np.flatnonzero(kept)
    column = np.full(FEATURES, -1)
    column[used] = np.arange(len(used))

    rows, columns = np.repeat(np.arange(len(features)), [len(x) for x in features]), column[np.concatenate(features)]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    signed = [(i, column[x], sign) for i, pair in enumerate(changes) for side, sign in zip(pair, (1.0, -1.0), strict=True) for x in side]
    change_rows, change_columns, signs = (np.array(x) for x in zip(*signed, strict=True)) if signed else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))

    w, bias, moment, square = np.zeros(len(used)), 0.0, np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        score = np.bincount(rows, w[columns], len(features)) + bias
        error = counts * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels)
        change = np.bincount(change_rows, w[change_columns] * signs, len(features))
        slope = np.bincount(columns, error[rows], len(used)) + 2 * fairness * np.bincount(change_columns, change[change_rows] * signs, len(used)) + ridge * w
        slope = np.append(slope, error.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (1 - step / (steps + 1)) * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[used] = w
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Fit on at most ``sample`` labelled texts. ``docs`` has doc_id and text, ``labels`` doc_id and toxic; null labels are left out."""
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches):
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [x.tobytes() for x in word_features(list(batch["text"]))]})

    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", F.col("text").cast("string"))
    found = marked.mapInPandas(extract, "toxic int, features binary").collect()
    features = [np.frombuffer(row["features"], "int32") for row in found]
    return fit(features or [np.zeros(0, "int32")], np.array([row["toxic"] for row in found] or [0], "float64"))


def score(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """doc_id and the score of each ``text``, from 0 to 1. Null texts score as empty ones; repeated rows are scored each."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches):
        for batch in batches:
            total = [bias + float(sent.value[x].sum()) for x in word_features(list(batch["text"]))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return texts.mapInPandas(rate, "doc_id string, score double").withColumn("doc_id", F.col("doc_id").cast("long"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, *model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
