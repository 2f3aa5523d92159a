"""Rank all documents for many queries at once, and add up what queries share only once.

A document's score for a query is a sum over the query's terms. Terms that occur in the same
queries form one set, and pairs of sets that several queries have are joined again and again.
The result is a graph: terms at the bottom, queries at the top, and in between partial scores
that all queries above them use. Each task works its way up the graph for a slice of documents at
a time and keeps the best of each query; the best of all tasks are then ranked.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from featgrid.llm.files import stored
from featgrid.llm.text import read_table

#: Bytes of a term: digits, letters in lower case and all beyond ASCII. Others become spaces.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
#: Queries are answered together up to so many terms; further ones take another pass over the documents.
BLOCK_TERMS = 200_000
#: Texts are split into terms together up to about so many characters.
BLOCK_CHARS = 1 << 21
#: Partial scores that a task holds at once.
CELLS = 1 << 22
#: Sets of one query are paired with so many of its next ones, the most shared first.
NEAR = 64
COUNTED = "doc_id long, n_terms long, terms array<int>, counts array<int>"
BEST = "query int, item_id long, doc_id long, score long"


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


class SharedSums:
    """For each query the sum of its terms' values, by way of partial sums that queries share."""

    def __init__(self, queries: list[list[int]], terms: int):
        self.size, self.levels = terms, []
        holders, own = defaultdict(list), [set() for _ in queries]
        for query, wanted in enumerate(queries):
            for term, times in Counter(wanted).items():
                for turn in range(times):
                    holders[term, turn].append(query)
        sets = defaultdict(list)
        for (term, _), users in holders.items():
            sets[tuple(users)].append(term)
        for node, users in enumerate(sets, self.add(sets.values())):
            for query in users:
                own[query].add(node)
        while pairs := self.shared_pairs(own):
            for node, (pair, users) in enumerate(pairs.items(), self.add(pairs)):
                for query in users:
                    own[query] = own[query].difference(pair) | {node}
        self.top = self.add(map(sorted, own))

    def add(self, sums: Iterable[Iterable[int]]) -> int:
        """Add nodes, each the sum of earlier ones, and return the number of the first."""
        parts, first = list(map(list, sums)), self.size
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        self.levels.append((np.array([part for node in parts for part in node], "int64"), starts))
        self.size += len(parts)
        return first

    @staticmethod
    def shared_pairs(own: list[set[int]]) -> dict[tuple[int, int], list[int]]:
        """Pairs of nodes that at least two queries have, those of the most queries first; no node is in two pairs."""
        uses = Counter(node for nodes in own for node in nodes)
        users = defaultdict(list)
        for query, nodes in enumerate(own):
            shared = sorted((node for node in nodes if uses[node] > 1), key=lambda node: (-uses[node], node))
            for at, node in enumerate(shared):
                for other in shared[at + 1 : at + NEAR]:
                    users[min(node, other), max(node, other)].append(query)
        found, taken = {}, set()
        for pair in sorted((pair for pair in users if len(users[pair]) > 1), key=lambda pair: (-len(users[pair]), pair)):
            if taken.isdisjoint(pair):
                found[pair] = users[pair]
                taken.update(pair)
        return found

    def slice_size(self) -> int:
        """How many columns of values fit into the cells of a task."""
        return max(1, CELLS // (self.size + max(len(parts) for parts, _ in self.levels)))

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Sums of all queries from the values of all terms, one column for each document."""
        table, end = np.empty((self.size, values.shape[1]), "int64"), len(values)
        table[:end] = values
        for parts, starts in self.levels:
            table[end : end + len(starts)] = np.add.reduceat(table[parts], starts, axis=0)
            end += len(starts)
        return table[self.top :]


def count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """How many terms each document has, and how often each known one; documents without terms are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, size = batch["text"].to_pylist(), 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text or "")
                if size > BLOCK_CHARS or end == len(texts):
                    yield counted(batch["doc_id"].slice(start, end - start), texts[start:end])
                    start, size = end, 0

    def counted(doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        split = list(map(split_terms, texts))
        sizes = np.array(list(map(len, split)))
        terms = np.fromiter((term for words in split for term in map(known.get, words, repeat(-1))), "int64", sizes.sum())
        where = np.repeat(np.arange(len(texts)), sizes)[terms >= 0]
        pairs, counts = np.unique(where * len(known) + terms[terms >= 0], return_counts=True)
        row, term = np.divmod(pairs, len(known))
        filled = np.flatnonzero(sizes)
        starts = pa.array(np.append(np.searchsorted(row, filled), len(row)), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(values, pa.int32())) for values in (term, counts)]
        return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(filled)), pa.array(sizes[filled], pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTED)


def best_of(rows: np.ndarray, most: int) -> np.ndarray:
    """The best rows of each query, as columns query, score, no doc_id, doc_id; equal scores by doc_id, missing ones last."""
    query, score, missing, doc_id = rows
    rows = rows[:, np.lexsort((doc_id, missing, -score, query))]
    turn = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
    return rows[:, turn < most]


def answer(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], most: int) -> DataFrame:
    """The best documents for each of a block of queries."""
    known = {term: at for at, term in enumerate(sorted({term for _, terms in queries for term in terms}))}
    counted = stored(count_terms(docs, known), "search-terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    weights = np.zeros(len(known), "int64")
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    graph = SharedSums([[known[term] for term in terms] for _, terms in queries], len(known))
    item_ids = pa.array([item_id for item_id, _ in queries], pa.int64())

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        size = batch["n_terms"].to_numpy()
        spread = 100 - 75 + 75 * size * n_docs // n_terms
        lengths = batch["terms"].value_lengths().to_numpy()
        row, term = np.repeat(np.arange(len(batch)), lengths), batch["terms"].flatten().to_numpy()
        count = batch["counts"].flatten().to_numpy().astype("int64")
        values = np.zeros((len(known), len(batch)), "int64")
        values[term, row] = weights[term] * (10**9 * count // (1000 * count + 8 * spread[row]))
        return graph.add_up(values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.zeros((4, 0), "int64"), np.ones(len(queries), "int64")
        for batch in batches:
            for start in range(0, len(batch), graph.slice_size()):
                part = batch.slice(start, graph.slice_size())
                found = scores(part)
                query, row = np.nonzero(found >= least[:, None])
                missing, doc_id = part["doc_id"].is_null().to_numpy(zero_copy_only=False), part["doc_id"].fill_null(0).to_numpy()
                best = best_of(np.hstack([best, np.array([query, found[query, row], missing[row], doc_id[row]])]), most)
                last = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == most)
                least[last] = best[1, np.searchsorted(best[0], last, side="right") - 1]
        query, score, missing, doc_id = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), item_ids.take(pa.array(query)), pa.array(doc_id, mask=missing.astype(bool)), pa.array(score)], ["query", "item_id", "doc_id", "score"]
        )

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = counted.mapInArrow(search, BEST).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def blocks(rows: Iterable[Row]) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Queries that have terms, in blocks of at most so many terms, or of one query."""
    block, size = [], 0
    for row in rows:
        terms = split_terms(row["text"])
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((row["item_id"], terms))
            size += len(terms)
    if block:
        yield block


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The documents with the highest scores above 0 for each item: item_id, rank from 1, doc_id, score.

    Rarer terms weigh more, and so do terms repeated in a short document. Equal scores rank by
    doc_id, missing ones last. Null and empty texts have no terms: such documents are never found
    and such items find nothing. Items that repeat count once; those that share an item_id but not
    the text, or have none, are ranked apart. Repeated documents each take a rank. Other columns
    are not read.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().orderBy("item_id", "text")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in blocks(asked.toLocalIterator()):
        found = found.unionByName(answer(docs, block, most))
    return found


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best ``documents`` for each item of ``benchmark``."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
