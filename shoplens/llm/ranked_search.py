"""The best documents for each query text, by sequential reads of impact-sorted lists.

Every document is scored by the terms it shares with a query.  For each term,
a list holds what it adds to the score of its documents, highest first.  The
lists of a query are read in step.  What has been read of a document is its
lower score bound; its upper bound adds, for each list where it hasn't turned
up, the value at which that list stands.  Reading ends when no document can
enter the result any more and the scores of all that may stay are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.staging import Staging
from shoplens.llm.words import word_hashes

#: Bytes that part terms: all of ASCII but digits and letters.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Queries answered in one pass over the documents.
QUERIES = 2000
#: Entries read from each list before the bounds are first compared; each further read is twice as long.
FIRST_READ = 64


def _shared_terms(terms: np.ndarray):
    """For each document its number of terms, and which of the sorted ``terms`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, counts = [], [], []
            for words in word_hashes(batch.column(1).to_pylist(), BETWEEN_TERMS):
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                found, times = np.unique(at[terms[at] == words], return_counts=True)
                sizes.append(len(words))
                held.append(found.astype(np.int32))
                counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    return run


class _Best:
    """The ``k`` highest-scoring documents so far; equal scores are ordered by ascending doc_id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.scores = self.ids = np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document has to reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def read_in_step(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, best: _Best) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may belong to ``best``, with their exact scores.

    Each list holds documents (numbers below ``documents``) and what the term
    adds to their scores, in descending order.
    """
    lower = np.zeros(documents, np.int64)
    unseen = np.ones((documents, len(lists)), bool)
    start, end = 0, FIRST_READ
    while True:
        next_values = np.zeros(len(lists), np.int64)
        for k, (held, adds) in enumerate(lists):
            read = held[start:end]
            lower[read] += adds[start:end]
            unseen[read, k] = False
            if end < len(adds):
                next_values[k] = adds[end]
        open_lists = next_values > 0
        least = best.least()
        if np.count_nonzero(lower >= least) >= best.k:
            least = max(least, int(np.partition(lower, -best.k)[-best.k]))
        upper = lower + unseen[:, open_lists] @ next_values[open_lists]
        possible = np.flatnonzero(upper >= least)
        if (upper[possible] == lower[possible]).all():
            return possible, lower[possible]
        start, end = end, 3 * end


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, k: int):
    """The ``k`` best documents of a task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            terms, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            place = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            length = 50 + 50 * sizes * documents // all_terms
            adds = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[place]))
            order = np.lexsort((-adds, terms))
            terms, adds, place = terms[order], adds[order], place[order]
            limits = np.searchsorted(terms, np.arange(len(weights) + 1))
            for query, found in zip(queries, best):
                lists = [(place[a:b], adds[a:b]) for a, b in zip(limits[query], limits[query + 1]) if a < b]
                if lists:
                    possible, scores = read_in_step(lists, len(ids), found)
                    found.add(scores, ids[possible])
        numbers = np.repeat(np.arange(len(queries)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), *(pa.array(np.concatenate([np.zeros(0, np.int64), *(getattr(b, a) for b in best)])) for a in ("ids", "scores"))],
            ["query", "doc_id", "score"],
        )

    return run


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The first ``k`` rows of each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each query text.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  A term weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
    for N documents with a term and df with this one.  It adds to a document's
    score by how often it occurs there, less in documents of more terms than
    the average.

    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the queries.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of
    documents that score above 0; equal scores rank by doc_id.  A repeated
    query is answered once, and queries that share an item_id but not their
    text are answered each.  A text that is null or has no term finds nothing
    and isn't found.  A document without a doc_id counts in N and df but isn't
    returned; repeated documents are ranked each.  Without documents or
    queries the result is empty.

    Queries are taken in blocks, so that what a task holds has a fixed bound.
    """
    staging = Staging(documents, "ranked-search")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    result = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in batched(asked.toLocalIterator(), QUERIES):
        wanted = [np.unique(words) for words in word_hashes([row.text for row in block], BETWEEN_TERMS)]
        terms = np.unique(np.concatenate(wanted))
        if not len(terms):
            continue
        held = texts.mapInArrow(_shared_terms(terms), "doc_id long, n_terms long, terms array<int>, counts array<int>")
        held = staging.save(held.where("n_terms > 0"), "terms")
        n, all_terms = held.agg(F.count("*"), F.sum("n_terms")).first()
        weights = np.zeros(len(terms), np.int64)
        for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        numbered = [np.searchsorted(terms, words) for words in wanted]
        found = held.where("doc_id IS NOT NULL").mapInArrow(
            _search(numbered, weights, n, all_terms, k), "query long, doc_id long, score long"
        )
        items = documents.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], "query long, item_id long")
        share = F.pmod(F.xxhash64("doc_id"), F.lit(64))
        best = _ranked(_ranked(found.withColumn("share", share), k, "query", "share"), k, "query")
        saved = staging.save(best.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"), "best")
        staging.drop(held)
        result = result.union(saved)
    return result
