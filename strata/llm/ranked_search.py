"""The best documents for each text of a query set, ranked by weighted words.

Every document's word scores are folded into a sketch: words are hashed to ``WIDTH`` places, and a place holds the
highest score of its words. For a batch of documents, one product of matrices looks up the words of all
queries in these sketches. The sums can only be too high, so each query takes documents by falling
bound, scores them exactly, and stops when no bound reaches its ``top``-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .batches import text_slices

WIDTH = 1024  # places of a sketch
SLICE = 1024  # documents searched at once
BLOCK_TERMS = 100_000  # words of the queries searched together; a longer query is a block of its own
FIRST = 64  # one in so many documents gives the first thresholds
# Words are digits, letters and all characters beyond ASCII; of the letters only A-Z are put in lower case.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


def _profile(batches: Iterable[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and the frequencies of those that queries ask for."""
    for batch in text_slices(batches, 1, SLICE):
        lengths, ends, terms, times = [], [0], [], []
        for text in batch.column(1).to_pylist():
            words = terms_of(text)
            asked, n = np.unique(np.fromiter(filter(None, map(numbers.get, words)), np.int32), return_counts=True)
            lengths.append(len(words))
            ends.append(ends[-1] + len(asked))
            terms.append(asked)
            times.append(n)
        ends = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int64()), *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v), pa.int32())) for v in (terms, times))],
            ["doc_id", "length", "terms", "times"])


class Search:
    """Exact best documents of one block of queries, over batches of profiles."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, top: int, least: np.ndarray):
        self.weights, self.documents, self.words, self.top, self.least = weights, documents, words, top, least
        pairs = [np.unique(q, return_counts=True) for q in queries]
        self.terms, self.repeats = (np.concatenate([p[k] for p in pairs]).astype(np.int64) for k in (0, 1))
        self.ends = np.cumsum([len(p[0]) for p in pairs])
        self.places = np.random.default_rng(1).integers(0, WIDTH, len(weights))
        self.lookup = np.zeros((WIDTH, len(queries)))
        owner = np.repeat(np.arange(len(queries)), [len(p[0]) for p in pairs])
        np.add.at(self.lookup, (self.places[self.terms], owner), self.repeats)
        self.best = np.empty((3, 0), np.int64)  # query, negative score, document id

    def _exact(self, keys: np.ndarray, scores: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Scores of documents for queries, pair by pair."""
        sizes = np.diff(self.ends, prepend=0)[queries]
        pair = np.repeat(np.arange(len(rows)), sizes)
        place = np.arange(len(pair)) + np.repeat(self.ends[queries] - np.cumsum(sizes), sizes)
        wanted = rows[pair] * len(self.weights) + self.terms[place]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.bincount(pair, np.where(keys[at] == wanted, scores[at] * self.repeats[place], 0), len(rows)).astype(np.int64)

    def add(self, ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Search more documents; ``rows``, ``terms`` and ``times`` hold an entry for each of their words, in order."""
        if not len(rows):
            return
        size = 75 + 25 * lengths * self.documents // max(self.words, 1)
        scores = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * size[rows]))
        sketches = np.zeros((len(ids), WIDTH))
        np.maximum.at(sketches, (rows, self.places[terms]), scores)
        bounds = sketches @ self.lookup + 1  # more than any error of rounding
        found, query = np.nonzero((bounds >= self.least) & (bounds > 1.5))
        bound = bounds[found, query]
        order = np.lexsort((-bound, query))
        found, query, bound = found[order], query[order], bound[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keys, begin, end = rows * len(self.weights) + terms, 0, self.top
        while begin <= rank.max(initial=-1):
            now = (rank >= begin) & (rank < end) & (bound >= self.least[query])
            exact = self._exact(keys, scores, found[now], query[now])
            self._keep(query[now], exact, ids[found[now]])
            begin, end = end, 2 * end + self.top

    def _keep(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        new = np.stack([query, -score, ids])[:, score > 0]
        best = np.concatenate([self.best, new], axis=1)
        best = best[:, np.lexsort(best[::-1])]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        self.best = best[:, rank < self.top]
        last = best[:, rank == self.top - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], -last[1])


def _search(batches: Iterable[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(k, SLICE) for b in batches for k in range(0, b.num_rows, SLICE)):
        ids, lengths = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        terms, times = (batch.column(k).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for k in (2, 3))
        rows = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
        search.add(ids, lengths, rows, terms, times)
    query, score, ids = search.best
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(-score)], ["query", "doc_id", "score"])


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries and their words, in blocks of a bounded number of words."""
    block, size = [], 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        words = terms_of(row["text"])
        if block and size + len(words) + 1 > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words) + 1
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    numbers = {word: k + 1 for k, word in enumerate(dict.fromkeys(w for _, words in block for w in words))}
    profiles = materialize(docs.mapInArrow(lambda b: _profile(b, numbers), "doc_id long, length long, terms array<int>, times array<int>"))
    documents, words = profiles.where("length > 0").agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(numbers) + 1, np.int64)
    for term, n in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each word of the block
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    queries = [np.array([numbers[w] for w in ws], np.int64) for _, ws in block]
    named = profiles.where(F.col("doc_id").isNotNull())

    def best(some: DataFrame, least: np.ndarray) -> DataFrame:
        found = some.mapInArrow(lambda b: _search(b, Search(queries, weights, documents, words, top, least.copy())), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top)

    least = np.zeros(len(block), np.int64)
    for query, score in best(named.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0), least).where(F.col("rank") == top).select("query", "score").collect():
        least[query] = score
    names = docs.sparkSession.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], "number long, item_id long")
    ranked = best(named, least).join(names, F.col("query") == F.col("number"))
    return materialize(ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of ``docs`` for each text of ``items``.

    Documents have ``doc_id`` long and ``text``, items ``item_id`` long and ``text``. Rare words weigh more, and
    further occurrences in a document add less the longer it is. Equal scores rank by ascending id. Only
    scores above 0 count, so items without words, or with none that a document holds, have no rows. Documents
    without an id count in the statistics but are not ranked, and rows that repeat an id rank each. Equal items count
    once; items that share an id and differ in text are ranked separately. Other columns are not read.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    queries = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    results = None
    for block in _blocks(queries):
        found = _search_block(source, block, top)
        results = found if results is None else results.unionByName(found)
    return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if results is None else results


def ranked_search_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return ranked_search(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
