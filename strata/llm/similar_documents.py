"""Documents whose word n-grams overlap: a Jaccard self-join through a forest of MinHash tries.

1. Each text becomes its set of word n-grams. Texts with equal sets form a copy class, and only the
   class's smallest id goes on, so copies are never compared with each other.
2. Every class gets one MinHash signature per tree. Sorting the signatures makes each tree a
   prefix trie; classes that agree on the first ``depth`` values of a tree are candidates.
   ``prefix_depth`` shortens the prefix until pairs at the asked similarity are found with the
   asked recall.
3. Candidates are verified exactly, from the n-gram sets. Classes connected by shared branches form
   a candidate group, which is cut into blocks of bounded size, and each task compares two blocks by
   matrix products. It returns a row per document (its number of links and the smallest id it is
   connected to), never a row per pair. Each pair is compared once, in however many trees it met.
4. Connected components over those rows give the group of each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize
from .batches import batches_of, consecutive_groups
from .words import mixed, shingle_hashes, word_hashes

BLOCK = 1024  # documents of one side of a comparison
ROWS = 1000  # documents that an executor hands to Python at once
_COLUMNS = 4096  # n-grams of one matrix product
_CHUNK = 2048  # n-grams hashed at once for a signature


def prefix_depth(trees: int, longest: int, similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of ``similarity`` meets in some tree with ``recall``."""
    depth = longest
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _signatures(ngrams: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """A 64-bit key for each tree: the first ``depth`` MinHash values of the set in that tree."""
    random = np.random.default_rng(17)
    factors = random.integers(0, 2 ** 31, (trees * depth, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 2 ** 32, (trees * depth, 1), dtype=np.uint32)
    short = (ngrams >> np.uint64(32)).astype(np.uint32)
    least = np.full(trees * depth, 2 ** 32 - 1, np.uint32)
    for begin in range(0, len(short), _CHUNK):
        hashed = short[None, begin:begin + _CHUNK] * factors
        hashed += offsets
        np.minimum(least, hashed.min(axis=1), out=least)
    keys = np.zeros(trees, np.uint64)
    for column in least.reshape(trees, depth).T:
        keys = mixed(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _sign(batches: Iterable[pa.RecordBatch], words: int, trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copies, keys = [], []
        for text in batch.column(1).to_pylist():
            ngrams = np.unique(shingle_hashes(word_hashes(text), words))
            copies.append(xxhash.xxh3_128_digest(ngrams.tobytes()))
            keys.append(_signatures(ngrams, trees, depth) if len(ngrams) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(copies, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "copy_key", "keys"])


def _ngram_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(shingle_hashes(word_hashes(text), words)).view(np.int64)
                for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["_doc", "ngrams"])


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of every ``left`` set with every ``right`` set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    kept = shared[column]
    owner, column = owner[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [begin, begin + _COLUMNS]))
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[owner[part], column[part] - begin] = 1
        total += has[left] @ has[right].T
    return total


def _compare(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Verified links of each cell: a pair of blocks of one candidate group."""
    for cell in consecutive_groups(batches, "cell"):
        ids = cell["doc_id"].to_numpy()
        blocks, copies = cell["block"].to_numpy(), cell["copies"].to_numpy()
        sets = [np.asarray(s.values) for s in cell["ngrams"]]
        size = np.array([len(s) for s in sets], np.float64)
        same = blocks[0] == blocks[-1] and (blocks == blocks[0]).all()
        left = np.arange(len(ids)) if same else np.flatnonzero(blocks == blocks.min())
        right = left if same else np.flatnonzero(blocks != blocks.min())
        both = _overlaps(sets, left, right)
        linked = both >= similarity * (size[left][:, None] + size[right][None, :] - both) - 1e-6
        if same:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(ids), np.int64)
        links[left] += linked @ copies[right]
        if not same:
            links[right] += linked.T @ copies[left]
        # The smallest id within reach, so that one edge a document keeps the cell connected.
        label = ids.copy()
        while True:
            before = label.copy()
            far = np.iinfo(np.int64).max
            label[left] = np.minimum(label[left], np.where(linked, label[right][None, :], far).min(axis=1))
            label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], far).min(axis=0))
            if (label == before).all():
                break
        told = (links > 0) | (label != ids)
        if told.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(label[told]), pa.array(links[told])],
                                             ["doc_id", "label", "links"])


def similar_documents(docs: DataFrame, similarity: float = 0.8, words: int = 5, trees: int = 20,
                      longest_prefix: int = 8, recall: float = 0.999) -> DataFrame:
    """``(doc_id, class_id, links)``, one row for each row of ``docs`` (``doc_id`` long, ``text``).

    ``links`` counts the other rows whose sets of ``words``-word runs have a Jaccard similarity of
    at least ``similarity``. ``class_id`` is the smallest id among all rows linked directly or
    through others; a row without links is its own class. Null and blank texts have no words and
    are copies of each other. An id that repeats stands for one document: its rows share a
    class. Rows without an id keep a class if a copy has an id. Other columns are not read.
    """
    depth = prefix_depth(trees, longest_prefix, similarity, recall)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with batches_of(docs.sparkSession, ROWS):
        signed = materialize(source.mapInArrow(lambda b: _sign(b, words, trees, depth),
                                               "doc_id long, copy_key binary, keys array<long>"))
    classes = materialize(signed.groupBy("copy_key").agg(F.min("doc_id").alias("first_id"),
                                                         F.count(F.lit(1)).alias("copies")))
    firsts = materialize(
        signed.join(classes.where("first_id is not null").withColumnRenamed("copy_key", "_k"),
                    (F.col("copy_key") == F.col("_k")) & (F.col("doc_id") == F.col("first_id")))
        .where(F.size("keys") > 0).select("doc_id", "copies", "keys").dropDuplicates(["doc_id"]))
    leaves = firsts.select("doc_id", F.posexplode("keys").alias("tree", "key"))
    branches = (leaves.groupBy("tree", "key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least")).where("n > 1")
                .select(F.col("tree").alias("_tree"), F.col("key").alias("_key"), "least"))
    met = materialize(leaves.join(branches, (F.col("tree") == F.col("_tree")) & (F.col("key") == F.col("_key")))
                      .select(F.col("doc_id").alias("src"), F.col("least").alias("dst")).distinct())
    candidates = materialize(connected_components(met.select(F.col("src").alias("vertex")), met))
    sizes = candidates.groupBy(F.col("component").alias("_group")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (candidates.join(sizes, F.col("component") == F.col("_group"))
              .select(F.col("vertex").alias("_id"), "component", "blocks", F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int").alias("block")))
    ngrams = (source.join(candidates, F.col("doc_id") == F.col("vertex"), "left_semi")
              .dropDuplicates(["doc_id"]).mapInArrow(lambda b: _ngram_sets(b, words), "_doc long, ngrams array<long>"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = (placed.select("_id", "component", "block", other)
             .withColumn("cell", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))
             .join(firsts.select("doc_id", "copies"), F.col("_id") == F.col("doc_id")).join(ngrams, F.col("_id") == F.col("_doc"))
             .select("cell", "doc_id", "block", "copies", "ngrams"))
    with batches_of(docs.sparkSession, ROWS):
        found = materialize(cells.repartition("cell").sortWithinPartitions("cell")
                            .mapInArrow(lambda b: _compare(b, similarity), "doc_id long, label long, links long"))
    groups = connected_components(found.select(F.col("doc_id").alias("vertex")),
                                  found.select(F.col("doc_id").alias("src"), F.col("label").alias("dst")))
    linked = (found.groupBy("doc_id").agg(F.sum("links").alias("links"))
              .join(groups, F.col("doc_id") == F.col("vertex")).select(F.col("doc_id").alias("_first"), "links", "component"))
    return (signed.select("doc_id", "copy_key").join(classes.withColumnRenamed("copy_key", "_k"), F.col("copy_key") == F.col("_k"))
            .join(linked, F.col("first_id") == F.col("_first"), "left")
            .select("doc_id", F.coalesce("component", "first_id").alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))


def similar_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
