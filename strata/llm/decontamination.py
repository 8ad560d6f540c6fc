"""Benchmark passages in training documents, found by spaced seeds.

A seed mask such as ``1101101`` hashes the words under its ones and ignores those under its zeros,
so a passage in which single words were replaced still shares hashes with the original. Hashes of
all documents are joined with those of the benchmark. Each hit names a document, an item and the
shift between them, and only there the words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

# Wherever 3 of 15 words are replaced, at least one of these still fits; so no passage that the comparison accepts is missed.
MASKS = ("110111", "1101101", "110010101")
# The same for shorter items, down to five words, of which every fifth is replaced.
SHORT_MASKS = ("1111", "11011", "10111", "11101")
BROADCAST_SEEDS = 1_000_000  # about 50 MB as a hash table; a larger benchmark is joined by shuffle


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(df: DataFrame, keys: list[str], masks: tuple[str, ...]) -> DataFrame:
    """``keys``, ``at`` (word position) and ``seed``, for every mask at every position of ``words``."""
    ones = [[k for k, bit in enumerate(mask) if bit == "1"] for mask in masks]
    length = F.greatest(F.size("words"), F.lit(1))
    # One row a position, with the words that any mask looks at beside each other.
    beside = F.arrays_zip(F.sequence(F.lit(0), length - 1).alias("at"),
                          *[F.slice("words", k + 1, length).alias(f"w{k}") for k in sorted({*sum(ones, [])})])
    placed = df.select(*keys, F.inline(beside))
    # A mask that reaches past the last word gives no seed.
    hashes = [F.when(F.col(f"w{shifts[-1]}").isNotNull(), F.xxhash64(F.lit(mask), *[f"w{k}" for k in shifts])) for mask, shifts in zip(masks, ones)]
    return placed.select(*keys, "at", F.explode(F.array(*hashes)).alias("seed")).where("seed IS NOT NULL")


def _agreement(window: int) -> tuple[Column, Column]:
    """Which words of the item agree, and the most that do so in any ``window`` neighbouring words of the item, or in all of a shorter one."""
    same = F.transform("item_words", lambda w, i: F.when(
        (i + F.col("shift") >= 0) & w.eqNullSafe(F.get("words", i + F.col("shift"))), 1).otherwise(0))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("same") - window + 1))
    count = F.transform(starts, lambda s: F.aggregate(F.slice("same", s, window), F.lit(0), lambda a, b: a + b))
    return same, F.array_max(count)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                       short_masks: tuple[str, ...] = SHORT_MASKS, window: int = 15, agreement: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start, agreeing, compared)`` for every document that holds a benchmark passage.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. A passage counts if at
    least ``agreement`` of ``window`` neighbouring words of the item (all words of a shorter item)
    stand in the document in the same places. ``start`` is the word position in the document
    where the item would begin; it is negative if only a later part is there. A document that
    holds an item several times has one row for it, the best and then the first. Items under five words have no rows, since clean text holds such
    phrases by chance; neither have null texts, and documents or items without an id. Repeated rows give one result. Other
    columns are not read. Items shorter than ``window`` are looked up by ``short_masks``, which documents are only hashed with if there are any.
    """
    items = materialize(benchmark.select("item_id", _words(F.col("text")).alias("words")).where("item_id IS NOT NULL AND size(words) >= 5").distinct())
    known = _seeds(items.where(F.size("words") >= window), ["item_id"], masks)
    short = items.where(F.size("words") < window)
    if not short.isEmpty():
        known = known.unionByName(_seeds(short, ["item_id"], short_masks))
        masks = (*masks, *short_masks)
    known = materialize(known.withColumnsRenamed({"at": "item_at", "seed": "item_seed"}))
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    hits = materialize(
        _seeds(texts.select("doc_id", _words(F.col("text")).alias("words")), ["doc_id"], masks).join(known, F.col("seed") == F.col("item_seed"))
        .select(F.col("doc_id").alias("_doc"), F.col("item_id").alias("_item"), (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct())
    same, best = _agreement(window)
    compared = (texts.join(hits, F.col("doc_id") == F.col("_doc")).withColumn("words", _words(F.col("text")))
                .join(items.withColumnRenamed("words", "item_words"), F.col("_item") == F.col("item_id"))
                .select("doc_id", "item_id", "shift", same.alias("same"))
                .select("doc_id", "item_id", "shift", best.alias("agreeing"), F.least(F.size("same"), F.lit(window)).alias("compared"))
                .where(F.col("agreeing") >= F.col("compared") * agreement))
    return (compared.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("agreeing", -F.col("shift"), "compared")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.agreeing", "best.compared"))


def benchmark_overlaps_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return benchmark_overlaps(spark.read.parquet(f"{source_dir}/documents.parquet"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet"))
