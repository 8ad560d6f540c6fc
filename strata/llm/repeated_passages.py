"""Passages that stand in more than one document, by hashes of all runs of ``passage`` words.

Only some word positions are anchors: those whose next ``GRAM`` words have the smallest hash of their
window. The choice depends on the words alone, so two documents that share ``passage`` words have
the same anchor in them. A run of ``passage`` words can therefore stand in another document only if its anchor
does. All such runs are hashed and counted, so every repeated passage is found, however many documents share
an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import shingle_hashes, word_hashes

GRAM = 8


def anchors_of_runs(grams: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` values, the position of its smallest (the last of equal ones)."""
    runs = np.lib.stride_tricks.sliding_window_view(grams, window)
    return np.arange(len(runs)) + window - 1 - runs[:, ::-1].argmin(axis=1)


def _anchors(batches: Iterable[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """Hash and position of every anchor of texts with at least ``passage`` words."""
    for batch in batches:
        ids, places, hashes = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = word_hashes(text)
            if len(words) >= passage:
                grams = shingle_hashes(words, GRAM)
                at = np.unique(anchors_of_runs(grams, passage - GRAM + 1))
                ids.append(np.full(len(at), doc_id, np.int64))
                places.append(at)
                hashes.append(grams[at].view(np.int64))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, places, hashes)], ["doc_id", "at", "anchor"])


def _runs(batches: Iterable[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """Hash and start of every run of ``passage`` words whose anchor is one of the given places."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc_id, text = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
            words = word_hashes(text)
            if len(words) >= passage:
                anchors = anchors_of_runs(shingle_hashes(words, GRAM), passage - GRAM + 1)
                shared = np.zeros(len(words), bool)
                places = batch.column(2)[row].values.to_numpy()
                shared[places[places < len(words)]] = True  # rows that repeat an id may have other texts
                start = np.flatnonzero(shared[anchors])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(start), doc_id, np.int64)), pa.array(start),
                                                  pa.array(shingle_hashes(words, passage)[start].view(np.int64))], ["doc_id", "start", "run"])


def repeated_passages(docs: DataFrame, passage: int = 50) -> DataFrame:
    """``(doc_id, start, end, other_id)``: the word spans of ``docs`` that other documents hold too.

    ``docs`` has ``doc_id`` long and ``text``. Words are lower-cased and separated by white space; spans count
    them from 0 and end before ``end``. Overlapping spans of a document are one. ``other_id`` is
    the smallest id that holds a run of the span, the document's own if it is the smallest, so keeping the
    spans where both ids are equal leaves each passage at least once. Texts of less
    than ``passage`` words, null ones among them, have no spans. Rows without an id are left out.
    Rows with one id are one document and don't repeat each other. Other columns are not read.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    anchors = materialize(source.mapInArrow(lambda b: _anchors(b, passage), "doc_id long, at long, anchor long"))
    shared = materialize(anchors.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                         .where("least < most").select(F.col("anchor").alias("_anchor")))
    places = (anchors.join(shared, F.col("anchor") == F.col("_anchor")).groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.sort_array(F.collect_set("at")).alias("places")))  # positions of one text
    runs = materialize(source.join(places, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "places")
                       .mapInArrow(lambda b: _runs(b, passage), "doc_id long, start long, run long"))
    repeated = materialize(runs.groupBy(F.col("run").alias("_run")).agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("most"))
                           .where("other_id < most").drop("most"))
    spans = (runs.join(repeated, F.col("run") == F.col("_run"))
             .select("doc_id", "start", (F.col("start") + passage).alias("end"), "other_id"))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
            .withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
            .drop("span"))


def repeated_passages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of 50 words or more that several documents hold."""
    return repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
