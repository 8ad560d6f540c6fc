"""Languages of texts, word by word, for texts that may mix them.

The script of a word (a range of code points) leaves only the languages that are written in it. Each of these scores
the word by its letter trigrams, counted in labelled documents. A Viterbi path through the words picks
one language for each, where changing the language costs a penalty, so a text falls into few
spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .batches import text_slices
from .letters import code_points, letter_table

BUCKETS = 1 << 15
SLICE = 2048  # documents labelled at once, at most
# First code points of script ranges; a range ends where the next begins.
SCRIPT_STARTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "southeast asian": 0x0E00, "georgian": 0x10A0, "hangul jamo": 0x1100, "african and american": 0x1200,
    "latin and greek extended": 0x1E00, "kana": 0x3040, "han": 0x3100, "hangul": 0xAC00, "other": 0xD7B0,
}
_STARTS = np.array(list(SCRIPT_STARTS.values()), np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``scores[bucket, language]`` of trigrams and ``written[script, language]``, whether it uses the script."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


def _words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Trigram bucket of each letter, where words start among the letters, and each word's script and text."""
    points, ends = code_points([t.lower() for t in texts])
    letter = letter_table()[points]
    shown = np.where(letter, points, 32).astype(np.uint32)
    around = np.concatenate([[32], shown, [32]]).astype(np.uint32)
    mixed = around[:-2] * np.uint32(0x9E3779B1) + around[1:-1] * np.uint32(0x85EBCA77) + around[2:] * np.uint32(0xC2B2AE3D)
    bucket = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int32)
    at = np.flatnonzero(letter)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    first = at[starts]
    return bucket[at], starts, np.searchsorted(_STARTS, points[first], side="right") - 1, np.searchsorted(ends, first)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams and scripts of labelled texts: (lang, bucket, n), scripts as negative buckets."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            texts = [t or "" for t, own in zip(batch.column(1).to_pylist(), langs == lang) if own]
            buckets, _, scripts, _ = _words(texts)
            counts = np.concatenate([np.bincount(scripts, minlength=len(_STARTS))[::-1], np.bincount(buckets, minlength=BUCKETS)])
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen - len(_STARTS)), pa.array(counts[seen])],
                                             ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame, documents: int = 1000) -> LanguageModel:
    """Fit on at most ``documents`` texts of each ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``), picked by a hash of the id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = materialize(labelled.where("lang is not null").select("lang", "doc_id").withColumn("place", F.row_number().over(order))
                         .where(F.col("place") <= documents).select(F.col("doc_id").alias("_id")).distinct())
    texts = labelled.where("lang is not null").join(picked, F.col("doc_id") == F.col("_id"), "left_semi")
    counts = (texts.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())  # BUCKETS rows a language at most
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((BUCKETS + len(_STARTS), len(languages)))
    table[counts["bucket"].to_numpy() + len(_STARTS), np.searchsorted(languages, counts["lang"].to_pylist()) if languages else []] = counts["n"].to_numpy()
    scripts, grams = table[:len(_STARTS)][::-1], table[len(_STARTS):] + 0.5
    written = scripts >= 0.01 * scripts.sum(axis=0)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), written)


def best_path(scores: np.ndarray, owner: np.ndarray, texts: int, penalty: float) -> np.ndarray:
    """The language of each word, by Viterbi over the words of each text, all texts in step.

    ``scores`` has a row for each word, and ``owner`` is its text, ascending.
    """
    lengths = np.bincount(owner, minlength=texts)
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    begins = begins[order]
    number = np.min_scalar_type(-scores.shape[1])  # the smallest type that numbers all languages
    came, total = np.zeros(scores.shape, number), np.zeros((texts, scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=number)
    for step, n in enumerate(active):
        before, words = total[:n], begins[:n] + step
        best = before.argmax(axis=1)
        change = before[np.arange(n), best] - penalty
        stays = before >= change[:, None]
        came[words] = np.where(stays, own, best[:, None])
        total[:n] = np.where(stays, before, change[:, None]) + scores[words]
    path = np.zeros(len(scores), number)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        words = begins[:n] + step
        path[words] = state[:n]
        state[:n] = came[words, state[:n]]
    return path


def _label(batches: Iterable[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, "und"], object)
    count = len(model.languages)
    for batch in text_slices(batches, 1, SLICE):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        buckets, starts, scripts, owner = _words(texts)
        letters = np.diff(np.append(starts, len(buckets)))
        lang, score, spans = np.full(len(texts), count), np.zeros(len(texts)), [[] for _ in texts]
        if count and len(starts):
            scores = np.add.reduceat(model.scores[buckets], starts, axis=0)
            allowed = model.written[scripts]
            scores[~allowed & allowed.any(axis=1)[:, None]] -= 100.0
            path = best_path(scores, owner, len(texts), penalty)
            share = np.bincount(owner * count + path, letters, len(texts) * count).reshape(-1, count)
            known = share.sum(axis=1) > 0
            lang[known] = share[known].argmax(axis=1)
            score[known] = share[known].max(axis=1) / share[known].sum(axis=1)
            opens = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(path, prepend=-1))
            for text, own, words in zip(owner[opens].tolist(), names[path[opens]], np.diff(np.append(opens, len(path))).tolist()):
                spans[text].append({"lang": own, "words": words})
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names[lang], pa.string()), pa.array(score),
             pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))],
            ["doc_id", "lang_pred", "score", "spans"])


def labelled_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)``, one row for each row of ``docs`` (``doc_id`` long, ``text``).

    ``spans`` are the neighbouring words of one language, in order. ``lang_pred`` is the language with
    most letters and ``score`` its share of them; of equal ones the first by name. A null text, or
    one without a letter, is ``und`` with score 0, as is every text if nothing was learned.
    ``penalty`` is what a change of language costs, in log likelihood. Other columns are not read.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(lambda b: _label(b, model, penalty), "doc_id long, lang_pred string, score double, spans array<struct<lang:string,words:long>>"))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` when divided by ``folds``; false for null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_languages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out("doc_id", 4, 2)))
    return labelled_languages(docs, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "spans")
