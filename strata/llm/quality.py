"""Text quality by attention over passages, learned from labels of whole documents.

Each passage (a line, cut at ``PASSAGE`` characters) is encoded by how often it uses each kind of
character and pair of kinds. A small network turns that into a vector, and gated attention
weighs a document's passages, so a few bad ones can decide. The weighted mean is scored. Only
documents have labels; which passages matter is learned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .batches import text_slices
from .languages import held_out
from .letters import code_points, letter_table
from .picked import picked_ids, with_texts

PASSAGE = 400
SLICE = 256  # documents scored at once, at most
HIDDEN, GATE = 24, 12
_KINDS = 8  # lower-case, upper-case, other letter, digit, blank, sentence mark, other mark, beyond ASCII
FEATURES = 128 + _KINDS * _KINDS + 1


def _kinds() -> np.ndarray:
    kinds = np.full(128, 6)
    kinds[ord("a"):ord("z") + 1], kinds[ord("A"):ord("Z") + 1], kinds[ord("0"):ord("9") + 1] = 0, 1, 3
    kinds[[0, 9, 10, 13, 32]], kinds[[ord(c) for c in ".,;:'\"?-"]] = 4, 5
    return kinds


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``texts``, and the text that each belongs to. Each text has at least one."""
    points, ends = code_points(texts)
    breaks = np.flatnonzero((points == 10) | (points == 0))
    begins = np.concatenate([[0], breaks[:-1] + 1])
    pieces = (breaks - begins) // PASSAGE + 1
    line = np.repeat(np.arange(len(begins)), pieces)
    begins = begins[line] + PASSAGE * (np.arange(len(line)) - (np.cumsum(pieces) - pieces)[line])
    lengths = np.diff(np.append(begins, len(points)))
    passage = np.repeat(np.arange(len(begins)), lengths)
    plain = np.minimum(points, 127).astype(np.int64)
    kind = np.where(points < 128, _kinds()[plain], np.where(letter_table()[points], 2, 7))
    counts = np.bincount(passage * 128 + plain, minlength=len(begins) * 128).reshape(-1, 128)
    pairs = np.bincount(passage * 64 + kind * 8 + np.append(kind[1:], 4), minlength=len(begins) * 64).reshape(-1, 64)
    size = np.maximum(lengths, 1)[:, None]
    features = np.concatenate([np.sqrt(counts / size), np.sqrt(pairs / size), np.log1p(size) / 6], axis=1).astype(np.float32)
    return features, np.searchsorted(ends, begins)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionScorer:
    """Gated attention over the passages of a document; the parameters are plain arrays."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "encode0": (HIDDEN,), "value": (HIDDEN, GATE), "gate": (HIDDEN, GATE),
                  "weigh": (GATE,), "score": (HIDDEN,), "score0": (1,)}
        self.mean, self.spread = mean, spread
        self.p = {k: (random.normal(size=s) / np.sqrt(s[0]) if not k.endswith("0") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, dict]:
        """Probability for each document (``owner`` ascending, none left out), with the steps between."""
        p, starts = self.p, np.flatnonzero(np.diff(owner, prepend=-1))
        x = (features - self.mean) / self.spread
        h = np.tanh(x @ p["encode"] + p["encode0"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        raw = (value * gate) @ p["weigh"]
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        weight /= np.add.reduceat(weight, starts)[owner]
        whole = np.add.reduceat(weight[:, None] * h, starts, axis=0)
        return _sigmoid(whole @ p["score"] + p["score0"]), dict(x=x, h=h, value=value, gate=gate, weight=weight, whole=whole, starts=starts)

    def gradients(self, features: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for every parameter."""
        p = self.p
        chance, s = self.forward(features, owner)
        error = ((chance - labels) / len(labels)).astype(np.float32)
        whole = error[:, None] * p["score"]
        per_passage = whole[owner]
        along = (per_passage * s["h"]).sum(axis=1)
        raw = s["weight"] * (along - np.add.reduceat(s["weight"] * along, s["starts"])[owner])
        both = raw[:, None] * p["weigh"]
        value = both * s["gate"] * (1 - s["value"] ** 2)
        gate = both * s["value"] * s["gate"] * (1 - s["gate"])
        h = (per_passage * s["weight"][:, None] + value @ p["value"].T + gate @ p["gate"].T) * (1 - s["h"] ** 2)
        return {"encode": s["x"].T @ h, "encode0": h.sum(axis=0), "value": s["h"].T @ value, "gate": s["h"].T @ gate,
                "weigh": (s["value"] * s["gate"]).T @ raw, "score": s["whole"].T @ error, "score0": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, owner: np.ndarray, labels: np.ndarray, steps: int, rate: float = 0.01, decay: float = 1e-4) -> None:
        """Adam on all documents at once."""
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for k, g in self.gradients(features, owner, labels).items():
                g = g + decay * self.p[k]
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g * g
                self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)


def learn_quality(labelled: DataFrame, documents: int = 2000, steps: int = 150) -> AttentionScorer | None:
    """Fit on ``text`` and ``quality`` (0 or 1) of at most ``documents`` rows of ``labelled``, picked by a hash of ``doc_id``.

    Rows without a label are left out; without any row there is no model.
    """
    picked = materialize(labelled.where("quality is not null").select(F.xxhash64("doc_id").alias("h"), "doc_id", "text", "quality")
                         .orderBy("h", "doc_id").limit(documents))
    rows = picked.select(F.col("text").cast("string"), F.col("quality").cast("double")).toArrow()
    if not rows.num_rows:
        return None
    texts = [t or "" for t in rows["text"].to_pylist()]
    parts = [passages(texts[k:k + SLICE]) for k in range(0, len(texts), SLICE)]
    features = np.concatenate([f for f, _ in parts])
    owner = np.concatenate([own + k * SLICE for k, (_, own) in enumerate(parts)])
    model = AttentionScorer(features.mean(axis=0), features.std(axis=0) + 0.05)
    model.fit(features, owner, rows["quality"].to_numpy(), steps)
    return model


def _score(batches: Iterable[pa.RecordBatch], model: AttentionScorer | None) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 1, SLICE, 1_000_000):
        if batch.num_rows:
            chance = model.forward(*passages([t or "" for t in batch.column(1).to_pylist()]))[0] if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance.astype(np.float64))], ["doc_id", "score"])


def scored_quality(docs: DataFrame, model: AttentionScorer | None) -> DataFrame:
    """``(doc_id, score)``: how likely each row of ``docs`` (``doc_id`` long, ``text``) is good text, from 0 to 1.

    Null counts as empty, which has one empty passage. Without a model every score is 0.5. Equal texts
    have equal scores. Other columns are not read.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(lambda b: _score(b, model), "doc_id long, score double"))


def _accept(batches: Iterable[pa.RecordBatch], text: int, model: AttentionScorer, at_least: float) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text, SLICE, 1_000_000):
        if batch.num_rows:
            yield batch.filter(pa.array(model.forward(*passages([str(t or "") for t in batch.column(text).to_pylist()]))[0] >= at_least))


def accepted_documents(docs: DataFrame, model: AttentionScorer | None, at_least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores ``at_least`` this; all without a model."""
    if model is None:
        return docs
    text = docs.columns.index("text")
    return docs.mapInArrow(lambda b: _accept(b, text, model, at_least), docs.schema)


def quality_model(docs: DataFrame, labels: DataFrame, documents: int = 2000) -> AttentionScorer | None:
    """Learned from ``documents`` of those labelled, but for one fifth that stays unseen.

    The documents are picked by id among those with a label, and only then are their texts read.
    """
    marks = labels.select(F.col("doc_id").alias("_id"), "quality").where("quality IS NOT NULL").where(~held_out("_id", 5, 0))
    picked = picked_ids(docs.select("doc_id").join(marks, F.col("doc_id") == F.col("_id")).select("doc_id", "quality").distinct(), documents)
    return learn_quality(with_texts(picked, docs), documents)


def scored_quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = quality_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored_quality(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                                              F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
