"""Groups of tokens in which two tokenizers cover the same bytes of a text.

All tokens of both tokenizers lie on one line of bytes. Each token points to the token farthest to the right that
overlaps it; doubling these steps leads every token to the last one of its group, which names
the group. The last tokens of a group end together and are linked. Texts are cut into parts that
both tokenizers encode independently (``pretokens``), and each part that recurs is aligned once.

When two tokens end together, one of them is the end of the other. So how many different pairs can be linked follows
from the two vocabularies and not from the corpus, and every task can hold the counts of all pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .batches import text_slices
from .pretokens import Remembered, parts_of

SLICE = 128  # documents aligned at once, at most
REMEMBERED = 60_000  # parts of text whose alignment a Python worker keeps, times two at most
_BYTE_CHARS = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level vocabularies write as themselves


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write the other bytes, in order, as the characters from 256 on."""
    others = [b for b in range(256) if b not in _BYTE_CHARS]
    return {chr(c): b for c, b in [*zip(_BYTE_CHARS, _BYTE_CHARS), *((256 + k, b) for k, b in enumerate(others))]}


def last_of_group(left_ends: np.ndarray, right_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two gapless rows of tokens over the same bytes, given by where they end, the right-hand token that ends its group."""
    count = len(left_ends)
    over_left = np.searchsorted(right_ends, left_ends) + count
    over_right = np.searchsorted(left_ends, right_ends)
    own = np.arange(count, count + len(right_ends))
    target = np.concatenate([over_left, np.where(left_ends[over_right] > right_ends, over_right, own)]) if count else own
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target[:count] - count, target[count:] - count
        target = further


class Aligner:
    """Aligned tokens of parts of texts, by a byte-level and a sentence-piece tokenizer."""

    def __init__(self, definition: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._left = Tokenizer.from_str(definition)
        self._left.encode_special_tokens = True
        self._right = SentencePieceProcessor(model_proto=pieces)
        code = _byte_of_char()
        added = {i: t.content.encode() for i, t in self._left.get_added_tokens_decoder().items()}
        self._left_bytes = [added[i] if i in added else bytes(code[c] for c in self._left.id_to_token(i)) for i in range(self._left.get_vocab_size())]
        sp = self._right
        self._right_bytes = [bytes([int(sp.id_to_piece(i)[3:-1], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
                             for i in range(sp.get_piece_size())]
        self._left_sizes, self._right_sizes = (np.array([len(b) for b in t]) for t in (self._left_bytes, self._right_bytes))
        self._lone = [sp.piece_to_id("▁")]
        # Every id as it is written before each kind of mark.
        self._written = [f"{i}{mark}" for i in range(max(len(self._left_bytes), len(self._right_bytes))) for mark in ",|;\n"]
        self._known = Remembered(self._align, REMEMBERED)

    def _right_ids(self, parts: list[str]) -> list[list[int]]:
        """The tokenizer puts a space before each text: it stands for the part's own, or is dropped before a newline."""
        encoded = self._right.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
        # An own space without anything after it is a text that the tokenizer leaves empty.
        return [ids or self._lone if p[0] == " " else ids[1:] for p, ids in zip(parts, encoded)]

    def _align(self, parts: list[str]) -> Iterator[tuple | None]:
        """``(groups, links, left tokens, right tokens)`` of each part, or None where the tokens don't give its bytes."""
        if not parts:
            return
        left = [e.ids for e in self._left.encode_batch_fast(parts, add_special_tokens=False)]
        right = self._right_ids(parts)
        whole = [b"".join(map(self._left_bytes.__getitem__, a)) == p.encode() == b"".join(map(self._right_bytes.__getitem__, b))
                 for p, a, b in zip(parts, left, right)]
        left, right = ([ids for ids, ok in zip(side, whole) if ok] for side in (left, right))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (left, right))
        a_ends, b_ends = np.cumsum(self._left_sizes[a]), np.cumsum(self._right_sizes[b])
        a_last, b_last = last_of_group(a_ends, b_ends)
        lasts = np.flatnonzero(b_last == np.arange(len(b)))
        links = (a[np.searchsorted(a_ends, b_ends[lasts])] * len(self._right_bytes) + b[lasts]).astype("<i4")
        # Tokens in the order of groups, left before right, each followed by what separates it from the next.
        key = np.concatenate([2 * a_last, 2 * b_last + 1])
        order = np.argsort(key, kind="stable")
        key, ids = key[order], np.concatenate([a, b])[order]
        step = np.diff(key, append=-1)
        marks = np.where(step == 0, 0, np.where(key % 2 == 0, 1, 2))
        b_counts = np.fromiter(map(len, right), np.int64, len(right))
        marks[np.searchsorted(key, 2 * (np.cumsum(b_counts) - 1) + 1, "right") - 1] = 3
        texts = "".join(map(self._written.__getitem__, (ids * 4 + marks).tolist())).split("\n")
        bounds = np.searchsorted(lasts, np.cumsum(b_counts)).tolist()
        results, begin = [], 0
        for text, end, x, y in zip(texts, bounds, left, right):
            results.append((text, links[begin:end].tobytes(), len(x), len(y)))
            begin = end
        aligned = iter(results)
        yield from (next(aligned) if ok else None for ok in whole)

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, bytes, int, int]]:
        """Groups, links and numbers of tokens of whole texts."""
        parts = [parts_of(" " + t) if t else [] for t in texts]
        known = self._known.of(set().union(*parts))
        for own in parts:
            found = list(map(known.__getitem__, own))
            if not found or None in found:
                yield "", b"", 0, 0
            else:
                groups, links, left, right = zip(*found)
                yield ";".join(groups), b"".join(links), sum(left), sum(right)


@lru_cache(maxsize=1)
def aligner(definition: str, pieces: bytes) -> Aligner:
    """The aligner of two tokenizers, built once in each Python worker."""
    return Aligner(definition, pieces)


def _align_batches(batches: Iterable[pa.RecordBatch], definition: str, pieces: bytes) -> Iterator[pa.RecordBatch]:
    both = aligner(definition, pieces)
    for batch in text_slices(batches, 1, SLICE):
        groups, links, left, right = zip(*both.align(batch.column(1).to_pylist()))
        ends = pa.array(np.cumsum([0, *(len(x) // 4 for x in links)]), pa.int32())
        values = pa.array(np.frombuffer(b"".join(links), "<i4"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(left, pa.int64()), pa.array(right, pa.int64()), pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, values)],
            ["doc_id", "n_a", "n_b", "groups", "links"])


def aligned_tokens(docs: DataFrame, left_file: str | None = None, right_file: str | None = None) -> DataFrame:
    """``(doc_id, n_a, n_b, groups, links)``, one row for each row of ``docs`` (``doc_id`` long, ``text``).

    ``left_file`` is a byte-level tokenizer (JSON) that reads a space and the text, ``right_file`` a
    sentence-piece model that adds this space itself. ``groups`` writes ids as ``a1,a2|b1;a3|b2,b3``. ``links`` has a
    number for each left and right token that end together: left id times size of the right vocabulary plus right id.
    Texts that are null or empty, or that the tokens of a side don't give again, have no tokens. Rows that
    repeat an id, or have none, keep their own results. Other columns are not read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(left_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(right_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(lambda b: _align_batches(b, definition, pieces), "doc_id long, n_a long, n_b long, groups string, links array<int>")


def _sum_links(batches: Iterable[pa.RecordBatch], pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(k, SLICE) for b in batches for k in range(0, b.num_rows, SLICE)):
        links = batch.column(batch.schema.get_field_index("links"))
        sizes = links.value_lengths().to_numpy(zero_copy_only=False)
        at = np.searchsorted(pairs, links.flatten().to_numpy())
        row = np.repeat(np.arange(len(sizes)), sizes)
        n_best = np.bincount(row, best[at], len(sizes)).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(counts[at])])
        ends = np.cumsum(sizes)
        kept = [c for name, c in zip(batch.schema.names, batch.columns) if name != "links"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sizes, pa.int64()), pa.array(n_best), pa.array(before[ends] - before[ends - sizes])],
                                         [*(n for n in batch.schema.names if n != "links"), "n_links", "n_best", "count_sum"])


def link_statistics(aligned: DataFrame, right_size: int) -> DataFrame:
    """``aligned`` with, instead of ``links``, their number, how many are the most frequent of their right id, and the sum of their counts.

    ``right_size`` is the size of the right vocabulary. ``aligned`` should be stored, since it is read twice.
    """
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count()
    most = F.max("count").over(Window.partitionBy(F.col("pair") % right_size))
    table = counts.select("pair", "count", (F.col("count") == most).alias("best")).toArrow().sort_by("pair")
    pairs, n, best = (table[c].to_numpy() for c in ("pair", "count", "best"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(lambda b: _sum_links(b, pairs, n, best), f"{schema}, n_links long, n_best long, count_sum long")


def aligned_tokens_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the groups."""
    from sentencepiece import SentencePieceProcessor

    size = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).get_piece_size()
    aligned = aligned_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = materialize(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"))
    return (link_statistics(stored, size)
            .select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"))
