"""Numbers of tokens by a byte-level tokenizer, without encoding whole texts.

Texts are cut into parts that the tokenizer encodes independently (``pretokens``). Each distinct part
of the corpus is encoded once, and a document's number of tokens is the sum over its parts of
frequency times pieces. The most frequent parts go to every task; the others meet their pieces in a join, where none
has many rows.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .batches import text_slices
from .pretokens import parts_of

FREQUENT = 250_000  # parts whose pieces every task holds, at most
HELD = 200_000  # distinct parts counted in a task before they are passed on
SLICE = 1024  # documents handled at once, at most


@lru_cache(maxsize=2)
def byte_level_tokenizer(definition: str):
    """The tokenizer of a JSON definition, built once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _count_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in text_slices(batches, 0, SLICE):
        for text in batch.column(0).to_pylist():
            counts.update(parts_of(text or ""))
        if len(counts) > HELD:
            yield _counted(counts)
            counts.clear()
    yield _counted(counts)


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["part", "n"])


def _encode(batches: Iterable[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    tokenizer = byte_level_tokenizer(definition)
    for batch in batches:
        encoded = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(e) for e in encoded], pa.int64())], ["part", "n", "pieces"])


def _sum_pieces(batches: Iterable[pa.RecordBatch], parts: pa.Array, pieces: pa.Array) -> Iterator[pa.RecordBatch]:
    """Each document's tokens from frequent parts, and the frequencies of its other parts."""
    frequent = dict(zip(parts.to_pylist(), pieces.to_pylist()))
    for batch in text_slices(batches, 1, SLICE):
        sizes, sums, ends, others, times = [], [], [0], [], []
        for text in batch.column(1).to_pylist():
            total = 0
            for part, n in Counter(parts_of(text or "")).items():
                known = frequent.get(part)
                if known is None:
                    others.append(part)
                    times.append(n)
                else:
                    total += known * n
            sizes.append(len((text or "").encode()))
            sums.append(total)
            ends.append(len(others))
        rest = pa.StructArray.from_arrays([pa.array(others, pa.string()), pa.array(times, pa.int64())], ["other", "times"])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                                          pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)], ["doc_id", "n_bytes", "tokens", "others"])


def counted_parts(texts: DataFrame, definition: str) -> DataFrame:
    """``(part, n, pieces)`` for each distinct part of ``texts``: how often it stands there and its number of tokens."""
    counts = texts.mapInArrow(_count_parts, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return materialize(counts.mapInArrow(lambda b: _encode(b, definition), "part string, n long, pieces long"))


def _least_frequency(parts: DataFrame) -> int:
    """The smallest power of two that at most ``FREQUENT`` parts reach in frequency."""
    sizes = dict(parts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect())  # a row for each bit length
    total, bits = 0, 64
    while bits > 1 and total + sizes.get(bits - 1, 0) <= FREQUENT:
        bits -= 1
        total += sizes.get(bits, 0)
    return 1 << (bits - 1)


def token_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``, one row for each row of ``docs`` (``doc_id`` long, ``text``).

    ``n_tokens`` is what the byte-level tokenizer of ``tokenizer_file`` (JSON) gives for the whole text without
    begin or end; strings of its special tokens count as those tokens. Null and empty texts have no bytes and
    no tokens. Rows that repeat an id, or have none, keep their own counts. Other columns are not read.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = counted_parts(source.select("text"), definition)
    least = _least_frequency(parts)
    frequent = parts.where(F.col("n") >= least).select("part", "pieces").toArrow()
    names, pieces = frequent["part"].combine_chunks(), frequent["pieces"].combine_chunks()
    summed = materialize(source.mapInArrow(lambda b: _sum_pieces(b, names, pieces),
                                           "doc_id long, n_bytes long, tokens long, others array<struct<other string, times long>>")
                         .withColumn("row", F.monotonically_increasing_id()))
    rest = (summed.select("row", F.inline("others")).join(parts.where(F.col("n") < least), F.col("other") == F.col("part"))
            .groupBy(F.col("row").alias("_row")).agg(F.sum(F.col("times") * F.col("pieces")).alias("_tokens")))
    return (summed.drop("others").join(rest, F.col("row") == F.col("_row"), "left")
            .select("doc_id", "n_bytes", (F.col("tokens") + F.coalesce("_tokens", F.lit(0))).alias("n_tokens")))


def token_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
