"""Token ids of documents in binary files that allow reading single documents.

A file holds one independent zstandard frame for each document (its ids as little-endian unsigned
32-bit integers), then a seek table, then the table's length and a magic number. The seek table has, for
each frame in order, the document's id, the frame's size, the number of token ids and their
CRC-32. A reader takes the table from the end of the file, fetches only the frames it wants and
checks each against its checksum.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, materialize
from .batches import batches_of
from .pretokens import Remembered

MAGIC = b"TOKFRAME"
SEEK_ENTRY = np.dtype([("doc_id", "<i8"), ("known", "<u4"), ("size", "<u4"), ("tokens", "<u4"), ("crc32", "<u4")])
SLICE = 1024  # documents encoded at once
REMEMBERED = 350_000  # words, and words without marks, whose ids a Python worker keeps, times two at most; about 150 MB
# Python splits words at these four characters; tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def _stem(word: str) -> str:
    """A word of Latin letters without the marks after it, in lower case if it is ASCII; other words unchanged."""
    stem = word.rstrip(_MARKS)
    if stem.isascii():
        return stem.lower() if stem.isalpha() else word
    # The letter excepted gets a combining mark in lower case, which would join the marks after it.
    return stem if stem.isalpha() and max(stem) < "\u0250" and "\u0130" not in stem else word


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that drops white space and never merges across it.

    Such a tokenizer gives a text the ids of its words, one after the other, so the ids of
    frequent words are looked up instead of computed again. If it also ignores case and separates marks from letters,
    a new word such as "Word," takes the ids of "word" and ",".
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self.size = self._tokenizer.get_vocab_size()
        self._known = Remembered(self._learn, REMEMBERED)
        self._stems = Remembered(self._encode_words, REMEMBERED)
        whole, word, mark = self._encode_words(["Éa,", "éa", ","])
        self._cuts = whole == word + mark

    def _learn(self, new: list[str]) -> list[bytes]:
        stems = [_stem(word) if self._cuts else word for word in new]
        marks = [word[len(stem):] for word, stem in zip(new, stems)]
        ids = self._stems.of({*stems, *marks})
        return [ids[stem] + ids[mark] for stem, mark in zip(stems, marks)]

    def _encode_words(self, new: list[str]) -> list[bytes]:
        """Encode words as one text, which costs less than a call each, and cut its ids at the spaces."""
        found = []
        for words in (new[k:k + 5000] for k in range(0, len(new), 5000)):
            encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
            places = np.fromiter((begin for begin, _ in encoded.offsets), np.int64, len(encoded.ids))
            ends = np.searchsorted(places, np.cumsum([len(w) + 1 for w in words])) * 4
            ids, begin = np.array(encoded.ids, "<u4").tobytes(), 0
            for end in ends.tolist():
                found.append(ids[begin:end])
                begin = end
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [None if _SEPARATORS.search(text) else text.split() for text in texts]
        known = self._known.of(set().union(*filter(None, split)))
        return [np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if words is None
                else b"".join(map(known.__getitem__, words)) for text, words in zip(texts, split)]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a JSON definition, built once in each Python worker."""
    return WordTokenizer(definition)


def _write(batches: Iterable[pa.RecordBatch], folder: str, definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """One file for the task's rows, which arrive sorted. Each attempt has a file of its own."""
    task = TaskContext.get()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
    tokenizer, compressor = word_tokenizer(definition), zstandard.ZstdCompressor(level=1)
    end, table = np.array([end_id], "<u4").tobytes(), []
    with store.open_output_stream(f"{root}/{name}") as out:
        for batch in (b.slice(k, SLICE) for b in batches for k in range(0, b.num_rows, SLICE)):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts)):
                ids += end
                frame = compressor.compress(ids)
                out.write(frame)
                table.append((doc_id or 0, doc_id is not None, len(frame), len(ids) // 4, zlib.crc32(ids)))
        out.write(np.array(table, SEEK_ENTRY).tobytes())
        out.write(len(table).to_bytes(8, "little") + MAGIC)
    yield pa.RecordBatch.from_arrays([pa.array([task.partitionId()]), pa.array([name])], ["part", "file"])


def read_seek_table(file) -> np.ndarray:
    """The seek table of an open file, as records of ``SEEK_ENTRY``."""
    size = file.size()
    file.seek(size - 16)
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or one that was not finished")
    count = int.from_bytes(tail[:8], "little")
    file.seek(size - 16 - count * SEEK_ENTRY.itemsize)
    return np.frombuffer(file.read(count * SEEK_ENTRY.itemsize), SEEK_ENTRY)


def read_documents(file, table: np.ndarray, wanted: Iterable[int]) -> Iterator[np.ndarray]:
    """Token ids of the documents at the positions ``wanted``; no other frame is read."""
    starts = np.cumsum(table["size"], dtype=np.int64) - table["size"]
    decompressor = zstandard.ZstdDecompressor()
    for k in wanted:
        file.seek(int(starts[k]))
        ids = decompressor.decompress(file.read(int(table["size"][k])))
        if zlib.crc32(ids) != table["crc32"][k] or len(ids) != 4 * table["tokens"][k]:
            raise ValueError(f"frame {k} is damaged")
        yield np.frombuffer(ids, "<u4")


def _totals(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        sums = []
        for name in batch.column(1).to_pylist():
            with store.open_input_file(f"{root}/{name}") as file:
                sums.append(int(read_seek_table(file)["tokens"].sum(dtype=np.int64)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], ["part", "file", "tokens"])


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with store.open_input_file(f"{root}/{name}") as file:
                table = read_seek_table(file)
                sums = [zlib.crc32(ids) for ids in read_documents(file, table, range(len(table)))]
            counts = table["tokens"].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["doc_id"].astype(np.int64), mask=table["known"] == 0), pa.array(start + np.cumsum(counts) - counts),
                 pa.array(counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id`` long, ``text``) in id order; ``(part, file)`` for each file.

    ``folder`` is a path or URI that driver and executors share. The tokenizer must drop white space.
    ``end_id`` follows each document; a null or empty text has only that. Rows without an id come
    first, repeated ids in the order of their texts. Other columns are not written. Files of
    failed attempts may remain in the folder; the result names the valid ones.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    with batches_of(docs.sparkSession, SLICE):
        return materialize(ordered.mapInArrow(lambda b: _write(b, folder, definition, end_id), "part long, file string"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in ``files``, read and checked.

    ``start`` counts the ids of all documents before it, over all files in order.
    """
    totals = materialize(files.mapInArrow(lambda b: _totals(b, folder), "part long, file string, tokens long"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row for each file
    placed = totals.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return (placed.repartition(max(1, files.count()), "file")
            .mapInArrow(lambda b: _read(b, folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files in a new folder of the shared scratch space and read them back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/tokens-{os.urandom(8).hex()}"
    return read_token_files(write_token_files(docs, folder, tokenizer_file, end_id), folder)


def tokenized_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of the token ids of every document, as read from the files."""
    return tokenized(spark.read.parquet(f"{source_dir}/documents.parquet"))
