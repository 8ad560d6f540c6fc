"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table. Each paragraph digest is added to three cells, and a
cell keeps the count, the sum of digests and the sum of their check values. Subtracting two
tables leaves the paragraphs that only one version has. A cell with a single one reveals it;
taking it out of its other cells reveals more, until the table is empty. If it does not empty,
both tables are built again four times as large.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import mixed

CELLS = 12  # of a stored fingerprint; a multiple of 3
SLICE = 512  # documents compared at once
_CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
# A paragraph ends at a line or sentence end, or after 120 characters.
_PARAGRAPH = re.compile(r"[^\n.!?]{1,120}[\n.!?]*|[\n.!?]+")
_RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def paragraph_digests(text: str) -> np.ndarray:
    """Distinct 64-bit digests of the paragraphs of ``text``."""
    return np.array([xxhash.xxh3_64_intdigest(p) for p in set(_PARAGRAPH.findall(text))], np.uint64)


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return owners, np.concatenate(sets) if sets else np.zeros(0, np.uint64)


def _places(digests: np.ndarray, begin: np.ndarray, third: np.ndarray) -> np.ndarray:
    """The three cells of each digest in the table that begins at ``begin``."""
    turned = [mixed(digests + np.uint64(k)) % third.astype(np.uint64) for k in range(3)]
    return np.stack([begin + k * third + t.astype(np.int64) for k, t in enumerate(turned)])


def _check(digests: np.ndarray) -> np.ndarray:
    return mixed(digests ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)


class Tables:
    """Lookup tables of many documents side by side, ``sizes`` cells each."""

    def __init__(self, sizes: np.ndarray):
        self.third, self.begin = sizes // 3, np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.count = np.zeros(len(self.owner), np.int64)
        self.digest = np.zeros(len(self.owner), np.uint64)
        self.check = np.zeros(len(self.owner), np.uint64)

    def add(self, owners: np.ndarray, digests: np.ndarray, signs: np.ndarray | int) -> np.ndarray:
        """Add digests (or take them out, where the sign is -1); the cells they touch."""
        places = _places(digests, self.begin[owners], self.third[owners])
        signs = np.broadcast_to(np.asarray(signs, np.int64), digests.shape)
        turn = signs.view(np.uint64)
        for cells in places:
            np.add.at(self.count, cells, signs)
            np.add.at(self.digest, cells, digests * turn)
            np.add.at(self.check, cells, _check(digests) * turn)
        return places

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of digests recovered for each document, and whether its table is empty now."""
        found = np.zeros(len(self.begin), np.int64)
        cells = np.flatnonzero(self.count)
        while len(cells):
            sign = self.count[cells]
            digests = self.digest[cells] * sign.view(np.uint64)
            single = (np.abs(sign) == 1) & (self.check[cells] * sign.view(np.uint64) == _check(digests))
            owners, digests, sign = self.owner[cells][single], digests[single], sign[single]
            # Up to three cells may reveal the same digest; it counts once.
            _, once = np.unique(digests ^ mixed(owners.astype(np.uint64)), return_index=True)
            if not len(once):
                break
            found += np.bincount(owners[once], minlength=len(found))
            touched = np.zeros(len(self.count), bool)
            touched[self.add(owners[once], digests[once], -sign[once])] = True
            cells = np.flatnonzero(touched)
        left = (self.count != 0) | (self.digest != 0)
        return found, np.bincount(self.owner, left, minlength=len(found)) == 0


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared paragraphs over all paragraphs of each pair, from the difference of their tables."""
    out = np.ones(len(left))
    open_, size = np.arange(len(left)), CELLS
    while len(open_):
        tables = Tables(np.full(len(open_), size))
        tables.add(*_flat([left[k] for k in open_]), 1)
        tables.add(*_flat([right[k] for k in open_]), -1)
        differing, done = tables.peel()
        total = np.array([len(left[k]) + len(right[k]) for k in open_])
        alike = (total - differing) / np.maximum(total + differing, 1)
        out[open_[done]] = np.where(total == 0, 1.0, alike)[done]
        open_, size = open_[~done], size * 4
    return out


def fingerprints(sets: list[np.ndarray]) -> list[str]:
    """The stored form: the cells of a table of ``CELLS`` cells, in base 64."""
    tables = Tables(np.full(len(sets), CELLS))
    tables.add(*_flat(sets), 1)
    cells = np.zeros(len(tables.count), _CELL)
    cells["count"], cells["digest"], cells["check"] = tables.count, tables.digest, tables.check & np.uint64(0xFFFFFFFF)
    data, size = cells.tobytes(), CELLS * _CELL.itemsize
    return [base64.b64encode(data[k * size:(k + 1) * size]).decode() for k in range(len(sets))]


def _rows(texts: list[str], following: list[str]) -> list[pa.Array]:
    """The result's columns for documents and the documents that follow them."""
    edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, following)]
    sets, edited_sets = [paragraph_digests(t) for t in texts], [paragraph_digests(t) for t in edited]
    next_sets = [sets[k + 1] if k + 1 < len(texts) and texts[k + 1] is n else paragraph_digests(n) for k, n in enumerate(following)]
    return [pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(fingerprints(sets), pa.string()), pa.array(fingerprints(edited_sets), pa.string()),
            pa.array(likeness(sets, edited_sets)), pa.array(likeness(sets, next_sets))]


_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_EDGE = "part long, first_text string, last_text string"


def _in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of all sorted rows but the last, whose successor is in a later task; it comes as an edge."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(n, pa.string()) for n in _NAMES[2:5]],
                        ("near_edited", pa.float64()), ("near_next", pa.float64()),
                        ("part", pa.int64()), ("first_text", pa.string()), ("last_text", pa.string())])
    first, ids, texts = None, [], []
    for batch in batches:
        for begin in range(0, batch.num_rows, SLICE):
            part = batch.slice(begin, SLICE)
            ids += part.column(0).to_pylist()
            texts += [t or "" for t in part.column(1).to_pylist()]
            first = texts[0] if first is None else first
            if len(texts) > 1:
                columns = _rows(texts[:-1], texts[1:])
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], pa.int64()), *columns, *[pa.nulls(len(ids) - 1, f.type) for f in list(schema)[7:]]], schema=schema)
            ids, texts = ids[-1:], texts[-1:]
    if ids:
        row = dict.fromkeys(schema.names) | {"doc_id": ids[0], "part": TaskContext.get().partitionId(), "first_text": first, "last_text": texts[0]}
        yield pa.RecordBatch.from_pylist([row], schema=schema)


def _edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), *_rows(batch.column(1).to_pylist(), batch.column(2).to_pylist())], _NAMES)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (``doc_id`` long, ``text``) and of an edited version of each.

    The edited text ends, for the last quarter of its characters, in the beginning of the next document by id; after the
    last comes the first. ``near_edited`` and ``near_next`` are the shares of paragraphs that
    the document has in common with its edited version and with the next document. Null counts
    as empty; two empty texts are alike. Rows without an id come first, repeated ids in the order
    of their texts, one result for each row. Other columns are not read.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    rows = materialize(ordered.mapInArrow(_in_order, f"doc_id long, {_RESULT}, {_EDGE}"))
    order = Window.orderBy("part")  # a row for each partition of the sorted table
    following = F.coalesce(F.lead("first_text").over(order), F.first("first_text").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    edges = rows.where("part is not null").select("doc_id", "last_text", following.alias("next_text"))
    return (rows.where("part is null").select(*_NAMES)
            .unionByName(edges.mapInArrow(_edges, f"doc_id long, {_RESULT}")))


def fingerprinted_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited version."""
    return fingerprinted(spark.read.parquet(f"{source_dir}/documents.parquet"))
