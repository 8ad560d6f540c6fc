"""Reading Arrow batches group by group inside ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ..session import setting


def batches_of(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Jobs that run inside hand ``rows`` rows at a time to Python, at most; executors hold less of wide rows."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def consecutive_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal ``key`` values, from input that is sorted by ``key``.

    Only one run is held at a time, so memory follows the largest run and not the partition.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for begin, end in zip(starts[:-1], starts[1:]):
            if held and keys[begin] != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(begin, end - begin))
            last = keys[begin]
    if held:
        yield pa.concat_tables(held)


def text_slices(batches: Iterable[pa.RecordBatch], column: int, rows: int, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows, cut earlier where the texts of ``column`` reach ``size`` bytes.

    A longer text has a slice almost to itself, so memory follows the longest text and not the number of long ones.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column).cast(pa.binary())), 0).to_numpy(zero_copy_only=False)
        reached = (np.cumsum(lengths + -(-size // rows)) - 1) // size
        starts = np.flatnonzero(np.diff(reached, prepend=-1)).tolist()
        for begin, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)
