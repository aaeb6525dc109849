"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from menucast.sources.store import open_folder as open_folder

BATCH_CHARS = 4_000_000
T = TypeVar("T")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None, file_name: str) -> str:
    """Path of a vocabulary file; the folder defaults to the one in TOKENIZER_DIR.

    Called inside tasks, so that each machine uses its own copy.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def per_worker(make: Callable[[str], T], path: str) -> T:
    """``make(path)``, made once in each Python worker.

    Spark runs many tasks in one worker but unpickles this package for each of
    them, so objects that should outlive a task are kept in a module of their own.
    """
    kept = sys.modules.setdefault("menucast_worker", types.ModuleType("menucast_worker")).__dict__
    key = f"{make.__name__}:{path}"
    if key not in kept:
        kept[key] = make(path)
    return kept[key]


def free_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = BATCH_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    Bounds the memory of whatever is computed per slice; a single longer text
    makes a slice of its own. Null texts are given as ''.
    """
    texts = batch.column(column)
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0))
    group = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
        rows = batch.slice(start, end - start)
        yield rows, [t or "" for t in rows.column(column).to_pylist()]


def list_array(buffers: list[bytes], dtype: np.dtype, kind: pa.DataType) -> pa.ListArray:
    """A list column from one buffer of fixed-width values per row."""
    width = np.dtype(dtype).itemsize
    offsets = np.zeros(len(buffers) + 1, np.int32)
    np.cumsum([len(b) // width for b in buffers], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(buffers), dtype), kind))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal ``key`` from batches whose rows are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = np.asarray(batch.column(key))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


class Minima:
    """Finds, for many places at once, the next value below a bound. Each level holds the least of pairs of the one before."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = [values]
        while len(self.levels[-1]) > 1:
            level = self.levels[-1]
            if len(level) % 2:
                level = self.levels[-1] = np.append(level, np.iinfo(level.dtype).max)
            self.levels.append(np.minimum(level[::2], level[1::2]))

    def next_below(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first index from each ``start`` on whose value is below its ``bound``; the array's length if there is none."""
        out = np.full(len(start), self.size, np.int64)
        rows, at = np.arange(len(start)), start.astype(np.int64)
        found = []
        for height, level in enumerate(self.levels):
            inside = at < len(level)
            rows, at = rows[inside], at[inside]
            # A left one of two is looked at together with its neighbour, one level up.
            check = (at & 1 == 1) | (len(level) == 1)
            hit = check & (level[at] < bound[rows])
            found.append((height, rows[hit], at[hit]))
            at = (at + check)[~hit] >> 1
            rows = rows[~hit]
        rows, at = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for height, more, places in reversed(found):
            rows, at = np.concatenate([rows, more]), np.concatenate([at, places])
            if height:
                at = 2 * at
                at += self.levels[height - 1][at] >= bound[rows]
        out[rows] = at
        return out
