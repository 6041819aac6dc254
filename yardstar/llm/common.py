"""Shared helpers: written intermediate tables, files on shared storage, and
hashing of words straight from Arrow text buffers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from yardstar import store

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, under the cluster's shared checkpoint folder."""
    base = store.ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir"))
    return store.claim(f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}")


# Tables that the running step has written on its way, if they are to be removed.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def written(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and read it back: later steps restart
    from the files when an executor is lost. :func:`written_alone` removes the
    table with others of its step unless it is ``lasting``."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    if not lasting and _PASSING.get() is not None:
        _PASSING.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_alone(step: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``step`` returns, then remove the tables that it wrote on its way.
    Within another such step, what it returns is a table on the way of that one."""
    before = _PASSING.set([])
    try:
        result, passed = step(), _PASSING.get()
    finally:
        _PASSING.reset(before)
    result = written(result, name)
    for path in passed:
        store.remove(result.sparkSession, path)
    return result


def open_storage(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder, as seen from any executor."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    return pafs.FileSystem.from_uri(uri)


_KEPT: dict[tuple, object] = {}


def kept(make: Callable, *args):
    """``make(*args)`` of this process, kept from task to task. Only one such object is held
    at a time, and none while texts are scanned for other ends (see ``text_blocks``), since a
    tokenizer's remembered words take much of a worker's memory."""
    if (make, args) not in _KEPT:
        _KEPT.clear()
        _KEPT[make, args] = make(*args)
    return _KEPT[make, args]


def byte_set(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows holding about ``block_bytes`` (a
    longer text forms its own run). Yields first row, end row, the UTF-8 bytes
    and the row offsets within them. Null counts as empty."""
    _KEPT.clear()
    if not len(column):
        return
    wide = pa.large_binary()
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(wide)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class RollingHash:
    """Hashes of arbitrary byte ranges of a buffer from one prefix sum.

    A range's hash is the sum of per-byte random codes times powers of an odd
    multiplier, modulo 2**64, then mixed. Upper-case A-Z hash like a-z when
    ``fold`` is set."""

    MULTIPLIER = 0x9E3779B97F4A7C15
    _powers = np.empty(0, np.uint64)
    _inverses = np.empty(0, np.uint64)

    def __init__(self, seed: int, fold: bool):
        self.codes = np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)
        if fold:
            self.codes[65:91] = self.codes[97:123]

    @classmethod
    def _tables(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the multiplier and of its inverse. Those for one block are kept, longer
        ones are made anew for each long text."""
        if n <= len(cls._powers):
            return cls._powers, cls._inverses
        tables = []
        for factor in (cls.MULTIPLIER, pow(cls.MULTIPLIER, -1, 2**64)):
            values = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
            values[0] = 1
            tables.append(np.multiply.accumulate(values, out=values))
        if n <= BLOCK_BYTES + 1:
            cls._powers, cls._inverses = tables
        return tuple(tables)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        powers, _ = self._tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * powers[:len(data)], out=sums[1:])
        return sums

    def ranges(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, inverses = self._tables(len(prefix))
        return mix64((prefix[ends] - prefix[starts]) * inverses[starts]
                     + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``members`` bytes that stay within one row: starts,
    ends, and for each row the index of its first word (with a final total)."""
    inside = members[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finish = inside.copy()
    finish[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    finish[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finish) + 1, np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive word hashes, ignoring row borders."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    size = len(words) - n + 1
    out = words[:size].copy()
    for i in range(1, n):
        out *= np.uint64(0xC2B2AE3D27D4EB4F)
        out += words[i:i + size]
    return mix64(out)
