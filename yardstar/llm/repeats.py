"""Bloom filters of the hashes that occur in a corpus once, or at least twice.

A filter is cut into segments by the leading bits of a hash. Tasks send each segment
the short codes of their distinct hashes, where they are marked in a filter of once-seen
and one of twice-seen hashes. The one asked for becomes files that each executor fetches
once and all its processes map into memory, so that it can grow with the corpus. There are
no false negatives; other rows that pass are sorted out by the exact step that follows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from yardstar.llm.common import open_storage, shared_folder

BITS_PER_KEY = 16
MACHINE_BYTES = 4 << 30
SEGMENT_BITS = 19
SEGMENT_BYTES = (1 << SEGMENT_BITS) // 8
FILE_SEGMENTS = 64
BUFFERED = 2_000_000


def segment_count(keys: int, machine_bytes: int = MACHINE_BYTES) -> int:
    """Segments of a filter for about ``keys`` distinct hashes, as far as they fit into
    ``machine_bytes``."""
    return max(1, min(math.ceil(keys * BITS_PER_KEY / 8), machine_bytes) // SEGMENT_BYTES)


def _segments(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _bits(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both places of each 32-bit code in its segment."""
    shift = np.uint32(32 - SEGMENT_BITS)
    return codes >> shift, (codes * np.uint32(0x9E3779B1)) >> shift


def _held(bitmap: np.ndarray, codes: np.ndarray, base: np.ndarray | int = 0) -> np.ndarray:
    found = np.ones(len(codes), bool)
    for at in _bits(codes):
        found &= (bitmap[base + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found


def _mark(bitmap: np.ndarray, codes: np.ndarray) -> None:
    for at in _bits(codes):
        np.bitwise_or.at(bitmap, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


class SeenHashes:
    """A finished filter, usable in any task of the session."""

    def __init__(self, segments: int, files: dict[int, str]):
        self.segments, self.files, self._open = segments, files, {}

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _file(self, number: int) -> np.ndarray:
        if number not in self._open:
            self._open[number] = np.memmap(SparkFiles.get(self.files[number]), np.uint8, "r")
        return self._open[number]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes the filter may hold."""
        found = np.zeros(len(hashes), bool)
        segments = _segments(hashes, self.segments)
        numbers = segments // FILE_SEGMENTS
        order = np.argsort(numbers, kind="stable")
        cuts = np.flatnonzero(np.diff(numbers[order])) + 1
        for rows in np.split(order, cuts) if len(order) else []:
            if (number := int(numbers[rows[0]])) in self.files:
                found[rows] = _held(self._file(number), hashes[rows].astype(np.uint32),
                                    segments[rows] % FILE_SEGMENTS * SEGMENT_BYTES)
        return found


def seen_hashes(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                keys: int, twice: bool, machine_bytes: int = MACHINE_BYTES) -> SeenHashes:
    """Filter of the hashes that ``hashes_of`` yields for any document or, with
    ``twice``, for two or more. ``keys`` is about how many there are.

    ``hashes_of`` yields arrays that each hold a document's hashes once. Every machine
    needs room for two bytes per key, at most ``machine_bytes``; beyond that the filter
    fills up and lets more single hashes pass."""
    spark = rows.sparkSession
    n = segment_count(keys, machine_bytes)
    files = math.ceil(n / FILE_SEGMENTS)
    folder = shared_folder(spark, "seen-hashes")

    def codes(found):
        """One row per segment: its distinct codes, and those of them found again."""
        here, counts = np.unique(np.concatenate(found), return_counts=True)
        segments = _segments(here, n)
        held = np.unique(segments)
        low = here.astype(np.uint32).view(np.int32)
        lists = []
        for chosen in (np.ones(len(here), bool), counts > 1):
            ends = np.searchsorted(segments[chosen], held, side="right")
            lists.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(low[chosen])))
        return pa.RecordBatch.from_arrays([pa.array(held), *lists], ["segment", "once", "again"])

    def local(batches):
        waiting, size = [], 0
        for batch in batches:
            for found in hashes_of(batch):
                if len(found):
                    waiting.append(found)
                    size += len(found)
                if size >= BUFFERED:
                    yield codes(waiting)
                    waiting, size = [], 0
        if waiting:
            yield codes(waiting)

    def merged(batches):
        """Write the files whose segments come in order, each attempt under names of its own."""
        storage, path = open_storage(folder)
        storage.create_dir(path, recursive=True)
        number, whole, segment, once, again = None, None, None, None, None

        def close():
            name = f"seen-{uuid.uuid4().hex}"
            with storage.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(whole.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([name])], ["number", "name"])

        for batch in batches:
            segments = batch.column("segment").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(segments)) + 1, len(segments)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if high == low:
                    continue
                if segments[low] // FILE_SEGMENTS != number:
                    if number is not None:
                        yield close()
                    number = int(segments[low]) // FILE_SEGMENTS
                    whole = np.zeros(FILE_SEGMENTS * SEGMENT_BYTES, np.uint8)
                if segments[low] != segment:
                    segment = segments[low]
                    at = segment % FILE_SEGMENTS * SEGMENT_BYTES
                    result, other = whole[at:at + SEGMENT_BYTES], np.zeros(SEGMENT_BYTES, np.uint8)
                    once, again = (other, result) if twice else (result, other)
                part = batch.slice(low, high - low)
                side = lambda c: part.column(c).flatten().to_numpy().view(np.uint32)
                here, counts = np.unique(side("once"), return_counts=True)
                _mark(again, np.r_[here[(counts > 1) | _held(once, here)], side("again")])
                _mark(once, here)
        if number is not None:
            yield close()

    parts = (rows.mapInArrow(local, "segment long, once array<int>, again array<int>")
             .repartition(files, F.floor(F.col("segment") / FILE_SEGMENTS)).sortWithinPartitions("segment")
             .mapInArrow(merged, "number long, name string"))
    written = {row["number"]: row["name"] for row in parts.collect()}  # one row per 4 MB of filter
    for name in written.values():
        spark.sparkContext.addFile(f"{folder}/{name}")
    return SeenHashes(n, written)
