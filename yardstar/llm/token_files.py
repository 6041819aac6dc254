"""Token-id files: ids packed in the fewest bits the vocabulary needs.

A file is a run of blocks of ``BLOCK_IDS`` ids (the last may be shorter), each
packed little-endian at a fixed width and padded to a whole byte, followed by
the byte offset of every block and a trailer (number of ids, blocks, width,
magic). Any range of ids is read from its blocks alone and unpacked by numpy.
"""

from __future__ import annotations

import io
import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from yardstar.llm.common import kept, open_storage, shared_folder, written

BLOCK_IDS = 1 << 16
MAGIC = b"TOKENIDS"
TRAILER = struct.Struct("<QQQ8s")
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
CACHED_CHUNKS = 800_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as consecutive ``width``-bit little-endian numbers."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes, n: int, width: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", n).astype(np.uint32)
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=n * width, bitorder="little")
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :width] = bits.reshape(n, width)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Appends ids to an open binary stream, one packed block at a time."""

    def __init__(self, stream, vocabulary: int):
        self.stream, self.width = stream, max(1, (vocabulary - 1).bit_length())
        self.pending, self.n_pending, self.n_ids, self.at, self.offsets = [], 0, 0, 0, []

    def append(self, ids: np.ndarray) -> None:
        self.pending.append(ids)
        self.n_pending += len(ids)
        self.n_ids += len(ids)
        if self.n_pending >= BLOCK_IDS:
            waiting = np.concatenate(self.pending)
            whole = len(waiting) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._block(waiting[i:i + BLOCK_IDS])
            self.pending, self.n_pending = [waiting[whole:]], len(waiting) - whole

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.width)
        self.offsets.append(self.at)
        self.at += len(data)
        self.stream.write(data)

    def close(self) -> None:
        if self.n_pending:
            self._block(np.concatenate(self.pending))
        self.stream.write(np.array(self.offsets, "<u8").tobytes())
        self.stream.write(TRAILER.pack(self.n_ids, len(self.offsets), self.width, MAGIC))
        self.stream.close()


class TokenReader:
    """Random access to the ids of a file opened for reading at any position."""

    def __init__(self, file):
        self.file = file
        size = file.size() if hasattr(file, "size") else file.seek(0, io.SEEK_END)
        self.n_ids, blocks, self.width, magic = TRAILER.unpack(self._bytes(size - TRAILER.size, size))
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        end = size - TRAILER.size - 8 * blocks
        self.offsets = np.frombuffer(self._bytes(end, end + 8 * blocks), "<u8").astype(np.int64)
        self.offsets = np.append(self.offsets, end)

    def _bytes(self, start: int, end: int) -> bytes:
        self.file.seek(start)
        return self.file.read(end - start)

    def read(self, start: int, n: int) -> np.ndarray:
        """Ids ``start`` to ``start + n``, reading only the blocks that hold them."""
        if not n:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (start + n - 1) // BLOCK_IDS
        base = self.offsets[first]
        data = self._bytes(int(base), int(self.offsets[last + 1]))
        parts = [unpack(data[self.offsets[b] - base:self.offsets[b + 1] - base],
                        min(BLOCK_IDS, self.n_ids - b * BLOCK_IDS), self.width)
                 for b in range(first, last + 1)]
        return np.concatenate(parts)[start - first * BLOCK_IDS:][:n]


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering frequent words.

    Byte-level BPE never merges across the space before a word, so such texts are
    cut there and each distinct piece is encoded once. Texts that hold an added
    token, and tokenizers of other kinds, are encoded whole."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        spec = json.loads(self.tokenizer.to_str())
        kind = spec.get("pre_tokenizer") or {}
        self.by_piece = (kind.get("type") == "ByteLevel" and kind.get("use_regex")
                         and not kind.get("add_prefix_space") and not spec.get("normalizer")
                         and not spec.get("truncation") and not spec.get("padding"))
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, cache: dict, pieces: list[str], before: str) -> None:
        if len(cache) > CACHED_CHUNKS:
            cache.clear()
        new = list(set(pieces).difference(cache))
        cache.update(zip(new, self._encode([before + p for p in new])))
        for piece in new:
            if not piece or piece[0].isspace():
                cache[piece] = None  # white space joins the space before it: no cut here

    def _join(self, pieces: list[str]) -> bytes:
        head, rest = pieces[0], pieces[1:]
        if head not in self.first:
            self._learn(self.first, [head], "")
            self.first[head] = self.first[head] or self._encode([head])[0]
        try:
            return self.first[head] + b"".join(map(self.later.__getitem__, rest))
        except KeyError:
            self._learn(self.later, rest, " ")
            return self.first[head] + b"".join(map(self.later.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without special tokens."""
        if not self.by_piece or any(a in text for a in self.added):
            ids = self._encode([text])[0]
        else:
            try:
                ids = self._join(text.split(" "))
            except TypeError:
                ids = self._join(re.split(r" (?=[^\W\d_])", text))
        return np.frombuffer(ids, "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str,
                      end_id: int | None = END_ID) -> DataFrame:
    """Encode every text and write the ids to files in ascending doc_id order.

    Returns the index, itself written to shared storage: shard, file, doc_id,
    first (position in its file) and n_tokens (with the end id, if any). Null and
    empty texts hold the end id alone; null doc_ids come first; rows that share a
    doc_id are ordered by text. An empty table writes no file. A repeated task
    writes a new file, and the index names only files of tasks that succeeded."""
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))

    def write(batches):
        encoder, writer, name, shard = None, None, None, TaskContext.get().partitionId()
        tail = np.array([] if end_id is None else [end_id], np.uint32)
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                encoder = kept(TextEncoder, tokenizer_path)
                storage, path = open_storage(folder)
                storage.create_dir(path, recursive=True)
                name = f"{shard:06d}-{uuid.uuid4().hex}.tokens"
                writer = TokenWriter(storage.open_output_stream(f"{path}/{name}"), encoder.vocabulary)
            firsts, counts = [], []
            for text in batch.column("text"):
                firsts.append(writer.n_ids)
                writer.append(np.concatenate([encoder.encode(text.as_py() or ""), tail]))
                counts.append(writer.n_ids - firsts[-1])
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * n, pa.int32()), pa.array([name] * n, pa.string()),
                 batch.column("doc_id"), pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())],
                ["shard", "file", "doc_id", "first", "n_tokens"])
        if writer is not None:
            writer.close()

    return written(ordered.mapInArrow(
        write, "shard int, file string, doc_id long, first long, n_tokens long"), "token-index", lasting=True)


def _ranges(firsts: list[int], counts: list[int]) -> Iterable[tuple[int, int]]:
    """Runs of adjacent documents that together hold a few blocks."""
    start = 0
    for i in range(1, len(firsts) + 1):
        if (i == len(firsts) or firsts[i] != firsts[i - 1] + counts[i - 1]
                or firsts[i] - firsts[start] >= 16 * BLOCK_IDS):
            yield start, i
            start = i


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read back the documents that ``index`` lists. Returns doc_id, start (ids
    before it in all files), n_tokens and ids_crc32 (of little-endian 32-bit ids)."""
    files = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = files.select(F.col("file").alias("of"), F.coalesce(before, F.lit(0)).alias("base"))

    def read(batches):
        name, reader = None, None
        for batch in batches:
            names = batch.column("file").to_pylist()
            firsts, counts = batch.column("first").to_pylist(), batch.column("n_tokens").to_pylist()
            sums, at = [], 0
            while at < len(names):
                end = at
                while end < len(names) and names[end] == names[at]:
                    end += 1
                if names[at] != name:
                    storage, path = open_storage(folder)
                    name = names[at]
                    reader = TokenReader(storage.open_input_file(f"{path}/{name}"))
                for a, b in _ranges(firsts[at:end], counts[at:end]):
                    low = firsts[at + a]
                    ids = reader.read(low, firsts[at + b - 1] + counts[at + b - 1] - low)
                    sums += [zlib.crc32(ids[firsts[i] - low:firsts[i] - low + counts[i]].astype("<u4"))
                             for i in range(at + a, at + b)]
                at = end
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), batch.column("first"),
                 batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["file", "doc_id", "first", "n_tokens", "ids_crc32"])

    read_back = (index.select("file", "doc_id", "first", "n_tokens")
                 .repartition("file").sortWithinPartitions("file", "first")
                 .mapInArrow(read, "file string, doc_id long, first long, n_tokens long, ids_crc32 long"))
    return (read_back.join(bases, F.col("file") == F.col("of"))
            .select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))


def encode_and_verify(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token files of ``docs`` and describe them as read back."""
    folder = shared_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_path), folder)


def token_files_report(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to token-id files; one row per document read back."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return encode_and_verify(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
