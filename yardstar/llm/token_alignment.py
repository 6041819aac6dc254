"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Equal texts are brought together by a shuffle on the full text, so each distinct one is
tokenised and aligned once. Its token pairs count as often as it has copies, and its
measures are joined back to all of its documents.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window, functions as F

from yardstar.llm.common import kept, open_storage, shared_folder, written

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
_SPACE = "▁"
# A pair of token ids as one number: the id of tokenizer A times this, plus that of B.
PAIR = 1 << 31
CACHE_BYTES = 96 << 20
TEXTS = 500
# Pairs whose corpus counts a process holds at a time (about 20 bytes each).
SLICE_PAIRS = 4_000_000


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters themselves, the others from U+0100 on in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer (A) and a sentencepiece model (B).

    Neither joins a word to the space before it and what precedes that, so texts are cut
    there, and the alignment of each distinct word is remembered up to a number of bytes."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        model = sentencepiece_model_pb2.ModelProto()
        with open(b_path, "rb") as f:
            model.ParseFromString(f.read())
        spec = json.loads(self.a.to_str())
        kind, rules = spec.get("pre_tokenizer") or {}, model.normalizer_spec
        if (kind.get("type") != "ByteLevel" or not kind.get("use_regex") or kind.get("add_prefix_space")
                or spec.get("normalizer") or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or any(_SPACE in p.piece.lstrip(_SPACE) for p in model.pieces)):
            raise ValueError("one of these tokenizers rewrites texts or merges across words")
        rules.add_dummy_prefix = False  # texts are given with the space
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        byte_of = byte_level_characters()
        self.a_bytes = {i: bytes(map(byte_of.get, t)) for t, i in self.a.get_vocab(False).items()
                        if all(c in byte_of for c in t)}
        self.b_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.replace(_SPACE, " ").encode()
                        for p in model.pieces]
        self.words: dict[str, tuple | None] = {}
        self.held = 0

    def _align(self, text: str, a_ids: list[int], b_ids: list[int]) -> tuple | None:
        """Links as packed pairs, groups as text, and numbers of A tokens, B tokens and
        groups. None if the tokens of either do not spell the text."""
        data = text.encode()
        a_bytes, b_bytes = [self.a_bytes.get(i, b"") for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            return None
        links, groups, i, j, a_from, b_from = array("q"), [], 0, 0, 0, 0
        a_end, b_end = len(a_bytes[0]), len(b_bytes[0])
        while True:
            links.append(a_ids[i] * PAIR + b_ids[j])
            ahead = a_end - b_end
            if ahead <= 0:
                i += 1
            if ahead >= 0:
                j += 1
            if not ahead:
                groups.append(",".join(map(str, a_ids[a_from:i])) + "|" + ",".join(map(str, b_ids[b_from:j])))
                a_from, b_from = i, j
                if i == len(a_ids):
                    return links.tobytes(), ";".join(groups), len(a_ids), len(b_ids), len(groups)
            if ahead <= 0:
                a_end += len(a_bytes[i])
            if ahead >= 0:
                b_end += len(b_bytes[j])

    def _align_all(self, parts: list[str]) -> list[tuple | None]:
        encoded = self.a.encode_batch_fast(parts, add_special_tokens=False)
        return [self._align(p, a.ids, b) for p, a, b in zip(parts, encoded, self.b.encode(parts, num_threads=1))]

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the alignments of new words. One that is empty or starts with white
        space may merge with the space before it: no cut there."""
        words = set(words)
        if self.held > CACHE_BYTES:
            self.words.clear()
            self.held = 0
        new = words.difference(self.words)
        safe = [w for w in new if w and not w[0].isspace()]
        self.words.update(dict.fromkeys(new))
        for word, found in zip(safe, self._align_all([" " + w for w in safe])):
            self.words[word] = found
            self.held += 400 + 4 * len(word) + (len(found[0]) + len(found[1]) if found else 0)

    def align(self, texts: list[str]) -> list[tuple | None]:
        """The alignment of each text with a space before it; None for an empty text or
        one that the tokens of either tokenizer do not spell."""
        split = [t.split(" ") for t in texts]
        self._learn(w for words in split for w in words)
        out = []
        for text, words in zip(texts, split):
            parts = [self.words[w] for w in words] if text else [None]
            if text and None in parts and _SPACE not in text:
                # Cut only before single spaces that a letter follows.
                parts = self._align_all(re.split(r"(?<=[^ ])(?= [^\W\d_])", " " + text))
            if None in parts:
                out.append(None)
            else:
                links, groups, *counts = zip(*parts)
                out.append((b"".join(links), ";".join(groups), *map(sum, counts)))
        return out


def _aligned_texts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per distinct text: its SHA-256 (key), copies, measures, and its distinct
    token pairs with how often each is linked."""

    def align(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                pairs, times, shas, counts = [], [], [], []
                for found in kept(Aligner, a_path, b_path).align(part.column("text").to_pylist()):
                    links, groups, *sizes = found or (b"", "", 0, 0, 0)
                    distinct, n = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                    pairs.append(distinct)
                    times.append(n.astype(np.int32))
                    shas.append(hashlib.sha256(groups.encode()).hexdigest() if found else "")
                    counts.append((*sizes, len(links) // 8))
                n_a, n_b, n_groups, n_links = (pa.array(c, pa.int64()) for c in zip(*counts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("copies"), n_a, n_b, n_groups, n_links, pa.array(shas),
                     pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))],
                    ["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    return written(texts.select(_key("text"), "text", "copies").mapInArrow(
        align, "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "pairs array<long>, times array<int>"), "aligned-texts")


def _key(text: str):
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("key")


def _document_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair is linked (pair, documents), summed within each
    task before the shuffle."""

    def count(batches):
        held, size = [], 0

        def summed():
            pairs, weights = (np.concatenate(x) for x in zip(*held))
            distinct, place = np.unique(pairs, return_inverse=True)
            return distinct, np.bincount(place, weights, len(distinct)).astype(np.int64)

        for batch in batches:
            column = batch.column("pairs")
            lengths = np.diff(column.offsets.to_numpy())
            held.append((column.flatten().to_numpy(), np.repeat(batch.column("copies").to_numpy(), lengths)))
            size += len(held[-1][0])
            if size > SLICE_PAIRS:
                held = [summed()]
                size = len(held[0][0])
                if 2 * size > SLICE_PAIRS:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], ["pair", "documents"])
                    held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([*map(pa.array, summed())], ["pair", "documents"])

    return (aligned.select("copies", "pairs").mapInArrow(count, "pair long, documents long")
            .groupBy("pair").agg(F.sum("documents").alias("documents")))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each linked pair with its number of documents and whether no other pair of its A
    token has more (pair, documents, best)."""
    of_a = Window.partitionBy(F.floor(F.col("pair") / PAIR))  # at most B's vocabulary
    return _document_counts(aligned).withColumn("best", F.col("documents") == F.max("documents").over(of_a))


@functools.lru_cache(maxsize=1)
def _slice(folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    storage, path = open_storage(folder)
    table = pq.read_table(path, filesystem=storage, columns=["pair", "documents", "best"])
    order = np.argsort(pairs := table["pair"].to_numpy())
    return pairs[order], table["documents"].to_numpy()[order], table["best"].to_numpy()[order]


def _corpus_measures(aligned: DataFrame) -> DataFrame:
    """Per distinct text: n_best, its links whose count is the highest of their A token,
    and count_sum, the sum of its links' counts.

    The counts are looked up in slices of bounded size that the tasks read from shared
    storage, so no pair that all texts have gathers their rows in one task."""
    counts = written(pair_counts(aligned), "pair-counts")
    slices = max(1, -(-counts.count() // SLICE_PAIRS))
    folder = shared_folder(aligned.sparkSession, "pair-slices")
    counts.withColumn("slice", F.pmod(F.xxhash64("pair"), F.lit(slices))).repartition(
        "slice", F.pmod("pair", F.lit(8))).write.partitionBy("slice").parquet(folder)

    def look_up(path):
        def look(batches):
            for batch in batches:
                column = batch.column("pairs")
                known, documents, best = _slice(path)
                pairs, times = column.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
                place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                times = np.where(known[place] == pairs, times, 0)
                ends = column.offsets.to_numpy() - column.offsets[0].as_py()
                of_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(of_text(times * best[place])),
                     pa.array(of_text(times * documents[place]))], ["key", "n_best", "count_sum"])
        return look

    linked = aligned.filter("n_links > 0").select("key", "pairs", "times")
    parts = [linked.mapInArrow(look_up(f"{folder}/slice={i}"), "key binary, n_best long, count_sum long")
             for i in range(slices)]
    return functools.reduce(DataFrame.union, parts).groupBy("key").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text of ``docs`` (doc_id, text).

    Both encode a space and the text, without special tokens. Where tokens of both end at
    the same byte, the text is cut into groups; two tokens are linked where their bytes
    overlap. Returns doc_id, n_a, n_b, n_groups, n_links, n_best and count_sum (see
    ``_corpus_measures``) and groups_sha256, the hash of ``a1,a2|b1;a3|b2,b3`` with the
    groups' token ids; one row per input row. Null and empty texts, and those that the
    tokens of one tokenizer do not spell, hold no tokens: zeros and an empty hash. An empty
    table gives an empty result; further columns are ignored."""
    aligned = _aligned_texts(docs, a_path, b_path)
    none = F.lit(0).cast("long")
    sums = _corpus_measures(aligned).withColumnRenamed("key", "of")
    measures = written(aligned.drop("copies", "pairs", "times").join(sums, F.col("key") == F.col("of"), "left")
                       .select(F.col("key").alias("of"), "n_a", "n_b", "n_groups", "n_links",
                               F.coalesce("n_best", none).alias("n_best"),
                               F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"), "text-measures")
    return (docs.select("doc_id", _key("text")).join(measures, F.col("key") == F.col("of"))
            .select("doc_id", *measures.columns[1:]))


def token_alignment_report(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the two vocabularies match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{source_dir}/documents.parquet"),
                            os.path.join(folder, A_FILE), os.path.join(folder, B_FILE))
