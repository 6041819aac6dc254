"""Finds the passages that documents share with a benchmark, by winnowing.

Both sides keep the smallest word-gram hash of each sliding window of grams, which
leaves every shared run of ``WINDOW`` words with a common fingerprint. Fingerprints
are joined and each hit is extended word by word as far as both sides agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from yardstar.llm.common import (RollingHash, byte_set, ngram_hashes, text_blocks, word_spans, written)
from yardstar.llm.repeats import seen_hashes

WINDOW = 10
GRAM = 6
WORD_BYTES = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
                      + bytes(range(128, 256)))
HASH = RollingHash(seed=11, fold=True)
HIT = "array<struct<mark: long, at: int, gram: string, left: array<string>, right: array<string>>>"
_TEXTS = pa.list_(pa.string())
_HITS = pa.list_(pa.struct([("mark", pa.int64()), ("at", pa.int32()), ("gram", pa.string()),
                            ("left", _TEXTS), ("right", _TEXTS)]))


def winnow(grams: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window of ``width`` grams;
    ``valid`` tells which windows count."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    n = len(grams) - width + 1
    least = grams[:n].copy()
    for i in range(1, width):
        np.minimum(least, grams[i:i + n], out=least)
    chosen = np.zeros(len(grams), bool)
    for i in range(width):
        chosen[i:i + n] |= (grams[i:i + n] == least) & valid[:n]
    return np.flatnonzero(chosen)


def _fits(firsts: np.ndarray, n_words: int, size: int) -> np.ndarray:
    """Which positions start ``size`` words of one row."""
    ends = np.repeat(firsts[1:], np.diff(firsts))
    return np.arange(n_words) + size <= ends


def _fingerprints(data, offsets, window: int, gram: int, short: list[int]):
    """Word spans of a block and its fingerprints as (word position, words, hash)."""
    starts, ends, firsts = word_spans(data, offsets, WORD_BYTES)
    words = HASH.ranges(HASH.prefix(data), starts, ends)
    grams = ngram_hashes(words, gram)
    at = winnow(grams, _fits(firsts, len(words), window), window - gram + 1)
    found = [(at, np.full(len(at), gram), grams[at])]
    for n in short:
        grams = ngram_hashes(words, n)
        at = np.flatnonzero(_fits(firsts, len(words), n)[:len(grams)])
        found.append((at, np.full(len(at), n), grams[at]))
    return starts, ends, firsts, [np.concatenate(x) for x in zip(*found)]


def _hit(data, starts, ends, low, high, at, n, mark, around) -> dict:
    """A fingerprint with its words and up to ``around`` words on either side
    (nearest first), for rows that span words ``low`` to ``high``."""
    texts = [data[starts[i]:ends[i]].tobytes().lower().decode("utf-8", "replace")
             for i in range(max(low, at - around), min(high, at + n + around))]
    at_text = at - max(low, at - around)
    return {"mark": int(mark.view(np.int64)), "at": int(at - low), "gram": " ".join(texts[at_text:at_text + n]),
            "left": texts[:at_text][::-1], "right": texts[at_text + n:]}


def _agreeing(a: str, b: str) -> Column:
    """How many first elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    stop = F.array_position(same, False)
    return F.when(stop == 0, F.size(same)).otherwise(stop - 1).cast("int")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       gram: int = GRAM) -> DataFrame:
    """Per document: n_words, the hit ``spans`` (first word, word after the last;
    they may overlap) and the ``items`` they come from.

    A span is ``window`` or more consecutive words that an item also has; an item
    of fewer words has to occur whole. Words are runs of ASCII letters and digits
    and of all non-ASCII characters, A-Z folded. Null and empty texts have no words
    and hit nothing; repeated items count once; items without an id mark spans but
    are not listed. One row per input row, also where doc_ids repeat or are null.
    Either table may be empty. Further columns are ignored."""
    around = window - gram

    def item_marks(batches):
        for batch in batches:
            out = []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
                for _, _, data, offsets in text_blocks(pa.array([text.as_py()], pa.string())):
                    n = len(word_spans(data, offsets, WORD_BYTES)[0])
                    short = [n] if 0 < n < window else []
                    starts, ends, _, found = _fingerprints(data, offsets, window, gram, short)
                    for at, size, mark in zip(*found):
                        hit = _hit(data, starts, ends, 0, n, at, size, mark, 0 if short else around)
                        out.append(hit | {"item_id": item, "size": int(size), "need": min(n, window)})
            yield from pa.Table.from_pylist(out, schema=pa.schema(
                [("item_id", pa.int64()), ("size", pa.int32()), ("need", pa.int32())]
                + list(_HITS.value_type))).to_batches()

    marks = written(benchmark.select("item_id", "text").mapInArrow(
        item_marks, "item_id long, size int, need int, mark long, at int, gram string, "
                    "left array<string>, right array<string>").drop("at").distinct(), "item-marks")
    short = sorted(r["need"] for r in marks.filter(F.col("need") < window).select("need").distinct().collect())
    known = seen_hashes(
        marks.select("mark"), lambda b: [np.unique(b.column("mark").to_numpy().view(np.uint64))],
        marks.count(), twice=False)

    def doc_hits(batches):
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column("text")):
                starts, ends, firsts, (at, size, mark) = _fingerprints(data, offsets, window, gram, short)
                hit = known.contains(mark)
                hits: list[list] = [[] for _ in range(end - row)]
                owner = np.searchsorted(firsts, at[hit], side="right") - 1
                for r, a, n, m in zip(owner, at[hit], size[hit], mark[hit]):
                    hits[r].append(_hit(data, starts, ends, firsts[r], firsts[r + 1], a, n, m, around))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row_id, row_id + end - row)),
                     batch.column("doc_id").slice(row, end - row),
                     pa.array(np.diff(firsts), pa.int64()), pa.array(hits, _HITS)],
                    ["row_id", "doc_id", "n_words", "hits"])
                row_id += end - row

    rows = written(docs.select("doc_id", "text").mapInArrow(
        doc_hits, f"row_id long, doc_id long, n_words long, hits {HIT}"), "benchmark-hits")
    hits = rows.select("row_id", F.inline("hits")).alias("d")
    found = (hits.join(marks.alias("m"), (F.col("d.mark") == F.col("m.mark"))
                       & (F.col("d.gram") == F.col("m.gram")))
             .select("row_id", "item_id", "at", "size", "need",
                     _agreeing("d.left", "m.left").alias("before"),
                     _agreeing("d.right", "m.right").alias("after"))
             # A short item needs no neighbours: its gram is the whole item.
             .withColumns({c: F.when(F.col("size") == F.col("need"), 0).otherwise(F.col(c))
                           for c in ("before", "after")})
             .filter(F.col("before") + F.col("size") + F.col("after") >= F.col("need"))
             .groupBy(F.col("row_id").alias("of")).agg(
                 F.sort_array(F.collect_set(F.struct(
                     (F.col("at") - F.col("before")).alias("first"),
                     (F.col("at") + F.col("size") + F.col("after")).alias("end")))).alias("spans"),
                 F.collect_set("item_id").alias("items")))
    return (rows.select("row_id", "doc_id", "n_words").join(found, F.col("row_id") == F.col("of"), "left")
            .select("doc_id", "n_words",
                    F.coalesce("spans", F.array().cast("array<struct<first: int, end: int>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<bigint>")).alias("items")))


def covered_words(spans: str) -> Column:
    """Words in the union of sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reached"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], acc["reached"]))).alias("total"),
        F.greatest(acc["reached"], s["end"]).alias("reached")), lambda acc: acc["total"])


def decontamination_report(spark, source_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items."""
    found = benchmark_passages(spark.read.parquet(f"{source_dir}/documents.parquet"),
                               spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    names = F.concat_ws(",", F.sort_array(F.transform("items", lambda x: x.cast("string"))))
    return found.select("doc_id", "n_words", covered_words("spans").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
