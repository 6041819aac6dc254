"""Removal of lines that many documents repeat.

Two Bloom filters find the line hashes seen in two or more documents. Only those
suspected repeats are shuffled, to count them exactly and to choose the document
that keeps the line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from yardstar.llm.common import SPACES, written
from yardstar.llm.repeats import seen_hashes

MIN_CHARS = 40
MIN_DOCUMENTS = 5
LINE_BYTES = 200
_STRIP = SPACES.decode()


def line_key(line: str, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit key of a line, ignoring case of A-Z and outer white space;
    None for lines shorter than ``min_chars`` code points."""
    line = line.strip(_STRIP)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def _short(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                          min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop every line that ``min_documents`` or more documents hold, except in
    the document with the largest doc_id among them.

    Returns doc_id, n_lines, n_dropped and the kept ``text``, one row per input
    row. A null or empty text is one empty line. Rows count as documents of their
    own even if they share a doc_id, and decisions follow the doc_id: all rows of
    the keeping doc_id keep the line. A null doc_id keeps a line only if no other
    document holds it. An empty table gives an empty result; further columns are
    ignored."""
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def keys_of(text):
        return list({k for line in text.split("\n") if (k := line_key(line, min_chars))})

    def hashes_of(batch):
        for text in batch.column("text"):
            if text.is_valid:
                yield _short(keys_of(text.as_py()))

    seen = seen_hashes(docs.select("text"), hashes_of, size // LINE_BYTES, twice=True)

    def suspects(batches):
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                if text.is_valid and (own := keys_of(text.as_py())):
                    own = [k for k, hit in zip(own, seen.contains(_short(own))) if hit]
                    ids += [doc_id.as_py()] * len(own)
                    keys += own
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    found = written(docs.mapInArrow(suspects, "doc_id long, key binary"), "line-suspects")
    # Written first, so that the join can split the documents of one frequent line.
    repeated = written(found.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                       .filter(F.col("n") >= min_documents).select("key", "keeper"), "repeated-lines")
    drops = (found.join(repeated, "key")
             .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias("at")).agg(F.collect_set("key").alias("drops")))
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("at")), "left")

    def keep(batches):
        for batch in batches:
            totals, dropped, texts = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist()):
                lines = (text or "").split("\n")
                kept = lines
                if drop:
                    drop = set(drop)
                    kept = [x for x in lines if line_key(x, min_chars) not in drop]
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return joined.select("doc_id", "text", "drops").mapInArrow(
        keep, "doc_id long, n_lines long, n_dropped long, text string")


def line_dedup_report(spark, source_dir: str) -> DataFrame:
    """Per document: its lines, the dropped ones, and a digest of the kept text."""
    kept = remove_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text"), 256).alias("kept_sha256"))
