"""Removes passages that repeat earlier documents, by blockwise suffix sorting.

A difference cover guarantees that two equal strings of ``LENGTH`` bytes hold a
sampled position at the same offset, so suffixes can be compared by a few bytes up
to the sample and then by the sample's rank. The cover used here is content-defined:
the smallest gram hash of each string. This keeps the guarantee with fewer samples,
and lets suffixes be dealt into buckets by their sampled gram.

Consecutive strings with one sample form a run. Two Bloom filters find the samples
that several documents hold; only their runs are shuffled. Runs that are equal as a
whole are settled by the smallest doc_id that holds them. Where runs of one bucket
differ, their suffixes are sorted, one set of buckets at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yardstar.llm.common import RollingHash, mix64, text_blocks, written
from yardstar.llm.repeats import seen_hashes

LENGTH = 50
GRAM = 24
WIDTH = LENGTH - GRAM + 1  # strings per run at most; also grams per string
BUCKET_ROWS = 50_000
HASH = RollingHash(seed=53, fold=False)
_PLACE = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of strings that share their sampled position: row, first string, number
    of strings, sample position, hash of the sampled gram, hash of all their bytes."""

    row: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    sample: np.ndarray
    gram: np.ndarray
    text: np.ndarray

    def take(self, keep: np.ndarray) -> Runs:
        return Runs(*(x[keep] for x in self))


def find_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """All runs of a block of rows."""
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return Runs(none, none, none, none, none.view(np.uint64), none.view(np.uint64))
    prefix, n = HASH.prefix(data), len(data) - GRAM + 1
    grams = np.arange(n)
    grams = HASH.ranges(prefix, grams, grams + GRAM)
    least, span = (grams & ~_PLACE) | np.arange(n, dtype=np.uint64), 1
    while span * 2 <= WIDTH:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(least) - (WIDTH - span)], least[WIDTH - span:])
    sample = (least & _PLACE).astype(np.int64)
    lengths = np.diff(offsets)
    rows = np.flatnonzero(lengths >= LENGTH)
    # Strings must not reach into the next row.
    fits = np.zeros(len(sample) + 1, np.int8)
    np.add.at(fits, offsets[rows], 1)
    np.add.at(fits, offsets[rows] + lengths[rows] - LENGTH + 1, -1)
    fits = np.cumsum(fits[:-1]).astype(bool)
    begins = fits.copy()
    begins[1:] &= ~fits[:-1] | (sample[1:] != sample[:-1])
    begins[offsets[rows]] = True
    start = np.flatnonzero(begins)
    row = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(np.r_[start[1:], len(sample)], offsets[row] + lengths[row] - LENGTH + 1)
    return Runs(row, start, end - start, sample[start], grams[sample[start]],
                HASH.ranges(prefix, start, end + LENGTH - 1))


def distinct_runs(runs: Runs, docs: np.ndarray) -> Runs:
    """One of each document's runs with equal bytes: a repetitive text holds as many
    runs as bytes, nearly all alike. ``docs`` names the document of each row."""
    if not len(runs.row):
        return runs
    owner = docs[runs.row]
    order = np.lexsort((runs.text, owner))
    new = (np.diff(owner[order]) != 0) | (np.diff(runs.text[order]) != 0)
    return runs.take(np.sort(order[np.r_[True, new]]))


def _ranks(sides: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes within their buckets: each row's rank, and the common
    prefix of each sorted row with the one before (-1 across buckets)."""
    words = sides.view(">u8").astype(np.uint64)
    order = np.lexsort([*words.T[::-1], bucket])
    differ = sides[order[1:]] != sides[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), sides.shape[1])
    common[bucket[order[1:]] != bucket[order[:-1]]] = -1
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank, np.r_[-1, common]


def earlier_strings(bucket: np.ndarray, before: np.ndarray, texts: list[bytes], docs: np.ndarray) -> np.ndarray:
    """For distinct runs, a bit for each string that a smaller document also has.

    ``before`` is the sample's offset in each run's text. Both sides of the samples
    are sorted once; the suffix that starts ``o`` bytes before a sample is then told
    apart by the ranks of the ``o`` bytes before it and the rest after it."""
    n = len(texts)
    after, ahead = np.zeros((n, 56), np.uint8), np.zeros((n, 32), np.uint8)
    lengths = np.array([len(t) for t in texts])
    for i, (text, at) in enumerate(zip(texts, before)):
        own = np.frombuffer(text, np.uint8)
        right = own[at:at + LENGTH]
        after[i, :len(right)] = right
        ahead[i, :at] = own[:at][::-1]
    (after_rank, after_common), (ahead_rank, ahead_common) = _ranks(after, bucket), _ranks(ahead, bucket)
    masks = np.zeros(n, np.int64)
    for o in range(WIDTH):
        has = np.flatnonzero((before >= o) & (before - o + LENGTH <= lengths))
        if len(has) < 2:
            continue
        left = np.cumsum(ahead_common < o)[ahead_rank[has]]
        right = np.cumsum(after_common < LENGTH - o)[after_rank[has]]
        key = left * (n + 1) + right
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
        least = np.repeat(np.minimum.reduceat(docs[has][order], first), np.diff(np.r_[first, len(order)]))
        later = has[order[least < docs[has][order]]]
        masks[later] |= 1 << (before[later] - o)
    return masks


def _first_key(text: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mix64(text + mix64(doc.view(np.uint64)))


def _masks_of_buckets(runs: DataFrame) -> DataFrame:
    """Sort the suffixes of whole buckets, a bounded number of runs at a time."""

    def sort(batches):
        held = []

        def done(table):
            column = lambda c: table.column(c).to_numpy()
            masks = earlier_strings(column("gram"), column("before").astype(np.int64),
                                    table.column("bytes").to_pylist(), column("doc"))
            keep = pa.array(masks != 0)
            return pa.table({"doc": table.column("doc"), "text": table.column("text"),
                             "mask": pa.array(masks)}).filter(keep).to_batches()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BUCKET_ROWS:
                continue
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            whole = int(np.argmax(grams == grams[-1]))  # the last bucket may go on
            if whole:
                yield from done(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
        if held:
            yield from done(pa.Table.from_batches(held))

    return runs.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        sort, "doc long, text long, mask long")


def _masks_of_strings(runs: DataFrame) -> DataFrame:
    """The same for buckets too large for one task: their strings are grouped each
    on its own, with partial results before the shuffle."""
    strings = runs.select("doc", "text", F.explode(F.expr(
        f"transform(sequence(0, length(bytes) - {LENGTH}), i -> struct(i AS at, substring(bytes, i + 1, {LENGTH}) AS string))"
    )).alias("x")).select("doc", "text", "x.*")
    least = strings.groupBy(F.col("string").alias("of")).agg(F.min("doc").alias("first"))
    return (strings.join(least, F.col("string") == F.col("of")).filter(F.col("first") < F.col("doc"))
            .groupBy("doc", "text").agg(F.expr("bit_or(shiftleft(1L, at))").alias("mask")))


def remove_repeated_passages(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts in
    a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``
    (binary), one row per input row. Strings are judged on the texts as given and
    never cross documents. Null and empty texts lose nothing. A null doc_id counts
    as smallest; rows that share a doc_id do not affect each other. An empty table
    gives an empty result; further columns are ignored."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2**63)).alias("doc"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def grams_of(batch):
        for _, _, data, offsets in text_blocks(batch.column("text")):
            runs = find_runs(data, offsets)
            bounds = np.searchsorted(runs.row, np.arange(len(offsets)))
            for low, high in zip(bounds[:-1], bounds[1:]):
                yield np.unique(runs.gram[low:high])

    shared = seen_hashes(docs.select("text"), grams_of, 2 * size // WIDTH, twice=True)

    def suspects(batch):
        """Runs of each block whose sample several documents may hold."""
        for row, end, data, offsets in text_blocks(batch.column("text")):
            runs = find_runs(data, offsets)
            yield row, end, data, offsets, runs.take(shared.contains(runs.gram))

    def list_runs(batches):
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for row, _, _, _, runs in suspects(batch):
                runs = distinct_runs(runs, ids[row:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.gram.view(np.int64)), pa.array(runs.text.view(np.int64)),
                     pa.array(ids[row + runs.row])], ["gram", "text", "doc"])

    firsts = written(docs.select("text", "doc").mapInArrow(list_runs, "gram long, text long, doc long")
                     .groupBy("gram", "text").agg(F.min("doc").alias("doc")), "first-runs")
    buckets = firsts.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
    differing = written(firsts.join(buckets, "gram").select("text", "doc", "gram", "n"), "differing-runs")

    def first_keys(batch):
        yield np.unique(_first_key(batch.column("text").to_numpy().view(np.uint64), batch.column("doc").to_numpy()))

    holders = seen_hashes(differing, first_keys, differing.count(), twice=False)

    def read_runs(batches):
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for row, _, data, _, runs in suspects(batch):
                runs = distinct_runs(runs, ids[row:])
                runs = runs.take(holders.contains(_first_key(runs.text, ids[row + runs.row])))
                texts = [data[a:a + n + LENGTH - 1].tobytes() for a, n in zip(runs.start, runs.strings)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.gram.view(np.int64)), pa.array(runs.text.view(np.int64)),
                     pa.array(ids[row + runs.row]), pa.array(runs.sample - runs.start, pa.int32()),
                     pa.array(texts, pa.binary())], ["gram", "text", "doc", "before", "bytes"])

    runs = docs.select("text", "doc").mapInArrow(
        read_runs, "gram long, text long, doc long, before int, bytes binary")
    large = differing.filter(F.col("n") > bucket_rows).select("gram").distinct()
    if large.take(1):
        masks = _masks_of_buckets(runs.join(large, "gram", "left_anti")).union(
            _masks_of_strings(runs.join(large, "gram", "left_semi")))
    else:
        masks = _masks_of_buckets(runs)
    told = (firsts.select("doc", "text", F.lit(0).cast("long").alias("mask")).union(masks)
            .groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("text", "mask")).alias("firsts")))

    def cut(batches):
        for batch in batches:
            counts, removed, spans, kept = [], [], [], []
            for row, end, data, offsets, runs in suspects(batch):
                bounds = np.searchsorted(runs.row, np.arange(end - row + 1))
                for i in range(end - row):
                    own = runs.take(slice(bounds[i], bounds[i + 1]))
                    text = data[offsets[i]:offsets[i + 1]]
                    gone = _covered(len(text), own, int(offsets[i]), batch.column("firsts")[row + i])
                    counts.append(len(text))
                    removed.append(int(gone.sum()))
                    spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                    kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (counts, removed, spans)),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(told, F.col("doc") == F.col("of"), "left").select("doc_id", "text", "firsts")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def _covered(size: int, runs: Runs, offset: int, firsts: pa.Scalar) -> np.ndarray:
    """Bytes to remove from a text. It loses all strings of its suspected runs, but
    of runs that it is the first to hold only those that ``firsts`` marks."""
    edges = np.zeros(size + 1, np.int32)
    if len(runs.start):
        start = runs.start - offset
        whole = np.ones(len(start), bool)
        if firsts.is_valid:
            held = firsts.values.flatten()
            texts, masks = held[0].to_numpy().view(np.uint64), held[1].to_numpy()
            whole = ~np.isin(runs.text, texts)
            partly = np.flatnonzero(masks)
            order = np.argsort(runs.text, kind="stable")
            low = np.searchsorted(runs.text[order], texts[partly])
            high = np.searchsorted(runs.text[order], texts[partly], side="right")
            for a, b, mask in zip(low, high, masks[partly].tolist()):
                bits = np.array([i for i in range(WIDTH) if mask >> i & 1])
                at = (start[order[a:b], None] + bits).ravel()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + LENGTH, -1)
        np.add.at(edges, start[whole], 1)
        np.add.at(edges, start[whole] + runs.strings[whole] + LENGTH - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def passage_dedup_report(spark, source_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats, and a digest of the rest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
