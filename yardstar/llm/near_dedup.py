"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Banded signatures propose pairs. A pair's signatures are compared batch by batch,
and it is dropped as soon as the posterior chance that the sets are similar enough
falls below the chosen miss probability. Survivors are confirmed on their full
shingle sets, and confirmed links are united into groups.
"""

from __future__ import annotations

from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from yardstar.llm.common import (SPACES, RollingHash, byte_set, mix64, ngram_hashes, text_blocks,
                                 word_spans, written)
from yardstar.llm.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
MOST_ROWS = 6
BATCH = 18
MISS_PROBABILITY = 1e-4
DRAWN = 8
WORD_BYTES = ~byte_set(SPACES)
HASH = RollingHash(seed=23, fold=True)


def shingle_sets(texts: pa.Array, size: int):
    """Sorted distinct hashes of each text's shingles of ``size`` words. A text of
    fewer words is one shingle; one without words has none."""
    for _, _, data, offsets in text_blocks(texts):
        starts, ends, firsts = word_spans(data, offsets, WORD_BYTES)
        words = HASH.ranges(HASH.prefix(data), starts, ends)
        grams = ngram_hashes(words, size)
        for low, high in zip(firsts[:-1], firsts[1:]):
            if 0 < high - low < size:
                yield ngram_hashes(words[low:high], high - low)
            else:
                yield np.unique(grams[low:max(low, high - size + 1)])


def band_shape(similarity: float, miss: float) -> tuple[int, int]:
    """Number of bands and hashes in each, so that two sets of at least that
    similarity have no equal band with a chance of at most ``miss``."""
    if similarity >= 1:
        return 1, MOST_ROWS
    # A pair at the limit shares each band with a chance of about a quarter or more.
    rows = min(MOST_ROWS, max(1, int(log(0.25) / log(similarity))))
    return ceil(log(miss) / log1p(-similarity**rows)), rows


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Smallest value of each random hash function over a set."""
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i:i + 1024, None] * factors + shifts).min(axis=0), out=least)
    return least


def fewest_matches(n: int, similarity: float, miss: float) -> int:
    """Fewest matches among ``n`` hashes at which the posterior chance of a
    similarity of at least ``similarity`` is ``miss`` or more (uniform prior)."""
    at_most = 0.0  # P(Binomial(n + 1, similarity) <= m) is that posterior chance
    for m in range(n + 1):
        at_most += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        if at_most >= miss:
            return m
    return n


def comparison_steps(hashes: int, similarity: float, miss: float) -> list[tuple[int, int]]:
    """Ends of the batches of a signature, and the fewest matches up to each with
    which a pair stays. The batches share ``miss`` evenly."""
    ends = [*range(BATCH, hashes, BATCH), hashes]
    return [(end, fewest_matches(end, similarity, miss / len(ends))) for end in ends]


def _signatures(docs: DataFrame, size: int, bands_of: int, rows_of: int) -> DataFrame:
    random = np.random.default_rng(29)
    factors = random.integers(0, 2**63, bands_of * rows_of, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**64, bands_of * rows_of, dtype=np.uint64)

    def sign(batches):
        for batch in batches:
            counts, keys, bands, prints = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                least = mix64(signature(shingles, factors, shifts))
                counts.append(len(shingles))
                keys.append(np.array([shingles.sum(), mix64(shingles).sum()], np.uint64).tobytes())
                rows = least.reshape(bands_of, rows_of).copy()
                rows[:, 0] += np.arange(bands_of, dtype=np.uint64)
                key = rows[:, 0]
                for i in range(1, rows_of):
                    key = mix64(key) + rows[:, i]
                bands.append(mix64(key).view(np.int64) if len(shingles) else [])
                prints.append(least.astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(prints, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "print"])

    return written(docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, "
                                         "bands array<long>, print binary"), "signatures")


def _likely(pairs: DataFrame, prints: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Pairs whose signatures leave a fair chance that they are similar enough."""

    def compare(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                           .reshape(-1, steps[-1][0]) for c in ("left", "right"))
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            start = 0
            for end, fewest in steps:
                part, start = slice(start, end), end
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= fewest]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    side = lambda key, name: prints.select(F.col("doc_id").alias(key), F.col("print").alias(name))
    return (pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long").distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def confirm(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                same = [100 * (both := len(np.intersect1d(x, y, assume_unique=True)))
                        >= percent * (len(x) + len(y) - both)
                        for x, y in zip(shingle_sets(part.column("left"), size),
                                        shingle_sets(part.column("right"), size))]
                yield part.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    side = lambda key, name: texts.select(F.col("doc_id").alias(key), F.col("text").alias(name))
    return (pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long"))


def _across(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of documents of different groups that may be similar enough, among those
    that share a leader (columns leader, doc_id, group).

    At most one of the two is similar enough to the leader. If x is not, then x and y
    can only be similar enough if both deviate from the leader in the same shingles,
    extra or lacking. With c shingles lacking and d extra in y, they share more than
    (c + s * d) / (1 + s) deviations at a least similarity of s. So one of y's first
    deviations, all but that many, is among those of x. Those that the fewest documents far
    from the leader have come first, so an edit that many copies have alike is left out."""

    def deviate(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, own, far, first = batch.slice(at, 200), [], [], []
                for x, y in zip(shingle_sets(part.column("left"), size), shingle_sets(part.column("right"), size)):
                    extra, lacking = (np.setdiff1d(*p, assume_unique=True) for p in ((y, x), (x, y)))
                    own.append(np.concatenate([extra, lacking]).view(np.int64))
                    weight = 100 * len(lacking) + percent * len(extra)
                    far.append(weight > (100 - percent) * len(x))
                    first.append(len(own[-1]) - weight // (100 + percent))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("leader", "doc_id", "group")), pa.array(far, pa.bool_()),
                     pa.array(first, pa.int32()), pa.array(own, pa.list_(pa.int64()))],
                    ["leader", "doc_id", "group", "far", "n_first", "own"])

    side = lambda key, name: texts.select(F.col("doc_id").alias(key), F.col("text").alias(name))
    found = (members.join(side("leader", "left"), "leader").join(side("doc_id", "right"), "doc_id")
             .select("leader", "doc_id", "group", "left", "right")
             .mapInArrow(deviate, "leader long, doc_id long, group long, far boolean, n_first int, own array<long>"))
    each = written(found.select("leader", "doc_id", "group", "far", "n_first", F.size("own").alias("n_own"),
                                F.explode("own").alias("shingle")), "deviations")
    # Pairs meet in deviations that a document far from the leader shares with one of another
    # group. All others lead nowhere, but take a first place.
    shared = written(each.groupBy(F.col("leader").alias("of"), F.col("shingle").alias("at"))
                     .agg(F.count_if("far").alias("n"), (F.min("group") < F.max("group")).alias("apart"))
                     .filter("n > 0 AND apart").drop("apart"), "shared-deviations")
    each = written(each.join(shared, (F.col("leader") == F.col("of")) & (F.col("shingle") == F.col("at")))
                   .drop("of", "at"), "counted-deviations")
    ranked = F.array_sort(F.collect_list(F.struct("n", "shingle")))
    alone = F.col("n_own") - F.size("ranked")
    first = (each.groupBy("leader", "doc_id", "group", "far", "n_first", "n_own").agg(ranked.alias("ranked"))
             .select("leader", "doc_id", "group", "far", F.explode(F.slice(
                 "ranked", F.lit(1), F.greatest(F.col("n_first") - alone, F.lit(0)).cast("int"))).alias("r"))
             .select("leader", "doc_id", "group", "far", F.col("r.shingle").alias("shingle")).alias("first"))
    every = each.filter("far").alias("every")
    # Two documents far from the leader need to meet in one direction only.
    once = ~F.col("first.far") | (F.col("every.group") < F.col("first.group"))
    return every.join(first, (F.col("every.leader") == F.col("first.leader"))
                      & (F.col("every.shingle") == F.col("first.shingle"))
                      & (F.col("every.group") != F.col("first.group")) & once).select(
        *_ordered("every.doc_id", "first.doc_id"))


def _ordered(one: str, other: str) -> tuple[Column, Column]:
    return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                          miss: float = MISS_PROBABILITY) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of
    ``percent`` or more, directly or through others.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and kept
    (whether the document is that one), one row per input row. Words are separated
    by white space, A-Z folded. Texts without words, null texts and rows with a null
    doc_id link with nothing and are kept. Rows that share a doc_id are one document.
    An empty table gives an empty result; further columns are ignored. ``miss`` is the
    chance to lose a pair at the limit, half of it for bands and half for signatures.

    Equal sets are compared once. In a bucket of equal bands every document is first
    compared with a leader, the one that shares most buckets with others, and those that
    it leaves out with a few of their own, drawn by hash. Documents that this leaves in different groups are compared if
    they deviate from the leader alike; no others can be similar enough. So a bucket of
    copies costs a few pairs each and no link between groups is missed."""
    docs = docs.select("doc_id", "text")
    bands, rows = band_shape(percent / 100, miss / 2)
    steps = comparison_steps(bands * rows, percent / 100, miss / 2)
    signed = _signatures(docs, shingle_words, bands, rows)
    linkable = signed.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = written(linkable.groupBy(F.col("set_key").alias("of")).agg(F.min("doc_id").alias("node")), "sets")
    nodes = written(linkable.join(sets, (F.col("set_key") == F.col("of")) & (F.col("doc_id") == F.col("node")))
                    .select("doc_id", "set_key", "bands", "print").dropDuplicates(["doc_id", "set_key"]), "nodes")
    placed = nodes.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy(F.col("bucket").alias("at")).agg(F.count("*").alias("n")).filter("n > 1")
    placed = written(placed.join(sizes, F.col("bucket") == F.col("at")).select("bucket", "doc_id", "n"), "buckets")
    central = placed.groupBy("doc_id").agg(F.sum("n").alias("shared"))
    leaders = placed.join(central, "doc_id").groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("shared", F.bitwise_not("doc_id"))).alias("leader"))
    placed = written(placed.join(leaders, "bucket").select("bucket", "doc_id", "leader"), "led-buckets")
    texts = written(docs.join(placed.select(F.col("doc_id").alias("near")).distinct(),
                              F.col("doc_id") == F.col("near")).select("doc_id", "text"), "near-texts")

    def verified(pairs):
        likely = _likely(pairs.distinct(), nodes, steps)
        return written(_confirmed(written(likely, "likely-pairs"), texts, shingle_words, percent), "links")

    others = placed.filter(F.col("doc_id") != F.col("leader"))
    links = verified(others.select(*_ordered("leader", "doc_id")))
    groups = connected_components(links)

    def open_buckets(least: int) -> DataFrame:
        """Buckets of more than ``least`` documents that the links leave in several groups."""
        rest = (placed.join(groups, F.col("doc_id") == F.col("node"), "left")
                .select("bucket", "leader", "doc_id", F.coalesce("component", "doc_id").alias("group")))
        led, other = F.col("doc_id") == F.col("leader"), F.col("doc_id") != F.col("leader")
        apart = (rest.groupBy("bucket").agg(
            F.min(F.when(other, F.col("group"))).alias("x"), F.max(F.when(other, F.col("group"))).alias("y"),
            F.max(F.when(led, F.col("group"))).alias("led"), F.count(F.when(other, 1)).alias("n"))
            .filter((F.col("x") < F.col("y")) & (F.col("n") > least)).select("bucket", "led", "n"))
        return written(rest.filter(other).join(apart, "bucket"), "open-buckets")

    # A bucket of at most DRAWN documents is compared in full at once. In others, a few
    # documents outside the leader's group find the families among those.
    rest = open_buckets(0).filter((F.col("n") <= DRAWN) | (F.col("group") != F.col("led")))
    outside = rest.groupBy(F.col("bucket").alias("at")).agg(F.count("*").alias("left_over"))
    lot = F.pmod(F.xxhash64("doc_id", "bucket"), F.lit(1 << 20)) * F.col("left_over") / (1 << 20)
    drawn = rest.join(outside, F.col("bucket") == F.col("at")).filter((lot < DRAWN) | (F.col("n") <= DRAWN))
    found = verified(drawn.alias("l").join(rest.alias("r"), (F.col("l.bucket") == F.col("r.bucket"))
                                           & (F.col("l.group") != F.col("r.group")))
                     .select(*_ordered("l.doc_id", "r.doc_id")))
    if found.take(1):
        links = links.union(found)
        groups = connected_components(links)
    members = open_buckets(DRAWN).select("leader", "doc_id", "group").distinct()
    found = verified(_across(members, texts, shingle_words, percent))
    if found.take(1):
        groups = connected_components(links.union(found))
    node_groups = sets.join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
    found = F.coalesce("component", "node", "doc_id")
    return (signed.join(node_groups, (F.col("set_key") == F.col("of")) & (F.col("n_shingles") > 0)
                        & F.col("doc_id").isNotNull(), "left")
            .select("doc_id", "n_shingles", found.alias("component_id"),
                    F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept")))


def near_dedup_report(spark, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=2)
