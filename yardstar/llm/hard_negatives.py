"""Hard negatives for contrastive training, searched in packed R-trees.

The vectors of a label are sorted and tiled into trees of bounded size, whose nodes are
minimum bounding boxes. A box limits each coordinate, and so the inner product of any
query with the vectors inside. A best-first queue opens the boxes with the highest
bounds and leaves out those outside the score window or strictly below the k-th result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from yardstar.llm.common import written

TREE_ROWS = 4096
LEAF_ROWS = 128
FANOUT = 8
QUERY_ROWS = 1024
SLICE_TREES = 64
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
NO_ID = 2**63 - 1


def tile(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Order of the rows in which every ``leaf_rows`` form a tile: sorted by the widest
    coordinate, cut into slabs, and each slab again by its own widest one."""

    def cut(rows: np.ndarray, levels: int) -> Iterator[np.ndarray]:
        leaves = -(-len(rows) // leaf_rows)
        if leaves > 1 and vectors.shape[1]:
            rows = rows[np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()], kind="stable")]
        if leaves <= 1 or levels == 1:
            yield rows
            return
        slab = -(-leaves // max(2, round(leaves ** (1 / levels)))) * leaf_rows
        for at in range(0, len(rows), slab):
            yield from cut(rows[at:at + slab], levels - 1)

    return np.concatenate([*cut(np.arange(len(vectors)), 3)])


class Tree:
    """An R-tree over the rows of a matrix in tiled order. Level 0 holds the leaves."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, vectors
        starts = np.arange(0, len(vectors), LEAF_ROWS)
        low, high = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
        self.levels = [(low, high)]
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))


class Search:
    """The best results of a block of queries, each within its own score window. Higher
    scores come first, ties by smaller id."""

    def __init__(self, own: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.own, self.vectors, self.low, self.high, self.k = own, vectors, low, high, k
        self.scores = np.full((len(vectors), k), -np.inf)
        self.ids = np.full((len(vectors), k), NO_ID)

    def _open(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which queries may find a result among scores from ``least`` to ``most``."""
        return (most >= self.low) & (least <= self.high) & (most >= self.scores[:, -1])

    def run(self, tree: Tree) -> None:
        positive, negative = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        bounds = [(positive @ low.T + negative @ high.T, positive @ high.T + negative @ low.T)
                  for low, high in tree.levels]

        def entry(level: int, node: int) -> tuple[float, int, int]:
            return -np.minimum(bounds[level][1][:, node], self.high).max(), level, node

        queue = [entry(len(tree.levels) - 1, 0)]
        while queue:
            _, level, node = heapq.heappop(queue)
            wanted = np.flatnonzero(self._open(bounds[level][0][:, node], bounds[level][1][:, node]))
            if not len(wanted):
                continue
            if level:
                for child in range(node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[level - 1][0]))):
                    heapq.heappush(queue, entry(level - 1, child))
            else:
                self._compare(wanted, tree, slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS))

    def _compare(self, wanted: np.ndarray, tree: Tree, leaf: slice) -> None:
        scores = self.vectors[wanted] @ tree.vectors[leaf].T
        column = lambda x: x[wanted][:, None]
        found = ((scores >= column(self.low)) & (scores <= column(self.high))
                 & (scores >= column(self.scores[:, -1])) & (column(self.own) != tree.rows[leaf]))
        query, place = np.nonzero(found)
        if not len(query):
            return
        changed = np.unique(wanted[query])
        of = np.concatenate([wanted[query], np.repeat(changed, self.k)])
        scores = np.concatenate([scores[query, place], self.scores[changed].ravel()])
        ids = np.concatenate([tree.ids[leaf][place], self.ids[changed].ravel()])
        order = np.lexsort((ids, -scores, of))
        of = of[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        kept, order = rank < self.k, order[rank < self.k]
        self.scores[of[kept], rank[kept]], self.ids[of[kept], rank[kept]] = scores[order], ids[order]


def _packed(rows: DataFrame, size: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows (length, label, row, id, vector and ``extra`` numbers, the last one unique) in
    tiled blocks of at most ``size`` of one label and length, written to shared storage."""
    group, numbers, types = ["length", "label"], ["row", "id", *extra], dict(rows.dtypes)

    def block(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(part["vector"]).astype(np.float64)
        order = tile(vectors)
        return pd.DataFrame({**{c: part[c].iloc[:1].to_numpy() for c in group}, "block": [part[numbers[-1 if extra else 0]].min()],
                             **{c: [part[c].to_numpy()[order]] for c in numbers},
                             "vectors": [vectors[order].tobytes()]})

    def pack(frames):
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame])
            parts = [part for _, part in held.groupby(group, sort=False)]
            held = parts.pop() if parts else None
            while held is not None and len(held) > size:
                parts.append(held.iloc[:size])
                held = held.iloc[size:]
            for part in parts:
                for at in range(0, len(part), size):
                    yield block(part.iloc[at:at + size])
        if held is not None:
            yield block(held)

    near = [*group, "first", "row"]
    schema = ["length int", "label string", "block long", *(f"{c} array<{types[c]}>" for c in numbers), "vectors binary"]
    return written(rows.withColumn("first", F.get("vector", F.lit(0))).repartitionByRange(*near)
                   .sortWithinPartitions(*near).mapInPandas(pack, ", ".join(schema)), "vector-blocks")


def _numbers(block: pa.StructScalar, name: str) -> np.ndarray:
    return block[name].values.to_numpy(zero_copy_only=False)


def _matrix(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(block["vectors"].as_py(), np.float64).reshape(len(block["row"]), block["length"].as_py())


def _best(queries: DataFrame, trees: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best results of each query in the trees of its own label, or in those of
    all others (query, found: array of (minus score, id), best first).

    The trees are dealt into slices, and every block of queries meets each slice. There
    its results carry over from tree to tree, so that earlier trees prune later ones. That
    takes a merge join, which gives a block's trees one after the other. Blocks are small as
    files but large in memory, so a join chosen by file size could send all to the driver."""
    slices = max(4 * trees.sparkSession.sparkContext.defaultParallelism, trees.count() // SLICE_TREES)
    spread = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).alias("q")
    dealt = trees.withColumn("slice", F.pmod(F.xxhash64("block"), F.lit(slices)).cast("int")).alias("t")
    same = F.col("q.label") == F.col("t.label")
    met = spread.repartition(slices, "slice").join(
        dealt.repartition(slices, "slice").hint("merge"), (F.col("q.slice") == F.col("t.slice"))
        & (F.col("q.length") == F.col("t.length")) & (same if same_label else ~same))

    def search(batches):
        current, state, names = None, None, None

        def results():
            place, rank = np.nonzero(state.scores > -np.inf)
            return pa.RecordBatch.from_arrays(
                [pa.array(names[place]), pa.array(state.scores[place, rank].astype(np.int64)),
                 pa.array(state.ids[place, rank])], ["query", "score", "id"])

        for batch in batches:
            for i in range(batch.num_rows):
                asked, tree = (c[i] for c in batch.columns)
                if asked["block"] != current:
                    if state is not None:
                        yield results()
                    current, names = asked["block"], _numbers(asked, "query")
                    state = Search(_numbers(asked, "row"), _matrix(asked), _numbers(asked, "low"),
                                   _numbers(asked, "high"), k)
                state.run(Tree(_numbers(tree, "row"), _numbers(tree, "id"), _matrix(tree)))
        if state is not None:
            yield results()

    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, k)
    return met.select(F.struct("q.*"), F.struct("t.*")).mapInArrow(
        search, "query long, score long, id long").groupBy("query").agg(best.alias("found"))


def hard_negatives(table: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Mine hard negatives for the rows of ``table`` (vec_id, embedding, label) that fulfil
    the condition ``anchor``.

    Components are rounded down to 1/256, and a score is the inner product in those units.
    An anchor's positives are its best ``positives`` other rows of the same label. For each,
    its best ``negatives`` rows of other labels are returned whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's: anchor_id, positive_id, rank
    from 1, negative_id, positive_score, negative_score.

    Rows without label, and vectors that are null or hold null or non-finite numbers, take
    no part. Only vectors of equal length are compared. Repeated rows are rows of their own;
    ones without vec_id come last among equal scores. Scores are exact up to 2**53. An empty
    table gives an empty result; further columns are ignored."""
    usable = F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = written(table.filter(usable).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce("vec_id", F.lit(NO_ID)).alias("id"),
        F.size("embedding").alias("length"), F.col("label").cast("string").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor")), "points")
    trees = _packed(rows.drop("anchor"), TREE_ROWS)
    anchors = rows.filter("anchor").drop("anchor")
    asked = anchors.select("*", F.col("row").alias("query"), F.lit(float("-inf")).alias("low"),
                           F.lit(float("inf")).alias("high"))
    window = ("low", "high", "query")
    near = _best(_packed(asked, QUERY_ROWS, window), trees, positives, True)
    score = -F.col("positive.minus")
    pairs = written(
        anchors.join(near, F.col("row") == F.col("query")).select(
            *anchors.columns, F.explode("found").alias("positive"))
        .select(*anchors.columns, F.monotonically_increasing_id().alias("query"),
                F.col("positive.id").alias("positive_id"), score.alias("positive_score"),
                F.ceil(score * least_percent / 100).cast("double").alias("low"),
                F.floor(score * most_percent / 100).cast("double").alias("high")), "positives")
    asked = pairs.filter("low <= high").select(*anchors.columns, *window)
    hard = _best(_packed(asked, QUERY_ROWS, window), trees, negatives, False).withColumnRenamed("query", "of")
    known = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return (pairs.join(hard, F.col("query") == F.col("of"))
            .select("id", "positive_id", "positive_score", F.posexplode("found").alias("place", "negative"))
            .select(known("id").alias("anchor_id"), known("positive_id").alias("positive_id"),
                    (F.col("place") + 1).alias("rank"), known("negative.id").alias("negative_id"),
                    "positive_score", (-F.col("negative.minus")).alias("negative_score")))
