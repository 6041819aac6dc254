"""Near-duplicate vectors by exact comparison of shards.

The distinct vectors of a label are dealt into shards of bounded size. Every two
shards of a label are compared in full, as blockwise matrix products in double
precision, so no link is missed. Links are united into components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yardstar.llm.common import written
from yardstar.llm.components import connected_components

SIMILARITY = 0.98
SHARD_ROWS = 4096
QUERY_ROWS = 512


def links_between(queries: np.ndarray, vectors: np.ndarray, similarity: float) -> np.ndarray:
    """All pairs (query, vector) of unit vectors whose cosine is at least ``similarity``."""
    pairs = [np.argwhere(queries[low:low + QUERY_ROWS] @ vectors.T >= similarity) + [low, 0]
             for low in range(0, len(queries), QUERY_ROWS)]
    return np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest place that each of ``n`` places reaches over ``pairs``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        np.minimum.at(new, pairs[:, 0], low)
        np.minimum.at(new, pairs[:, 1], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _unit(data: bytes, n: int) -> np.ndarray:
    vectors = np.frombuffer(data, np.float32).reshape(n, -1).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("node")
    return pd.DataFrame({"group": rows["group"].iloc[:1], "shard": rows["shard"].iloc[:1],
                         "nodes": [rows["node"].to_numpy()], "copies": [rows["copies"].to_numpy()],
                         "vectors": [np.stack(rows["embedding"]).astype(np.float32).tobytes()]})


def near_duplicate_vectors(table: DataFrame, similarity: float = SIMILARITY,
                           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``.

    Takes vec_id, embedding and label; returns vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reached) and kept (whether the row has
    it), one row per input row. Rows without label or vec_id, and vectors that are
    null, empty, zero or hold null or non-finite numbers, link with nothing. Vectors
    of different length never link. Equal vectors are searched once. An empty table
    gives an empty result; further columns are ignored."""
    table = table.select("vec_id", "embedding", "label")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number)
              & F.exists("embedding", lambda x: x != 0))
    group = F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string"))
    nodes = written(table.filter(usable).groupBy(group.alias("group"), "embedding")
                    .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    counts = nodes.groupBy(F.col("group").alias("of")).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards"))
    shards = written(nodes.join(counts, F.col("group") == F.col("of"))
                     .withColumn("shard", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int"))
                     .select("group", "shard", "node", "copies", "embedding").groupBy("group", "shard")
                     .applyInPandas(_pack, "group string, shard int, nodes array<long>, copies array<long>, "
                                           "vectors binary"), "vector-shards")

    def link(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                side = lambda s: (np.array(row.column(f"{s}_nodes")[0].as_py()),
                                  np.array(row.column(f"{s}_copies")[0].as_py()))
                (a, a_copies), (b, b_copies) = side("l"), side("r")
                left = _unit(row.column("l_vectors")[0].as_py(), len(a))
                same = row.column("same")[0].as_py()
                right = left if same else _unit(row.column("r_vectors")[0].as_py(), len(b))
                pairs = links_between(left, right, similarity)
                if same:
                    pairs = pairs[pairs[:, 0] < pairs[:, 1]]
                    nodes, copies = a, a_copies
                else:
                    pairs = pairs + [0, len(a)]
                    nodes, copies = np.concatenate([a, b]), np.concatenate([a_copies, b_copies])
                links = np.zeros(len(nodes), np.int64)
                np.add.at(links, pairs[:, 0], copies[pairs[:, 1]])
                np.add.at(links, pairs[:, 1], copies[pairs[:, 0]])
                at = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[at]), pa.array(nodes[_roots(len(nodes), pairs)[at]]), pa.array(links[at])],
                    ["a", "b", "links"])

    side = lambda s: shards.select(*(F.col(c).alias(f"{s}_{c}") for c in shards.columns))
    joined = (side("l").join(side("r"), (F.col("l_group") == F.col("r_group")) & (F.col("l_shard") <= F.col("r_shard")))
              .withColumn("same", F.col("l_shard") == F.col("r_shard")).repartition("l_group", "l_shard", "r_shard"))
    found = written(joined.mapInArrow(link, "a long, b long, links long"), "vector-links")
    linked = (found.groupBy(F.col("a").alias("member")).agg(F.sum("links").alias("links"))
              .join(connected_components(found.select("a", "b")).withColumnRenamed("node", "at"),
                    F.col("member") == F.col("at"), "left"))
    classes = (nodes.join(linked, F.col("node") == F.col("member"), "left")
               .select(F.col("group").alias("of"), F.col("embedding").alias("vector"), "node",
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component"))
    found = F.coalesce("component", "node", "vec_id")
    return (table.withColumn("group", F.when(usable, group))
            .join(classes, (F.col("group") == F.col("of")) & (F.col("embedding") == F.col("vector")), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), found.alias("component_id"),
                    F.coalesce(F.col("vec_id") == found, F.lit(True)).alias("kept")))


def vector_dedup_report(spark, source_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
