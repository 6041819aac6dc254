"""Mixes sources to target weights by hash thresholds.

Each document has a place on a hash line. A histogram of words by source and hash
bucket shows up to which bucket a source's budget reaches; only that boundary
bucket is looked at again, first in finer buckets, then document by document. All
other documents are taken or left by comparing their hash with the threshold. What
a long document leaves of the budget goes to shorter ones behind it in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from yardstar.llm.common import written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BUCKET_ROWS = 64
MOST_BUCKETS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Word budget of each source: ``share`` of all words, split by weights that
    repeat over the sources in code-point order (null last). A source gets at most
    ``most_copies`` times its words; what exceeds that goes to the others by weight."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (place % len(weights) + 1).cast("int")).cast("double"))
            .withColumn("most", F.col("source_size") * F.lit(float(most_copies))))
    rows = written(rows, "source-sizes")
    # Sources reach their limit in the order of limit / weight as the level rises.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    level = (rows.select((F.col("most") / F.col("weight")).alias("limit"),
                         ((F.lit(share * total) - full) / open_).alias("level"))
             .filter(F.col("level") <= F.col("limit") * (1 + 1e-12)).agg(F.max("level")).first()[0])
    reached = F.col("most") if level is None else F.least("most", F.col("weight") * F.lit(level))
    return rows.select("source", "source_size", "rows", reached.alias("target"))


def _narrowed(docs: DataFrame, state: DataFrame) -> DataFrame:
    """Move each source's threshold to the start of the bucket its budget ends in."""
    width = F.expr("(high - low) div least(greatest(rows div %d, 1), %d) + 1" % (BUCKET_ROWS, MOST_BUCKETS))
    inside = (docs.join(state, docs["source"].eqNullSafe(state["of"]))
              .filter((F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
              .withColumn("width", width)
              .groupBy("of", "low", "high", "rest", "width",
                       F.expr("(place - low) div width").alias("bucket"))
              .agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
    order = Window.partitionBy("of").orderBy("bucket")
    before = F.sum("words").over(order) - F.col("words")
    start = F.col("low") + F.col("bucket") * F.col("width")
    # The last bucket that starts within the budget holds the threshold.
    return (inside.withColumn("before", before).filter(F.col("before") <= F.col("rest"))
            .groupBy("of").agg(F.max_by(F.struct(
                start.alias("low"), F.least(F.col("high"), start + F.col("width")).alias("high"),
                (F.col("rest") - F.col("before")).alias("rest"), "rows"), "bucket").alias("x"))
            .select("of", "x.*"))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take the boundary bucket's documents in hash order, passing over any that
    no longer fits. A last row, at place -1, holds the budget that is left."""
    rows, taken = rows.sort_values("place"), []
    rest = rows["rest"].iloc[0]
    for size in rows["size"]:
        taken.append(size <= rest)
        rest -= size * taken[-1]
    left = rows.iloc[:1].assign(place=-1, rest=rest)
    return pd.concat([rows[taken], left])[["of", "place", "high", "rest"]]


def _thresholds(slim: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of places that sources take, with the longest document taken there, and
    single places. Each pass starts behind the last one's boundary bucket, with the
    documents that still fit, and ends when there are none."""
    docs, spans, single = slim, [], []
    while True:
        edge = written(_narrowed(docs, written(_narrowed(docs, state), "coarse-thresholds")), "thresholds")
        spans.append(state.select("of", F.col("low").alias("start"), "longest")
                     .join(edge.select(F.col("of").alias("edge_of"), F.col("low").alias("end")),
                           F.col("of").eqNullSafe(F.col("edge_of"))).select("of", "start", "end", "longest"))
        inside = (docs.join(edge, docs["source"].eqNullSafe(edge["of"]))
                  .filter((F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
                  .groupBy("of", "place", "high", "rest").agg(F.sum("size").alias("size")))
        filled = written(inside.groupBy("of").applyInPandas(_fill, "of string, place long, high long, rest double"),
                         "boundary-documents")
        single.append(filled.filter("place >= 0").select("of", "place"))
        left = filled.filter("place < 0").select("of", F.col("high").alias("low"), "rest")
        docs = written(docs.join(left, docs["source"].eqNullSafe(left["of"]))
                       .filter((F.col("place") >= F.col("low")) & F.col("size").between(1, F.col("rest")))
                       .select("source", "size", "place", "low", "rest"), "documents-that-fit")
        state = docs.groupBy(F.col("source").alias("of"), "low", F.lit(1 << 62).alias("high"), "rest",
                             F.col("rest").alias("longest")).agg(F.count("*").alias("rows"))
        docs = docs.select("source", "size", "place")
        if not docs.take(1):
            return reduce(DataFrame.union, spans), reduce(DataFrame.union, single)


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """How often a mix takes each document. Returns ``document`` (a struct of all
    input columns), size (words), source_size, target and copies.

    A source is taken whole as often as its target allows, and once more up to a
    hash threshold. Behind it, documents are taken as long as any fits, so that no
    document left out there would fit what is missing to the target. The
    choice depends on doc_id and text alone: runs agree, and rows that repeat both
    are taken together. Null and empty texts have size 0; a null source is a source;
    an empty table gives an empty result."""
    docs = docs.select(F.struct("*").alias("document")).select(
        "document", F.col("document.source").alias("source"),
        F.coalesce(F.regexp_count("document.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("document.doc_id", "document.text"), 2).alias("place"))
    slim = written(docs.select("source", "size", "place"), "document-sizes")
    targets = source_targets(slim, weights, share, most_copies)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = written(targets.withColumn("whole", whole.cast("int")), "source-targets")
    state = targets.select(
        F.col("source").alias("of"), F.lit(0).cast("long").alias("low"), F.lit(1 << 62).alias("high"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"),
        F.col("source_size").cast("double").alias("longest"), "rows")
    spans, single = _thresholds(slim, state)
    spans = spans.groupBy("of").agg(F.collect_list(F.struct("start", "end", "longest")).alias("spans"))
    limits = written(targets.join(spans, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("limit_of"), "source_size", "target", "whole", "spans"), "limits")
    extra = single.select(F.col("of").alias("extra_of"), F.col("place").alias("extra_place"))
    within = F.exists("spans", lambda s: (F.col("place") >= s["start"]) & (F.col("place") < s["end"])
                      & (F.col("size") <= s["longest"]))
    more = within | F.col("extra_place").isNotNull()
    return (docs.join(limits, F.col("source").eqNullSafe(F.col("limit_of")))
            .join(extra, F.col("source").eqNullSafe(F.col("extra_of"))
                  & (F.col("place") == F.col("extra_place")), "left")
            .select("document", "size", "source_size", "target",
                    (F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")).alias("copies")))


def mixing_report(spark, source_dir: str) -> DataFrame:
    """Words the mix takes from each document, beside its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
