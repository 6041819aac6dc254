"""Markov analysis of fleet movement between yards.

The one-step transition matrix P has one entry per (origin, destination)
yard pair with at least one return, so its size is bounded by the square of
the number of yards, not by the number of rentals. Building P is a single
partial aggregation over the rentals; everything after runs on P.

* ``multi_step`` propagates a distribution through P as Spark joins, one
  small checkpointed vector per step.
* ``stationary`` needs many more steps, and takes twice as many with each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstar.plans.fleet import current, returned_moves

MOVE_COLS = ["patio_retirada_id", "patio_devolucao_id", "devolucao_real"]
STEPS = 10
TOLERANCE = 1e-12
MAX_ITERATIONS = 10_000


def transition_counts(rentals: DataFrame) -> DataFrame:
    """(i, j, n): returns from yard i to yard j. Rentals without a pickup
    yard carry no origin and are left out."""
    moves = returned_moves(rentals).filter(F.col("patio_retirada_id").isNotNull())
    return moves.groupBy(F.col("patio_retirada_id").alias("i"),
                         F.col("patio_devolucao_id").alias("j")).agg(F.count(F.lit(1)).alias("n"))


def transition_matrix(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(P as (i, j, p), yards as (patio_id, out_n)). A yard with no
    outgoing movement stays put: P(i, i) = 1."""
    out = counts.groupBy("i").agg(F.sum("n").alias("out_n"))
    yards = (counts.select(F.col("i").alias("patio_id")).union(counts.select("j"))
             .distinct().join(out.withColumnRenamed("i", "patio_id"), "patio_id", "left")
             .select("patio_id", F.coalesce("out_n", F.lit(0)).cast("bigint").alias("out_n")))
    moving = counts.join(out, "i").select("i", "j", (F.col("n") / F.col("out_n")).alias("p"))
    absorbing = yards.filter(F.col("out_n") == 0).select(
        F.col("patio_id").alias("i"), F.col("patio_id").alias("j"), F.lit(1.0).alias("p"))
    return moving.unionByName(absorbing), yards


def _step(vector: DataFrame, matrix: DataFrame, yards: DataFrame) -> DataFrame:
    moved = (vector.join(matrix, vector["patio_id"] == matrix["i"])
             .groupBy(F.col("j").alias("patio_id"))
             .agg(F.sum(F.col("probabilidade") * F.col("p")).alias("probabilidade")))
    return (yards.select("patio_id").join(moved, "patio_id", "left")
            .select("patio_id", F.coalesce("probabilidade", F.lit(0.0)).alias("probabilidade")))


def multi_step(rentals: DataFrame, steps: int = STEPS) -> DataFrame:
    """Yard distribution after 0..``steps`` steps, starting from each yard's
    share of all movements as origin."""
    counts = transition_counts(rentals).checkpoint()
    matrix, yards = transition_matrix(counts)
    matrix, yards = matrix.checkpoint(), yards.checkpoint()
    total = yards.agg(F.sum("out_n")).first()[0] or 1
    vector = yards.select("patio_id", (F.col("out_n") / F.lit(float(total)))
                          .alias("probabilidade")).checkpoint()
    parts = [vector.withColumn("passo", F.lit(0))]
    for k in range(1, steps + 1):
        vector = _step(vector, matrix, yards).checkpoint()
        parts.append(vector.withColumn("passo", F.lit(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("passo").cast("int"), "patio_id", "probabilidade")


def stationary(rentals: DataFrame, tol: float = TOLERANCE,
               max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """Stationary distribution from the uniform vector: squaring the matrix doubles
    the steps taken, until that changes no yard's share by more than ``tol``."""
    matrix, yards = transition_matrix(transition_counts(rentals).checkpoint())
    matrix, yards = matrix.checkpoint(), yards.select("patio_id").checkpoint()
    n, steps, change = max(yards.count(), 1), 1, 1.0
    while change > tol and 2 * steps <= max_iter:
        onward = matrix.select(F.col("i").alias("via"), F.col("j").alias("to"), F.col("p").alias("q"))
        twice = (matrix.join(onward, F.col("j") == F.col("via")).groupBy("i", F.col("to").alias("j"))
                 .agg(F.sum(F.col("p") * F.col("q")).alias("p")).checkpoint())
        moved = twice.unionByName(matrix.withColumn("p", -F.col("p"))).groupBy("j").agg(F.sum("p").alias("d"))
        change = (moved.agg(F.max(F.abs("d"))).first()[0] or 0.0) / n
        matrix, steps = twice, 2 * steps
    share = matrix.groupBy(F.col("j").alias("patio_id")).agg((F.sum("p") / n).alias("share"))
    return yards.join(share, "patio_id", "left").select(
        "patio_id", F.coalesce("share", F.lit(0.0)).alias("probabilidade"), F.lit(steps).alias("iteracoes"))


def multi_step_yard_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the fleet drifts: yard distribution after k = 0..10 steps."""
    return multi_step(current(spark, source_dir, "locacoes", MOVE_COLS))


def stationary_yard_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-run share of the fleet at each yard."""
    return stationary(current(spark, source_dir, "locacoes", MOVE_COLS))
