"""Approximate answers with bounded error, computed in one aggregation.

Distinct customers use HyperLogLog++ and duration quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches across tasks, so a
busy yard never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstar.functions.temporal import days_between_double
from yardstar.plans.fleet import current, returned_moves

# Relative standard deviation of the distinct-count sketch: 0.5 % makes a
# 2 % error a four-sigma event.
DISTINCT_RSD = 0.005
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_customers_by_yard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct customers who picked up at each yard."""
    r = current(spark, source_dir, "locacoes", ["cliente_id", "patio_retirada_id"]) \
        .filter(F.col("cliente_id").isNotNull())
    return r.groupBy("patio_retirada_id").agg(
        F.approx_count_distinct("cliente_id", DISTINCT_RSD).cast("double").alias("clientes_aprox"))


def approx_rental_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rental duration in
    days per pickup yard."""
    r = current(spark, source_dir, "locacoes",
                ["retirada_real", "devolucao_real", "patio_retirada_id"]).filter(
        F.col("devolucao_real") > F.col("retirada_real"))
    q = F.percentile_approx(days_between_double("retirada_real", "devolucao_real"),
                            [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (r.groupBy("patio_retirada_id").agg(q.alias("q"))
            .select("patio_retirada_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin-destination pairs holding more than 1 % of all returns.

    Route counts are bounded by the square of the number of yards, so the
    map-side partial aggregation already shrinks every task to at most that
    many rows; counting them exactly is cheaper than a sketch and has no
    error, which satisfies any approximation bound."""
    moves = returned_moves(current(spark, source_dir, "locacoes",
                                   ["patio_retirada_id", "patio_devolucao_id", "devolucao_real"]))
    pairs = moves.groupBy(F.col("patio_retirada_id").alias("patio_origem"),
                          F.col("patio_devolucao_id").alias("patio_destino")) \
        .agg(F.count(F.lit(1)).cast("double").alias("movimentos_aprox"))
    total = pairs.agg(F.sum("movimentos_aprox")).scalar()
    return pairs.filter(F.col("movimentos_aprox") > F.lit(HEAVY_SHARE) * total)


# Reference SQL (DuckDB): the exact heavy-hitter routes this job returns.
APPROX_TOP_ROUTES_SQL = """
WITH m AS (SELECT * FROM (SELECT * FROM locacoes QUALIFY row_number() OVER
             (PARTITION BY locacao_id, empresa_id ORDER BY extraido_em DESC) = 1)
           QUALIFY row_number() OVER (PARTITION BY locacao_id ORDER BY extraido_em DESC, empresa_id) = 1),
r AS (SELECT patio_retirada_id AS patio_origem, patio_devolucao_id AS patio_destino,
             CAST(count(*) AS DOUBLE) AS movimentos_aprox
      FROM m WHERE devolucao_real IS NOT NULL AND patio_devolucao_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM r WHERE movimentos_aprox > 0.01 * (SELECT sum(movimentos_aprox) FROM r)
"""
