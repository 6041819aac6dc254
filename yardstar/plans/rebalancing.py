"""Daily vehicle transfers between yards that cover the expected pickups.

The forecast pickups of a yard take vehicles away and the transition matrix tells where
they come back. What is missing at a yard by the end of each day is rounded to whole
vehicles so that nothing is created or lost: all yards round down first, and those with
the largest remainders round up until the day's total is 0. A day's transfers are the
difference from the day before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstar.functions.temporal import ts_literal
from yardstar.plans.fleet import current
from yardstar.plans.markov import transition_counts, transition_matrix
from yardstar.plans.models import FORECAST_DAYS, FORECAST_START, HISTORY_DAYS, rental_demand_forecast


def weekday_weights(rentals: DataFrame, start: dt.date, days: int) -> list[tuple[dt.date, float]]:
    """Share of each coming day in the pickups of a period, by how the weeks before
    ``start`` spread over the days of the week."""
    day = F.col("retirada_real").cast("date")
    past = dict(rentals.filter((day >= F.lit(start - dt.timedelta(days=HISTORY_DAYS))) & (day < F.lit(start)))
                .groupBy(F.weekday(day)).count().collect())  # seven rows
    coming = [start + dt.timedelta(days=i) for i in range(days)]
    weights = [past.get(d.weekday(), 0) for d in coming]
    return [(d, w / sum(weights) if sum(weights) else 1 / days) for d, w in zip(coming, weights)]


def whole_transfers(needs: DataFrame) -> DataFrame:
    """Add ``mover`` to rows of dia, patio_id and falta, the vehicles a yard lacks that day
    (over all yards 0 in sum): whole vehicles that sum to 0 each day and stay within 1 of
    what is lacking so far."""
    so_far = Window.partitionBy("patio_id").orderBy("dia")
    on_day = Window.partitionBy("dia")  # one row per yard
    total = F.round(F.sum("falta").over(so_far), 9)
    remainder = F.col("total") - F.floor("total")
    rank = F.row_number().over(on_day.orderBy(remainder.desc(), "patio_id"))
    rounded = F.floor("total") + (F.col("rank") <= F.col("up")).cast("bigint")
    return (needs.withColumn("total", total).withColumn("rank", rank)
            .withColumn("up", -F.sum(F.floor("total")).over(on_day)).withColumn("whole", rounded)
            .withColumn("mover", F.col("whole") - F.coalesce(F.lag("whole").over(so_far), F.lit(0)))
            .drop("total", "rank", "up", "whole"))


def fleet_rebalancing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles to bring in (positive) or take away per yard and day of June 2025, planned
    from what was known before."""
    start = ts_literal(FORECAST_START)
    rentals = current(spark, source_dir, "locacoes",
                      ["retirada_real", "devolucao_real", "patio_retirada_id", "patio_devolucao_id"])
    back = rentals.filter(F.col("devolucao_real") < start)
    matrix, _ = transition_matrix(transition_counts(back).checkpoint())
    yards = (rentals.filter(F.col("retirada_real") < start).select(F.col("patio_retirada_id").alias("patio_id"))
             .union(back.select("patio_devolucao_id")).filter("patio_id IS NOT NULL").distinct())
    # A yard that no return has left or reached keeps its vehicles, like one none has left.
    alone = yards.join(matrix, F.col("patio_id") == F.col("i"), "left_anti").select(
        F.col("patio_id").alias("i"), F.col("patio_id").alias("j"), F.lit(1.0).alias("p"))
    matrix = matrix.unionByName(alone)
    days = F.explode(F.array(*(F.struct(F.lit(d).alias("dia"), F.lit(w).alias("parte"))
                               for d, w in weekday_weights(rentals, FORECAST_START, FORECAST_DAYS))))
    forecast = rental_demand_forecast(spark, source_dir)
    pickups = (yards.join(forecast, F.col("patio_id") == F.col("patio_retirada_id"), "left")
               .select("patio_id", F.coalesce("previsao", F.lit(0.0)).alias("previsao"), days.alias("d"))
               .select("d.dia", "patio_id", (F.col("previsao") * F.col("d.parte")).alias("retiradas_previstas"))
               .checkpoint())
    returns = (pickups.join(matrix, F.col("patio_id") == F.col("i")).groupBy("dia", F.col("j").alias("patio_id"))
               .agg(F.sum(F.col("retiradas_previstas") * F.col("p")).alias("devolucoes_previstas")))
    needs = (pickups.join(returns, ["dia", "patio_id"], "left")
             .withColumn("devolucoes_previstas", F.coalesce("devolucoes_previstas", F.lit(0.0)))
             .withColumn("falta", F.col("retiradas_previstas") - F.col("devolucoes_previstas")))
    return whole_transfers(needs).drop("falta")
