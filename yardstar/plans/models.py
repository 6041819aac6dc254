"""Models trained with Spark ML on rentals known at pickup time.

Features never use what is only known at return (return time, return yard,
final amount). Training and scoring are split by pickup date, so a model is
judged on rentals that start after everything it learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.functions.temporal import ts_literal
from yardstar.plans.fleet import current, vehicle_class
from yardstar.warehouse import MODELS, Warehouse

C = schemas.COMPANY
SPLIT = dt.datetime(2025, 1, 1)
LATE_MARGIN = "INTERVAL 1 HOUR"


def _split_ts(value: dt.datetime):
    return ts_literal(value)


def pickup_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals with what is known at pickup: company, yard, class, customer
    type, planned duration, price and pickup calendar position."""
    r = current(spark, source_dir, "locacoes",
                ["patio_retirada_id", "retirada_real", "devolucao_prevista", "devolucao_real",
                 "patio_devolucao_id", "cliente_id", "veiculo_id", "valor_previsto", "reserva_id"])
    cust = current(spark, source_dir, "clientes", ["tipo_pessoa"]).select(
        F.col("cliente_id"), F.col("tipo_pessoa").alias("tipo_cliente"))
    return (r.join(vehicle_class(spark, source_dir), "veiculo_id", "left")
            .join(cust, "cliente_id", "left")
            .select("locacao_id", C, "patio_retirada_id", "retirada_real", "devolucao_prevista",
                    "devolucao_real", "patio_devolucao_id", "cliente_id",
                    F.coalesce(F.col("grupo_veiculo"), F.lit("?")).alias("grupo"),
                    F.coalesce(F.col("tipo_cliente"), F.lit("?")).alias("tipo_cliente"),
                    F.coalesce(F.col("patio_retirada_id").cast("string"), F.lit("?")).alias("patio"),
                    F.coalesce(F.col(C), F.lit("?")).alias("empresa"),
                    (F.timestamp_diff("MINUTE", "retirada_real", "devolucao_prevista") / 60.0)
                    .alias("horas_previstas"),
                    F.hour("retirada_real").cast("double").alias("hora"),
                    F.dayofweek("retirada_real").cast("string").alias("dia_semana"),
                    F.coalesce(F.col("valor_previsto").cast("double"), F.lit(0.0)).alias("valor"),
                    F.col("reserva_id").isNull().cast("double").alias("sem_reserva")))


CATEGORICAL = ["empresa", "patio", "grupo", "tipo_cliente", "dia_semana"]
NUMERIC = ["horas_previstas", "hora", "valor", "sem_reserva"]


def _classifier(label: str) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["num_s"],
                          outputCol="features")
    num = VectorAssembler(inputCols=NUMERIC, outputCol="num", handleInvalid="keep")
    scale = StandardScaler(inputCol="num", outputCol="num_s", withMean=True, withStd=True)
    lr = LogisticRegression(labelCol=label, featuresCol="features", regParam=0.01, maxIter=50)
    return Pipeline(stages=idx + [ohe, num, scale, vec, lr])


def late_return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a rental returns more than an hour late, learned from
    pickups before 2025 and scored for pickups from 2025 on."""
    feats = pickup_features(spark, source_dir).filter(F.col("devolucao_real") > F.col("retirada_real"))
    feats = feats.withColumn("atraso", (F.col("devolucao_real") > F.col("devolucao_prevista")
                                        + F.expr(LATE_MARGIN)).cast("double"))
    # The model passes over the features many times; stored, they are joined only once.
    wh = Warehouse(spark, source_dir)
    feats = wh.publish(feats, MODELS, "late_return")
    # A rental without a due time has no label to learn from, but gets a score
    # for the usual planned duration.
    train = feats.filter((F.col("retirada_real") < _split_ts(SPLIT)) & F.col("horas_previstas").isNotNull())
    usual = train.agg(F.avg("horas_previstas")).first()[0] or 0.0
    score = feats.filter(F.col("retirada_real") >= _split_ts(SPLIT)).fillna({"horas_previstas": usual})
    model = _classifier("atraso").fit(train)
    return model.transform(score).select(
        "locacao_id", vector_to_array("probability")[1].alias("prob_atraso"))


def return_yard_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the return yard: the most frequent one, in rentals picked up before 2025,
    of the same pickup yard and company, then of the pickup yard alone, else the pickup
    yard itself. A rental without a pickup yard gets that of its company, then of all."""
    r = current(spark, source_dir, "locacoes",
                ["devolucao_real", "patio_devolucao_id", "patio_retirada_id", "retirada_real"]) \
        .filter(F.col("devolucao_real").isNotNull() & F.col("patio_devolucao_id").isNotNull())
    train = r.filter(F.col("retirada_real") < _split_ts(SPLIT))
    test = r.filter(F.col("retirada_real") >= _split_ts(SPLIT))

    def mode(keys, name):
        counts = train.groupBy(*keys, "patio_devolucao_id").count()
        most = F.max_by("patio_devolucao_id", F.struct("count", -F.col("patio_devolucao_id")))
        return counts.groupBy(*keys).agg(most.alias(name))

    usual = mode([], "usual").first()["usual"]
    return (test.join(mode(["patio_retirada_id", C], "of_both"), ["patio_retirada_id", C], "left")
            .join(mode(["patio_retirada_id"], "of_yard"), "patio_retirada_id", "left")
            .join(mode([C], "of_company"), C, "left")
            .select("locacao_id", F.coalesce("of_both", "of_yard", "patio_retirada_id", "of_company",
                                             F.lit(usual).cast("bigint"))
                    .alias("patio_previsto")))


FORECAST_START = dt.date(2025, 6, 1)
FORECAST_DAYS = 29
HISTORY_DAYS = 91


def rental_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per yard from 2025-06-01 to 2025-06-29.

    Each yard's daily pickup rate over the 91 days before June is scaled by
    a seasonal factor pooled over all yards and all earlier years: the ratio of
    June's daily rate to the daily rate of the 91 days before it."""
    r = current(spark, source_dir, "locacoes", ["retirada_real", "patio_retirada_id"]).filter(
        F.col("retirada_real") < ts_literal(FORECAST_START))
    day = F.col("retirada_real").cast("date")
    recent_from = FORECAST_START - dt.timedelta(days=HISTORY_DAYS)
    recent = r.filter(day >= F.lit(recent_from)).groupBy("patio_retirada_id") \
        .agg((F.count(F.lit(1)) / HISTORY_DAYS).alias("taxa"))
    seen = r.select("patio_retirada_id").distinct()
    into_june = F.datediff(day, F.make_date(F.year(day), F.lit(FORECAST_START.month), F.lit(1)))
    june_n, before_n = r.filter(F.year(day) < FORECAST_START.year).agg(
        F.count_if(into_june.between(0, FORECAST_DAYS - 1)),
        F.count_if(into_june.between(-HISTORY_DAYS, -1))).first()
    factor = (june_n / FORECAST_DAYS) / (before_n / HISTORY_DAYS) if before_n else 1.0
    return (seen.join(recent, "patio_retirada_id", "left")
            .select("patio_retirada_id",
                    (F.coalesce("taxa", F.lit(0.0)) * F.lit(float(factor)) * FORECAST_DAYS)
                    .alias("previsao")))


SEGMENTS = 5


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means segments of customers by rental frequency, spend, mean
    duration and how concentrated they are on their preferred yard."""
    r = current(spark, source_dir, "locacoes",
                ["cliente_id", "patio_retirada_id", "valor_final", "retirada_real",
                 "devolucao_real"]).filter(F.col("cliente_id").isNotNull())
    per_yard = r.groupBy("cliente_id", "patio_retirada_id").count()
    top = per_yard.groupBy("cliente_id").agg(F.max("count").alias("_top"),
                                             F.sum("count").alias("_n"))
    stats = r.groupBy("cliente_id").agg(
        F.count(F.lit(1)).cast("double").alias("frequencia"),
        F.coalesce(F.sum("valor_final"), F.lit(0)).cast("double").alias("gasto"),
        F.coalesce(F.avg(F.timestamp_diff("HOUR", "retirada_real", "devolucao_real")), F.lit(0.0))
        .cast("double").alias("duracao_media_horas"))
    feats = stats.join(top, "cliente_id").withColumn(
        "patio_preferido_share", F.col("_top") / F.col("_n")).drop("_top", "_n")
    cols = ["frequencia", "gasto", "duracao_media_horas", "patio_preferido_share"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=SEGMENTS, seed=42, featuresCol="features", predictionCol="segmento")
    model = Pipeline(stages=[vec, scale, km]).fit(feats)
    return model.transform(feats).select("cliente_id", F.col("segmento").cast("int"), *cols)
