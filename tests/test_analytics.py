"""Markov, sketch, calendar and model jobs against brute force or held-out data."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from yardstar.plans import markov, models, sketches
from yardstar.plans.dimensions import holiday_calendar
from yardstar.plans.fleet import current


def _matrix(spark, src):
    moves = (current(spark, src, "locacoes")
             .filter("devolucao_real IS NOT NULL AND patio_devolucao_id IS NOT NULL "
                     "AND patio_retirada_id IS NOT NULL")
             .select("patio_retirada_id", "patio_devolucao_id").toPandas())
    ids = sorted(set(moves.patio_retirada_id) | set(moves.patio_devolucao_id))
    ix = {y: i for i, y in enumerate(ids)}
    counts = np.zeros((len(ids), len(ids)))
    for o, d in moves.itertuples(index=False):
        counts[ix[o], ix[d]] += 1
    out = counts.sum(axis=1)
    P = np.where(out[:, None] > 0, counts / np.maximum(out, 1)[:, None], 0.0)
    for i in np.where(out == 0)[0]:
        P[i, i] = 1.0
    return ids, ix, P, out


def test_multi_step_matches_numpy(spark):
    src = data_dir("sf0.01")
    ids, ix, P, out = _matrix(spark, src)
    p = out / out.sum()
    got = {(r.passo, r.patio_id): r.probabilidade
           for r in markov.multi_step_yard_distribution(spark, src).collect()}
    for k in range(11):
        for y in ids:
            assert abs(got[(k, y)] - p[ix[y]]) < 1e-9
        assert abs(sum(got[(k, y)] for y in ids) - 1) < 1e-9
        p = p @ P


def test_stationary_is_a_fixed_point(spark):
    src = data_dir("sf0.01")
    ids, ix, P, _ = _matrix(spark, src)
    rows = markov.stationary_yard_distribution(spark, src).collect()
    p = np.zeros(len(ids))
    for r in rows:
        p[ix[r.patio_id]] = r.probabilidade
    assert abs(p.sum() - 1) < 1e-9
    assert np.max(np.abs(p @ P - p)) < 1e-9


def test_sketches_within_their_bounds(spark):
    src = data_dir("sf0.01")
    rentals = current(spark, src, "locacoes")
    exact = {r[0]: r[1] for r in rentals.filter("cliente_id IS NOT NULL")
             .groupBy("patio_retirada_id").agg(F.countDistinct("cliente_id")).collect()}
    for r in sketches.approx_distinct_customers_by_yard(spark, src).collect():
        n = exact[r.patio_retirada_id]
        assert abs(r.clientes_aprox - n) <= (0.02 * n if n >= 1000 else 20)
    durations = (rentals.filter("devolucao_real > retirada_real")
                 .select("patio_retirada_id",
                         (F.timestamp_diff("SECOND", "retirada_real", "devolucao_real") / 86400.0)
                         .alias("d")).toPandas())
    for r in sketches.approx_rental_duration_quantiles(spark, src).collect():
        values = np.sort(durations[durations.patio_retirada_id == r.patio_retirada_id].d.values)
        n = len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            rank = np.searchsorted(values, v, side="right")
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1
    moves = rentals.filter("devolucao_real IS NOT NULL AND patio_devolucao_id IS NOT NULL")
    total = moves.count()
    pairs = {(r[0], r[1]): r[2] for r in moves.groupBy("patio_retirada_id", "patio_devolucao_id")
             .count().collect()}
    got = {(r.patio_origem, r.patio_destino): r.movimentos_aprox
           for r in sketches.approx_top_routes(spark, src).collect()}
    for pair, n in pairs.items():
        if n > 0.01 * total:
            assert pair in got
        if n < 0.009 * total:
            assert pair not in got
    for pair, v in got.items():
        assert abs(v - pairs[pair]) <= 0.001 * total


def test_holidays(spark):
    cal = {r.data_completa: r.feriado_br
           for r in holiday_calendar(spark, data_dir("sf0.001")).collect()}
    for day in [dt.date(2024, 3, 29), dt.date(2025, 4, 18), dt.date(2024, 11, 20),
                dt.date(2023, 4, 21), dt.date(2022, 12, 25), dt.date(2021, 9, 7)]:
        assert cal[day], day
    for day in [dt.date(2023, 11, 20), dt.date(2024, 3, 28), dt.date(2024, 7, 1)]:
        assert not cal[day], day


def test_models_on_held_out_rentals(spark):
    src = data_dir("sf0.01")
    rentals = current(spark, src, "locacoes")
    scores = models.late_return_risk_model(spark, src)
    assert scores.filter("prob_atraso < 0 OR prob_atraso > 1").count() == 0
    scored = scores.join(rentals, "locacao_id").filter("retirada_real >= '2025-01-01'")
    assert scored.count() == scores.count()
    pred = models.return_yard_prediction(spark, src).join(rentals, "locacao_id")
    acc, same = pred.agg(
        F.avg((F.col("patio_previsto") == F.col("patio_devolucao_id")).cast("double")),
        F.avg((F.col("patio_retirada_id") == F.col("patio_devolucao_id")).cast("double"))).first()
    assert acc >= 0.95 * same
    forecast = models.rental_demand_forecast(spark, src)
    assert forecast.filter("previsao < 0").count() == 0
    seg = models.customer_segments(spark, src)
    assert seg.select("cliente_id").distinct().count() == seg.count()
