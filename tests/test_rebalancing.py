"""Whole-vehicle transfers keep the fleet's size and follow the expected need."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from compare import duck
from conftest import data_dir
from yardstar.plans.models import rental_demand_forecast
from yardstar.plans.rebalancing import fleet_rebalancing_plan, whole_transfers


def check_laws(plan: pd.DataFrame) -> None:
    plan = plan.sort_values("dia")
    assert (plan.groupby("dia")["mover"].sum() == 0).all()
    need = plan["retiradas_previstas"] - plan["devolucoes_previstas"]
    so_far = pd.DataFrame({"need": need, "mover": plan["mover"]}).groupby(plan["patio_id"]).cumsum()
    assert ((so_far["need"] - so_far["mover"]).abs() < 1 + 1e-6).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_plan(spark, scale):
    source = data_dir(scale)
    plan = fleet_rebalancing_plan(spark, source).toPandas()
    check_laws(plan)
    forecast = {r.patio_retirada_id: r.previsao for r in rental_demand_forecast(spark, source).collect()}
    for yard, rows in plan.groupby("patio_id"):
        assert len(rows) == 29 and np.isclose(rows["retiradas_previstas"].sum(), forecast.get(yard, 0))
    assert (plan["retiradas_previstas"] >= 0).all() and not plan.duplicated(["dia", "patio_id"]).any()

    # The returns, from the movements counted independently.
    moves = duck(source, """
        SELECT patio_retirada_id AS i, patio_devolucao_id AS j, count(*) AS n FROM (
          SELECT * FROM locacoes QUALIFY row_number() OVER (
            PARTITION BY locacao_id ORDER BY extraido_em DESC, empresa_id) = 1)
        WHERE devolucao_real < TIMESTAMP '2025-06-01' AND i IS NOT NULL AND j IS NOT NULL GROUP BY ALL""")
    yards = sorted(set(plan["patio_id"]) | set(moves["i"]) | set(moves["j"]))
    counts = moves.pivot(index="i", columns="j", values="n").reindex(index=yards, columns=yards).fillna(0).to_numpy()
    stay = np.diag((counts.sum(axis=1) == 0).astype(float))
    matrix = (counts + stay) / (counts + stay).sum(axis=1, keepdims=True)
    wide = lambda c: plan.pivot(index="dia", columns="patio_id", values=c).reindex(columns=yards).fillna(0).to_numpy()
    assert np.allclose(wide("retiradas_previstas") @ matrix, wide("devolucoes_previstas"))


def test_whole_numbers_and_ties(spark):
    day = dt.date(2025, 6, 1)
    needs = [(day + dt.timedelta(days=d), y, x, 0.0, x) for d, row in enumerate(
        [(1.0, -1.0, 0.0, 0.0), (0.5, 0.5, -0.5, -0.5), (0.25, 0.25, 0.25, -0.75)]) for y, x in enumerate(row)]
    plan = whole_transfers(spark.createDataFrame(
        needs, "dia date, patio_id long, retiradas_previstas double, devolucoes_previstas double, falta double")).toPandas()
    check_laws(plan)
    assert plan[plan["dia"] == day].sort_values("patio_id")["mover"].tolist() == [1, -1, 0, 0]
