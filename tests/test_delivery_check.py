"""Violations that a delivery brings or ends, against full checks without and with it."""

import datetime as dt

import pytest
from yardstar import schemas
from yardstar.plans.delivery_check import delivery_violations


def test_result_is_stored_before_it_is_read(spark):
    def feed(table, *rows):
        schema = schemas.FEEDS[table]
        return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)

    yard = lambda i, day: {"patio_id": i, "nome": "Centro", "empresa_id": "a", "extraido_em": dt.datetime(2025, 1, day)}
    staged = {t: feed(t) for t in schemas.FEED_ORDER} | {"patios": feed("patios", yard(1, 1))}
    later = {t: feed(t) for t in schemas.FEED_ORDER} | {"patios": feed("patios", yard(2, 2))}
    found = delivery_violations(staged, later)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Union" not in plan
    assert [(r.colunas, r.valor, r.antes, r.depois) for r in found.collect()] == [("nome", "Centro", 0, 2)]
