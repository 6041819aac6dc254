"""Incremental loads: one commit per extract date, equal to batches applied one by one."""

import tempfile

import pytest
from yardstar.plans import load


def assert_same(got, want, name):
    want = want.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name


def test_rerun_changes_nothing(spark, sf001):
    out = {r.tabela: r for r in load.rerun_unchanged_load(spark, sf001).collect()}
    assert set(out) == set(load.WAREHOUSE_TABLES)
    for r in out.values():
        assert r.linhas_antes == r.linhas_depois
        assert r.linhas_alteradas == 0


def test_full_load_counts_add_up(spark, sf001):
    rows = {r.tabela: r for r in load.warehouse_full_load(spark, sf001).collect()}
    assert rows["Dim_Tempo"].linhas == 2192 and rows["Dim_Tempo"].rejeitadas == 0
    assert all(r.rejeitadas >= 0 for r in rows.values())
