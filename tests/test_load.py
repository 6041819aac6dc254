"""A full load replaces the one before it as a whole."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from yardstar import store
from yardstar.plans import load
from yardstar.plans.star import StarBuild


def test_load_of_changed_feeds_equals_a_fresh_one(spark, sf001):
    folder = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), os.path.join(folder, name))
    load.warehouse_full_load(spark, folder)
    first = load.current_load(spark, folder)
    half = tempfile.mkdtemp(prefix="feeds-", dir="/tmp") + "/locacoes.parquet"
    spark.read.parquet(f"{sf001}/locacoes.parquet").filter(F.col("locacao_id") % 2 == 0).write.parquet(half)
    os.remove(f"{folder}/locacoes.parquet")
    os.symlink(half, f"{folder}/locacoes.parquet")
    rows = {r.tabela: (r.linhas, r.rejeitadas) for r in load.warehouse_full_load(spark, folder).collect()}
    facts = load.current_load(spark, folder).read("dw", "Fato_Locacao")
    assert facts.count() == rows["Fato_Locacao"][0] < first.read("dw", "Fato_Locacao").count()
    assert min(rejected for _, rejected in rows.values()) >= 0


def test_failed_load_keeps_the_previous_one(spark, sf001, monkeypatch):
    load.warehouse_full_load(spark, sf001)
    before = load.current_load(spark, sf001).root

    def stop(*_):
        raise RuntimeError("stopped while counting")

    monkeypatch.setattr(load, "_candidate_counts", stop)
    with pytest.raises(RuntimeError):
        load.warehouse_full_load(spark, sf001)
    assert load.current_load(spark, sf001).root == before


def test_company_of_digits_stays_text_and_partial_commits_are_ignored(spark):
    path = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    table = spark.createDataFrame([(1, "123")], "id long, empresa_id string")
    store.publish(table, path, ["empresa_id"])
    open(f"{path}/_commits/000000000002.abc.partial", "w").close()
    assert store.read(spark, path).select("id", "empresa_id").collect() == [(1, "123")]


def test_shared_lookups_give_the_same_facts_without_further_joins(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plain, shared = (StarBuild(spark, sf001, keyed=False) for _ in range(2))

    def write(df, name):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    shared.resolve_facts(write)
    for sk, cols, _, rows in StarBuild.FACTS.values():
        cols = [c for c in cols if c != sk]
        want, got = (getattr(b, rows).select(*cols) for b in (plain, shared))
        assert load.differing_rows(want, got) == 0
        assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert load.differing_rows(plain.rejects, shared.rejects) == 0


def test_differing_rows_count_copies_and_nulls(spark):
    table = lambda rows: spark.createDataFrame(rows, "a long, b string")
    rows = [(1, "x"), (1, "x"), (2, None)]
    assert load.differing_rows(table(rows), table(rows[::-1])) == 0
    assert load.differing_rows(table(rows), table(rows[1:] + [(3, "y")])) == 2
    assert load.differing_rows(table([]), table([])) == 0
