"""Loads that continue a warehouse: merged dimensions, appended and closed facts, kept versions."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from yardstar import schemas, store
from yardstar.operators.snapshot import current_rows
from yardstar.plans import continuation, load
from yardstar.plans.continuation import KEYS, changed_rows, close_rentals, continue_load, load_changes
from yardstar.plans.load import WAREHOUSE_TABLES, LoadHistory
from yardstar.plans.report_refresh import ReportStore
from yardstar.sources.feeds import read_feed


def feeds(spark, source, before=None):
    found = {t: read_feed(spark, source, t) for t in schemas.FEED_ORDER}
    return {t: df.filter(F.col("extraido_em") < F.lit(before)) if before else df for t, df in found.items()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loads(spark, request):
    """A history with two deliveries loaded, its two versions, and the source folder."""
    source = data_dir(request.param)
    history = LoadHistory(spark, source, root=tempfile.mkdtemp(prefix="loads-", dir="/tmp"))
    history.full_load(feeds(spark, source, dt.datetime(2025, 1, 1)))
    continue_load(history)
    return history, *list(history.versions().values())[:2], source


def test_facts_are_appended_and_dimensions_merged(spark, loads):
    history, before, after, source = loads
    changes = {r.tabela: r for r in load_changes(before, after).collect()}
    assert set(changes) == set(WAREHOUSE_TABLES)
    for table, r in changes.items():
        old, new, keys = before.read("dw", table), after.read("dw", table), KEYS[table]
        assert r.linhas_depois == r.linhas_antes + r.inseridas == new.count()
        sk = old.columns[0]
        assert new.select(sk).distinct().count() == new.count()
        if table.startswith("Fato") or table == "Dim_Tempo":
            assert r.alteradas == 0 and old.exceptAll(new).count() == 0
            assert set(before.tables[table]["files"]) <= set(after.tables[table]["files"])
        else:
            # Keys stay, new ones lie above them.
            rows = {tuple(x[k] for k in keys): x for x in old.collect()}
            added = [x[sk] for x in new.collect() if tuple(x[k] for k in keys) not in rows]
            assert len(added) == r.inseridas and min(added, default=10**9) > max(x[sk] for x in rows.values())
            moved = [x for x in new.collect() if tuple(x[k] for k in keys) in rows
                     and x != rows[tuple(x[k] for k in keys)]]
            assert len(moved) == r.alteradas and all(x[sk] == rows[tuple(x[k] for k in keys)][sk] for x in moved)
    # Attributes are those of a fresh load, but for tax ids and rows no longer delivered.
    fresh, _ = LoadHistory(spark, source, root=tempfile.mkdtemp(prefix="loads-", dir="/tmp")).full_load()
    for table, skipped in (("Dim_Cliente", "cpf_cnpj"), ("Dim_Patio", ""), ("Dim_Veiculo", "")):
        want = fresh.read("dw", table)
        want = want.drop(want.columns[0], skipped)
        assert want.exceptAll(after.read("dw", table).select(*want.columns)).count() == 0, table


def test_failed_continuation_changes_nothing(spark, loads, monkeypatch):
    history, _, after, _ = loads
    number = max(history.versions())

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(continuation, "written_files", stop)
    with pytest.raises(RuntimeError):
        continue_load(history)
    assert max(history.versions()) == number and history.current().tables == after.tables


def test_rentals_are_closed_in_their_files_only(spark, loads):
    history, before, after, source = loads
    closed = {r.locacao_id_oltp: r for r in close_rentals(history).collect()}
    rentals = {r.locacao_id: r for r in current_rows(read_feed(spark, source, "locacoes"), "locacao_id").collect()}
    stored = {r.locacao_id_oltp: r for r in after.read("dw", "Fato_Locacao").collect()}
    expected = {i for i, r in stored.items() if r.duracao_em_dias_real is None and rentals[i].devolucao_real}
    assert set(closed) == expected and expected
    for i, r in closed.items():
        assert r.valor_final == rentals[i].valor_final
        assert r.patio_devolucao_id_oltp in (rentals[i].patio_devolucao_id, None)
        days = (rentals[i].devolucao_real - rentals[i].retirada_real).total_seconds() / 86400
        assert abs(float(r.duracao_em_dias_real) - days) <= 0.0051
    corrected = history.current()
    kept = {"sk_tempo_devolucao_real", "sk_patio_devolucao", "valor_final", "duracao_em_dias_real",
            "dias_restantes_para_devolucao"}
    for r in corrected.read("dw", "Fato_Locacao").collect():
        old = stored.pop(r.locacao_id_oltp)
        assert all(r[c] == old[c] for c in old.asDict() if c not in kept or r.locacao_id_oltp not in closed)
    assert not stored
    differ = changed_rows(after, corrected, "Fato_Locacao").filter(~F.col("old").eqNullSafe(F.col("new")))
    assert differ.count() == len(closed)
    number = max(history.versions())
    assert close_rentals(history).count() == 0 and max(history.versions()) == number


def test_refreshed_reports_equal_fresh_ones(spark, loads):
    # The second version has more facts and merged dimensions, the last one replaced files.
    history, before, after, _ = loads
    reports = ReportStore(spark, tempfile.mkdtemp(prefix="reports-", dir="/tmp"))
    for wh in (before, after, history.current()):
        reports.refresh(wh)
        for name, fresh in load.reports_of(wh).items():
            stored = reports.read(name)
            assert stored.schema == fresh.schema
            assert stored.exceptAll(fresh).count() == fresh.exceptAll(stored).count() == 0, name
    number = max(store.records(spark, reports.folder))
    reports.refresh(history.current())
    assert max(store.records(spark, reports.folder)) == number


def test_only_the_newest_versions_are_kept(spark, sf001):
    # One small table stands for all of them.
    history = LoadHistory(spark, sf001, root=tempfile.mkdtemp(prefix="loads-", dir="/tmp"))
    shared = []
    for n in range(3):
        wh = history.begin()
        wh.publish(spark.range(n + 1), "staging", "clientes")
        wh.publish(spark.range(n + 1).coalesce(1), "dw", "Fato_Locacao")
        written = load.written_files(wh, "Fato_Locacao")
        shared = shared + written["files"]
        history.publish(wh, {"Fato_Locacao": {**written, "files": shared[-2:]}})
    broken = history.begin()
    broken.publish(spark.range(5), "dw", "Fato_Locacao")
    other = f"{history.folder}/made-by-another-run"
    os.makedirs(other)
    versions = history.versions()
    removed = history.retain(1)
    assert set(history.versions()) == {3} and os.path.isdir(other)
    assert history.current().read("dw", "Fato_Locacao").count() == 5 and os.path.exists(shared[-2].removeprefix("file:"))
    assert not os.path.exists(broken.root) and not os.path.exists(versions[1].root)
    assert os.listdir(versions[2].root) == ["dw"] and removed
    assert history.retain(1) == []
    with pytest.raises(PermissionError):
        store.remove(spark, other)
