"""Loads that continue a published warehouse.

A later delivery is merged into the dimensions and its new facts are added as files
beside the old ones, which are not written again. Rentals that were loaded open are closed
by replacing only the files that hold them. Either way, one record makes the new version
of all tables visible, and a load that fails before it changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstar.functions.temporal import days_between
from yardstar.operators.merge import null_safe
from yardstar.operators.snapshot import current_rows
from yardstar.plans.facts import calendar_key
from yardstar.plans.load import WAREHOUSE_TABLES, LoadHistory, load_dimensions, written_files
from yardstar.plans.staging import stage_all
from yardstar.plans.star import FACT_TABLES
from yardstar.warehouse import CANDIDATES, DW, STAGING, Warehouse, run_together

# The natural key of each warehouse table.
KEYS = {"Dim_Tempo": ["sk_tempo"], "Dim_Cliente": ["cliente_id_oltp", "tipo_pessoa"],
        "Dim_Motorista": ["motorista_id_oltp"], "Dim_Patio": ["patio_id_oltp"],
        "Dim_Veiculo": ["veiculo_id_oltp"], "Fato_Locacao": ["locacao_id_oltp"],
        "Fato_Reserva": ["reserva_id_oltp"], "Fato_Movimentacao_Patio": ["locacao_id_oltp"]}


def continue_load(history: LoadHistory, feeds: dict[str, DataFrame] | None = None) -> Warehouse:
    """Load a later delivery of all feeds on top of the current version.

    Staging is replaced and the dimensions are merged: new keys are inserted, attributes
    overwritten, surrogate keys kept. Facts gain the ids not loaded yet; of the loaded
    ones only ids and keys are read."""
    before, wh = history.current(), history.begin()
    stage_all(wh, feeds)
    existing = {t: before.read(DW, t) for t in WAREHOUSE_TABLES if t != "Dim_Tempo"}
    b = load_dimensions(wh, existing)
    b.resolve_facts(lambda df, name: wh.publish(df, CANDIDATES, name))
    run_together({name: (lambda name=name: wh.publish(b.new_facts(name), DW, name)) for name in FACT_TABLES})
    tables = {name: written_files(wh, name) for name in WAREHOUSE_TABLES}
    tables["Dim_Tempo"] = before.tables["Dim_Tempo"]
    for name in FACT_TABLES:
        tables[name]["files"] = before.tables[name]["files"] + tables[name]["files"]
    return history.publish(wh, tables)


def changed_rows(before: Warehouse, after: Warehouse, table: str) -> DataFrame:
    """Rows of a table that two versions do not share, matched by key: columns ``old`` and
    ``new`` hold the row in either version, NULL where it has none. Only files that are in
    one of the versions alone are read."""
    files = [v.tables[table]["files"] for v in (before, after)]
    old, new = (v.read_files(table, sorted(set(own) - set(other)))
                for v, own, other in ((before, *files), (after, *reversed(files))))
    rows = lambda df, name: df.select(*KEYS[table], F.struct(*df.columns).alias(name))
    old, new = rows(old, "old"), rows(new, "new")
    return old.join(new, null_safe(old, new, KEYS[table]), "full_outer").select("old", "new")


def load_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Rows before and after a load, inserted and changed ones, per warehouse table."""
    inserted, changed = F.col("old").isNull(), F.col("old").isNotNull() & F.col("new").isNotNull() & (
        ~F.col("old").eqNullSafe(F.col("new")))
    size = lambda version, table, name: version.read(DW, table).agg(F.count("*").alias(name))
    return reduce(DataFrame.unionByName, [
        size(before, t, "linhas_antes").crossJoin(size(after, t, "linhas_depois")).crossJoin(
            changed_rows(before, after, t).agg(F.count_if(inserted).alias("inseridas"),
                                               F.count_if(changed).alias("alteradas")))
        .select(F.lit(t).alias("tabela"), "linhas_antes", "inseridas", "alteradas", "linhas_depois")
        for t in WAREHOUSE_TABLES])


def close_rentals(history: LoadHistory) -> DataFrame:
    """Fill in the return of rentals that were loaded open and are returned in staging.

    Only the data files that hold such rentals are replaced. Returns the closed rentals as
    the new version has them; with none to close, no version is made."""
    before = history.current()
    returned = current_rows(before.read(STAGING, "locacoes"), "locacao_id").filter("devolucao_real IS NOT NULL")
    yards = before.read(DW, "Dim_Patio").select("patio_id_oltp", "sk_patio")
    closing = (before.read(DW, "Fato_Locacao").filter("duracao_em_dias_real IS NULL")
               .select("locacao_id_oltp", F.col("_metadata.file_name").alias("file"))
               .join(returned, F.col("locacao_id_oltp") == F.col("locacao_id"))
               .join(yards, F.col("patio_devolucao_id") == F.col("patio_id_oltp"), "left")
               .select(F.col("locacao_id_oltp").alias("id"), "file",
                       F.struct(calendar_key(F.col("devolucao_real"), before.settings).alias("sk_tempo_devolucao_real"),
                                F.col("sk_patio").alias("sk_patio_devolucao"), "valor_final",
                                days_between("retirada_real", "devolucao_real").alias("duracao_em_dias_real"),
                                F.lit(None).cast("decimal(10,2)").alias("dias_restantes_para_devolucao")).alias("closed")))
    wh = history.begin()
    closing = wh.publish(closing, "closing", "locacoes")
    names = {r["file"] for r in closing.select("file").distinct().collect()}  # at most the fact's files
    fact = before.tables["Fato_Locacao"]
    touched = [f for f in fact["files"] if f.rsplit("/", 1)[1] in names]
    rows = before.read_files("Fato_Locacao", touched)
    filled = set(closing.schema["closed"].dataType.names)
    value = lambda c: F.when(F.col("id").isNotNull(), F.col(f"closed.{c}")).otherwise(F.col(c)).alias(c)
    after = before
    if touched:
        wh.publish(rows.join(closing, F.col("locacao_id_oltp") == F.col("id"), "left")
                   .select(*(value(c) if c in filled else c for c in rows.columns)), DW, "Fato_Locacao")
        new = written_files(wh, "Fato_Locacao")["files"]
        after = history.publish(before, before.tables | {"Fato_Locacao": {
            "schema": fact["schema"], "files": [f for f in fact["files"] if f not in touched] + new}})
    return (after.read(DW, "Fato_Locacao").join(closing.select("id"), F.col("locacao_id_oltp") == F.col("id"), "left_semi")
            .join(yards, F.col("sk_patio_devolucao") == F.col("sk_patio"), "left")
            .select("locacao_id_oltp", "sk_tempo_devolucao_real", F.col("patio_id_oltp").alias("patio_devolucao_id_oltp"),
                    "valor_final", "duracao_em_dias_real"))
