"""Warehouse loads: staging, then dimensions, then facts, then reports.

A full load starts from an empty warehouse of its own, which becomes the
current one only when all of its tables are written: readers see the previous
load until then, and a failed load changes nothing. Loading again into the same
warehouse (:func:`full_load`) merges instead: dimensions are upserted, with their
surrogate keys kept, and facts are insert-only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardstar import schemas, store
from yardstar.config import DEFAULT_SETTINGS
from yardstar.plans import reports as rep
from yardstar.plans.staging import stage_all
from yardstar.plans.star import DIM_TABLES, FACT_TABLES, StarBuild
from yardstar.warehouse import CANDIDATES, DW, REJECTS, REPORTS, STAGING, Warehouse, run_together

WAREHOUSE_TABLES = DIM_TABLES + FACT_TABLES
LOAD_SUMMARY = T.StructType([T.StructField("tabela", T.StringType()),
                             T.StructField("linhas", T.LongType()),
                             T.StructField("rejeitadas", T.LongType())])


def _existing(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(DW, t) for t in WAREHOUSE_TABLES if t != "Dim_Tempo" and wh.has(DW, t)}


def _counts(parts: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames in one Spark job."""
    union = None
    for name, df in parts.items():
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        union = part if union is None else union.unionByName(part)
    return {r.t: int(r.n) for r in union.collect()}


def _candidate_counts(wh: Warehouse, facts: dict[str, DataFrame]) -> dict[str, int]:
    """Distinct natural keys each warehouse table could hold. ``facts`` holds the candidates
    of each fact, one row per key."""
    s = lambda t: wh.read(STAGING, t)
    return _counts({
        "Dim_Cliente": s("clientes").select("cliente_id", "tipo_pessoa").distinct(),
        "Dim_Motorista": s("motoristas").select("motorista_id").distinct(),
        "Dim_Patio": s("patios").select("patio_id").distinct(),
        "Dim_Veiculo": s("veiculos").select("veiculo_id").distinct(),
    } | facts)


def _dimension_rejects(b: StarBuild) -> DataFrame:
    drivers = b.staged("motoristas").select("motorista_id").distinct().select(
        F.lit("Dim_Motorista").alias("tabela"), F.col("motorista_id").alias("id"),
        F.lit("cliente").alias("motivo"))
    drivers = drivers.join(b.driver.select(F.col("motorista_id_oltp").alias("id")), "id", "left_anti")
    vehicles = b.staged("veiculos").select("veiculo_id").distinct().select(
        F.lit("Dim_Veiculo").alias("tabela"), F.col("veiculo_id").alias("id"),
        F.lit("grupo").alias("motivo"))
    vehicles = vehicles.join(b.vehicle.select(F.col("veiculo_id_oltp").alias("id")), "id",
                             "left_anti")
    return drivers.unionByName(vehicles)


def load_dimensions(wh: Warehouse, existing: dict[str, DataFrame]) -> StarBuild:
    """Write the dimensions from staging, merged into ``existing`` ones, and return the
    build whose facts look them up. Drivers need customers, so they follow; the other
    dimensions are written together."""
    staged = {t: wh.read(STAGING, t) for t in schemas.FEED_ORDER}
    build = lambda: StarBuild(wh.spark, settings=wh.settings, staged=staged, existing=existing)
    first, b = build(), build()
    done = run_together({name: (lambda name=name: wh.publish(first.table(name), DW, name))
                         for name in ["Dim_Tempo", "Dim_Cliente", "Dim_Patio", "Dim_Veiculo"]})
    b.customer, b.yard, b.vehicle = done["Dim_Cliente"], done["Dim_Patio"], done["Dim_Veiculo"]
    b.driver = wh.publish(b.driver, DW, "Dim_Motorista")
    return b


def full_load(wh: Warehouse, feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stage the feeds, by default those of the source folder, and load the star
    schema; one summary row per table."""
    stage_all(wh, feeds)
    b = load_dimensions(wh, _existing(wh))
    facts = b.resolve_facts(lambda df, name: wh.publish(df, CANDIDATES, name))
    rejects = (b.rejects.select(F.col("fato").alias("tabela"), "id", "motivo")
               .unionByName(_dimension_rejects(b)))
    jobs = {name: (lambda name=name: wh.publish(b.table(name), DW, name))
            for name in FACT_TABLES}
    jobs["load_rejects"] = lambda: wh.publish(rejects, REJECTS, "load_rejects")
    run_together(jobs)
    candidates = _candidate_counts(wh, facts)
    loaded = _counts({name: wh.read(DW, name) for name in WAREHOUSE_TABLES})
    rows = [("Dim_Tempo", loaded["Dim_Tempo"], 0)]
    for name in WAREHOUSE_TABLES[1:]:
        rows.append((name, loaded[name], candidates[name] - loaded[name]))
    return wh.spark.createDataFrame(rows, LOAD_SUMMARY)


def fresh_load(spark: SparkSession, source_dir: str) -> tuple[Warehouse, DataFrame]:
    """Load an empty warehouse and make it the current one of ``source_dir``."""
    return LoadHistory(spark, source_dir).full_load()


def current_load(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of the last complete load of ``source_dir``."""
    return LoadHistory(spark, source_dir).current()


class LoadHistory:
    """The published loads of a warehouse, each a version that readers can open.

    A version is one small record with the data files of all warehouse tables, so they
    appear together. Versions may share files: a load that continues an earlier one adds
    its new facts as files beside the old."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark, self.source_dir = spark, source_dir
        self.folder = f"{root or Warehouse(spark, source_dir).root}/loads"

    def begin(self) -> Warehouse:
        """A warehouse with a folder of its own, unseen by readers until published."""
        return Warehouse(self.spark, self.source_dir, root=store.new_folder(self.folder))

    def publish(self, wh: Warehouse, tables: dict[str, dict]) -> Warehouse:
        """Make the load in ``wh`` the current version."""
        store.commit_record(self.spark, self.folder, {"root": wh.root, "tables": tables})
        return self.current()

    def versions(self) -> dict[int, Warehouse]:
        """The warehouse of each version by number, oldest first."""
        return {n: Warehouse(self.spark, self.source_dir, root=r["root"], tables=r["tables"])
                for n, r in store.records(self.spark, self.folder).items()}

    def current(self) -> Warehouse:
        record = store.current_version(self.spark, self.folder)
        if record is None:
            raise FileNotFoundError(f"no complete load in {self.folder}")
        return Warehouse(self.spark, self.source_dir, root=record["root"], tables=record["tables"])

    def retain(self, keep: int) -> list[str]:
        """Remove all but the newest ``keep`` versions and what unfinished loads left;
        returns the removed paths. Files that a kept version uses stay, whichever load
        wrote them. Only what this process made is removed, so loads of other runs, which
        may still be writing, are left alone. Run it while this process loads nothing."""
        removed, records = [], store.records(self.spark, self.folder)
        kept = [records[n] for n in sorted(records)[-keep:]] if keep else []
        needed = {f for r in kept for t in r["tables"].values() for f in t["files"]}
        roots = {r["root"] for r in kept}

        def drop(path: str) -> None:
            if store.made_here(path):
                store.remove(self.spark, path)
                removed.append(path)

        for n in sorted(records)[:len(records) - len(kept)]:
            drop(store.record_path(self.folder, n))
        for load in store.children(self.spark, self.folder):
            if load not in roots and not any(f.startswith(load + "/") for f in needed):
                if not load.endswith("/_commits"):
                    drop(load)
                continue
            for layer in store.children(self.spark, load):
                if layer != f"{load}/{DW}":
                    if load not in roots:
                        drop(layer)
                    continue
                for table in store.children(self.spark, layer):
                    for version in store.children(self.spark, f"{table}/_v"):
                        for file in store.data_files(self.spark, version):
                            if file not in needed:
                                drop(file)
        return removed

    def full_load(self, feeds: dict[str, DataFrame] | None = None) -> tuple[Warehouse, DataFrame]:
        """Load an empty warehouse and publish it."""
        wh = self.begin()
        summary = full_load(wh, feeds)
        return self.publish(wh, {t: written_files(wh, t) for t in WAREHOUSE_TABLES}), summary


def written_files(wh: Warehouse, table: str) -> dict:
    """Schema and data files of a warehouse table written under ``wh``'s own folder."""
    version = store.current_version(wh.spark, wh.path(DW, table))
    return {"schema": version["schema"], "files": store.data_files(wh.spark, version["path"])}


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load an empty warehouse from the feeds; rows loaded and rejected per table."""
    return fresh_load(spark, source_dir)[1]


def reports_of(wh: Warehouse) -> dict[str, DataFrame]:
    """The five reports computed from all facts of a warehouse."""
    return {name: report(parts(wh.read(DW, fact)), *(wh.read(DW, d) for d in dims))
            for name, (fact, parts, report, dims, _) in rep.REPORTS.items()}


def publish_all_reports(wh: Warehouse) -> DataFrame:
    """Write each report, sorted, as a table; one row per report with its size.

    The global sort range-partitions the rows; the written part files keep
    that order, so reading the parts in name order gives the sorted report.
    """
    written = run_together({name: (lambda name=name, df=df: wh.publish(df, REPORTS, name))
                            for name, df in reports_of(wh).items()})
    sizes = _counts(written)
    return wh.spark.createDataFrame([(n, sizes[n]) for n in written],
                                    "relatorio string, linhas bigint")


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then compute and write the five reports."""
    return publish_all_reports(fresh_load(spark, source_dir)[0])


def differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Rows, copies included, that only one of two tables has. Each is shuffled once."""
    held = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    return held.groupBy(*left.columns).agg(F.abs(F.sum("_n")).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0))).first()[0]


def rerun_unchanged_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a fresh warehouse twice from the same feeds and count, per
    table, rows that differ between the two runs (expected: none)."""
    base = Warehouse(spark, source_dir)
    wh = Warehouse(spark, source_dir, root=f"{base.root}/runs/rerun-{uuid.uuid4().hex[:12]}")
    full_load(wh)
    before = {t: wh.read(DW, t) for t in WAREHOUSE_TABLES}
    full_load(wh)
    rows = []
    for t in WAREHOUSE_TABLES:
        after = wh.read(DW, t)
        changed = differing_rows(before[t], after)
        rows.append((t, before[t].count(), after.count(), changed))
    return spark.createDataFrame(
        rows, "tabela string, linhas_antes bigint, linhas_depois bigint, linhas_alteradas bigint")


# -- reference SQL (DuckDB) ----------------------------------------------------

def _warehouse_full_load_sql() -> str:
    from yardstar.operators.snapshot import current_rows_sql, snapshot_sql
    from yardstar.plans import dimensions as d
    from yardstar.plans import facts as f
    s = lambda t, k: snapshot_sql(t, k)
    moves = (f"(SELECT * FROM {current_rows_sql('locacoes', 'locacao_id')} "
             f"WHERE devolucao_real IS NOT NULL AND patio_devolucao_id IS NOT NULL)")
    parts = [
        ("Dim_Cliente", d.DIM_CUSTOMER_SQL,
         f"SELECT DISTINCT cliente_id, tipo_pessoa FROM {s('clientes', 'cliente_id')}"),
        ("Dim_Motorista", d.DIM_DRIVER_SQL, f"SELECT DISTINCT motorista_id FROM motoristas"),
        ("Dim_Patio", d.DIM_YARD_SQL, "SELECT DISTINCT patio_id FROM patios"),
        ("Dim_Veiculo", d.DIM_VEHICLE_SQL, "SELECT DISTINCT veiculo_id FROM veiculos"),
        ("Fato_Locacao", f.FACT_RENTAL_SQL, "SELECT DISTINCT locacao_id FROM locacoes"),
        ("Fato_Reserva", f.FACT_RESERVATION_SQL, "SELECT DISTINCT reserva_id FROM reservas"),
        ("Fato_Movimentacao_Patio", f.FACT_YARD_MOVEMENT_SQL, f"SELECT locacao_id FROM {moves}"),
    ]
    first = ("SELECT 'Dim_Tempo' AS tabela, "
             f"CAST(DATE '{DEFAULT_SETTINGS.calendar_end}' - DATE '{DEFAULT_SETTINGS.calendar_start}'"
             " + 1 AS BIGINT) AS linhas, CAST(0 AS BIGINT) AS rejeitadas")
    rest = [f"SELECT '{name}', (SELECT count(*) FROM ({table})), "
            f"(SELECT count(*) FROM ({cand})) - (SELECT count(*) FROM ({table}))"
            for name, table, cand in parts]
    return "\nUNION ALL\n".join([first] + rest)


WAREHOUSE_FULL_LOAD_SQL = _warehouse_full_load_sql()


def _publish_reports_sql() -> str:
    from yardstar.plans import reports as r
    parts = [("report_yard_control", r.report_yard_control_sql()),
             ("report_active_rentals", r.report_active_rentals_sql()),
             ("report_reservations", r.report_reservations_sql()),
             ("report_class_popularity", r.report_class_popularity_sql()),
             ("yard_transition_matrix", r.yard_transition_matrix_sql())]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS relatorio, (SELECT count(*) FROM ({sql})) AS linhas"
                                for name, sql in parts)


PUBLISH_REPORTS_SQL = _publish_reports_sql()
RERUN_UNCHANGED_LOAD_SQL = (f"SELECT tabela, linhas AS linhas_antes, linhas AS linhas_depois, "
                            f"CAST(0 AS BIGINT) AS linhas_alteradas FROM ({WAREHOUSE_FULL_LOAD_SQL})")
