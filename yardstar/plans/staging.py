"""Staging: pool every company's feed into one table per entity.

Staging holds each feed's snapshot — the current version of every
(id, company) — exactly as delivered: no trimming, no case or Unicode
change, dirty rows included. Each run replaces the earlier staging content
(a new table version), so reruns never accumulate rows. Tables are
partitioned by ``empresa_id`` so per-company reads prune.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.operators.snapshot import current_versions, snapshot_sql
from yardstar.sources.conform import apply_defaults, conform_text
from yardstar.sources.feeds import check_schema, read_feed
from yardstar.warehouse import STAGING, Warehouse, run_together

POOLED = f"{STAGING}/pooled"


def snapshot(df: DataFrame, table: str) -> DataFrame:
    """Current version per (id, company) of a feed DataFrame."""
    return current_versions(df, schemas.identity_of(table))


def stage_table(wh: Warehouse, table: str, feed: DataFrame | None = None,
                name: str | None = None) -> DataFrame:
    """Write the snapshot of one feed as a staging table (by default named
    after the feed) and read it back."""
    if feed is None:
        feed = read_feed(wh.spark, wh.source_dir, table)
    return wh.publish(snapshot(feed, table), STAGING, name or table,
                      partition_by=[schemas.COMPANY])


def stage_partner_feed(wh: Warehouse, table: str, feed: DataFrame, name: str,
                       as_of=None) -> DataFrame:
    """Stage a partner feed that omits columns: omitted columns take their
    schema defaults, delivered NULLs stay NULL."""
    filled = apply_defaults(feed, table, as_of or wh.settings.as_of)
    return stage_table(wh, table, filled, name=name)


def stage_text_feed(wh: Warehouse, table: str, feed: DataFrame, name: str) -> DataFrame:
    """Stage a partner feed delivered as text: values are cast to the
    declared types, and values that do not parse become NULL and are written
    to a quarantine table ``<name>_quarentena`` with their column."""
    typed, quarantine = conform_text(feed, table)
    wh.publish(quarantine, STAGING, f"{name}_quarentena")
    return stage_table(wh, table, typed, name=name)


def pool_deliveries(wh: Warehouse, table: str, deliveries: dict[str | None, DataFrame]) -> DataFrame:
    """Pool one feed's separate company deliveries into one table, replacing the
    earlier one. Each row is tagged with its company and columns are matched by name.
    Every delivered row stays; a column of another type fails the job."""
    pooled = None
    for company, rows in deliveries.items():
        tagged = rows.withColumn(schemas.COMPANY, F.lit(company).cast("string"))
        check_schema(tagged, table)
        tagged = tagged.select(*schemas.columns_of(table))
        pooled = tagged if pooled is None else pooled.unionByName(tagged)
    return wh.publish(pooled, POOLED, table)


def pool_company_feeds(wh: Warehouse, deliveries: dict[str, dict[str | None, DataFrame]]) -> DataFrame:
    """Pool the deliveries of all feeds ({table: {company: rows}}). Returns, per table
    and company, the pooled rows, their values other than NULL, and the sum of ids."""
    tables = run_together({t: (lambda t=t: pool_deliveries(wh, t, deliveries[t]))
                           for t, parts in deliveries.items() if parts})
    return reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(t).alias("tabela"), schemas.COMPANY).agg(
            F.count(F.lit(1)).alias("linhas"),
            sum(F.count(c) for c in rows.columns if c != schemas.COMPANY).alias("valores"),
            F.sum(F.col(rows.columns[0]).cast("decimal(20,0)")).cast("decimal(38,0)").alias("soma_ids"))
        for t, rows in tables.items()])


def _stager(table: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return stage_table(Warehouse(spark, source_dir), table)
    run.__name__ = f"stage_{table}"
    run.__doc__ = f"Stage the {table} feed of all companies: current version per id and company."
    return run


stage_customers = _stager("clientes")
stage_drivers = _stager("motoristas")
stage_yards = _stager("patios")
stage_spaces = _stager("vagas")
stage_vehicle_classes = _stager("grupos_veiculos")
stage_vehicles = _stager("veiculos")
stage_reservations = _stager("reservas")
stage_rentals = _stager("locacoes")
stage_invoices = _stager("cobrancas")
stage_maintenance = _stager("prontuarios_veiculos")
stage_photos = _stager("fotos_veiculos")
stage_accessories = _stager("acessorios")


def current_links(links: DataFrame) -> DataFrame:
    """Each vehicle's links of the latest extract that names it, copies counted once."""
    latest = Window.partitionBy("veiculo_id", schemas.COMPANY).orderBy(F.col(schemas.EXTRACTED).desc())
    return links.distinct().withColumn("_rank", F.rank().over(latest)).filter("_rank = 1").drop("_rank")


def stage_vehicle_accessories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage each vehicle's current accessories: the links of the latest extract
    that names the vehicle, copies counted once. Links it no longer lists go."""
    wh = Warehouse(spark, source_dir)
    links = current_links(read_feed(spark, source_dir, "veiculos_acessorios"))
    return wh.publish(links, STAGING, "veiculos_acessorios", partition_by=[schemas.COMPANY])


def stage_all(wh: Warehouse, feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stage all eleven feeds, by default those of the source folder; one row per
    (tabela, empresa_id) with rows read and rows staged."""
    feeds = feeds or {t: read_feed(wh.spark, wh.source_dir, t) for t in schemas.FEED_ORDER}
    staged_tables = run_together({t: (lambda t=t: stage_table(wh, t, feeds[t]))
                                  for t in schemas.FEED_ORDER})
    parts = []
    for table in schemas.FEED_ORDER:
        feed, staged = feeds[table], staged_tables[table]
        read_counts = feed.groupBy(schemas.COMPANY).agg(F.count(F.lit(1)).alias("linhas_lidas"))
        staged_counts = staged.groupBy(schemas.COMPANY).agg(
            F.count(F.lit(1)).alias("linhas_staged"))
        parts.append(read_counts.join(staged_counts, schemas.COMPANY, "left")
                     .select(F.lit(table).alias("tabela"), schemas.COMPANY,
                             "linhas_lidas",
                             F.coalesce("linhas_staged", F.lit(0)).alias("linhas_staged")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return wh.spark.createDataFrame(out.collect(), out.schema)


def stage_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all eleven company feeds in one run, with counts per table and company."""
    return stage_all(Warehouse(spark, source_dir))


# Reference SQL (DuckDB) of a staged table and of the staging counts.
def staged_table_sql(table: str) -> str:
    cols = ", ".join(schemas.columns_of(table))
    return f"SELECT {cols} FROM {snapshot_sql(table, schemas.key_of(table))}"


VEHICLE_ACCESSORIES_SQL = """
SELECT DISTINCT veiculo_id, acessorio_id, empresa_id, extraido_em FROM veiculos_acessorios
QUALIFY extraido_em = max(extraido_em) OVER (PARTITION BY veiculo_id, empresa_id)
"""

STAGE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, empresa_id, count(*) AS linhas_lidas, "
    f"count(DISTINCT {schemas.key_of(t)}) AS linhas_staged FROM {t} GROUP BY empresa_id"
    for t in schemas.FEED_ORDER)
