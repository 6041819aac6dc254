"""Revenue, invoicing and customer value.

Money is summed exactly as decimals; means of money are rounded half away
from zero to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.config import DEFAULT_SETTINGS
from yardstar.functions.temporal import days_between, days_sql, mean_cents, month_start, ts_literal
from yardstar.operators.snapshot import current_rows_sql, current_versions, snapshot_sql
from yardstar.plans.fleet import _VEHICLE_CLASS_SQL, current, vehicle_class
from yardstar.plans.history import CLASS_RATE_HISTORY_SQL, class_rate_history
from yardstar.plans.staging import current_links
from yardstar.sources.feeds import read_feed

C = schemas.COMPANY
MONEY_SUM = "decimal(20,2)"


def _closed(spark: SparkSession, source_dir: str) -> DataFrame:
    return current(spark, source_dir, "locacoes",
                   ["devolucao_real", "valor_final", "veiculo_id", "cliente_id"]).filter(
        F.col("devolucao_real").isNotNull() & F.col("valor_final").isNotNull())


def revenue_by_month_company_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed-rental revenue per month of return, company and class name."""
    r = _closed(spark, source_dir).join(vehicle_class(spark, source_dir), "veiculo_id", "left")
    return (r.groupBy(month_start("devolucao_real").alias("mes"), C, "grupo_veiculo")
            .agg(F.count(F.lit(1)).alias("locacoes"),
                 F.sum("valor_final").cast(MONEY_SUM).alias("receita"))
            .withColumn("ticket_medio",
                        F.round(F.col("receita") / F.col("locacoes"), 2).cast(MONEY_SUM)))


def invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed rentals whose invoices do not add up to the final amount."""
    rentals = current(spark, source_dir, "locacoes", ["valor_final"]) \
        .filter(F.col("valor_final").isNotNull()).select("locacao_id", "valor_final")
    invoices = (current(spark, source_dir, "cobrancas", ["locacao_id", "valor"])
                .groupBy("locacao_id")
                .agg(F.sum("valor").cast(MONEY_SUM).alias("valor_faturado"),
                     F.count(F.lit(1)).alias("n_cobrancas")))
    joined = rentals.join(invoices, "locacao_id", "left").select(
        "locacao_id", "valor_final",
        F.coalesce("valor_faturado", F.lit(0).cast(MONEY_SUM)).alias("valor_faturado"),
        F.coalesce("n_cobrancas", F.lit(0)).cast("bigint").alias("n_cobrancas"))
    diff = (F.col("valor_faturado") - F.col("valor_final")).cast(MONEY_SUM)
    return joined.withColumn("diferenca", diff).filter(F.col("diferenca") != 0)


AGING_BUCKETS = [(30, "001-030"), (60, "031-060"), (90, "061-090")]


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpaid invoices per company, bucketed by days past due at as_of."""
    as_of_date = F.lit(DEFAULT_SETTINGS.as_of.date())
    inv = current(spark, source_dir, "cobrancas", ["pago_em", "vencimento", "valor"]) \
        .filter(F.col("pago_em").isNull())
    due = F.col("vencimento")
    late = F.datediff(as_of_date, due)
    faixa = F.when(due.isNull(), F.lit("sem_vencimento")).when(due >= as_of_date, F.lit("a_vencer"))
    for limit, name in AGING_BUCKETS:
        faixa = faixa.when(late <= limit, F.lit(name))
    faixa = faixa.otherwise(F.lit("091+"))
    return (inv.groupBy(C, faixa.alias("faixa"))
            .agg(F.count(F.lit(1)).alias("cobrancas"),
                 F.sum("valor").cast(MONEY_SUM).alias("valor_total")))


def maintenance_cost_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance events and their cost per class name and event type."""
    m = current(spark, source_dir, "prontuarios_veiculos",
                ["veiculo_id", "tipo_evento", "custo_evento"]).join(
        vehicle_class(spark, source_dir), "veiculo_id", "left")
    return (m.groupBy("grupo_veiculo", "tipo_evento")
            .agg(F.count(F.lit(1)).alias("eventos"),
                 F.count(F.when(F.col("custo_evento").isNull(), F.lit(1))).alias("sem_custo"),
                 F.sum("custo_evento").cast(MONEY_SUM).alias("custo_total")))


TOP_N = 10
TOP_SALT = 64


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest closed-rental revenue per company.

    Ranking runs in two stages so a company with a huge customer base is
    not ranked in one task: first within (company, hash bucket of the
    customer), keeping ten per bucket, then within the company over at most
    ``TOP_SALT * 10`` candidates."""
    r = current(spark, source_dir, "locacoes", ["cliente_id", "valor_final"]).filter(
        F.col("cliente_id").isNotNull() & F.col("valor_final").isNotNull())
    per = r.groupBy(C, "cliente_id").agg(F.sum("valor_final").cast(MONEY_SUM).alias("receita"),
                                         F.count(F.lit(1)).alias("locacoes"))
    order = [F.col("receita").desc(), F.col("cliente_id").asc()]
    salted = per.withColumn("_salt", F.pmod(F.xxhash64("cliente_id"), F.lit(TOP_SALT)))
    stage1 = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(C, "_salt").orderBy(*order))).filter(F.col("_r") <= TOP_N))
    ranked = stage1.withColumn("posicao", F.row_number().over(
        Window.partitionBy(C).orderBy(*order)).cast("int"))
    return ranked.filter(F.col("posicao") <= TOP_N).select(C, "posicao", "cliente_id",
                                                           "receita", "locacoes")


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of customers with closed rentals."""
    as_of = ts_literal(DEFAULT_SETTINGS.as_of)
    r = _closed(spark, source_dir).filter(F.col("cliente_id").isNotNull())
    return (r.groupBy("cliente_id")
            .agg(F.max("devolucao_real").alias("_last"), F.count(F.lit(1)).alias("frequencia"),
                 F.sum("valor_final").cast(MONEY_SUM).alias("valor"))
            .select("cliente_id", days_between(F.col("_last"), as_of).alias("recencia_dias"),
                    "frequencia", "valor"))


def accessory_revenue(accessories: DataFrame, links: DataFrame, vehicles: DataFrame,
                      rentals: DataFrame) -> DataFrame:
    """Mean revenue of vehicles with and without each accessory, per company and class.

    Takes current accessories, links, vehicles and rentals. Those without an accessory are
    the rest of their class: its total less the part with it, so they are never joined."""
    earned = rentals.groupBy("veiculo_id").agg(F.sum("valor_final").alias("receita"))
    vehicles = (vehicles.filter("grupo_id IS NOT NULL").select("veiculo_id", C, "grupo_id")
                .join(earned, "veiculo_id", "left")
                .withColumn("receita", F.coalesce("receita", F.lit(0).cast(MONEY_SUM))))
    sums = (F.count(F.lit(1)).alias("n"), F.sum("receita").alias("receita"))
    total = vehicles.groupBy(C, "grupo_id").agg(*sums).withColumnsRenamed({"n": "n_total", "receita": "total"})
    fitted = (links.select("veiculo_id", "acessorio_id", C).distinct()
              .join(accessories.select("acessorio_id", C), ["acessorio_id", C]).join(vehicles, ["veiculo_id", C])
              .groupBy(C, "grupo_id", "acessorio_id").agg(*sums))
    names = accessories.select("acessorio_id", C, "nome_acessorio")
    without = F.col("n_total") - F.col("n")
    return (fitted.join(total, [C, "grupo_id"]).join(names, ["acessorio_id", C])
            .select(C, "grupo_id", "acessorio_id", "nome_acessorio", F.col("n").alias("veiculos_com"),
                    without.alias("veiculos_sem"), mean_cents("receita", F.col("n")).alias("receita_media_com"),
                    F.when(without > 0, mean_cents(F.col("total") - F.col("receita"), without))
                    .alias("receita_media_sem")))


def accessory_revenue_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """What vehicles with and without each accessory earn within their company and class."""
    feed = lambda table: read_feed(spark, source_dir, table)
    return accessory_revenue(current_versions(feed("acessorios"), "acessorio_id"),
                             current_links(feed("veiculos_acessorios")),
                             current(spark, source_dir, "veiculos", ["grupo_id"]),
                             current(spark, source_dir, "locacoes", ["veiculo_id", "valor_final"]))


# -- reference SQL (DuckDB) ----------------------------------------------------

_R = current_rows_sql("locacoes", "locacao_id")
_CLOSED = f"(SELECT * FROM {_R} WHERE devolucao_real IS NOT NULL AND valor_final IS NOT NULL)"
_AS_OF_SQL = f"TIMESTAMP '{DEFAULT_SETTINGS.as_of}'"


def _cents_mean(total: str, n: str) -> str:
    s = f"CAST({total} * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({s}) * ((abs({s}) * 2 + {n}) // (2 * {n})) AS DECIMAL(28,0)) / 100"
            f" AS DECIMAL(20,2))")


REVENUE_BY_MONTH_COMPANY_CLASS_SQL = f"""
SELECT CAST(date_trunc('month', r.devolucao_real) AS DATE) AS mes, r.empresa_id, vc.grupo_veiculo,
       count(*) AS locacoes, CAST(sum(r.valor_final) AS DECIMAL(20,2)) AS receita,
       {_cents_mean('sum(r.valor_final)', 'count(*)')} AS ticket_medio
FROM {_CLOSED} r LEFT JOIN {_VEHICLE_CLASS_SQL} vc ON r.veiculo_id = vc.veiculo_id GROUP BY 1, 2, 3
"""

INVOICE_RECONCILIATION_SQL = f"""
WITH i AS (SELECT locacao_id, sum(valor) AS v, count(*) AS n
           FROM {current_rows_sql('cobrancas', 'cobranca_id')} GROUP BY 1)
SELECT r.locacao_id, r.valor_final, CAST(coalesce(i.v, 0) AS DECIMAL(20,2)) AS valor_faturado,
       coalesce(i.n, 0) AS n_cobrancas,
       CAST(coalesce(i.v, 0) - r.valor_final AS DECIMAL(20,2)) AS diferenca
FROM {_R} r LEFT JOIN i ON r.locacao_id = i.locacao_id
WHERE r.valor_final IS NOT NULL AND coalesce(i.v, 0) <> r.valor_final
"""

RECEIVABLES_AGING_SQL = f"""
SELECT empresa_id,
  CASE WHEN vencimento IS NULL THEN 'sem_vencimento'
       WHEN vencimento >= DATE '{DEFAULT_SETTINGS.as_of.date()}' THEN 'a_vencer'
       WHEN DATE '{DEFAULT_SETTINGS.as_of.date()}' - vencimento <= 30 THEN '001-030'
       WHEN DATE '{DEFAULT_SETTINGS.as_of.date()}' - vencimento <= 60 THEN '031-060'
       WHEN DATE '{DEFAULT_SETTINGS.as_of.date()}' - vencimento <= 90 THEN '061-090'
       ELSE '091+' END AS faixa,
  count(*) AS cobrancas, CAST(sum(valor) AS DECIMAL(20,2)) AS valor_total
FROM {current_rows_sql('cobrancas', 'cobranca_id')} WHERE pago_em IS NULL GROUP BY 1, 2
"""

MAINTENANCE_COST_BY_CLASS_SQL = f"""
SELECT vc.grupo_veiculo, m.tipo_evento, count(*) AS eventos,
       count(*) FILTER (WHERE m.custo_evento IS NULL) AS sem_custo,
       CAST(sum(m.custo_evento) AS DECIMAL(20,2)) AS custo_total
FROM {current_rows_sql('prontuarios_veiculos', 'prontuario_id')} m
LEFT JOIN {_VEHICLE_CLASS_SQL} vc ON m.veiculo_id = vc.veiculo_id GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT empresa_id, CAST(row_number() OVER (PARTITION BY empresa_id
                        ORDER BY receita DESC, cliente_id) AS INTEGER) AS posicao,
       cliente_id, receita, locacoes
FROM (SELECT empresa_id, cliente_id, CAST(sum(valor_final) AS DECIMAL(20,2)) AS receita,
             count(*) AS locacoes
      FROM {_R} WHERE cliente_id IS NOT NULL AND valor_final IS NOT NULL GROUP BY 1, 2)
QUALIFY posicao <= {TOP_N}
"""

CUSTOMER_RFM_SQL = f"""
SELECT cliente_id, {days_sql('max(devolucao_real)', _AS_OF_SQL)} AS recencia_dias,
       count(*) AS frequencia, CAST(sum(valor_final) AS DECIMAL(20,2)) AS valor
FROM {_CLOSED} WHERE cliente_id IS NOT NULL GROUP BY 1
"""


def rental_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rental's planned amount beside its class's base rate on the pickup date
    times the planned days. A pickup before the class's first rate takes that one;
    what depends on a missing value is NULL."""
    rentals = current(spark, source_dir, "locacoes",
                      ["veiculo_id", "retirada_real", "devolucao_prevista", "valor_previsto"])
    classes = current(spark, source_dir, "veiculos", ["grupo_id"]).select(
        "veiculo_id", "grupo_id", F.col(C).alias("dona"))
    of_class = Window.partitionBy(C, "grupo_id").orderBy("valido_de")
    rates = class_rate_history(spark, source_dir).select(
        F.col(C).alias("dona"), "grupo_id", F.col("tarifa_diaria_base").alias("tarifa"), "valido_ate",
        F.when(F.row_number().over(of_class) > 1, F.col("valido_de")).alias("valido_de"))
    day = F.col("retirada_real").cast("date")
    priced = (rentals.drop(C).join(classes, "veiculo_id", "left").alias("r").join(
        rates.alias("t"), (F.col("r.dona") == F.col("t.dona")) & (F.col("r.grupo_id") == F.col("t.grupo_id"))
        & day.isNotNull() & F.coalesce(day >= F.col("valido_de"), F.lit(True))
        & F.coalesce(day < F.col("valido_ate"), F.lit(True)), "left")
        .withColumn("dias", days_between("retirada_real", "devolucao_prevista"))
        .withColumn("valor_pela_tarifa", (F.col("tarifa") * F.col("dias")).cast(MONEY_SUM)))
    return priced.select("locacao_id", "tarifa", "dias", "valor_pela_tarifa", "valor_previsto",
                         (F.col("valor_previsto") - F.col("valor_pela_tarifa")).cast(MONEY_SUM).alias("diferenca"))


RENTAL_PRICE_CHECK_SQL = f"""
WITH h AS ({CLASS_RATE_HISTORY_SQL}),
r AS (SELECT l.*, v.grupo_id, v.empresa_id AS dona, {days_sql('retirada_real', 'devolucao_prevista')} AS dias
      FROM {current_rows_sql('locacoes', 'locacao_id')} l
      LEFT JOIN {current_rows_sql('veiculos', 'veiculo_id')} v USING (veiculo_id)),
p AS (SELECT locacao_id, dias, valor_previsto,
        (SELECT arg_max(struct_pack(t := tarifa_diaria_base), (valido_de <= CAST(retirada_real AS DATE),
                 CASE WHEN valido_de <= CAST(retirada_real AS DATE) THEN valido_de - DATE '2000-01-01'
                      ELSE DATE '2000-01-01' - valido_de END))
         FROM h WHERE h.empresa_id = dona AND h.grupo_id = r.grupo_id AND retirada_real IS NOT NULL).t AS tarifa
      FROM r)
SELECT locacao_id, tarifa, dias, CAST(tarifa * dias AS DECIMAL(20,2)) AS valor_pela_tarifa, valor_previsto,
       CAST(valor_previsto - CAST(tarifa * dias AS DECIMAL(20,2)) AS DECIMAL(20,2)) AS diferenca
FROM p
"""

_CENTS = "CAST(({sum}) * 100 AS HUGEINT)"
_MEAN_SQL = (f"CAST(CAST(sign({_CENTS}) * ((2 * abs({_CENTS}) + ({{n}})) // (2 * ({{n}}))) AS DECIMAL(20,0)) / 100"
             " AS DECIMAL(20,2))")
ACCESSORY_REVENUE_BY_CLASS_SQL = f"""
WITH v AS (SELECT veiculo_id, empresa_id, grupo_id, coalesce(receita, 0) AS receita
           FROM {current_rows_sql('veiculos', 'veiculo_id')} LEFT JOIN (
             SELECT veiculo_id, sum(valor_final) AS receita FROM {current_rows_sql('locacoes', 'locacao_id')}
             GROUP BY 1) USING (veiculo_id) WHERE grupo_id IS NOT NULL),
a AS (SELECT * FROM {snapshot_sql('acessorios', 'acessorio_id')}),
l AS (SELECT DISTINCT veiculo_id, acessorio_id, empresa_id FROM (SELECT * FROM veiculos_acessorios
      QUALIFY extraido_em = max(extraido_em) OVER (PARTITION BY veiculo_id, empresa_id))),
g AS (SELECT DISTINCT v.empresa_id, v.grupo_id, a.acessorio_id, a.nome_acessorio
      FROM l JOIN v USING (veiculo_id, empresa_id) JOIN a USING (acessorio_id, empresa_id)),
c AS (SELECT g.*, v.receita, l.veiculo_id IS NOT NULL AS com
      FROM g JOIN v USING (empresa_id, grupo_id) LEFT JOIN l ON l.veiculo_id = v.veiculo_id
        AND l.empresa_id = g.empresa_id AND l.acessorio_id = g.acessorio_id),
s AS (SELECT empresa_id, grupo_id, acessorio_id, nome_acessorio, count(*) FILTER (com) AS veiculos_com,
             count(*) FILTER (NOT com) AS veiculos_sem, sum(receita) FILTER (com) AS receita_com,
             sum(receita) FILTER (NOT com) AS receita_sem FROM c GROUP BY ALL)
SELECT empresa_id, grupo_id, acessorio_id, nome_acessorio, veiculos_com, veiculos_sem,
       {_MEAN_SQL.format(sum='receita_com', n='veiculos_com')} AS receita_media_com,
       CASE WHEN veiculos_sem > 0 THEN {_MEAN_SQL.format(sum='receita_sem', n='veiculos_sem')} END AS receita_media_sem
FROM s
"""
