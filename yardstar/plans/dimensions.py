"""Dimension builders of the star schema.

Each builder takes staged snapshots and returns the dimension with its
surrogate key. Natural ids are global across companies (vehicle classes
excepted, which are matched within the row's company). With ``existing``,
the new rows are merged into a previous dimension (type-1: attributes
overwritten, surrogate keys kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.config import FLEET_OWN, FLEET_PARTNER, LoadSettings, DEFAULT_SETTINGS
from yardstar.functions import calendar as cal
from yardstar.functions.address import yard_city, yard_state
from yardstar.functions.temporal import date_key
from yardstar.operators.merge import upsert_scd1
from yardstar.operators.snapshot import current_rows, current_rows_sql, snapshot_sql

CUSTOMER_COLS = ["sk_cliente", "cliente_id_oltp", "nome_completo", "cpf_cnpj", "tipo_pessoa",
                 "email", "telefone", "cidade_cliente", "estado_cliente", "data_cadastro"]
CUSTOMER_UPDATES = ["nome_completo", "email", "telefone", "cidade_cliente", "estado_cliente",
                    "data_cadastro"]
DRIVER_COLS = ["sk_motorista", "motorista_id_oltp", "sk_cliente_responsavel",
               "nome_completo_motorista", "cnh", "cnh_categoria", "cnh_validade"]
YARD_COLS = ["sk_patio", "patio_id_oltp", "nome_patio", "endereco_patio", "cidade_patio",
             "estado_patio"]
VEHICLE_COLS = ["sk_veiculo", "veiculo_id_oltp", "placa", "chassi", "marca", "modelo", "cor",
                "ano_fabricacao", "cambio", "possui_ar_cond", "situacao_atual_oltp",
                "nome_grupo_veiculo", "descricao_grupo_veiculo", "tarifa_diaria_base_grupo",
                "origem_frota"]


def _merge(existing, batch, keys, sk, cols, keep=()):
    updates = [c for c in cols if c not in keys and c != sk and c not in keep]
    return upsert_scd1(existing, batch, keys, updates, sk, keep_cols=list(keep)).select(*cols)


# -- calendar ----------------------------------------------------------------

def dim_calendar(spark: SparkSession, settings: LoadSettings = DEFAULT_SETTINGS,
                 with_holidays: bool = False) -> DataFrame:
    """One row per day of the calendar range, keyed yyyymmdd."""
    days = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(settings.calendar_start),
                                         F.lit(settings.calendar_end),
                                         F.expr("INTERVAL 1 DAY"))).alias("data_completa")))
    d = F.col("data_completa")
    dow = cal.weekday_sunday0(d)
    holiday = cal.is_national_holiday(d) if with_holidays else F.lit(False)
    return days.select(
        date_key(d).alias("sk_tempo"), d,
        F.year(d).cast("short").alias("ano"),
        F.quarter(d).cast("short").alias("trimestre"),
        F.month(d).cast("short").alias("mes"),
        cal.padded_name(d, "MMMM").alias("nome_mes"),
        F.dayofmonth(d).cast("short").alias("dia_do_mes"),
        dow.cast("short").alias("dia_da_semana"),
        cal.padded_name(d, "EEEE").alias("nome_dia_da_semana"),
        F.weekofyear(d).cast("short").alias("semana_do_ano"),
        holiday.alias("feriado_br"),
        dow.isin(0, 6).alias("eh_fim_de_semana"),
        F.lit("00:00:00").alias("hora_completa"),
        F.lit(0).cast("short").alias("hora"),
        F.lit(0).cast("short").alias("minuto"),
    )


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension with national holidays marked, spanning the
    calendar range and every rental pickup date in the feed."""
    from yardstar.sources.feeds import read_feed
    bounds = (read_feed(spark, source_dir, "locacoes")
              .agg(F.min(F.col("retirada_real").cast("date")),
                   F.max(F.col("retirada_real").cast("date"))).first())
    start = min(d for d in (DEFAULT_SETTINGS.calendar_start, bounds[0]) if d is not None)
    end = max(d for d in (DEFAULT_SETTINGS.calendar_end, bounds[1]) if d is not None)
    settings = LoadSettings(calendar_start=start, calendar_end=end)
    days = dim_calendar(spark, settings, with_holidays=True)
    return days.withColumn("nome_feriado", cal.holiday_name(F.col("data_completa")))


# -- customers ---------------------------------------------------------------

def customer_rows(stg_clientes: DataFrame) -> DataFrame:
    """One row per (cliente_id, tipo_pessoa) from the customers snapshot:
    the latest current version, ties to the smallest company."""
    w = Window.partitionBy("cliente_id", "tipo_pessoa").orderBy(
        F.col(schemas.EXTRACTED).desc(), F.col(schemas.COMPANY).asc())
    best = (stg_clientes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1"))
    return best.select(*customer_columns())


def customer_columns() -> list[Column]:
    """Dimension columns of a staged customer."""
    return [F.col("cliente_id").alias("cliente_id_oltp"), *map(F.col, (
        "nome_completo", "cpf_cnpj", "tipo_pessoa", "email", "telefone")),
        F.col("endereco_cidade").alias("cidade_cliente"),
        F.col("endereco_estado").alias("estado_cliente"), F.col("data_cadastro")]


def dim_customer(stg_clientes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customer dimension keyed by (id, person type). On a merge, the tax id
    stays as first inserted; the other attributes are overwritten."""
    return _merge(existing, customer_rows(stg_clientes), ["cliente_id_oltp", "tipo_pessoa"],
                  "sk_cliente", CUSTOMER_COLS, keep=("cpf_cnpj",))


def customer_natural_key():
    """Text key of (cliente_id_oltp, tipo_pessoa) that orders, within an id,
    like the numbered keys (a NULL type first, then types in binary order)."""
    tipo = F.col("tipo_pessoa")
    return F.concat_ws("|", F.col("cliente_id_oltp").cast("string"),
                       F.when(tipo.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), tipo)))


def customer_key_by_id(dim_cust: DataFrame) -> DataFrame:
    """Highest customer surrogate key per customer id (an id whose person
    type changed has several rows)."""
    return dim_cust.groupBy("cliente_id_oltp").agg(F.max("sk_cliente").alias("sk_cliente"))


# -- drivers -----------------------------------------------------------------

def driver_rows(stg_motoristas: DataFrame, dim_cust: DataFrame) -> DataFrame:
    cur = current_rows(stg_motoristas, "motorista_id")
    owners = customer_key_by_id(dim_cust).withColumnRenamed("sk_cliente", "sk_cliente_responsavel")
    return (cur.filter(F.col("cliente_id").isNotNull())
            .join(owners, cur["cliente_id"] == owners["cliente_id_oltp"], "inner")
            .select(F.col("motorista_id").alias("motorista_id_oltp"), "sk_cliente_responsavel",
                    F.col("nome_completo").alias("nome_completo_motorista"), "cnh",
                    "cnh_categoria", "cnh_validade"))


def dim_driver(stg_motoristas: DataFrame, dim_cust: DataFrame,
               existing: DataFrame | None = None) -> DataFrame:
    """Driver dimension; a driver whose responsible customer is unknown is dropped."""
    return _merge(existing, driver_rows(stg_motoristas, dim_cust), ["motorista_id_oltp"],
                  "sk_motorista", DRIVER_COLS)


# -- yards -------------------------------------------------------------------

def yard_columns() -> list[Column]:
    """Dimension columns of a staged yard."""
    addr = F.col("endereco")
    return [F.col("patio_id").alias("patio_id_oltp"), F.col("nome").alias("nome_patio"),
            addr.alias("endereco_patio"), yard_city(addr).alias("cidade_patio"),
            yard_state(addr).alias("estado_patio")]


def yard_rows(stg_patios: DataFrame) -> DataFrame:
    return current_rows(stg_patios, "patio_id").select(*yard_columns())


def dim_yard(stg_patios: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Yard dimension with city and state parsed from the address."""
    return _merge(existing, yard_rows(stg_patios), ["patio_id_oltp"], "sk_patio", YARD_COLS)


# -- vehicles ----------------------------------------------------------------

def vehicle_rows(stg_veiculos: DataFrame, stg_grupos: DataFrame,
                 home_company: str = DEFAULT_SETTINGS.home_company) -> DataFrame:
    cur = current_rows(stg_veiculos, "veiculo_id")
    classes = stg_grupos.select("grupo_id", schemas.COMPANY,
                                F.col("nome_grupo").alias("nome_grupo_veiculo"),
                                F.col("descricao_grupo").alias("descricao_grupo_veiculo"),
                                F.col("tarifa_diaria_base").alias("tarifa_diaria_base_grupo"))
    joined = cur.join(classes, ["grupo_id", schemas.COMPANY], "inner")
    origin = F.when(F.col(schemas.COMPANY) == F.lit(home_company), F.lit(FLEET_OWN)) \
        .otherwise(F.lit(FLEET_PARTNER))
    return joined.select(
        F.col("veiculo_id").alias("veiculo_id_oltp"), "placa", "chassi", "marca", "modelo", "cor",
        "ano_fabricacao", "cambio", "possui_ar_cond", F.col("situacao").alias("situacao_atual_oltp"),
        "nome_grupo_veiculo", "descricao_grupo_veiculo", "tarifa_diaria_base_grupo",
        origin.alias("origem_frota"))


def dim_vehicle(stg_veiculos: DataFrame, stg_grupos: DataFrame, existing: DataFrame | None = None,
                home_company: str = DEFAULT_SETTINGS.home_company) -> DataFrame:
    """Vehicle dimension with its class folded in (class matched within the
    vehicle's company) and its fleet origin marked."""
    return _merge(existing, vehicle_rows(stg_veiculos, stg_grupos, home_company),
                  ["veiculo_id_oltp"], "sk_veiculo", VEHICLE_COLS)


# -- reference SQL (DuckDB) --------------------------------------------------
# Surrogate keys follow natural-key order, ascending with NULLs first, as the
# range-partitioned numbering does.

DIM_CUSTOMER_SQL = f"""
SELECT row_number() OVER (ORDER BY cliente_id NULLS FIRST, tipo_pessoa NULLS FIRST) AS sk_cliente,
       cliente_id AS cliente_id_oltp, nome_completo, cpf_cnpj, tipo_pessoa, email, telefone,
       endereco_cidade AS cidade_cliente, endereco_estado AS estado_cliente, data_cadastro
FROM (SELECT * FROM {snapshot_sql('clientes', 'cliente_id')}
      QUALIFY row_number() OVER (PARTITION BY cliente_id, tipo_pessoa
                                 ORDER BY extraido_em DESC, empresa_id) = 1)
"""

DIM_DRIVER_SQL = f"""
WITH cust AS ({DIM_CUSTOMER_SQL}),
owners AS (SELECT cliente_id_oltp, max(sk_cliente) AS sk FROM cust GROUP BY cliente_id_oltp)
SELECT row_number() OVER (ORDER BY m.motorista_id) AS sk_motorista,
       m.motorista_id AS motorista_id_oltp, o.sk AS sk_cliente_responsavel,
       m.nome_completo AS nome_completo_motorista, m.cnh, m.cnh_categoria, m.cnh_validade
FROM {current_rows_sql('motoristas', 'motorista_id')} m
JOIN owners o ON m.cliente_id = o.cliente_id_oltp
"""

DIM_YARD_SQL = f"""
SELECT row_number() OVER (ORDER BY patio_id) AS sk_patio, patio_id AS patio_id_oltp,
       nome AS nome_patio, endereco AS endereco_patio,
       CASE WHEN endereco LIKE '%, % - %'
            THEN left(split_part(split_part(endereco, ',', 2), '-', 1), 100) END AS cidade_patio,
       CASE WHEN endereco LIKE '%, % - %'
            THEN left(split_part(endereco, '-', 2), 50) END AS estado_patio
FROM {current_rows_sql('patios', 'patio_id')}
"""

DIM_VEHICLE_SQL = f"""
SELECT row_number() OVER (ORDER BY v.veiculo_id) AS sk_veiculo, v.veiculo_id AS veiculo_id_oltp,
       v.placa, v.chassi, v.marca, v.modelo, v.cor, v.ano_fabricacao, v.cambio, v.possui_ar_cond,
       v.situacao AS situacao_atual_oltp, g.nome_grupo AS nome_grupo_veiculo,
       g.descricao_grupo AS descricao_grupo_veiculo, g.tarifa_diaria_base AS tarifa_diaria_base_grupo,
       CASE WHEN v.empresa_id = '{DEFAULT_SETTINGS.home_company}' THEN '{FLEET_OWN}'
            ELSE '{FLEET_PARTNER}' END AS origem_frota
FROM {current_rows_sql('veiculos', 'veiculo_id')} v
JOIN {snapshot_sql('grupos_veiculos', 'grupo_id')} g
  ON v.grupo_id = g.grupo_id AND v.empresa_id = g.empresa_id
"""
