"""Fact builders of the star schema.

Every lookup is a left join, and a reject reason names the first required
lookup that failed. Kept rows (no reason) form the fact and the rest are its
rejects, so for each fact ``kept + rejected = candidates`` by construction,
and the rejects come from the same plan instead of a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.config import DEFAULT_SETTINGS, LoadSettings
from yardstar.functions.temporal import (date_key, date_key_sql, days_between, days_sql,
                                         ts_literal)
from yardstar.operators.keys import assign_surrogate_keys
from yardstar.operators.snapshot import current_rows, current_rows_sql, snapshot_sql
from yardstar.plans.dimensions import (DIM_CUSTOMER_SQL, DIM_DRIVER_SQL, DIM_VEHICLE_SQL,
                                       DIM_YARD_SQL, customer_key_by_id)

RENTAL_COLS = ["sk_locacao", "sk_tempo_retirada", "sk_tempo_devolucao_prevista",
               "sk_tempo_devolucao_real", "sk_cliente", "sk_motorista", "sk_veiculo",
               "sk_patio_retirada", "sk_patio_devolucao", "locacao_id_oltp", "reserva_id_oltp",
               "valor_previsto", "valor_final", "duracao_em_dias_prevista",
               "duracao_em_dias_real", "dias_restantes_para_devolucao"]
RESERVATION_COLS = ["sk_reserva", "sk_tempo_criacao_reserva", "sk_tempo_retirada_prevista",
                    "sk_tempo_devolucao_prevista", "sk_cliente", "sk_veiculo_grupo",
                    "sk_patio_retirada", "reserva_id_oltp", "situacao_reserva_oltp",
                    "quantidade_reservas", "duracao_em_dias_prevista",
                    "dias_ate_retirada_prevista"]
MOVEMENT_COLS = ["sk_movimentacao_patio", "sk_tempo_devolucao", "sk_veiculo", "sk_patio_origem",
                 "sk_patio_destino", "locacao_id_oltp", "quantidade_movimentos"]
REJECT_COLS = ["fato", "id", "motivo"]
# What facts take of staged rentals and reservations.
RENTAL_SOURCE = ["locacao_id", "reserva_id", "cliente_id", "motorista_id", "veiculo_id",
                 "patio_retirada_id", "patio_devolucao_id", "retirada_real", "devolucao_prevista",
                 "devolucao_real", "valor_previsto", "valor_final"]
RESERVATION_SOURCE = ["reserva_id", "cliente_id", "grupo_id", "patio_retirada_id", "criado_em",
                      "retirada_prevista", "devolucao_prevista", "situacao_reserva", schemas.COMPANY]

OUT_OF_CALENDAR = "data_fora_calendario"


@dataclass
class Dimensions:
    """The dimensions a fact load looks up."""

    customer: DataFrame
    driver: DataFrame
    yard: DataFrame
    vehicle: DataFrame


def calendar_key(ts: Column, settings: LoadSettings) -> Column:
    """yyyymmdd of the timestamp's date when it lies in the calendar, else
    NULL. The calendar has one row per day of its range, so membership is a
    range test on the date."""
    d = ts.cast("date")
    inside = d.between(F.lit(settings.calendar_start), F.lit(settings.calendar_end))
    return F.when(inside, date_key(d))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose column is NULL, else NULL."""
    expr = None
    for name, col in checks:
        expr = F.when(col.isNull(), F.lit(name)) if expr is None else expr.when(col.isNull(), F.lit(name))
    return expr


def _lookup(df: DataFrame, dim: DataFrame, left_col: str, dim_id: str, dim_sk: str,
            as_sk: str) -> DataFrame:
    keys = dim.select(F.col(dim_id).alias(f"_k_{as_sk}"), F.col(dim_sk).alias(as_sk))
    return df.join(keys, df[left_col] == keys[f"_k_{as_sk}"], "left").drop(f"_k_{as_sk}")


def split(candidates: DataFrame, fato: str, id_col: str) -> tuple[DataFrame, DataFrame]:
    """(fact rows without surrogate key, rejects) of candidates with their keys looked up."""
    kept = candidates.filter(F.col("_motivo").isNull())
    rejects = candidates.filter(F.col("_motivo").isNotNull()).select(
        F.lit(fato).alias("fato"), F.col(id_col).alias("id"), F.col("_motivo").alias("motivo"))
    return kept, rejects


# -- rentals -----------------------------------------------------------------

def rental_candidates(rentals_current: DataFrame, dims: Dimensions,
                      settings: LoadSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rental rows with every lookup resolved (or NULL) and the first failure."""
    r = rentals_current.select(*RENTAL_SOURCE)
    r = _lookup(r, customer_key_by_id(dims.customer), "cliente_id", "cliente_id_oltp",
                "sk_cliente", "sk_cliente")
    r = _lookup(r, dims.driver, "motorista_id", "motorista_id_oltp", "sk_motorista", "sk_motorista")
    r = _lookup(r, dims.vehicle, "veiculo_id", "veiculo_id_oltp", "sk_veiculo", "sk_veiculo")
    r = _lookup(r, dims.yard, "patio_retirada_id", "patio_id_oltp", "sk_patio", "sk_patio_retirada")
    r = _lookup(r, dims.yard, "patio_devolucao_id", "patio_id_oltp", "sk_patio", "sk_patio_devolucao")
    # After the lookups, whose shuffles need not carry them.
    r = (r.withColumn("sk_tempo_retirada", calendar_key(F.col("retirada_real"), settings))
          .withColumn("sk_tempo_devolucao_prevista", calendar_key(F.col("devolucao_prevista"), settings))
          .withColumn("sk_tempo_devolucao_real", calendar_key(F.col("devolucao_real"), settings)))
    in_calendar = F.when(F.col("sk_tempo_retirada").isNotNull()
                         & F.col("sk_tempo_devolucao_prevista").isNotNull(), F.lit(1))
    reason = first_failure([(OUT_OF_CALENDAR, in_calendar), ("cliente", F.col("sk_cliente")),
                            ("motorista", F.col("sk_motorista")), ("veiculo", F.col("sk_veiculo")),
                            ("patio", F.col("sk_patio_retirada"))])
    as_of = ts_literal(settings.as_of)
    open_ = F.col("devolucao_real").isNull()
    return r.select(
        "*", reason.alias("_motivo"),
        F.col("locacao_id").alias("locacao_id_oltp"),
        F.col("reserva_id").alias("reserva_id_oltp"),
        days_between("retirada_real", "devolucao_prevista").alias("duracao_em_dias_prevista"),
        days_between("retirada_real", "devolucao_real").alias("duracao_em_dias_real"),
        F.when(open_, days_between(as_of, F.col("devolucao_prevista")))
         .alias("dias_restantes_para_devolucao"))


def fact_rental_split(rentals_current: DataFrame, dims: Dimensions,
                      settings: LoadSettings = DEFAULT_SETTINGS, start_after: int = 0):
    """(fact rows without surrogate key, rejects) of the rental fact."""
    cand = rental_candidates(rentals_current, dims, settings)
    return split(cand, "locacao", "locacao_id")


def fact_rental(rentals_current: DataFrame, dims: Dimensions,
                settings: LoadSettings = DEFAULT_SETTINGS, start_after: int = 0) -> DataFrame:
    kept, _ = fact_rental_split(rentals_current, dims, settings)
    return with_key(kept, "sk_locacao", RENTAL_COLS, start_after)


def with_key(kept: DataFrame, sk_col: str, cols: list[str], start_after: int = 0) -> DataFrame:
    """Number fact rows in the order of their natural id (the first column
    after the calendar and dimension keys that ends in ``_id_oltp``)."""
    body = kept.select(*[c for c in cols if c != sk_col])
    natural = next(c for c in cols if c.endswith("_id_oltp"))
    return assign_surrogate_keys(body, sk_col, order_by=[natural],
                                 start_after=start_after).select(*cols)


# -- reservations ------------------------------------------------------------

def class_vehicle(stg_grupos: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Per (grupo_id, empresa_id): the vehicle standing for the class — among
    vehicles whose class name equals the class's name exactly (any company),
    the one with the lowest natural id."""
    per_name = (dim_vehicle.groupBy("nome_grupo_veiculo")
                .agg(F.min_by("sk_veiculo", "veiculo_id_oltp").alias("sk_veiculo_grupo")))
    classes = stg_grupos.select("grupo_id", schemas.COMPANY, "nome_grupo")
    return (classes.join(per_name, classes["nome_grupo"] == per_name["nome_grupo_veiculo"], "left")
            .select("grupo_id", schemas.COMPANY, F.lit(True).alias("_class_found"),
                    "sk_veiculo_grupo"))


def reservation_candidates(reservations_current: DataFrame, stg_grupos: DataFrame,
                           dims: Dimensions, settings: LoadSettings = DEFAULT_SETTINGS) -> DataFrame:
    r = reservations_current.select(*RESERVATION_SOURCE)
    r = _lookup(r, customer_key_by_id(dims.customer), "cliente_id", "cliente_id_oltp",
                "sk_cliente", "sk_cliente")
    r = _lookup(r, dims.yard, "patio_retirada_id", "patio_id_oltp", "sk_patio", "sk_patio_retirada")
    r = r.join(class_vehicle(stg_grupos, dims.vehicle), ["grupo_id", schemas.COMPANY], "left")
    r = (r.withColumn("sk_tempo_criacao_reserva", calendar_key(F.col("criado_em"), settings))
          .withColumn("sk_tempo_retirada_prevista", calendar_key(F.col("retirada_prevista"), settings))
          .withColumn("sk_tempo_devolucao_prevista", calendar_key(F.col("devolucao_prevista"), settings)))
    in_calendar = F.when(F.col("sk_tempo_criacao_reserva").isNotNull()
                         & F.col("sk_tempo_retirada_prevista").isNotNull()
                         & F.col("sk_tempo_devolucao_prevista").isNotNull(), F.lit(1))
    reason = first_failure([(OUT_OF_CALENDAR, in_calendar), ("cliente", F.col("sk_cliente")),
                            ("patio", F.col("sk_patio_retirada")),
                            ("grupo", F.col("sk_veiculo_grupo"))])
    as_of = ts_literal(settings.as_of)
    return r.select(
        "*", reason.alias("_motivo"),
        F.col("reserva_id").alias("reserva_id_oltp"),
        F.col("situacao_reserva").alias("situacao_reserva_oltp"),
        F.lit(1).alias("quantidade_reservas"),
        days_between("retirada_prevista", "devolucao_prevista").alias("duracao_em_dias_prevista"),
        days_between(as_of, F.col("retirada_prevista")).alias("dias_ate_retirada_prevista"))


def fact_reservation_split(reservations_current, stg_grupos, dims, settings=DEFAULT_SETTINGS):
    cand = reservation_candidates(reservations_current, stg_grupos, dims, settings)
    return split(cand, "reserva", "reserva_id")


# -- yard movements ----------------------------------------------------------

def movement_candidates(rentals_current: DataFrame, dims: Dimensions,
                        settings: LoadSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Returned rentals with a known return yard, lookups resolved."""
    r = (rentals_current
         .filter(F.col("devolucao_real").isNotNull() & F.col("patio_devolucao_id").isNotNull())
         .select("locacao_id", "veiculo_id", "patio_retirada_id", "patio_devolucao_id",
                 "devolucao_real"))
    r = r.withColumn("sk_tempo_devolucao", calendar_key(F.col("devolucao_real"), settings))
    r = _lookup(r, dims.vehicle, "veiculo_id", "veiculo_id_oltp", "sk_veiculo", "sk_veiculo")
    r = _lookup(r, dims.yard, "patio_retirada_id", "patio_id_oltp", "sk_patio", "sk_patio_origem")
    r = _lookup(r, dims.yard, "patio_devolucao_id", "patio_id_oltp", "sk_patio", "sk_patio_destino")
    yards = F.when(F.col("sk_patio_origem").isNotNull() & F.col("sk_patio_destino").isNotNull(),
                   F.lit(1))
    reason = first_failure([(OUT_OF_CALENDAR, F.col("sk_tempo_devolucao")),
                            ("veiculo", F.col("sk_veiculo")), ("patio", yards)])
    return r.select("*", reason.alias("_motivo"), F.col("locacao_id").alias("locacao_id_oltp"),
                    F.lit(1).alias("quantidade_movimentos"))


def fact_movement_split(rentals_current, dims, settings=DEFAULT_SETTINGS):
    cand = movement_candidates(rentals_current, dims, settings)
    return split(cand, "movimentacao", "locacao_id")


def resolved_rentals(candidates: DataFrame) -> DataFrame:
    """What the rental and movement facts and their rejects need of rental candidates."""
    returned = F.col("devolucao_real").isNotNull() & F.col("patio_devolucao_id").isNotNull()
    return candidates.select(*RENTAL_COLS[1:], "_motivo", returned.alias("_movimento"))


def resolved_movements(rentals: DataFrame) -> DataFrame:
    """Movement candidates from rentals whose keys are looked up already."""
    yards = F.when(F.col("sk_patio_origem").isNotNull() & F.col("sk_patio_destino").isNotNull(), F.lit(1))
    reason = first_failure([(OUT_OF_CALENDAR, F.col("sk_tempo_devolucao")),
                            ("veiculo", F.col("sk_veiculo")), ("patio", yards)])
    return rentals.filter("_movimento").select(
        F.col("sk_tempo_devolucao_real").alias("sk_tempo_devolucao"), "sk_veiculo",
        F.col("sk_patio_retirada").alias("sk_patio_origem"), F.col("sk_patio_devolucao").alias("sk_patio_destino"),
        "locacao_id_oltp", F.lit(1).alias("quantidade_movimentos")).withColumn("_motivo", reason)


def rentals_current(stg_locacoes: DataFrame) -> DataFrame:
    return current_rows(stg_locacoes, "locacao_id", RENTAL_SOURCE)


def reservations_current(stg_reservas: DataFrame) -> DataFrame:
    return current_rows(stg_reservas, "reserva_id", RESERVATION_SOURCE)


# -- reference SQL (DuckDB) --------------------------------------------------

def _in_calendar_sql(ts: str) -> str:
    s = DEFAULT_SETTINGS
    return (f"CASE WHEN CAST({ts} AS DATE) BETWEEN DATE '{s.calendar_start}' "
            f"AND DATE '{s.calendar_end}' THEN {date_key_sql(ts)} END")


_AS_OF_SQL = f"TIMESTAMP '{DEFAULT_SETTINGS.as_of}'"

DIMENSIONS_SQL = f"""
cust AS ({DIM_CUSTOMER_SQL}),
cust_id AS (SELECT cliente_id_oltp, max(sk_cliente) AS sk_cliente FROM cust GROUP BY 1),
drv AS ({DIM_DRIVER_SQL}),
yrd AS ({DIM_YARD_SQL}),
veh AS ({DIM_VEHICLE_SQL})
"""

RENTAL_CANDIDATES_SQL = f"""
WITH {DIMENSIONS_SQL},
r AS (SELECT * FROM {current_rows_sql('locacoes', 'locacao_id')}),
c AS (
  SELECT r.*, {_in_calendar_sql('r.retirada_real')} AS sk_tempo_retirada,
         {_in_calendar_sql('r.devolucao_prevista')} AS sk_tempo_devolucao_prevista,
         {_in_calendar_sql('r.devolucao_real')} AS sk_tempo_devolucao_real,
         ci.sk_cliente, d.sk_motorista, v.sk_veiculo, y1.sk_patio AS sk_patio_retirada,
         y2.sk_patio AS sk_patio_devolucao
  FROM r LEFT JOIN cust_id ci ON r.cliente_id = ci.cliente_id_oltp
  LEFT JOIN drv d ON r.motorista_id = d.motorista_id_oltp
  LEFT JOIN veh v ON r.veiculo_id = v.veiculo_id_oltp
  LEFT JOIN yrd y1 ON r.patio_retirada_id = y1.patio_id_oltp
  LEFT JOIN yrd y2 ON r.patio_devolucao_id = y2.patio_id_oltp)
SELECT *, CASE WHEN sk_tempo_retirada IS NULL OR sk_tempo_devolucao_prevista IS NULL
                 THEN '{OUT_OF_CALENDAR}'
               WHEN sk_cliente IS NULL THEN 'cliente' WHEN sk_motorista IS NULL THEN 'motorista'
               WHEN sk_veiculo IS NULL THEN 'veiculo' WHEN sk_patio_retirada IS NULL THEN 'patio'
          END AS motivo
FROM c
"""

FACT_RENTAL_SQL = f"""
SELECT row_number() OVER (ORDER BY locacao_id) AS sk_locacao, sk_tempo_retirada,
       sk_tempo_devolucao_prevista, sk_tempo_devolucao_real, sk_cliente, sk_motorista, sk_veiculo,
       sk_patio_retirada, sk_patio_devolucao, locacao_id AS locacao_id_oltp,
       reserva_id AS reserva_id_oltp, valor_previsto, valor_final,
       {days_sql('retirada_real', 'devolucao_prevista')} AS duracao_em_dias_prevista,
       {days_sql('retirada_real', 'devolucao_real')} AS duracao_em_dias_real,
       CASE WHEN devolucao_real IS NULL THEN {days_sql(_AS_OF_SQL, 'devolucao_prevista')} END
         AS dias_restantes_para_devolucao
FROM ({RENTAL_CANDIDATES_SQL}) WHERE motivo IS NULL
"""

RESERVATION_CANDIDATES_SQL = f"""
WITH {DIMENSIONS_SQL},
r AS (SELECT * FROM {current_rows_sql('reservas', 'reserva_id')}),
g AS (SELECT * FROM {snapshot_sql('grupos_veiculos', 'grupo_id')}),
per_name AS (SELECT nome_grupo_veiculo, arg_min(sk_veiculo, veiculo_id_oltp) AS sk_veiculo_grupo
             FROM veh GROUP BY 1),
c AS (
  SELECT r.*, {_in_calendar_sql('r.criado_em')} AS sk_tempo_criacao_reserva,
         {_in_calendar_sql('r.retirada_prevista')} AS sk_tempo_retirada_prevista,
         {_in_calendar_sql('r.devolucao_prevista')} AS sk_tempo_devolucao_prevista,
         ci.sk_cliente, y.sk_patio AS sk_patio_retirada, pn.sk_veiculo_grupo
  FROM r LEFT JOIN cust_id ci ON r.cliente_id = ci.cliente_id_oltp
  LEFT JOIN yrd y ON r.patio_retirada_id = y.patio_id_oltp
  LEFT JOIN g ON r.grupo_id = g.grupo_id AND r.empresa_id = g.empresa_id
  LEFT JOIN per_name pn ON g.nome_grupo = pn.nome_grupo_veiculo)
SELECT *, CASE WHEN sk_tempo_criacao_reserva IS NULL OR sk_tempo_retirada_prevista IS NULL
                    OR sk_tempo_devolucao_prevista IS NULL THEN '{OUT_OF_CALENDAR}'
               WHEN sk_cliente IS NULL THEN 'cliente' WHEN sk_patio_retirada IS NULL THEN 'patio'
               WHEN sk_veiculo_grupo IS NULL THEN 'grupo' END AS motivo
FROM c
"""

FACT_RESERVATION_SQL = f"""
SELECT row_number() OVER (ORDER BY reserva_id) AS sk_reserva, sk_tempo_criacao_reserva,
       sk_tempo_retirada_prevista, sk_tempo_devolucao_prevista, sk_cliente, sk_veiculo_grupo,
       sk_patio_retirada, reserva_id AS reserva_id_oltp, situacao_reserva AS situacao_reserva_oltp,
       1 AS quantidade_reservas,
       {days_sql('retirada_prevista', 'devolucao_prevista')} AS duracao_em_dias_prevista,
       {days_sql(_AS_OF_SQL, 'retirada_prevista')} AS dias_ate_retirada_prevista
FROM ({RESERVATION_CANDIDATES_SQL}) WHERE motivo IS NULL
"""

MOVEMENT_CANDIDATES_SQL = f"""
WITH {DIMENSIONS_SQL},
r AS (SELECT * FROM {current_rows_sql('locacoes', 'locacao_id')}
      WHERE devolucao_real IS NOT NULL AND patio_devolucao_id IS NOT NULL),
c AS (
  SELECT r.*, {_in_calendar_sql('r.devolucao_real')} AS sk_tempo_devolucao, v.sk_veiculo,
         y1.sk_patio AS sk_patio_origem, y2.sk_patio AS sk_patio_destino
  FROM r LEFT JOIN veh v ON r.veiculo_id = v.veiculo_id_oltp
  LEFT JOIN yrd y1 ON r.patio_retirada_id = y1.patio_id_oltp
  LEFT JOIN yrd y2 ON r.patio_devolucao_id = y2.patio_id_oltp)
SELECT *, CASE WHEN sk_tempo_devolucao IS NULL THEN '{OUT_OF_CALENDAR}'
               WHEN sk_veiculo IS NULL THEN 'veiculo'
               WHEN sk_patio_origem IS NULL OR sk_patio_destino IS NULL THEN 'patio' END AS motivo
FROM c
"""

FACT_YARD_MOVEMENT_SQL = f"""
SELECT row_number() OVER (ORDER BY locacao_id) AS sk_movimentacao_patio, sk_tempo_devolucao,
       sk_veiculo, sk_patio_origem, sk_patio_destino, locacao_id AS locacao_id_oltp,
       1 AS quantidade_movimentos
FROM ({MOVEMENT_CANDIDATES_SQL}) WHERE motivo IS NULL
"""

FACT_LOAD_REJECTS_SQL = f"""
SELECT 'locacao' AS fato, locacao_id AS id, motivo FROM ({RENTAL_CANDIDATES_SQL}) WHERE motivo IS NOT NULL
UNION ALL
SELECT 'reserva', reserva_id, motivo FROM ({RESERVATION_CANDIDATES_SQL}) WHERE motivo IS NOT NULL
UNION ALL
SELECT 'movimentacao', locacao_id, motivo FROM ({MOVEMENT_CANDIDATES_SQL}) WHERE motivo IS NOT NULL
"""
