"""The five management reports over the star schema.

Each report is a star join, a filter and a grouped count or mean, sorted
globally. Ties in the sort keys are broken by the group keys so that the
written order is deterministic; a NULL name sorts after every name, as in
the operational database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstar.functions.temporal import percent_of

AVAILABLE = "Disponível"
ACTIVE_RESERVATION = "Ativa"


# Each report counts facts per combination of dimension keys first (its parts). Parts of
# more facts can be added to them; names and attributes are looked up afterwards.
COUNT = "n"
DURATIONS = ["duracao_em_dias_prevista", "duracao_em_dias_real", "dias_restantes_para_devolucao"]


def add_parts(parts: DataFrame) -> DataFrame:
    """Sum parts with equal keys; those that come to no facts are left out."""
    measures = [c for c in parts.columns if c == COUNT or c.startswith(("sum_", "n_"))]
    keys = [c for c in parts.columns if c not in measures]
    return (parts.groupBy(*keys).agg(*(F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in measures))
            .filter(F.col(COUNT) != 0))


def _counted(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


def yard_control_parts(fact_rental: DataFrame) -> DataFrame:
    returned = fact_rental.filter(F.col("sk_tempo_devolucao_real").isNotNull()
                                  & F.col("dias_restantes_para_devolucao").isNull())
    return _counted(returned, "sk_veiculo", "sk_patio_devolucao")


def report_yard_control(parts: DataFrame, dim_vehicle: DataFrame, dim_yard: DataFrame) -> DataFrame:
    """Returned rentals (no days remaining) whose vehicle is now available,
    counted by return yard, class, make, model, transmission and fleet origin."""
    v = dim_vehicle.filter(F.col("situacao_atual_oltp") == AVAILABLE)
    joined = (parts.join(v, "sk_veiculo")
              .join(dim_yard, parts["sk_patio_devolucao"] == dim_yard["sk_patio"]))
    keys = ["nome_patio", "grupo_veiculo", "marca", "modelo", "tipo_mecanizacao", "origem_frota"]
    return (joined.select("nome_patio", F.col("nome_grupo_veiculo").alias("grupo_veiculo"),
                          "marca", "modelo", F.col("cambio").alias("tipo_mecanizacao"),
                          "origem_frota", COUNT)
            .groupBy(*keys).agg(F.sum(COUNT).alias("quantidade_veiculos_no_patio"))
            .orderBy(F.col("nome_patio").asc_nulls_last(),
                     F.col("quantidade_veiculos_no_patio").desc(),
                     *[F.col(k).asc_nulls_last() for k in keys[1:]]))


def active_rental_parts(fact_rental: DataFrame) -> DataFrame:
    return fact_rental.filter(F.col("valor_final").isNull()).groupBy("sk_veiculo").agg(
        F.count(F.lit(1)).alias(COUNT), *(F.sum(c).cast("decimal(20,2)").alias(f"sum_{c}") for c in DURATIONS),
        *(F.count(c).alias(f"n_{c}") for c in DURATIONS))


def report_active_rentals(parts: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Per class: rentals with no final amount and their mean planned,
    actual and remaining days."""
    joined = parts.join(dim_vehicle.select("sk_veiculo", "nome_grupo_veiculo"), "sk_veiculo")
    mean = lambda c: F.round(F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0)), 6).cast("decimal(14,6)")
    return (joined.groupBy(F.col("nome_grupo_veiculo").alias("grupo_veiculo"))
            .agg(F.sum(COUNT).alias("total_alugueis_ativos"), *(mean(c).alias(name) for c, name in zip(
                DURATIONS, ["duracao_media_prevista_dias", "duracao_media_real_dias",
                            "media_dias_restantes_devolucao"])))
            .orderBy(F.col("total_alugueis_ativos").desc(), F.col("grupo_veiculo").asc()))


def reservation_parts(fact_reservation: DataFrame) -> DataFrame:
    return _counted(fact_reservation.filter(F.col("situacao_reserva_oltp") == ACTIVE_RESERVATION),
                    "sk_veiculo_grupo", "sk_patio_retirada", "sk_cliente", "dias_ate_retirada_prevista",
                    "duracao_em_dias_prevista")


def report_reservations(parts: DataFrame, dim_vehicle: DataFrame,
                        dim_yard: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Active reservations counted by class, pickup yard, customer city,
    lead time and planned duration (exact two-place values)."""
    joined = (parts.join(dim_vehicle.select(F.col("sk_veiculo").alias("sk_veiculo_grupo"),
                                            "nome_grupo_veiculo"), "sk_veiculo_grupo")
              .join(dim_yard.select(F.col("sk_patio").alias("sk_patio_retirada"), "nome_patio"),
                    "sk_patio_retirada")
              .join(dim_customer.select("sk_cliente", "cidade_cliente"), "sk_cliente"))
    keys = ["grupo_veiculo", "patio_retirada", "cidade_cliente", "dias_ate_retirada_prevista",
            "duracao_em_dias_prevista"]
    return (joined.select(F.col("nome_grupo_veiculo").alias("grupo_veiculo"),
                          F.col("nome_patio").alias("patio_retirada"), "cidade_cliente",
                          "dias_ate_retirada_prevista", "duracao_em_dias_prevista", COUNT)
            .groupBy(*keys).agg(F.sum(COUNT).alias("total_reservas"))
            .orderBy(F.col("dias_ate_retirada_prevista").asc(), F.col("total_reservas").desc(),
                     *[F.col(k).asc() for k in keys if k != "dias_ate_retirada_prevista"]))


def class_popularity_parts(fact_rental: DataFrame) -> DataFrame:
    return _counted(fact_rental, "sk_veiculo", "sk_cliente")


def report_class_popularity(parts: DataFrame, dim_vehicle: DataFrame,
                            dim_customer: DataFrame) -> DataFrame:
    """All loaded rentals counted by class and customer city, most rented first."""
    joined = (parts.join(dim_vehicle.select("sk_veiculo", "nome_grupo_veiculo"), "sk_veiculo")
              .join(dim_customer.select("sk_cliente", "cidade_cliente"), "sk_cliente"))
    return (joined.groupBy(F.col("nome_grupo_veiculo").alias("grupo_veiculo"), "cidade_cliente")
            .agg(F.sum(COUNT).alias("quantidade_alugueis"))
            .orderBy(F.col("quantidade_alugueis").desc(), F.col("grupo_veiculo").asc(),
                     F.col("cidade_cliente").asc()))


def transition_shares(pairs: DataFrame, origin: str, dest: str, count_col: str,
                      total_col: str, pct_col: str, group: list[str] = ()) -> DataFrame:
    """Add each origin's total and the pair's share of it.

    ``pairs`` is already aggregated per (group, origin, destination), so
    the window runs over at most yards² rows per group; the totals come from
    the pair counts instead of a second scan.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*group, origin)
    return (pairs.withColumn(total_col, F.sum(count_col).over(w))
            .withColumn(pct_col, percent_of(F.col(count_col), F.col(total_col))))


def movement_parts(fact_movement: DataFrame) -> DataFrame:
    return _counted(fact_movement, "sk_patio_origem", "sk_patio_destino")


def yard_transition_matrix(parts: DataFrame, dim_yard: DataFrame) -> DataFrame:
    """Markov transition matrix of fleet movement between yards, by yard name."""
    origin = dim_yard.select(F.col("sk_patio").alias("sk_patio_origem"),
                             F.col("nome_patio").alias("patio_origem"))
    dest = dim_yard.select(F.col("sk_patio").alias("sk_patio_destino"),
                           F.col("nome_patio").alias("patio_destino"))
    pairs = (parts.join(origin, "sk_patio_origem").join(dest, "sk_patio_destino")
             .groupBy("patio_origem", "patio_destino")
             .agg(F.sum(COUNT).cast("bigint").alias("quantidade_movimentos")))
    shares = transition_shares(pairs, "patio_origem", "patio_destino", "quantidade_movimentos",
                               "total_movimentos_origem", "percentual_movimento")
    return (shares.select("patio_origem", "patio_destino", "quantidade_movimentos",
                          "total_movimentos_origem", "percentual_movimento")
            .orderBy(F.col("patio_origem").asc_nulls_last(), F.col("percentual_movimento").desc(),
                     F.col("patio_destino").asc_nulls_last()))


# Per report: its fact, how that is counted, the report of the counts, the dimensions it
# looks up, and the column that holds the counts.
REPORTS = {
    "report_yard_control": ("Fato_Locacao", yard_control_parts, report_yard_control,
                            ["Dim_Veiculo", "Dim_Patio"], "quantidade_veiculos_no_patio"),
    "report_active_rentals": ("Fato_Locacao", active_rental_parts, report_active_rentals,
                              ["Dim_Veiculo"], "total_alugueis_ativos"),
    "report_reservations": ("Fato_Reserva", reservation_parts, report_reservations,
                            ["Dim_Veiculo", "Dim_Patio", "Dim_Cliente"], "total_reservas"),
    "report_class_popularity": ("Fato_Locacao", class_popularity_parts, report_class_popularity,
                                ["Dim_Veiculo", "Dim_Cliente"], "quantidade_alugueis"),
    "yard_transition_matrix": ("Fato_Movimentacao_Patio", movement_parts, yard_transition_matrix,
                               ["Dim_Patio"], "quantidade_movimentos"),
}


# -- reference SQL (DuckDB) --------------------------------------------------

def _report_sql(body: str) -> str:
    from yardstar.plans.facts import (DIMENSIONS_SQL, FACT_RENTAL_SQL, FACT_RESERVATION_SQL,
                                      FACT_YARD_MOVEMENT_SQL)
    return (f"WITH {DIMENSIONS_SQL}, fr AS ({FACT_RENTAL_SQL}), fres AS ({FACT_RESERVATION_SQL}),"
            f" fm AS ({FACT_YARD_MOVEMENT_SQL}) {body}")


def _mean6_sql(col: str) -> str:
    # Exact mean of two-place decimals, rounded half away from zero to 6
    # places: sum of hundredths * 10^4 over the count, in integers.
    s = f"CAST(sum(CAST({col} * 100 AS BIGINT)) AS HUGEINT)"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((abs({s}) * 20000 + {n}) // (2 * {n}))"
            f" AS DECIMAL(28,0)) / 1000000 AS DECIMAL(14,6)) END")


def report_yard_control_sql() -> str:
    return _report_sql(f"""
SELECT y.nome_patio, v.nome_grupo_veiculo AS grupo_veiculo, v.marca, v.modelo,
       v.cambio AS tipo_mecanizacao, v.origem_frota, count(*) AS quantidade_veiculos_no_patio
FROM fr JOIN veh v ON fr.sk_veiculo = v.sk_veiculo JOIN yrd y ON fr.sk_patio_devolucao = y.sk_patio
WHERE fr.sk_tempo_devolucao_real IS NOT NULL AND fr.dias_restantes_para_devolucao IS NULL
  AND v.situacao_atual_oltp = '{AVAILABLE}'
GROUP BY ALL ORDER BY nome_patio, quantidade_veiculos_no_patio DESC""")


def report_active_rentals_sql() -> str:
    return _report_sql(f"""
SELECT v.nome_grupo_veiculo AS grupo_veiculo, count(*) AS total_alugueis_ativos,
       {_mean6_sql('fr.duracao_em_dias_prevista')} AS duracao_media_prevista_dias,
       {_mean6_sql('fr.duracao_em_dias_real')} AS duracao_media_real_dias,
       {_mean6_sql('fr.dias_restantes_para_devolucao')} AS media_dias_restantes_devolucao
FROM fr JOIN veh v ON fr.sk_veiculo = v.sk_veiculo WHERE fr.valor_final IS NULL
GROUP BY 1 ORDER BY total_alugueis_ativos DESC""")


def report_reservations_sql() -> str:
    return _report_sql(f"""
SELECT v.nome_grupo_veiculo AS grupo_veiculo, y.nome_patio AS patio_retirada, c.cidade_cliente,
       f.dias_ate_retirada_prevista, f.duracao_em_dias_prevista, count(*) AS total_reservas
FROM fres f JOIN veh v ON f.sk_veiculo_grupo = v.sk_veiculo
JOIN yrd y ON f.sk_patio_retirada = y.sk_patio JOIN cust c ON f.sk_cliente = c.sk_cliente
WHERE f.situacao_reserva_oltp = '{ACTIVE_RESERVATION}'
GROUP BY ALL ORDER BY dias_ate_retirada_prevista, total_reservas DESC""")


def report_class_popularity_sql() -> str:
    return _report_sql("""
SELECT v.nome_grupo_veiculo AS grupo_veiculo, c.cidade_cliente, count(*) AS quantidade_alugueis
FROM fr JOIN veh v ON fr.sk_veiculo = v.sk_veiculo JOIN cust c ON fr.sk_cliente = c.sk_cliente
GROUP BY ALL ORDER BY quantidade_alugueis DESC""")


def yard_transition_matrix_sql() -> str:
    from yardstar.functions.temporal import percent_sql
    return _report_sql(f"""
, pairs AS (
  SELECT o.nome_patio AS patio_origem, d.nome_patio AS patio_destino, count(*) AS quantidade_movimentos
  FROM fm JOIN yrd o ON fm.sk_patio_origem = o.sk_patio JOIN yrd d ON fm.sk_patio_destino = d.sk_patio
  GROUP BY ALL),
tot AS (SELECT *, sum(quantidade_movimentos) OVER (PARTITION BY patio_origem) AS total_movimentos_origem
        FROM pairs)
SELECT patio_origem, patio_destino, quantidade_movimentos,
       CAST(total_movimentos_origem AS BIGINT) AS total_movimentos_origem,
       {percent_sql('quantidade_movimentos', 'total_movimentos_origem')} AS percentual_movimento
FROM tot ORDER BY patio_origem, percentual_movimento DESC""").replace(") , pairs AS", "), pairs AS")
