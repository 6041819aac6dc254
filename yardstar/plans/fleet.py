"""Fleet analytics over the rental feed: flows between yards, occupancy,
vehicle sequences, double bookings and utilisation.

All jobs read the current row of each rental (see ``operators.snapshot``).
Interval questions (overlaps, photos near a pickup) are answered with
equi-joins on (vehicle, time bucket) plus a range condition, so no job pairs
every rental of a vehicle with every other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.config import AS_OF, DEFAULT_SETTINGS
from yardstar.functions.temporal import (days_between, days_between_double, days_sql, mean_6,
                                         month_start, percent_sql, ts_literal)
from yardstar.operators.sequence import with_next
from yardstar.operators.snapshot import current_rows, current_rows_sql, snapshot_sql
from yardstar.plans.reports import transition_shares
from yardstar.plans.staging import snapshot
from yardstar.sources.feeds import read_feed

C = schemas.COMPANY
AVAILABLE = "Disponível"


def current(spark: SparkSession, source_dir: str, table: str,
            cols: list[str] | None = None) -> DataFrame:
    """Current row of every id of a feed, with only ``cols`` (plus the id,
    company and extract time) read from storage when given. Choosing the
    latest version depends on those three columns only, so projecting first
    is exact and keeps long text columns out of the scan."""
    feed = read_feed(spark, source_dir, table)
    if cols is not None:
        keep = [schemas.key_of(table), C, schemas.EXTRACTED]
        feed = feed.select(*keep, *[c for c in cols if c not in keep])
    return current_rows(feed, schemas.key_of(table))


def class_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every vehicle class per company: (grupo_id,
    empresa_id, nome_grupo)."""
    feed = read_feed(spark, source_dir, "grupos_veiculos").select(
        "grupo_id", C, schemas.EXTRACTED, "nome_grupo")
    return snapshot(feed, "grupos_veiculos")


def returned_moves(rentals: DataFrame) -> DataFrame:
    return rentals.filter(F.col("devolucao_real").isNotNull()
                          & F.col("patio_devolucao_id").isNotNull())


def vehicle_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """(veiculo_id, grupo_veiculo): the class name of each vehicle's current
    row, matched within the vehicle's company."""
    veh = current(spark, source_dir, "veiculos", ["grupo_id"]).select("veiculo_id", "grupo_id", C)
    classes = class_versions(spark, source_dir) \
        .select("grupo_id", C, F.col("nome_grupo").alias("grupo_veiculo"))
    return veh.join(classes, ["grupo_id", C], "left").select("veiculo_id", "grupo_veiculo")


# -- flows between yards ---------------------------------------------------------

def transition_matrix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yard-to-yard transition shares per month of return."""
    moves = returned_moves(current(spark, source_dir, "locacoes", ["patio_retirada_id", "patio_devolucao_id", "devolucao_real"]))
    pairs = (moves.groupBy(month_start("devolucao_real").alias("mes"),
                           F.col("patio_retirada_id").alias("patio_origem"),
                           F.col("patio_devolucao_id").alias("patio_destino"))
             .agg(F.count(F.lit(1)).alias("movimentos")))
    return transition_shares(pairs, "patio_origem", "patio_destino", "movimentos",
                             "total_origem", "percentual", group=["mes"]) \
        .select("mes", "patio_origem", "patio_destino", "movimentos", "total_origem", "percentual")


def yard_net_flow_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily pickups, returns and net balance per yard."""
    r = current(spark, source_dir, "locacoes",
                ["retirada_real", "patio_retirada_id", "devolucao_real", "patio_devolucao_id"])
    # One pass: every rental yields its pickup and, when returned to a
    # known yard, its return.
    pickup = F.struct(F.col("retirada_real").cast("date").alias("dia"),
                      F.col("patio_retirada_id").alias("patio_id"),
                      F.lit(1).alias("s"), F.lit(0).alias("c"))
    back = F.when(F.col("devolucao_real").isNotNull() & F.col("patio_devolucao_id").isNotNull(),
                  F.struct(F.col("devolucao_real").cast("date").alias("dia"),
                           F.col("patio_devolucao_id").alias("patio_id"),
                           F.lit(0).alias("s"), F.lit(1).alias("c")))
    events = r.select(F.explode(F.filter(F.array(pickup, back), lambda x: x.isNotNull()))
                      .alias("e")).select("e.*")
    return (events.groupBy("dia", "patio_id")
            .agg(F.sum("s").cast("bigint").alias("saidas"), F.sum("c").cast("bigint").alias("chegadas"))
            .withColumn("saldo", F.col("chegadas") - F.col("saidas")))


def yard_company_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the companies sharing a yard split its pickups."""
    r = current(spark, source_dir, "locacoes", ["patio_retirada_id"])
    per = r.groupBy("patio_retirada_id", C).agg(F.count(F.lit(1)).alias("locacoes"))
    total = F.sum("locacoes").over(Window.partitionBy("patio_retirada_id"))
    return per.withColumn("participacao", F.col("locacoes") / total)


def current_yard_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spaces, occupied spaces and vehicles assigned to a space, per yard."""
    spaces = current(spark, source_dir, "vagas", ["patio_id", "ocupada"]) \
        .select("vaga_id", "patio_id", "ocupada")
    veh = current(spark, source_dir, "veiculos", ["vaga_atual_id", "situacao"]) \
        .select("vaga_atual_id", "situacao")
    per_yard = spaces.groupBy("patio_id").agg(
        F.count(F.lit(1)).alias("total_vagas"),
        F.count(F.when(F.col("ocupada"), F.lit(1))).alias("vagas_ocupadas"))
    placed = (veh.filter(F.col("vaga_atual_id").isNotNull())
              .join(spaces.select("vaga_id", "patio_id"),
                    F.col("vaga_atual_id") == F.col("vaga_id"))
              .groupBy("patio_id").agg(
                  F.count(F.lit(1)).alias("veiculos_alocados"),
                  F.count(F.when(F.col("situacao") == AVAILABLE, F.lit(1))).alias("disponiveis")))
    return (per_yard
            .join(placed, per_yard["patio_id"].eqNullSafe(placed["patio_id"]), "left")
            .select(per_yard["patio_id"], "total_vagas", "vagas_ocupadas",
                    F.coalesce("veiculos_alocados", F.lit(0)).alias("veiculos_alocados"),
                    F.coalesce("disponiveis", F.lit(0)).alias("disponiveis")))


# -- vehicle sequences -----------------------------------------------------------

def _vehicle_sequence(rentals: DataFrame) -> DataFrame:
    """Rentals of each vehicle in pickup order with the next rental's fields.

    The sequence is split by pickup day (see ``operators.sequence``), so a
    vehicle with a huge number of rentals is still spread over many tasks."""
    rows = (rentals.filter(F.col("veiculo_id").isNotNull())
            .select("veiculo_id", "locacao_id", "retirada_real", "devolucao_real",
                    "patio_retirada_id", "patio_devolucao_id"))
    seq = with_next(rows, "veiculo_id", ["retirada_real", "locacao_id"],
                    F.col("retirada_real").cast("date"),
                    ["locacao_id", "retirada_real", "patio_retirada_id"])
    return (seq.withColumnRenamed("next_locacao_id", "next_id")
            .withColumnRenamed("next_retirada_real", "next_pickup")
            .withColumnRenamed("next_patio_retirada_id", "next_yard"))


def unrecorded_vehicle_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles picked up at a yard other than where the previous rental
    returned them."""
    seq = _vehicle_sequence(current(spark, source_dir, "locacoes", ["veiculo_id", "retirada_real", "devolucao_real", "patio_retirada_id", "patio_devolucao_id"]))
    moved = seq.filter(F.col("next_id").isNotNull() & F.col("patio_devolucao_id").isNotNull()
                       & ~F.col("next_yard").eqNullSafe(F.col("patio_devolucao_id")))
    return moved.select(
        "veiculo_id", F.col("locacao_id").alias("locacao_anterior"),
        F.col("next_id").alias("locacao_seguinte"),
        F.col("patio_devolucao_id").alias("patio_devolucao_anterior"),
        F.col("next_yard").alias("patio_retirada_seguinte"),
        days_between("devolucao_real", "next_pickup").alias("intervalo_dias"))


def vehicle_idle_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle: rentals, gaps between a return and the next pickup,
    their mean and maximum in days."""
    seq = _vehicle_sequence(current(spark, source_dir, "locacoes", ["veiculo_id", "retirada_real", "devolucao_real", "patio_retirada_id", "patio_devolucao_id"]))
    gap = F.when(F.col("next_id").isNotNull() & F.col("devolucao_real").isNotNull(),
                 days_between("devolucao_real", "next_pickup"))
    return (seq.withColumn("gap", gap).groupBy("veiculo_id").agg(
        F.count(F.lit(1)).alias("locacoes"),
        F.count("gap").alias("lacunas"),
        mean_6("gap").alias("media_lacuna_dias"),
        F.max("gap").alias("max_lacuna_dias")))


def holding_periods(rentals: DataFrame, as_of=AS_OF) -> DataFrame:
    """(veiculo_id, locacao_id, inicio, fim) of rentals that hold their
    vehicle: from pickup to return, or to ``as_of`` while open."""
    end = F.coalesce(F.col("devolucao_real"), ts_literal(as_of))
    return (rentals.filter(F.col("veiculo_id").isNotNull())
            .select("veiculo_id", "locacao_id", F.col("retirada_real").alias("inicio"),
                    end.alias("fim"), *([C] if C in rentals.columns else []))
            .filter(F.col("fim") > F.col("inicio")))


BUCKET_DAYS = 1


def _bucket(ts: Column, days: int = BUCKET_DAYS) -> Column:
    return F.floor(F.unix_date(ts.cast("date")) / days).cast("bigint")


def overlapping_pairs(periods: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Pairs of periods of the same vehicle that overlap.

    Of two overlapping periods, the later start lies inside both. So each
    period is matched only against periods covering the time bucket of its
    own start: the earlier period is exploded into the buckets it spans and
    the later one contributes its start bucket. Each pair is found once.
    """
    covering = periods.select(
        "veiculo_id", F.col("locacao_id").alias("a_id"), F.col("inicio").alias("a_ini"),
        F.col("fim").alias("a_fim"),
        F.explode(F.sequence(_bucket(F.col("inicio"), bucket_days),
                             _bucket(F.col("fim"), bucket_days))).alias("bucket"))
    starting = periods.select(
        "veiculo_id", F.col("locacao_id").alias("b_id"), F.col("inicio").alias("b_ini"),
        F.col("fim").alias("b_fim"), _bucket(F.col("inicio"), bucket_days).alias("bucket"))
    earlier = (F.col("a_ini") < F.col("b_ini")) | (
        (F.col("a_ini") == F.col("b_ini")) & (F.col("a_id") < F.col("b_id")))
    pairs = covering.join(starting, ["veiculo_id", "bucket"]).filter(
        earlier & (F.col("b_ini") < F.col("a_fim")))
    return pairs.select(
        "veiculo_id", F.least("a_id", "b_id").alias("locacao_a"),
        F.greatest("a_id", "b_id").alias("locacao_b"),
        F.col("b_ini").alias("inicio"), F.least("a_fim", "b_fim").alias("fim"))


def overlapping_vehicle_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Double bookings: pairs of rentals holding the same vehicle at once."""
    periods = holding_periods(current(spark, source_dir, "locacoes",
                                      ["veiculo_id", "retirada_real", "devolucao_real"]),
                              DEFAULT_SETTINGS.as_of)
    return overlapping_pairs(periods)


UTILISATION_FIRST_MONTH = "2020-01-01"
UTILISATION_LAST_MONTH = "2025-06-01"


def fleet_utilization_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of vehicle-days each company's fleet spends rented."""
    veh = current(spark, source_dir, "veiculos", []).select("veiculo_id", C)
    rentals = current(spark, source_dir, "locacoes",
                      ["veiculo_id", "retirada_real", "devolucao_real"]).drop(C)
    periods = holding_periods(rentals.join(veh, "veiculo_id"), DEFAULT_SETTINGS.as_of)
    first = F.to_date(F.lit(UTILISATION_FIRST_MONTH))
    last = F.to_date(F.lit(UTILISATION_LAST_MONTH))
    months = F.sequence(F.greatest(month_start("inicio"), first),
                        F.least(month_start("fim"), last), F.expr("INTERVAL 1 MONTH"))
    per_month = (periods.filter((F.col("fim") > first.cast("timestamp_ntz"))
                                & (month_start("inicio") <= last))
                 .select(C, "inicio", "fim", F.explode(months).alias("mes")))
    m_start = F.col("mes").cast("timestamp_ntz")
    m_end = F.add_months(F.col("mes"), 1).cast("timestamp_ntz")
    part = days_between_double(F.greatest("inicio", m_start), F.least("fim", m_end))
    rented = per_month.groupBy("mes", C).agg(F.sum(part).alias("dias_alugados"))
    fleet = veh.groupBy(C).agg(F.count(F.lit(1)).alias("frota"))
    grid = fleet.select(C, "frota", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
                        .alias("mes"))
    days_in_month = F.datediff(F.add_months(F.col("mes"), 1), F.col("mes"))
    return (grid.join(rented, ["mes", C], "left")
            .select("mes", C, F.coalesce("dias_alugados", F.lit(0.0)).alias("dias_alugados"),
                    "frota")
            .withColumn("utilizacao", F.col("dias_alugados") / (F.col("frota") * days_in_month)))


# -- rental status -----------------------------------------------------------------

def overdue_open_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals still open after their due time, with days overdue."""
    as_of = ts_literal(DEFAULT_SETTINGS.as_of)
    r = current(spark, source_dir, "locacoes", ["cliente_id", "veiculo_id", "patio_retirada_id",
                                                "devolucao_prevista", "devolucao_real"])
    return (r.filter(F.col("devolucao_real").isNull() & (F.col("devolucao_prevista") < as_of))
            .select("locacao_id", C, "cliente_id", "veiculo_id", "patio_retirada_id",
                    "devolucao_prevista",
                    days_between(F.col("devolucao_prevista"), as_of).alias("dias_atraso")))


LATE_AFTER = "INTERVAL 1 HOUR"


def late_return_rate_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of returned rentals brought back more than an hour late, per
    class name and pickup yard."""
    r = current(spark, source_dir, "locacoes", ["veiculo_id", "patio_retirada_id",
                                                "devolucao_real", "devolucao_prevista"]) \
        .filter(F.col("devolucao_real").isNotNull())
    late = F.col("devolucao_real") > F.col("devolucao_prevista") + F.expr(LATE_AFTER)
    joined = r.join(vehicle_class(spark, source_dir), "veiculo_id", "left")
    return (joined.groupBy("grupo_veiculo", "patio_retirada_id")
            .agg(F.count(F.lit(1)).alias("devolvidas"),
                 F.count(F.when(late, F.lit(1))).alias("atrasadas"))
            .withColumn("taxa_atraso", F.col("atrasadas") / F.col("devolvidas")))


def expired_license_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals whose driver's licence had expired before the pickup date."""
    r = current(spark, source_dir, "locacoes", ["motorista_id", "retirada_real"]) \
        .select("locacao_id", "motorista_id", "retirada_real")
    d = current(spark, source_dir, "motoristas", ["cnh_validade"]) \
        .select("motorista_id", "cnh_validade")
    return (r.join(d, "motorista_id")
            .filter(F.col("cnh_validade") < F.col("retirada_real").cast("date"))
            .select("locacao_id", "motorista_id", "cnh_validade", "retirada_real"))


CANCELLED = "Cancelada"


def reservation_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup yard and month: reservations, converted and cancelled."""
    as_of = ts_literal(DEFAULT_SETTINGS.as_of)
    res = current(spark, source_dir, "reservas",
                  ["patio_retirada_id", "retirada_prevista", "situacao_reserva"]) \
        .filter(F.col("retirada_prevista") < as_of)
    used = (current(spark, source_dir, "locacoes", ["reserva_id"]).filter(F.col("reserva_id").isNotNull())
            .select("reserva_id").distinct().withColumn("_conv", F.lit(1)))
    joined = res.join(used, "reserva_id", "left")
    return (joined.groupBy("patio_retirada_id", month_start("retirada_prevista").alias("mes"))
            .agg(F.count(F.lit(1)).alias("reservas"),
                 F.count("_conv").alias("convertidas"),
                 F.count(F.when(F.col("situacao_reserva") == CANCELLED, F.lit(1)))
                 .alias("canceladas"))
            .withColumn("taxa_conversao", F.col("convertidas") / F.col("reservas")))


# -- damage and photos -------------------------------------------------------------

DAMAGE = "Avaria"


def damage_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each damage record to the vehicle's latest rental that began
    on or before the damage date (an as-of join per vehicle).

    Rentals are first reduced to the last one per (vehicle, pickup day) and damages
    to distinct (vehicle, day). The as-of step then runs per vehicle over at most two
    rows a day, however many rentals and damages it has."""
    dmg = (current(spark, source_dir, "prontuarios_veiculos",
                   ["veiculo_id", "data_evento", "tipo_evento"])
           .filter(F.col("tipo_evento") == DAMAGE)
           .select("prontuario_id", "veiculo_id", "data_evento"))
    rentals = current(spark, source_dir, "locacoes",
                      ["veiculo_id", "retirada_real", "cliente_id", "devolucao_real"]).filter(
        F.col("veiculo_id").isNotNull() & F.col("retirada_real").isNotNull())
    rental_type = "struct<locacao_id:bigint,cliente_id:bigint,devolucao_real:timestamp_ntz>"
    # Records whose vehicle or date is NULL never meet a rental.
    placed = F.col("data_evento").isNotNull() & F.col("veiculo_id").isNotNull()
    daily = (rentals.groupBy("veiculo_id", F.col("retirada_real").cast("date").alias("dia"))
             .agg(F.max_by(F.struct("locacao_id", "cliente_id", "devolucao_real"),
                           F.struct("retirada_real", "locacao_id")).alias("rental")))
    # On one day, the day's last rental comes before that day's damage.
    days = dmg.filter(placed).select("veiculo_id", F.col("data_evento").alias("dia")).distinct()
    events = (daily.select("veiculo_id", "dia", F.lit(0).alias("kind"), "rental")
              .unionByName(days.select("veiculo_id", "dia", F.lit(1).alias("kind"),
                                       F.lit(None).cast(rental_type).alias("rental"))))
    w = (Window.partitionBy("veiculo_id").orderBy("dia", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (events.withColumn("last", F.last("rental", ignorenulls=True).over(w))
               .filter(F.col("kind") == 1)
               .select("veiculo_id", F.col("dia").alias("data_evento"), "last"))
    return (dmg.filter(placed).join(matched, ["veiculo_id", "data_evento"], "left")
            .unionByName(dmg.filter(~placed).withColumn("last", F.lit(None).cast(rental_type)))
            .select("prontuario_id", "veiculo_id", "data_evento",
                    F.col("last.locacao_id").alias("locacao_id"),
                    F.col("last.cliente_id").alias("cliente_id"),
                    days_between(F.col("last.devolucao_real"),
                                 F.col("data_evento").cast("timestamp_ntz"))
                    .alias("dias_apos_devolucao")))


DELIVERY = "Entrega"
RETURN = "Devolução"
PHOTO_WINDOW_HOURS = 24


def _has_photo(rentals: DataFrame, photos: DataFrame, ts_col: str, flag: str) -> DataFrame:
    """Flag rentals with a photo of the vehicle within ±24 h of ``ts_col``.

    Photos are bucketed by date; a rental looks in the buckets of the day
    before, of and after its timestamp."""
    near = rentals.select("locacao_id", "veiculo_id", F.col(ts_col).alias("_t"),
                          F.explode(F.sequence(F.date_sub(F.col(ts_col).cast("date"), 1),
                                               F.date_add(F.col(ts_col).cast("date"), 1)))
                          .alias("_d"))
    ph = photos.select("veiculo_id", F.col("enviado_em").alias("_p"),
                       F.col("enviado_em").cast("date").alias("_d"))
    window = F.expr(f"INTERVAL {PHOTO_WINDOW_HOURS} HOURS")
    hits = (near.join(ph, ["veiculo_id", "_d"])
            .filter((F.col("_p") >= F.col("_t") - window) & (F.col("_p") <= F.col("_t") + window))
            .select("locacao_id").distinct().withColumn(flag, F.lit(True)))
    return rentals.join(hits, "locacao_id", "left") \
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def photo_coverage_of_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company: closed rentals with a delivery photo near pickup and a
    return photo near return."""
    rentals = (current(spark, source_dir, "locacoes",
                       ["veiculo_id", "retirada_real", "devolucao_real"])
               .filter(F.col("devolucao_real").isNotNull())
               .select("locacao_id", "veiculo_id", C, "retirada_real", "devolucao_real"))
    photos = current(spark, source_dir, "fotos_veiculos",
                     ["veiculo_id", "finalidade", "enviado_em"]).filter(
        F.col("enviado_em").isNotNull() & F.col("veiculo_id").isNotNull())
    flagged = _has_photo(rentals, photos.filter(F.col("finalidade") == DELIVERY),
                         "retirada_real", "com_e")
    flagged = _has_photo(flagged, photos.filter(F.col("finalidade") == RETURN),
                         "devolucao_real", "com_d")
    return flagged.groupBy(C).agg(
        F.count(F.lit(1)).alias("locacoes"),
        F.count(F.when(F.col("com_e"), F.lit(1))).alias("com_entrega"),
        F.count(F.when(F.col("com_d"), F.lit(1))).alias("com_devolucao"),
        F.count(F.when(F.col("com_e") & F.col("com_d"), F.lit(1))).alias("com_ambas"))


# -- reference SQL (DuckDB) ----------------------------------------------------

_R = current_rows_sql("locacoes", "locacao_id")
_AS_OF_SQL = f"TIMESTAMP '{DEFAULT_SETTINGS.as_of}'"
_VEHICLE_CLASS_SQL = (
    f"(SELECT v.veiculo_id, g.nome_grupo AS grupo_veiculo "
    f"FROM {current_rows_sql('veiculos', 'veiculo_id')} v "
    f"LEFT JOIN {snapshot_sql('grupos_veiculos', 'grupo_id')} g "
    f"ON v.grupo_id = g.grupo_id AND v.empresa_id = g.empresa_id)")

TRANSITION_MATRIX_BY_MONTH_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', devolucao_real) AS DATE) AS mes,
                  patio_retirada_id AS patio_origem, patio_devolucao_id AS patio_destino,
                  count(*) AS movimentos
           FROM {_R} WHERE devolucao_real IS NOT NULL AND patio_devolucao_id IS NOT NULL
           GROUP BY ALL),
t AS (SELECT *, sum(movimentos) OVER (PARTITION BY mes, patio_origem) AS total_origem FROM p)
SELECT mes, patio_origem, patio_destino, movimentos, CAST(total_origem AS BIGINT) AS total_origem,
       {percent_sql('movimentos', 'total_origem')} AS percentual FROM t
"""

YARD_NET_FLOW_DAILY_SQL = f"""
WITH e AS (SELECT CAST(retirada_real AS DATE) AS dia, patio_retirada_id AS patio_id, 1 AS s, 0 AS c FROM {_R}
           UNION ALL
           SELECT CAST(devolucao_real AS DATE), patio_devolucao_id, 0, 1 FROM {_R}
           WHERE devolucao_real IS NOT NULL AND patio_devolucao_id IS NOT NULL)
SELECT dia, patio_id, CAST(sum(s) AS BIGINT) AS saidas, CAST(sum(c) AS BIGINT) AS chegadas,
       CAST(sum(c) - sum(s) AS BIGINT) AS saldo FROM e GROUP BY ALL
"""

YARD_COMPANY_SHARE_SQL = f"""
SELECT *, locacoes / sum(locacoes) OVER (PARTITION BY patio_retirada_id) AS participacao
FROM (SELECT patio_retirada_id, empresa_id, count(*) AS locacoes FROM {_R} GROUP BY 1, 2)
"""

CURRENT_YARD_OCCUPANCY_SQL = f"""
WITH s AS (SELECT * FROM {current_rows_sql('vagas', 'vaga_id')}),
v AS (SELECT * FROM {current_rows_sql('veiculos', 'veiculo_id')}),
a AS (SELECT s.patio_id, count(*) AS n, count(*) FILTER (WHERE v.situacao = '{AVAILABLE}') AS d
      FROM v JOIN s ON v.vaga_atual_id = s.vaga_id GROUP BY 1)
SELECT s.patio_id, count(*) AS total_vagas, count(*) FILTER (WHERE s.ocupada) AS vagas_ocupadas,
       coalesce(any_value(a.n), 0) AS veiculos_alocados, coalesce(any_value(a.d), 0) AS disponiveis
FROM s LEFT JOIN a ON s.patio_id IS NOT DISTINCT FROM a.patio_id GROUP BY s.patio_id
"""

_SEQUENCE_SQL = f"""
SELECT veiculo_id, locacao_id, retirada_real, devolucao_real, patio_retirada_id, patio_devolucao_id,
  lead(locacao_id) OVER w AS next_id, lead(retirada_real) OVER w AS next_pickup,
  lead(patio_retirada_id) OVER w AS next_yard
FROM {_R} WHERE veiculo_id IS NOT NULL
WINDOW w AS (PARTITION BY veiculo_id ORDER BY retirada_real NULLS FIRST, locacao_id)
"""

UNRECORDED_VEHICLE_TRANSFERS_SQL = f"""
SELECT veiculo_id, locacao_id AS locacao_anterior, next_id AS locacao_seguinte,
       patio_devolucao_id AS patio_devolucao_anterior, next_yard AS patio_retirada_seguinte,
       {days_sql('devolucao_real', 'next_pickup')} AS intervalo_dias
FROM ({_SEQUENCE_SQL}) WHERE next_id IS NOT NULL AND patio_devolucao_id IS NOT NULL
  AND next_yard IS DISTINCT FROM patio_devolucao_id
"""

VEHICLE_IDLE_GAPS_SQL = f"""
WITH g AS (SELECT veiculo_id, CASE WHEN next_id IS NOT NULL AND devolucao_real IS NOT NULL
                                   THEN {days_sql('devolucao_real', 'next_pickup')} END AS gap
           FROM ({_SEQUENCE_SQL}))
SELECT veiculo_id, count(*) AS locacoes, count(gap) AS lacunas,
       CASE WHEN count(gap) > 0 THEN CAST(CAST(sign(sum(CAST(gap * 100 AS BIGINT)))
         * ((abs(sum(CAST(gap * 100 AS BIGINT))) * 20000 + count(gap)) // (2 * count(gap)))
         AS DECIMAL(28,0)) / 1000000 AS DECIMAL(14,6)) END AS media_lacuna_dias,
       max(gap) AS max_lacuna_dias
FROM g GROUP BY 1
"""

OVERLAPPING_VEHICLE_RENTALS_SQL = f"""
WITH p AS (SELECT veiculo_id, locacao_id, retirada_real AS inicio,
                  coalesce(devolucao_real, {_AS_OF_SQL}) AS fim
           FROM {_R} WHERE veiculo_id IS NOT NULL
             AND coalesce(devolucao_real, {_AS_OF_SQL}) > retirada_real)
SELECT a.veiculo_id, a.locacao_id AS locacao_a, b.locacao_id AS locacao_b,
       greatest(a.inicio, b.inicio) AS inicio, least(a.fim, b.fim) AS fim
FROM p a JOIN p b ON a.veiculo_id = b.veiculo_id AND a.locacao_id < b.locacao_id
WHERE a.inicio < b.fim AND b.inicio < a.fim
"""

OVERDUE_OPEN_RENTALS_SQL = f"""
SELECT locacao_id, empresa_id, cliente_id, veiculo_id, patio_retirada_id, devolucao_prevista,
       {days_sql('devolucao_prevista', _AS_OF_SQL)} AS dias_atraso
FROM {_R} WHERE devolucao_real IS NULL AND devolucao_prevista < {_AS_OF_SQL}
"""

LATE_RETURN_RATE_BY_CLASS_SQL = f"""
SELECT vc.grupo_veiculo, r.patio_retirada_id, count(*) AS devolvidas,
       count(*) FILTER (WHERE r.devolucao_real > r.devolucao_prevista + INTERVAL 1 HOUR) AS atrasadas,
       atrasadas / devolvidas AS taxa_atraso
FROM {_R} r LEFT JOIN {_VEHICLE_CLASS_SQL} vc ON r.veiculo_id = vc.veiculo_id
WHERE r.devolucao_real IS NOT NULL GROUP BY 1, 2
"""

EXPIRED_LICENSE_RENTALS_SQL = f"""
SELECT r.locacao_id, r.motorista_id, m.cnh_validade, r.retirada_real
FROM {_R} r JOIN {current_rows_sql('motoristas', 'motorista_id')} m ON r.motorista_id = m.motorista_id
WHERE m.cnh_validade < CAST(r.retirada_real AS DATE)
"""

RESERVATION_CONVERSION_SQL = f"""
WITH used AS (SELECT DISTINCT reserva_id FROM {_R} WHERE reserva_id IS NOT NULL)
SELECT s.patio_retirada_id, CAST(date_trunc('month', s.retirada_prevista) AS DATE) AS mes,
       count(*) AS reservas, count(u.reserva_id) AS convertidas,
       count(*) FILTER (WHERE s.situacao_reserva = '{CANCELLED}') AS canceladas,
       convertidas / reservas AS taxa_conversao
FROM {current_rows_sql('reservas', 'reserva_id')} s LEFT JOIN used u ON s.reserva_id = u.reserva_id
WHERE s.retirada_prevista < {_AS_OF_SQL} GROUP BY 1, 2
"""

DAMAGE_ATTRIBUTION_SQL = f"""
WITH d AS (SELECT * FROM {current_rows_sql('prontuarios_veiculos', 'prontuario_id')}
           WHERE tipo_evento = '{DAMAGE}'),
m AS (SELECT d.prontuario_id, r.locacao_id, r.cliente_id, r.devolucao_real
      FROM d JOIN {_R} r ON r.veiculo_id = d.veiculo_id
       AND r.retirada_real < CAST(d.data_evento + INTERVAL 1 DAY AS TIMESTAMP)
      QUALIFY row_number() OVER (PARTITION BY d.prontuario_id
                                 ORDER BY r.retirada_real DESC, r.locacao_id DESC) = 1)
SELECT d.prontuario_id, d.veiculo_id, d.data_evento, m.locacao_id, m.cliente_id,
       {days_sql('m.devolucao_real', 'CAST(d.data_evento AS TIMESTAMP)')} AS dias_apos_devolucao
FROM d LEFT JOIN m ON d.prontuario_id = m.prontuario_id
"""

PHOTO_COVERAGE_OF_RENTALS_SQL = f"""
WITH r AS (SELECT * FROM {_R} WHERE devolucao_real IS NOT NULL),
f AS (SELECT * FROM {current_rows_sql('fotos_veiculos', 'foto_id')} WHERE enviado_em IS NOT NULL),
flags AS (
  SELECT r.locacao_id, r.empresa_id,
    EXISTS (SELECT 1 FROM f WHERE f.veiculo_id = r.veiculo_id AND f.finalidade = '{DELIVERY}'
            AND f.enviado_em BETWEEN r.retirada_real - INTERVAL 24 HOUR
                                 AND r.retirada_real + INTERVAL 24 HOUR) AS e,
    EXISTS (SELECT 1 FROM f WHERE f.veiculo_id = r.veiculo_id AND f.finalidade = '{RETURN}'
            AND f.enviado_em BETWEEN r.devolucao_real - INTERVAL 24 HOUR
                                 AND r.devolucao_real + INTERVAL 24 HOUR) AS d
  FROM r)
SELECT empresa_id, count(*) AS locacoes, count(*) FILTER (WHERE e) AS com_entrega,
       count(*) FILTER (WHERE d) AS com_devolucao, count(*) FILTER (WHERE e AND d) AS com_ambas
FROM flags GROUP BY 1
"""

FLEET_UTILIZATION_MONTHLY_SQL = f"""
WITH v AS (SELECT veiculo_id, empresa_id FROM {current_rows_sql('veiculos', 'veiculo_id')}),
p AS (SELECT v.empresa_id, r.retirada_real AS ini, coalesce(r.devolucao_real, {_AS_OF_SQL}) AS fim
      FROM {_R} r JOIN v ON r.veiculo_id = v.veiculo_id
      WHERE coalesce(r.devolucao_real, {_AS_OF_SQL}) > r.retirada_real),
months AS (SELECT CAST(m AS DATE) AS mes FROM generate_series(DATE '{UTILISATION_FIRST_MONTH}',
           DATE '{UTILISATION_LAST_MONTH}', INTERVAL 1 MONTH) t(m)),
fleet AS (SELECT empresa_id, count(*) AS frota FROM v GROUP BY 1),
used AS (SELECT months.mes, p.empresa_id,
           sum((epoch_us(least(p.fim, CAST(months.mes + INTERVAL 1 MONTH AS TIMESTAMP)))
              - epoch_us(greatest(p.ini, CAST(months.mes AS TIMESTAMP)))) / 86400000000.0) AS d
         FROM p JOIN months ON p.ini < CAST(months.mes + INTERVAL 1 MONTH AS TIMESTAMP)
                          AND p.fim > CAST(months.mes AS TIMESTAMP)
         GROUP BY 1, 2)
SELECT m.mes, f.empresa_id, coalesce(u.d, 0.0) AS dias_alugados, f.frota,
       coalesce(u.d, 0.0) / (f.frota * datediff('day', m.mes, m.mes + INTERVAL 1 MONTH)) AS utilizacao
FROM fleet f CROSS JOIN months m LEFT JOIN used u ON u.mes = m.mes AND u.empresa_id = f.empresa_id
"""


def class_availability_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coming day, company and class: active reservations against the fleet and
    the vehicles still out on rental. A negative balance means overbooking; overdue
    vehicles count as back.

    Reservations are counted by class and period before they are spread over days,
    so the days cost no more for a larger company."""
    s, group = DEFAULT_SETTINGS, [C, "grupo_id"]
    start, end = F.col("retirada_prevista").cast("date"), F.col("devolucao_prevista").cast("date")
    demand = (current(spark, source_dir, "reservas",
                      ["grupo_id", "retirada_prevista", "devolucao_prevista", "situacao_reserva"])
              .filter((F.col("situacao_reserva") == "Ativa") & F.col("grupo_id").isNotNull()
                      & (F.col("retirada_prevista") >= ts_literal(s.as_of)))
              .groupBy(*group, start.alias("de"), F.least(end, F.lit(s.calendar_end)).alias("ate"), end.alias("fim"))
              .agg(F.count(F.lit(1)).alias("n")).filter("fim >= de AND ate >= de")
              .select(*group, "n", F.explode(F.sequence("de", "ate")).alias("dia"))
              .groupBy("dia", *group).agg(F.sum("n").alias("reservas")))
    vehicles = current(spark, source_dir, "veiculos", ["grupo_id"]).select("veiculo_id", *group)
    fleet = vehicles.groupBy(*group).agg(F.count(F.lit(1)).alias("frota"))
    out = (current(spark, source_dir, "locacoes", ["veiculo_id", "devolucao_real", "devolucao_prevista"])
           .filter(F.col("devolucao_real").isNull() & (F.col("devolucao_prevista") >= ts_literal(s.as_of)))
           .groupBy("veiculo_id").agg(F.max("devolucao_prevista").cast("date").alias("volta"))
           .join(vehicles, "veiculo_id").groupBy(*group, "volta").agg(F.count(F.lit(1)).alias("n")))
    rented = (demand.select("dia", *group).join(out, group).filter("volta >= dia")
              .groupBy("dia", *group).agg(F.sum("n").alias("alugados")))
    return (demand.join(fleet, group, "left").join(rented, ["dia", *group], "left")
            .fillna(0, ["frota", "alugados"])
            .select("dia", *group, "reservas", "frota", "alugados",
                    (F.col("frota") - F.col("alugados") - F.col("reservas")).alias("saldo")))


CLASS_AVAILABILITY_OUTLOOK_SQL = f"""
WITH v AS {current_rows_sql('veiculos', 'veiculo_id')},
l AS {current_rows_sql('locacoes', 'locacao_id')},
d AS (SELECT dia, empresa_id, grupo_id, count(*) AS reservas
      FROM {current_rows_sql('reservas', 'reserva_id')} r
      JOIN (SELECT CAST(range AS DATE) AS dia FROM range(DATE '2025-07-01', DATE '2026-01-01', INTERVAL 1 DAY))
        ON dia BETWEEN CAST(retirada_prevista AS DATE) AND CAST(devolucao_prevista AS DATE)
      WHERE situacao_reserva = 'Ativa' AND grupo_id IS NOT NULL AND retirada_prevista >= TIMESTAMP '2025-07-01'
      GROUP BY ALL),
f AS (SELECT empresa_id, grupo_id, count(*) AS n FROM v GROUP BY ALL),
o AS (SELECT dia, d.empresa_id, d.grupo_id, count(DISTINCT veiculo_id) AS n
      FROM d JOIN v ON v.empresa_id = d.empresa_id AND v.grupo_id = d.grupo_id JOIN l USING (veiculo_id)
      WHERE devolucao_real IS NULL AND CAST(devolucao_prevista AS DATE) >= dia GROUP BY ALL)
SELECT dia, empresa_id, grupo_id, reservas, coalesce(f.n, 0) AS frota, coalesce(o.n, 0) AS alugados,
       coalesce(f.n, 0) - coalesce(o.n, 0) - reservas AS saldo
FROM d LEFT JOIN f USING (empresa_id, grupo_id) LEFT JOIN o USING (dia, empresa_id, grupo_id)
"""
