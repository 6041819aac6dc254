"""Dimension history and merges across load batches.

A *batch* is the feed as it stood after a given extract: its rows with
``extraido_em`` before a cut-off. Merging a later batch into a dimension
built from an earlier one keeps surrogate keys and (for customers) the tax
id first inserted, and overwrites the other attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.functions.temporal import ts_literal
from yardstar.plans import dimensions as dims
from yardstar.plans.staging import snapshot
from yardstar.sources.feeds import read_feed

C = schemas.COMPANY
E = schemas.EXTRACTED
FIRST_BATCH_CUTOFF = dt.datetime(2023, 1, 1)
CUSTOMER_ATTRS = ["nome_completo", "cpf_cnpj", "tipo_pessoa", "email", "telefone",
                  "endereco_cidade", "endereco_estado"]


def batch_before(feed: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return feed.filter(F.col(E) < ts_literal(cutoff))


def customer_history(clientes: DataFrame) -> DataFrame:
    """Type-2 history: one row per distinct version of each customer.

    Per (cliente_id, extraido_em) the smallest company's row stands; a new
    version starts whenever a tracked attribute differs from the previous
    row (NULL equals NULL)."""
    per_extract = (clientes.groupBy("cliente_id", E)
                   .agg(F.min_by(F.struct(*CUSTOMER_ATTRS), F.col(C)).alias("a"))
                   .select("cliente_id", E, "a.*"))
    w = Window.partitionBy("cliente_id").orderBy(E)
    changed = F.lit(False)
    for a in CUSTOMER_ATTRS:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = per_extract.withColumn("_start", F.lag(E).over(w).isNull() | changed) \
        .filter("_start")
    return (starts.withColumn("valido_ate", F.lead(E).over(w))
            .select("cliente_id", F.col(E).alias("valido_de"), "valido_ate",
                    F.col("valido_ate").isNull().alias("atual"), *CUSTOMER_ATTRS))


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full customer history with validity intervals."""
    return customer_history(read_feed(spark, source_dir, "clientes"))


def upsert_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension from the first batch, then merge the
    full feed into it."""
    feed = read_feed(spark, source_dir, "clientes")
    first = dims.dim_customer(snapshot(batch_before(feed, FIRST_BATCH_CUTOFF), "clientes"))
    return dims.dim_customer(snapshot(feed, "clientes"), existing=first)


def surrogate_key_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle keys after a second load: batch-1 keys kept, new keys larger."""
    veh = read_feed(spark, source_dir, "veiculos")
    cls = read_feed(spark, source_dir, "grupos_veiculos")
    first = dims.dim_vehicle(snapshot(batch_before(veh, FIRST_BATCH_CUTOFF), "veiculos"),
                             snapshot(batch_before(cls, FIRST_BATCH_CUTOFF), "grupos_veiculos"))
    final = dims.dim_vehicle(snapshot(veh, "veiculos"), snapshot(cls, "grupos_veiculos"),
                             existing=first)
    seen = first.select("veiculo_id_oltp").withColumn("_first", F.lit(True))
    return (final.join(seen, "veiculo_id_oltp", "left")
            .select("veiculo_id_oltp",
                    F.when(F.col("_first"), F.lit(1)).otherwise(F.lit(2)).alias("lote"),
                    "sk_veiculo"))


# -- reference SQL (DuckDB) ----------------------------------------------------

_ATTRS = ", ".join(CUSTOMER_ATTRS)
_CHANGED = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in CUSTOMER_ATTRS)

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH per AS (SELECT * FROM clientes QUALIFY row_number() OVER
             (PARTITION BY cliente_id, extraido_em ORDER BY empresa_id) = 1),
marked AS (SELECT *, (lag(extraido_em) OVER w IS NULL) OR {_CHANGED} AS novo FROM per
           WINDOW w AS (PARTITION BY cliente_id ORDER BY extraido_em)),
starts AS (SELECT * FROM marked WHERE novo)
SELECT cliente_id, extraido_em AS valido_de,
       lead(extraido_em) OVER (PARTITION BY cliente_id ORDER BY extraido_em) AS valido_ate,
       lead(extraido_em) OVER (PARTITION BY cliente_id ORDER BY extraido_em) IS NULL AS atual,
       {_ATTRS}
FROM starts
"""


def _pairs_sql(where: str) -> str:
    return f"""
SELECT cliente_id, tipo_pessoa, nome_completo, cpf_cnpj, email, telefone,
       endereco_cidade, endereco_estado, data_cadastro
FROM (SELECT * FROM clientes {where}
      QUALIFY row_number() OVER (PARTITION BY cliente_id, empresa_id ORDER BY extraido_em DESC) = 1)
QUALIFY row_number() OVER (PARTITION BY cliente_id, tipo_pessoa
                           ORDER BY extraido_em DESC, empresa_id) = 1"""


UPSERT_CUSTOMER_DIMENSION_SQL = f"""
WITH b1 AS ({_pairs_sql(f"WHERE extraido_em < TIMESTAMP '{FIRST_BATCH_CUTOFF}'")}),
b2 AS ({_pairs_sql("")}),
k1 AS (SELECT cliente_id, tipo_pessoa,
              row_number() OVER (ORDER BY cliente_id NULLS FIRST, tipo_pessoa NULLS FIRST) AS sk
       FROM b1),
n1 AS (SELECT count(*) AS n FROM b1),
k2 AS (SELECT b2.cliente_id, b2.tipo_pessoa, (SELECT n FROM n1) + row_number() OVER
              (ORDER BY b2.cliente_id NULLS FIRST, b2.tipo_pessoa NULLS FIRST) AS sk
       FROM b2 ANTI JOIN b1 ON b1.cliente_id = b2.cliente_id
            AND b1.tipo_pessoa IS NOT DISTINCT FROM b2.tipo_pessoa),
keys AS (SELECT * FROM k1 UNION ALL SELECT * FROM k2)
SELECT k.sk AS sk_cliente, k.cliente_id AS cliente_id_oltp,
       CASE WHEN b2.cliente_id IS NOT NULL THEN b2.nome_completo ELSE b1.nome_completo END AS nome_completo,
       CASE WHEN b1.cliente_id IS NOT NULL THEN b1.cpf_cnpj ELSE b2.cpf_cnpj END AS cpf_cnpj,
       k.tipo_pessoa,
       CASE WHEN b2.cliente_id IS NOT NULL THEN b2.email ELSE b1.email END AS email,
       CASE WHEN b2.cliente_id IS NOT NULL THEN b2.telefone ELSE b1.telefone END AS telefone,
       CASE WHEN b2.cliente_id IS NOT NULL THEN b2.endereco_cidade ELSE b1.endereco_cidade END AS cidade_cliente,
       CASE WHEN b2.cliente_id IS NOT NULL THEN b2.endereco_estado ELSE b1.endereco_estado END AS estado_cliente,
       CASE WHEN b2.cliente_id IS NOT NULL THEN b2.data_cadastro ELSE b1.data_cadastro END AS data_cadastro
FROM keys k
LEFT JOIN b1 ON b1.cliente_id = k.cliente_id AND b1.tipo_pessoa IS NOT DISTINCT FROM k.tipo_pessoa
LEFT JOIN b2 ON b2.cliente_id = k.cliente_id AND b2.tipo_pessoa IS NOT DISTINCT FROM k.tipo_pessoa
"""


def _vehicles_sql(where: str) -> str:
    return f"""
SELECT v.veiculo_id FROM
  (SELECT * FROM (SELECT * FROM veiculos {where}
                  QUALIFY row_number() OVER (PARTITION BY veiculo_id, empresa_id
                                             ORDER BY extraido_em DESC) = 1)
   QUALIFY row_number() OVER (PARTITION BY veiculo_id ORDER BY extraido_em DESC, empresa_id) = 1) v
JOIN (SELECT DISTINCT grupo_id, empresa_id FROM grupos_veiculos {where}) g
  ON v.grupo_id = g.grupo_id AND v.empresa_id = g.empresa_id"""


SURROGATE_KEY_STABILITY_SQL = f"""
WITH b1 AS ({_vehicles_sql(f"WHERE extraido_em < TIMESTAMP '{FIRST_BATCH_CUTOFF}'")}),
b2 AS ({_vehicles_sql("")}),
k1 AS (SELECT veiculo_id, 1 AS lote, row_number() OVER (ORDER BY veiculo_id) AS sk FROM b1),
k2 AS (SELECT veiculo_id, 2 AS lote,
              (SELECT count(*) FROM b1) + row_number() OVER (ORDER BY veiculo_id) AS sk
       FROM b2 WHERE veiculo_id NOT IN (SELECT veiculo_id FROM b1))
SELECT veiculo_id AS veiculo_id_oltp, lote, sk AS sk_veiculo FROM k1
UNION ALL SELECT veiculo_id, lote, sk FROM k2
"""


def class_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily base rate of each company's vehicle classes over time, to price a
    rental at the rate valid on its pickup date. A version starts at the class's
    first row and whenever the rate differs from the day before it; each date from
    the first on lies in exactly one version."""
    rows = read_feed(spark, source_dir, "grupos_veiculos")
    of_class = Window.partitionBy("empresa_id", "grupo_id").orderBy("valido_de")
    days = (rows.groupBy("empresa_id", "grupo_id", F.col("extraido_em").cast("date").alias("valido_de"))
            .agg(F.max_by(F.struct("nome_grupo", "tarifa_diaria_base"), "extraido_em").alias("v"))
            .select("empresa_id", "grupo_id", "valido_de", "v.*"))
    starts = (F.row_number().over(of_class) == 1) | ~F.col("tarifa_diaria_base").eqNullSafe(
        F.lag("tarifa_diaria_base").over(of_class))
    until = F.lead("valido_de").over(of_class)
    return (days.withColumn("_starts", starts).filter("_starts").withColumn("valido_ate", until)
            .select("empresa_id", "grupo_id", "valido_de", "valido_ate",
                    F.col("valido_ate").isNull().alias("atual"), "nome_grupo", "tarifa_diaria_base"))


CLASS_RATE_HISTORY_SQL = """
WITH days AS (
  SELECT *, CAST(extraido_em AS DATE) AS valido_de FROM grupos_veiculos
  QUALIFY row_number() OVER (PARTITION BY empresa_id, grupo_id, CAST(extraido_em AS DATE)
                             ORDER BY extraido_em DESC) = 1
), versions AS (
  SELECT * FROM days WINDOW w AS (PARTITION BY empresa_id, grupo_id ORDER BY valido_de)
  QUALIFY row_number() OVER w = 1 OR tarifa_diaria_base IS DISTINCT FROM lag(tarifa_diaria_base) OVER w
)
SELECT empresa_id, grupo_id, valido_de, lead(valido_de) OVER v AS valido_ate,
       lead(valido_de) OVER v IS NULL AS atual, nome_grupo, tarifa_diaria_base
FROM versions WINDOW v AS (PARTITION BY empresa_id, grupo_id ORDER BY valido_de)
"""
