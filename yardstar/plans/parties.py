"""Customers recognised across the pooled companies.

Companies number their customers independently, so the same person or firm appears under
several ids. Those with the same tax id are one party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.operators.snapshot import current_rows, current_rows_sql
from yardstar.sources.feeds import read_feed

ATTRIBUTES = ["nome_completo", "email", "telefone", "endereco_cidade", "endereco_estado"]


def parties(customers: DataFrame) -> DataFrame:
    """One merged record per tax id of current customers, its digits alone compared.

    Each attribute is the latest delivered value other than NULL, picked on its own, all in
    one aggregation. Customers without a tax id are parties by themselves and take no part
    in its shuffle."""
    digits = F.regexp_replace("cpf_cnpj", "[^0-9]", "")
    customers = customers.withColumn("documento", F.when(digits != "", digits))
    known, unknown = customers.filter("documento IS NOT NULL"), customers.filter("documento IS NULL")
    age = F.struct(F.col(schemas.EXTRACTED), -F.col("cliente_id"))
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in ATTRIBUTES]
    merged = known.groupBy("documento").agg(
        F.min("cliente_id").alias("cliente_mestre"), F.array_sort(F.collect_list("cliente_id")).alias("clientes"),
        F.array_sort(F.collect_set(schemas.COMPANY)).alias("empresas"), *latest)
    alone = unknown.select(F.col("cliente_id").alias("cliente_mestre"), "documento",
                           F.array("cliente_id").alias("clientes"),
                           F.array_compact(F.array(schemas.COMPANY)).alias("empresas"), *ATTRIBUTES)
    return merged.select(*alone.columns).unionByName(alone)


def unify_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person or firm known to any company."""
    return parties(current_rows(read_feed(spark, source_dir, "clientes"), "cliente_id"))


# Reference SQL (DuckDB).
UNIFY_CUSTOMERS_SQL = f"""
WITH c AS (SELECT *, nullif(regexp_replace(cpf_cnpj, '[^0-9]', '', 'g'), '') AS documento
           FROM {current_rows_sql('clientes', 'cliente_id')})
SELECT min(cliente_id) AS cliente_mestre, any_value(documento) AS documento,
       list(cliente_id ORDER BY cliente_id) AS clientes,
       list_sort(list(DISTINCT empresa_id)) AS empresas,
       {', '.join(f"first({c} ORDER BY extraido_em DESC, cliente_id) FILTER ({c} IS NOT NULL) AS {c}" for c in ATTRIBUTES)}
FROM c GROUP BY coalesce(documento, 'id ' || cliente_id)
"""
