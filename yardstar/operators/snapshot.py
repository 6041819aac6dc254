"""Snapshots of versioned feeds.

Feeds resend rows unchanged and deliver a changed entity again under a later
``extraido_em``. Two reductions recur everywhere:

* the *current version* of an (id, company): its row with the greatest
  ``extraido_em`` (rows equal in id, company and extract time are copies);
* the *current row* of an id across companies: among its current versions,
  the greatest ``extraido_em``, ties to the smallest ``empresa_id``.

Each is one aggregation with a partial step before its shuffle, so an id resent
millions of times collapses first. The second gives the same rows from a raw feed
as from its current versions, so jobs that need no version per company skip those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstar.functions.temporal import ts_literal
from yardstar.schemas import COMPANY, EXTRACTED


def current_versions(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per (key, empresa_id): the one with the greatest extraido_em."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != COMPANY]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(EXTRACTED)).alias("_v")
    return (df.groupBy(*keys, COMPANY).agg(latest)
            .select(*[F.col(c) if c in keys or c == COMPANY else F.col(f"_v.{c}").alias(c)
                      for c in df.columns]))


def current_rows(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key of a feed or of its current versions: latest extract, then
    the smallest company name in binary order. Rows without an extract time come last.
    Name the ``columns`` to return where not all are needed; others are not shuffled."""
    columns = columns or df.columns
    age = ts_literal(dt.datetime(1970, 1, 1)) - F.col(EXTRACTED)
    newest = F.min_by(F.struct(*[c for c in columns if c != key]),
                      F.struct(age.isNull(), age, F.col(COMPANY))).alias("_v")
    return df.groupBy(key).agg(newest).select(
        *[F.col(c) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])


# Reference SQL of the two reductions (DuckDB dialect), used to test jobs.
def snapshot_sql(table: str, key: str) -> str:
    """SQL of a feed's current versions per (key, empresa_id)."""
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key}, empresa_id ORDER BY extraido_em DESC) = 1)")


def current_rows_sql(table: str, key: str) -> str:
    """SQL of the current row per key among a feed's current versions."""
    return (f"(SELECT * FROM {snapshot_sql(table, key)} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY extraido_em DESC, empresa_id) = 1)")
