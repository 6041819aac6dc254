"""Conform partner feeds to the staging schema.

* ``apply_defaults`` fills columns a partner does not send with the
  operational schema's defaults; a NULL the partner did send stays NULL.
* ``conform_text`` casts a feed delivered as text to the declared types; a
  value that does not parse becomes NULL and is reported in a quarantine of
  (id, company, extract, column, value) rows. No row is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstar import schemas
from yardstar.config import AS_OF
from yardstar.functions.temporal import ts_literal


def _schema(table: str):
    return schemas.FEEDS.get(table) or schemas.EXTRA_FEEDS[table]


def apply_defaults(df: DataFrame, table: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Add every declared column ``df`` lacks: its default (``now`` is the
    load's clock ``as_of``) or NULL; columns in declared order and types."""
    defaults = schemas.DEFAULTS.get(table, {})
    out = []
    for field in _schema(table).fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        value = defaults.get(field.name)
        lit = ts_literal(as_of) if value is schemas.NOW else F.lit(value)
        out.append(lit.cast(field.dataType).alias(field.name))
    return df.select(*out)


def conform_text(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine of values that did not parse)."""
    key = schemas.key_of(table)
    typed_cols, bad = [], []
    for field in _schema(table).fields:
        raw = F.col(field.name)
        typed = raw if field.dataType.simpleString() == "string" else \
            F.expr(f"try_cast(`{field.name}` AS {field.dataType.simpleString()})")
        typed_cols.append(typed.alias(field.name))
        if field.dataType.simpleString() != "string":
            bad.append(F.when(raw.isNotNull() & typed.isNull(),
                              F.struct(F.lit(field.name).alias("coluna"),
                                       raw.alias("valor"))))
    typed_df = df.select(*typed_cols)
    ident = [F.expr(f"try_cast(`{key}` AS bigint)").alias(key),
             F.col(schemas.COMPANY),
             F.expr(f"try_cast(`{schemas.EXTRACTED}` AS timestamp_ntz)").alias(schemas.EXTRACTED)]
    quarantine = (df.select(*ident, F.explode(F.filter(F.array(*bad), lambda x: x.isNotNull()))
                            .alias("_b"))
                  .select(key, schemas.COMPANY, schemas.EXTRACTED, "_b.coluna", "_b.valor"))
    return typed_df, quarantine
