"""Set-based merges of a batch into an existing table.

``upsert_scd1`` overwrites listed attributes in place (type-1 dimension
merge); ``insert_if_absent`` appends only unseen keys (insert-only facts).
Both are joins, never per-row probes, and never delete a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstar.operators.keys import assign_surrogate_keys, max_key


def null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition on ``keys`` where NULL matches NULL: a key part that
    is NULL (a customer without person type) is still a key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class DuplicateKeyError(ValueError):
    """A merge batch holds a key more than once."""


def require_unique(batch: DataFrame, keys: list[str], what: str = "batch") -> None:
    dup = (batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateKeyError(f"{what} repeats key {dict(zip(keys, dup[0][:len(keys)]))}")


def upsert_scd1(existing: DataFrame | None, batch: DataFrame, keys: list[str],
                update_cols: list[str], sk_col: str, keep_cols: list[str] = (),
                check_unique: bool = True) -> DataFrame:
    """Merge ``batch`` into ``existing`` on ``keys``.

    New keys are inserted with fresh surrogate keys above the current
    maximum (numbered in key order). On a match, ``update_cols`` take the
    batch value — a NULL overwrites — while ``keep_cols`` and the surrogate
    key keep the existing value. Keys absent from the batch are kept as
    they are. A key repeated in the batch is an error.
    """
    if check_unique:
        require_unique(batch, keys)
    out_cols = [sk_col] + list(keys) + [c for c in batch.columns
                                        if c not in keys and c != sk_col]
    if existing is None:
        return assign_surrogate_keys(batch, sk_col, order_by=list(keys)).select(*out_cols)
    base = max_key(existing, sk_col)
    e = existing.withColumn("_in_e", F.lit(True))
    b = batch.withColumn("_in_b", F.lit(True))
    joined = e.alias("e").join(b.alias("b"), null_safe(e, b, keys), "full_outer")
    in_e = F.col("_in_e").isNotNull()
    in_b = F.col("_in_b").isNotNull()
    attrs = [c for c in out_cols if c not in keys and c != sk_col]
    merged_cols = [F.col(f"e.{sk_col}").alias(sk_col)] + [F.col(f"e.{k}").alias(k) for k in keys]
    for c in attrs:
        if c in update_cols:
            merged_cols.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c))
        else:
            merged_cols.append(F.col(f"e.{c}").alias(c))
    kept = joined.filter(in_e).select(*merged_cols)
    fresh = joined.filter(~in_e).select(*[F.col(f"b.{k}").alias(k) for k in keys],
                                        *[F.col(f"b.{c}").alias(c) for c in attrs])
    fresh = assign_surrogate_keys(fresh, sk_col, order_by=list(keys), start_after=base)
    return kept.unionByName(fresh.select(*out_cols))


def insert_if_absent(existing: DataFrame | None, batch: DataFrame, keys: list[str],
                     sk_col: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``existing`` (to append).

    ``batch`` must already hold one row per key. With ``sk_col``, the new
    rows get surrogate keys above the existing maximum.
    """
    if existing is None:
        new = batch
    else:
        known = existing.select(*keys)
        new = batch.join(known, null_safe(batch, known, keys), "left_anti")
    if sk_col:
        base = max_key(existing, sk_col) if existing is not None else 0
        new = assign_surrogate_keys(new, sk_col, order_by=list(keys), start_after=base)
    return new
