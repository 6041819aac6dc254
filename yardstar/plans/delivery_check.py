"""What a delivery would do to the integrity of staging, told before it is loaded.

Only what the delivery touches is looked at: the versions it replaces and those it brings,
staged rows that share a key value with them, and staged children of parents it adds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstar import schemas, store
from yardstar.operators.merge import null_safe
from yardstar.plans.staging import snapshot
from yardstar.warehouse import run_together

C = schemas.COMPANY


def _present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in cols))


REST, OLD, NEW = range(3)


def _versions(staged: DataFrame, delivery: DataFrame, table: str) -> DataFrame:
    """What the checks read of staged rows that the delivery leaves alone (``state`` REST),
    of those it sends again (OLD), and of what these and its new ones become (NEW)."""
    ids = [schemas.key_of(table), C]
    columns = dict.fromkeys([*ids, schemas.EXTRACTED, *(c for rule in schemas.UNIQUE_RULES.get(table, []) for c in rule),
                             *(col for child, col, _ in schemas.FOREIGN_KEYS if child == table)])
    staged, delivery = staged.select(*columns), delivery.select(*columns)
    sent = delivery.select(*ids).distinct().withColumn("sent", F.lit(True))
    staged = staged.join(sent, null_safe(staged, sent, ids), "left").select(
        *(staged[c] for c in columns), F.when(F.col("sent"), OLD).otherwise(REST).alias("state"))
    old = staged.filter(F.col("state") == OLD).drop("state")
    return staged.unionByName(snapshot(old.unionByName(delivery), table).withColumn("state", F.lit(NEW)))


def _key_changes(staged: DataFrame, old: DataFrame, new: DataFrame, table: str, rule: list[str]) -> DataFrame:
    """Values of a key whose number of holders changes from or to more than one."""
    cols = ([C] if table in schemas.PER_COMPANY_PARENTS else []) + rule
    held = lambda df, n: df.filter(_present(cols)).select(*cols, F.lit(n).alias("more"))
    moved = (held(old, -1).unionByName(held(new, 1)).groupBy(*cols).agg(F.sum("more").alias("more"))
             .filter("more <> 0"))
    before = staged.join(moved, cols, "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    violating = lambda n: F.when(n > 1, n).otherwise(0).cast("bigint")
    n = F.coalesce("n", F.lit(0))
    return moved.join(before, cols, "left").select(
        F.lit("check_unique_keys").alias("verificacao"), F.lit(table).alias("tabela"),
        F.lit(",".join(cols)).alias("colunas"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias(C), F.concat_ws("|", *(F.col(c).cast("string") for c in cols)).alias("valor"),
        violating(n).alias("antes"), violating(n + F.col("more")).alias("depois"))


def _reference_changes(child: tuple[DataFrame, DataFrame, DataFrame], table: str, col: str,
                       parents: DataFrame, sent_parents: DataFrame, parent: str) -> DataFrame:
    """Rows whose reference starts or ceases to point at a staged parent."""
    keys = [col, C] if parent in schemas.PER_COMPANY_PARENTS else [col]
    ids = lambda df: df.withColumnRenamed(schemas.key_of(parent), col).select(*keys).distinct()
    known = ids(parents)
    added = ids(sent_parents).join(known, keys, "left_anti")
    rest, old, new = (df.filter(F.col(col).isNotNull()).select(F.col(schemas.key_of(table)).alias("id"), C, F.col(col))
                      for df in child)
    mark = lambda df, before: df.select("id", C, F.col(col).cast("string").alias("valor"),
                                        F.lit(int(before)).alias("antes"), F.lit(int(not before)).alias("depois"))
    missing = (mark(old.join(known, keys, "left_anti"), True)
               .unionByName(mark(new.join(known.unionByName(added), keys, "left_anti"), False))
               .unionByName(mark(rest.join(added, keys, "left_semi"), True)))
    return missing.groupBy("id", C, "valor").agg(
        F.max("antes").cast("bigint").alias("antes"), F.max("depois").cast("bigint").alias("depois")).select(
        F.lit("check_foreign_keys").alias("verificacao"), F.lit(table).alias("tabela"), F.lit(col).alias("colunas"),
        "id", C, "valor", "antes", "depois")


def delivery_violations(staged: dict[str, DataFrame], delivery: dict[str, DataFrame]) -> DataFrame:
    """Key and reference violations that differ without and with a delivery.

    Takes the staged snapshot and the delivered rows of each feed, and changes neither.
    ``antes`` and ``depois`` are the holders of a repeated key value, or 1 for a missing
    reference, and 0 where there is no violation. Each rule is a job of its own over versions
    stored once: in one plan, every task would report on the steps of all rules."""
    spark = next(iter(staged.values())).sparkSession
    folder = store.new_folder(store.ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir")))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    marked = run_together({t: (lambda t=t: stored(_versions(staged[t], delivery[t], t), f"versions/{t}"))
                           for t in staged})
    state = lambda t, *states: marked[t].filter(F.col("state").isin(*states))
    known = {t: state(t, REST, OLD) for t in marked}
    versions = {t: tuple(state(t, s) for s in (REST, OLD, NEW)) for t in marked}
    parts = [_key_changes(known[t], *versions[t][1:], t, rule)
             for t, rules in schemas.UNIQUE_RULES.items() for rule in rules]
    parts += [_reference_changes(versions[child], child, col, known[parent], versions[parent][2], parent)
              for child, col, parent in schemas.FOREIGN_KEYS]
    schema = reduce(DataFrame.unionByName, parts).schema
    changed = lambda df: df.filter("antes <> depois").select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))
    run_together({i: (lambda i=i, df=df: stored(changed(df), f"violations/{i}")) for i, df in enumerate(parts)})
    store.remove(spark, f"{folder}/versions")
    return spark.read.schema(schema).parquet(*(f"{folder}/violations/{i}" for i in range(len(parts))))
