"""Read the companies' feeds with their declared column types.

A feed is one Parquet dataset per table, named after the table, under a
source folder. The file's own schema must match the declared one column by
column; a mismatch fails the read instead of being coerced silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardstar import schemas


class FeedSchemaError(ValueError):
    """A feed's physical schema differs from its declared schema."""


def feed_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_schema(df: DataFrame, table: str) -> None:
    declared = schemas.FEEDS.get(table) or schemas.EXTRA_FEEDS[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name}: {found[field.name].simpleString()} "
                            f"!= {field.dataType.simpleString()}")
    if problems:
        raise FeedSchemaError(f"feed {table}: " + "; ".join(problems))


def read_feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All rows of a feed, columns in declared order and types."""
    df = spark.read.parquet(feed_path(source_dir, table))
    check_schema(df, table)
    return df.select(*schemas.columns_of(table))


def read_feeds(spark: SparkSession, source_dir: str,
               tables: list[str] | None = None) -> dict[str, DataFrame]:
    return {t: read_feed(spark, source_dir, t) for t in (tables or schemas.FEED_ORDER)}
