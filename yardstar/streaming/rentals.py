"""Live rental counters as Structured Streaming jobs.

Rental rows arrive in any order, with resent copies and late rows. The
counters must equal the batch answer over the snapshot once the feed is
read, so they remember the latest version of each (locacao_id, empresa_id):
a newer version retracts what the previous one counted and adds its own
contribution; an older or repeated version changes nothing. No watermark
drops a row.

Each micro-batch is reduced to the latest version of its rentals, compared with
what earlier batches left of these rentals, and the difference is added to a keyed
count table. Versions and counts become current with one record tagged with the batch
id, so a replayed batch after a restart is recognised and skipped: counts are
never lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstar import schemas, store
from yardstar.operators.merge import null_safe
from yardstar.sources.feeds import feed_path
from yardstar.warehouse import Warehouse

KEY = ["locacao_id", schemas.COMPANY]
# Checkpointed state belongs to one version of a query plan; a changed plan
# takes a new version and starts from a fresh checkpoint.
STREAMS = "streams/plan-2"
# Folders of versions that a counter reads per batch before it merges them into one.
MERGED_FOLDERS = 50


def rental_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The rentals feed read as a stream of its files, declared schema."""
    reader = spark.readStream.schema(schemas.FEEDS["locacoes"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = feed_path(source_dir, "locacoes")
    fs, jpath = store._jvm_fs(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    # A feed delivered as one file: watch its folder for that file name.
    return reader.option("pathGlobFilter", jpath.getName()).parquet(source_dir)


def _latest(cols: list[str], when: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates that take ``cols`` from the version with the latest extract time, of
    those rows that fulfil ``when``."""
    time = F.col("_ts") if when is None else F.when(when, F.col("_ts"))
    return [(F.max(time) if c == "_ts" else F.max_by(c, time)).alias(prefix + c) for c in cols]


def _apply_versions(spark: SparkSession, table: str, group_cols: list[str]):
    """Sink that brings the counts in ``table`` up to date with a batch of rental rows."""
    kept = ["_ts", "_counted", *group_cols]

    def sink(batch: DataFrame, batch_id: int) -> None:
        info = store.current_version(spark, table)
        if info is not None and info.get("batch_id", -1) >= batch_id:
            return
        newest = batch.groupBy(*KEY).agg(*_latest(kept))
        schema, earlier = newest.schema, info["versions"] if info else []

        def save(rows: DataFrame) -> str:
            folder = store.new_folder(f"{table}-versions")
            rows.write.parquet(folder)
            return folder

        read = lambda folders: spark.read.schema(schema).parquet(*folders)
        folders = [*earlier, save(newest)]
        rows = read(folders[-1:])
        if not earlier:  # nothing to take off, so the rentals need not be gathered again
            deltas = rows.filter("_counted").select(*group_cols, F.lit(1).alias("n"))
        else:
            before, rows = read(earlier), rows.withColumn("_new", F.lit(True))
            rows = rows.unionByName(before.join(rows, null_safe(before, rows, KEY), "left_semi")
                                    .withColumn("_new", F.lit(False)))
            # What a rental counted before is taken off, what it counts now is added.
            change = lambda prefix, n: F.struct(F.when(F.col(f"{prefix}_counted"), n).alias("n"),
                                                *[F.col(prefix + g).alias(g) for g in group_cols])
            deltas = (rows.groupBy(*KEY).agg(*_latest(kept), *_latest(kept, ~F.col("_new"), "old_"))
                      .select(F.inline(F.array(change("", 1), change("old_", -1)))).filter("n IS NOT NULL")
                      .groupBy(*group_cols).agg(F.sum("n").alias("n")))
        if info is not None:
            deltas = deltas.unionByName(spark.read.parquet(info["path"]))
        totals = deltas.groupBy(*group_cols).agg(F.sum("n").cast("bigint").alias("n")) \
            .filter(F.col("n") != 0)
        if len(folders) > MERGED_FOLDERS:
            folders = [save(read(folders).groupBy(*KEY).agg(*_latest(kept)))]
        store.publish(totals, table, meta={"batch_id": batch_id, "versions": folders})
    return sink


def run_counter(spark: SparkSession, stream: DataFrame, group_cols: list[str], counted,
                groups: dict[str, object], checkpoint: str, table: str):
    """Start the streaming counter; returns the running query."""
    prepared = stream.select(
        *KEY,
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         F.col(schemas.EXTRACTED)).alias("_ts"),
        counted.alias("_counted"), *[expr.alias(name) for name, expr in groups.items()])
    return (prepared.writeStream.foreachBatch(_apply_versions(spark, table, group_cols))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _counter_job(spark, source_dir, name, group_cols, counted, groups, max_files=None):
    wh = Warehouse(spark, source_dir)
    base = wh.path(STREAMS, name)
    query = run_counter(spark, rental_stream(spark, source_dir, max_files), group_cols, counted,
                        groups, f"{base}/_checkpoint", f"{base}/counts")
    query.awaitTermination()
    return base


def open_rentals_counts(spark: SparkSession, source_dir: str, max_files: int | None = None) -> str:
    return _counter_job(spark, source_dir, "open_rentals_by_yard", ["patio_retirada_id"],
                        F.col("devolucao_real").isNull(),
                        {"patio_retirada_id": F.col("patio_retirada_id")}, max_files)


def stream_open_rentals_by_yard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currently open rentals per pickup yard, kept up to date from the stream."""
    base = open_rentals_counts(spark, source_dir)
    return (store.read(spark, f"{base}/counts")
            .select("patio_retirada_id", F.col("n").alias("abertas")))


def movement_counts(spark: SparkSession, source_dir: str, max_files: int | None = None) -> str:
    return _counter_job(spark, source_dir, "yard_movement_counts",
                        ["patio_origem", "patio_destino"],
                        F.col("devolucao_real").isNotNull() & F.col("patio_devolucao_id").isNotNull(),
                        {"patio_origem": F.col("patio_retirada_id"),
                         "patio_destino": F.col("patio_devolucao_id")}, max_files)


def stream_yard_movement_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin-to-destination return counts over the latest rental versions."""
    base = movement_counts(spark, source_dir)
    return (store.read(spark, f"{base}/counts")
            .select("patio_origem", "patio_destino", F.col("n").alias("movimentos")))


def dedup_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> str:
    """Pass each distinct delivered rental row to an append-only Parquet sink
    exactly once. Rows equal in (locacao_id, empresa_id, extraido_em) are
    copies, so the checkpointed set of seen rows holds only those keys."""
    wh = Warehouse(spark, source_dir)
    base = wh.path(STREAMS, "feed_dedup")
    query = (rental_stream(spark, source_dir, max_files)
             .dropDuplicates(KEY + [schemas.EXTRACTED])
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/_checkpoint").option("path", f"{base}/rows")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return base


def stream_feed_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rental rows, each delivered once to the append-only sink."""
    base = dedup_stream(spark, source_dir)
    return spark.read.schema(schemas.FEEDS["locacoes"]).parquet(f"{base}/rows") \
        .select(*schemas.columns_of("locacoes"))


# -- reference SQL (DuckDB) of the final results: batch answers over the feed --

_VERSIONS_SQL = ("(SELECT * FROM locacoes QUALIFY row_number() OVER "
                 "(PARTITION BY locacao_id, empresa_id ORDER BY extraido_em DESC) = 1)")

STREAM_OPEN_RENTALS_BY_YARD_SQL = (
    f"SELECT patio_retirada_id, count(*) AS abertas FROM {_VERSIONS_SQL} "
    f"WHERE devolucao_real IS NULL GROUP BY 1")

STREAM_YARD_MOVEMENT_COUNTS_SQL = (
    f"SELECT patio_retirada_id AS patio_origem, patio_devolucao_id AS patio_destino, "
    f"count(*) AS movimentos FROM {_VERSIONS_SQL} "
    f"WHERE devolucao_real IS NOT NULL AND patio_devolucao_id IS NOT NULL GROUP BY 1, 2")

STREAM_FEED_DEDUP_SQL = "SELECT DISTINCT * FROM locacoes"
