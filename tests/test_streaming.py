"""Streaming counters equal the batch answer, across a stop and restart."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from yardstar import schemas, store
from yardstar.operators.snapshot import current_versions
from yardstar.sources.feeds import read_feed
from yardstar.streaming import rentals as streams


def _split_feed(spark, src, parts):
    """Write the rentals feed as ``parts`` files in shuffled order, into
    ``parts`` numbered folders to hand over one at a time."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = read_feed(spark, src, "locacoes").orderBy(F.rand(7)).repartition(parts)
    rows.write.parquet(os.path.join(staging, "all"))
    files = sorted(f for f in os.listdir(os.path.join(staging, "all")) if f.endswith(".parquet"))
    return staging, [os.path.join(staging, "all", f) for f in files]


def _feed_dir(staging, files):
    feed = os.path.join(staging, "feed")
    folder = os.path.join(feed, "locacoes.parquet")
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)
    return feed


def test_open_rentals_and_movements_survive_restart(spark):
    src = data_dir("sf0.001")
    staging, files = _split_feed(spark, src, 4)
    feed = _feed_dir(staging, files[:2])
    streams.open_rentals_counts(spark, feed, max_files=1)
    streams.movement_counts(spark, feed, max_files=1)
    _feed_dir(staging, files[2:])
    base_open = streams.open_rentals_counts(spark, feed, max_files=1)
    base_moves = streams.movement_counts(spark, feed, max_files=1)
    # A third run without new files changes nothing.
    streams.open_rentals_counts(spark, feed, max_files=1)

    snap = current_versions(read_feed(spark, src, "locacoes"), "locacao_id")
    want_open = {(r[0], r[1]) for r in snap.filter(F.col("devolucao_real").isNull())
                 .groupBy("patio_retirada_id").count().collect()}
    got_open = {(r[0], r[1]) for r in store.read(spark, f"{base_open}/counts").collect()}
    assert got_open == want_open
    want_moves = {tuple(r) for r in snap.filter(F.col("devolucao_real").isNotNull()
                                                & F.col("patio_devolucao_id").isNotNull())
                  .groupBy("patio_retirada_id", "patio_devolucao_id").count().collect()}
    got_moves = {tuple(r) for r in store.read(spark, f"{base_moves}/counts").collect()}
    assert got_moves == want_moves


def test_counts_follow_versions_in_any_order_without_python_workers(spark, monkeypatch):
    monkeypatch.setattr(streams, "MERGED_FOLDERS", 2)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "locacao_id long, empresa_id string, extraido_em timestamp_ntz, yard long, open boolean"
    # Rental 1 moves from yard 7 to 8 and closes, then an older row of it arrives late.
    batches = [[(1, "a", 1, 7, True), (2, "a", 1, 7, True), (1, "b", 1, None, True)],
               [(1, "a", 3, 8, True), (1, "a", 3, 8, True), (2, "a", 1, 7, True)],
               [(1, "a", 2, 9, True)], [(1, "a", 4, 8, False), (1, "b", 2, 7, True)]]
    expected = [{7: 2, None: 1}, {7: 1, 8: 1, None: 1}, {7: 1, 8: 1, None: 1}, {7: 2}]
    for i, (rows, counts) in enumerate(zip(batches, expected)):
        rows = [(n, c, dt.datetime(2025, 1, day), yard, is_open) for n, c, day, yard, is_open in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        query = streams.run_counter(spark, spark.readStream.schema(schema).parquet(f"{folder}/feed"), ["yard"],
                                    F.col("open"), {"yard": F.col("yard")}, f"{folder}/checkpoint", f"{folder}/counts")
        query.awaitTermination()
        assert dict(map(tuple, store.read(spark, f"{folder}/counts").collect())) == counts, i
        assert "Python" not in query._jsq.explainInternal(True) and "Pandas" not in query._jsq.explainInternal(True)


def test_a_corrected_return_moves_the_rental_to_another_route(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "locacao_id long, empresa_id string, extraido_em timestamp_ntz, a long, b long"
    for rows, counts in [([(1, "x", 1, 7, 8), (2, "x", 1, 7, 8)], {(7, 8, 2)}),
                         ([(1, "x", 2, 7, 9), (2, "x", 2, 7, None)], {(7, 9, 1)})]:
        rows = [(n, c, dt.datetime(2025, 1, day), a, b) for n, c, day, a, b in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        query = streams.run_counter(spark, spark.readStream.schema(schema).parquet(f"{folder}/feed"), ["a", "b"],
                                    F.col("b").isNotNull(), {"a": F.col("a"), "b": F.col("b")},
                                    f"{folder}/checkpoint", f"{folder}/counts")
        query.awaitTermination()
        assert set(map(tuple, store.read(spark, f"{folder}/counts").collect())) == counts
        assert "Pandas" not in query._jsq.explainInternal(True)


def test_a_first_batch_gathers_the_versions_of_a_rental_once(spark, monkeypatch):
    plans, publish = [], store.publish

    def published(counts, *args, **kwargs):
        plans.append(counts._jdf.queryExecution().toString())
        return publish(counts, *args, **kwargs)

    monkeypatch.setattr(store, "publish", published)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "locacao_id long, empresa_id string, extraido_em timestamp_ntz, yard long"
    for day in (1, 2):
        spark.createDataFrame([(1, "x", dt.datetime(2025, 1, day), 6 + day)], schema) \
            .write.mode("append").parquet(f"{folder}/feed")
        streams.run_counter(spark, spark.readStream.schema(schema).parquet(f"{folder}/feed"), ["yard"],
                            F.lit(True), {"yard": F.col("yard")}, f"{folder}/checkpoint",
                            f"{folder}/counts").awaitTermination()
    assert ["hashpartitioning(locacao_id" in plan for plan in plans] == [False, True]
    assert [tuple(r) for r in store.read(spark, f"{folder}/counts").collect()] == [(8, 1)]


def test_feed_dedup_delivers_each_distinct_row_once(spark):
    src = data_dir("sf0.001")
    staging, files = _split_feed(spark, src, 3)
    feed = _feed_dir(staging, files[:1])
    streams.dedup_stream(spark, feed, max_files=1)
    _feed_dir(staging, files[1:])
    base = streams.dedup_stream(spark, feed, max_files=1)
    got = spark.read.parquet(f"{base}/rows")
    want = read_feed(spark, src, "locacoes").distinct()
    assert got.count() == want.count()
    assert got.select(*schemas.columns_of("locacoes")).exceptAll(want).count() == 0
