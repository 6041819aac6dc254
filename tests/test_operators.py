"""Operators and expressions on small rows built here, odd rows included."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from yardstar.functions.address import yard_city, yard_state
from yardstar.functions.temporal import days_between, percent_of
from yardstar.operators.keys import assign_surrogate_keys
from yardstar.operators.merge import DuplicateKeyError, insert_if_absent, upsert_scd1
from yardstar.operators.snapshot import current_rows, current_versions
from yardstar.plans.dimensions import dim_calendar
from yardstar.plans.fleet import overlapping_pairs
from yardstar.config import LoadSettings

T0 = dt.datetime(2024, 1, 1)


def test_days_between_rounds_half_away_from_zero(spark):
    later = T0 + dt.timedelta(days=1, minutes=7, seconds=12)
    df = spark.createDataFrame([(T0, later), (later, T0), (T0, None)],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(days_between("a", "b")).collect()]
    assert [None if g is None else float(g) for g in got] == [1.01, -1.01, None]


def test_percent_of_is_exact(spark):
    df = spark.createDataFrame([(1, 32), (201, 20000), (1, 8)], "n long, t long")
    got = [float(r[0]) for r in df.select(percent_of(F.col("n"), F.col("t"))).collect()]
    assert got == [3.13, 1.01, 12.5]


def test_yard_address_fields(spark):
    # Made-up addresses in the shapes partner feeds use.
    rows = [("Rua A, Vila - RJ",), ("Rua B, 10, Rio - RJ",), ("Av. Beira-Mar, Vila - RJ",),
            ("Rua C, 100",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    got = df.select(yard_city(F.col("a")), yard_state(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(" Vila ", " RJ"), (" 10", " RJ"), (" Vila ", "Mar, Vila "),
                                       (None, None), (None, None)]


def test_calendar_weekday_week_and_names(spark):
    cal = dim_calendar(spark, LoadSettings(calendar_start=dt.date(2021, 1, 3),
                                           calendar_end=dt.date(2021, 1, 3)))
    row = cal.collect()[0]
    assert (row.sk_tempo, row.dia_da_semana, row.eh_fim_de_semana, row.semana_do_ano,
            row.nome_dia_da_semana) == (20210103, 0, True, 53, "Sunday   ")
    assert dim_calendar(spark).count() == 2192


def _feed(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, empresa_id string, extraido_em timestamp_ntz")


def test_current_versions_and_rows(spark):
    # Made-up feed rows of two companies.
    rows = [(1, "a", "B", T0), (1, "a", "B", T0),            # resent copy
            (1, "b", "B", T0 + dt.timedelta(days=1)),          # later version
            (1, "c", "A", T0 + dt.timedelta(days=1)),          # same time, smaller company
            (2, None, "A", T0)]
    snap = current_versions(_feed(spark, rows), "id")
    assert sorted(tuple(r) for r in snap.collect()) == [
        (1, "b", "B", T0 + dt.timedelta(days=1)), (1, "c", "A", T0 + dt.timedelta(days=1)),
        (2, None, "A", T0)]
    cur = current_rows(snap, "id")
    assert sorted((r.id, r.v) for r in cur.collect()) == [(1, "c"), (2, None)]


def test_surrogate_keys_unique_dense_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(13)
    out = assign_surrogate_keys(df, "sk", order_by=["k"], start_after=100, partitions=5)
    got = sorted((r.k, r.sk) for r in out.collect())
    assert [sk for _, sk in got] == list(range(101, 601))


def test_upsert_overwrites_with_nulls_and_keeps_keys(spark):
    # Made-up dimension rows and batch; "tax" stands for a kept tax id.
    old = spark.createDataFrame([(1, 10, "x", "tax1"), (2, 20, "y", "tax2")],
                                "sk long, id long, city string, tax string")
    batch = spark.createDataFrame([(20, None, "new"), (30, "z", "tax3")],
                                  "id long, city string, tax string")
    out = upsert_scd1(old, batch, ["id"], ["city"], "sk", keep_cols=["tax"])
    got = sorted(tuple(r) for r in out.select("sk", "id", "city", "tax").collect())
    assert got == [(1, 10, "x", "tax1"), (2, 20, None, "tax2"), (3, 30, "z", "tax3")]
    dup = spark.createDataFrame([(30, "a", "t"), (30, "b", "t")], "id long, city string, tax string")
    with pytest.raises(DuplicateKeyError):
        upsert_scd1(old, dup, ["id"], ["city"], "sk")


def test_insert_if_absent_skips_known_keys(spark):
    old = spark.createDataFrame([(1, 10)], "sk long, id long")
    batch = spark.createDataFrame([(10,), (11,)], "id long")
    new = insert_if_absent(old, batch, ["id"], sk_col="sk")
    assert [tuple(r) for r in new.select("id", "sk").collect()] == [(11, 2)]


def test_overlapping_pairs_match_brute_force(spark):
    # Made-up holding periods, including equal starts, touching ends and
    # a long period spanning many buckets.
    base = dt.datetime(2024, 3, 1)
    periods = [(1, 1, 0, 30), (1, 2, 10, 20), (1, 3, 20, 25), (1, 4, 30, 40), (1, 5, 0, 5),
               (1, 6, 24, 24 * 40), (2, 7, 0, 10), (2, 8, 5, 6), (3, 9, 0, 1)]
    rows = [(v, i, base + dt.timedelta(hours=s), base + dt.timedelta(hours=e))
            for v, i, s, e in periods]
    df = spark.createDataFrame(rows, "veiculo_id long, locacao_id long, inicio timestamp_ntz, "
                                     "fim timestamp_ntz")
    got = sorted((r.locacao_a, r.locacao_b, r.inicio, r.fim)
                 for r in overlapping_pairs(df, bucket_days=1).collect())
    want = []
    for a, b in itertools.combinations(rows, 2):
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]:
            lo, hi = sorted([a[1], b[1]])
            want.append((lo, hi, max(a[2], b[2]), min(a[3], b[3])))
    assert got == sorted(want)


def test_wall_clock_literals_ignore_session_time_zone(spark):
    from yardstar.functions.temporal import ts_literal
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = spark.range(1).select(ts_literal(dt.datetime(2025, 7, 1)).alias("t"),
                                    days_between(ts_literal(dt.datetime(2019, 2, 16, 23)),
                                                 ts_literal(dt.datetime(2019, 2, 17, 23)))
                                    .alias("d")).first()
        assert row.t == dt.datetime(2025, 7, 1) and float(row.d) == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
