import hashlib
import random

import numpy as np
import pytest

from yardstar.llm.passage_dedup import distinct_runs, find_runs, passage_dedup_report, remove_repeated_passages

SCHEMA = "doc_id long, text string, doc int"


def expected(docs, length=50):
    """Every string of every document looked up: {doc_id: (n_bytes, n_removed, n_spans, kept)}."""
    first = {}
    for d, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            first[s] = min(d, first.get(s, d))
    out = {}
    for d, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < d:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[d] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [noise(n) for n in (20, 49, 50, 51, 80, 400, 3000)] + ["x" * 200, "ab" * 90]
    texts = [noise(rng.randint(0, 80)) + rng.choice(passages) + noise(rng.randint(0, 30))
             + rng.choice(passages)[rng.randint(0, 9):] + noise(rng.randint(0, 80)) for _ in range(150)]
    texts += [None, "", "é" * 25, "é" * 25, "x" * 49, texts[3], texts[3], noise(100_000) + texts[5]]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("bucket_rows", [50_000, 3])
def test_removed_bytes_equal_brute_force(spark, docs, bucket_rows):
    got = remove_repeated_passages(spark.createDataFrame([(d, t, 0) for d, t in docs], SCHEMA), bucket_rows)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()}
    assert got == expected(docs)


def test_missing_and_repeated_ids_and_empty_table(spark):
    text = "a passage that is long enough to count as a repeat of another"
    rows = [(None, text, 0), (None, text, 0), (3, text, 0), (3, text, 0)]
    got = sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("3", len(text)), ("3", len(text)), ("None", 0), ("None", 0)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repetitive_texts_send_each_run_once(spark):
    data = np.frombuffer(b"x" * 1_000_000 + b"ab" * 500_000, np.uint8)
    runs = find_runs(data, np.array([0, 1_000_000, 2_000_000]))
    assert len(runs.row) > 900_000
    assert len(distinct_runs(runs, np.array([4, 7])).row) < 100
    rows = [(1, "x" * 1_000_000, 0), (2, "y" + "x" * 1_000_000, 0), (3, "ab" * 500_000, 0)]
    got = {r.doc_id: (r.n_removed, bytes(r.kept)[:2]) for r in remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (0, b"xx"), 2: (1_000_000, b"y"), 3: (0, b"ab")}


def test_report_digests_equal_brute_force(spark, docs, tmp_path):
    spark.createDataFrame([(d, t, 0) for d, t in docs], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in passage_dedup_report(spark, str(tmp_path)).collect()}
    assert got == {d: (*counts, hashlib.sha256(kept).hexdigest())
                   for d, (*counts, kept) in expected(docs).items()}
