import math
import random

import numpy as np
from pyspark.sql import functions as F

from yardstar.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows):
    """(anchor, positive, rank, negative, positive score, negative score) by comparing all rows."""
    last = lambda i: 2**63 if i is None else i
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (anchor, v, label) in enumerate(usable):
        if anchor is None or anchor % 5:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), last(i), i, other)
                         for m, (i, w, other) in enumerate(usable) if m != n and len(w) == len(v)),
                        key=lambda s: s[:2])
        for positive in [s for s in scored if s[3] == label][:5]:
            hard = [s for s in scored if s[3] != label and 50 * -positive[0] <= 100 * -s[0] <= 95 * -positive[0]]
            out += [(anchor, positive[2], rank, s[2], -positive[0], -s[0]) for rank, s in enumerate(hard[:3], 1)]
    return sorted(out, key=str)


def mined(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hn.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()), key=str)


def test_equal_to_a_comparison_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "TREE_ROWS", 60)
    monkeypatch.setattr(hn, "LEAF_ROWS", 4)
    monkeypatch.setattr(hn, "QUERY_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * 0.3
    rows = [(i, (centres[rng.integers(6)] + rng.normal(size=8) * 0.1).astype(np.float32).tolist(),
             int(rng.integers(3)), "x") for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 2, "x") for i in range(100)]  # many ties
    rows += [rows[5], rows[5], (None, rows[7][1], 1, "x"), (None, rows[7][1], None, "x"), (500, None, 1, "x"),
             (505, [None] * 8, 1, "x"), (510, [math.nan] + [0.0] * 7, 1, "x"), (515, [math.inf] * 8, 1, "x"),
             (520, [0.0] * 8, 2, "x"), (525, [0.5, 0.25], 1, "x"), (526, [0.5, 0.5], 1, "x"), (527, [0.5, 0.125], 2, "x"),
             (530, [], 1, "x"), (531, [], 1, "x"), (532, [], 2, "x")]
    random.Random(2).shuffle(rows)
    expected = brute_force(rows)
    assert len(expected) > 500 and mined(spark, rows) == expected


def test_boxes_are_pruned_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(9)
    vectors = np.floor((np.repeat(rng.normal(size=(64, 4)), 128, axis=0) + rng.normal(size=(8192, 4)) * 0.01) * 256)
    vectors = vectors[hn.tile(vectors)]
    rows = np.arange(len(vectors))
    state = hn.Search(rows[:1], vectors[:1], np.full(1, -np.inf), np.full(1, np.inf), 5)
    opened, compare = [], hn.Search._compare
    monkeypatch.setattr(hn.Search, "_compare", lambda self, *a: (opened.append(1), compare(self, *a)))
    state.run(hn.Tree(rows, rows, vectors))
    scores = vectors[1:] @ vectors[0]
    assert state.scores[0].tolist() == np.sort(scores)[::-1][:5].tolist() and len(opened) < 20


def test_empty_table_and_no_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 1, "x"), (2, [1.0], 1, "x")]) == []


def test_blocks_of_vectors_are_not_sent_to_all_machines(spark):
    queries = spark.createDataFrame([], "length int, label string, block long, row array<long>, id array<long>, "
                                        "low array<double>, high array<double>, query array<long>, vectors binary")
    best = hn._best(queries, queries.drop("low", "high", "query"), 3, False)
    plan = best._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
