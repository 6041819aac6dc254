import random
import re
from collections import defaultdict

import pytest

from yardstar.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size int"


def targets(sizes):
    """Shares by weight, capped again and again until no source exceeds its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    out, rest, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if rest * weights[s] / total > 2 * sizes[s]}
        if not full:
            return out | {s: rest * weights[s] / total for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        rest -= sum(2.0 * sizes[s] for s in full)
        open_ -= full
    return out


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    docs = [(i, "w " * rng.choice([1, 2, 3, 5, 40, 400]), rng.choice(["hot"] * 5 + ["b", "a", "é", None]), 0)
            for i in range(3000)] + [(9000, None, "hot", 0), (9001, "", "empty", 0), (9002, "one two", "tiny", 0)]
    rows = [r.asDict(recursive=True) for r in mix_sources(spark.createDataFrame(docs, SCHEMA)).collect()]
    assert sorted(r["document"]["doc_id"] for r in rows) == sorted(d[0] for d in docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["document"]["text"] or ""))
        assert 0 <= r["copies"] <= 2
        sizes[r["document"]["source"]] += r["size"]
        taken[r["document"]["source"]] += r["size"] * r["copies"]
    want = targets(sizes)
    for r in rows:
        s = r["document"]["source"]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= (5 if sizes[s] > 100 else 2)


def test_documents_behind_a_long_one_fill_the_rest(spark):
    """Each source has one document that is far longer than its target."""
    docs = [(i, "w " * (50_000 if i < 8 else 10), f"s{i % 8}", 0) for i in range(8000)]
    taken = defaultdict(int)
    for r in mix_sources(spark.createDataFrame(docs, SCHEMA), weights=(1,), share=0.1).collect():
        taken[r.document.source, r.target] += r["size"] * r.copies
    assert len(taken) == 8
    for (_, target), words in taken.items():
        assert target - 10 < words <= target


def test_runs_agree_and_repeated_rows_go_together(spark):
    docs = [(i // 3, f"text {i // 3} " * (i // 3 % 7), "s", 0) for i in range(300)] + [(None, None, None, 0)]
    take = lambda n: sorted((str(r.document.doc_id), r.copies) for r in mix_sources(
        spark.createDataFrame(docs, SCHEMA).repartition(n)).collect())
    assert take(2) == take(7) and len(set(take(3))) == 101
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
