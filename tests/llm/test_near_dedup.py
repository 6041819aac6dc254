import random
import re

import numpy as np
from pyspark.sql import functions as F

from yardstar.llm import near_dedup
from yardstar.llm.components import connected_components
from yardstar.llm.near_dedup import fewest_matches, near_duplicate_groups

SCHEMA = "doc_id long, text string, node int"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(docs, size):
    """All pairs compared on full sets."""
    sets = {d: shingles(t, size) for d, t in docs}
    ids = sorted(d for d in sets if sets[d])
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {d: (len(sets[d]), c) for d, c in groups(sets, links).items()}


def run(spark, docs, size):
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df, size).collect()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(8)
    docs = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "x y " * 60_000)]
    for family in range(12):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 30, 120]))]
        for copy in range(12):
            words = list(base)
            for _ in range(rng.randint(0, len(base) // 12)):
                words[rng.randrange(len(words))] = "New"
            docs.append((family * 20 + copy, rng.choice([" ", "\n "]).join(words)))
    for size in (2, 5):
        assert run(spark, docs, size) == expected(docs, size)


def family(families, far):
    """Copies near one text, and outer ones that link to a few copies or to none."""
    rng = random.Random(5)
    base, docs = [f"w{i}" for i in range(100)], []

    def edited(words, n, tag):
        words = list(words)
        for i in rng.sample(range(len(words)), n):
            words[i] = f"{tag}{rng.randrange(10**6)}"
        return words

    for _ in range(families):
        near = edited(base, rng.randint(3, 5), "n")
        docs += [near, edited(near, rng.randint(5, 8), "o")]
    docs += [edited(base, rng.randint(8, 14), "far") for _ in range(far)]
    rng.shuffle(docs)
    return [(i, " ".join(words)) for i, words in enumerate(docs)]


def test_large_family_with_links_only_between_outer_copies(spark):
    docs = family(40, 30)
    want = expected(docs, 2)
    assert len({c for _, c in want.values()}) > 10
    assert run(spark, docs, 2) == want


def test_only_edits_that_groups_share_are_compared(spark, monkeypatch):
    tables, written = {}, near_dedup.written

    def noted(df, name):
        tables[name] = written(df, name)
        return tables[name]

    monkeypatch.setattr(near_dedup, "written", noted)
    docs = family(40, 30)
    assert run(spark, docs, 2) == expected(docs, 2)
    edits = tables["counted-deviations"]
    assert edits.count() > 0
    assert edits.groupBy("leader", "shingle").agg(F.count_distinct("group").alias("n")).filter("n < 2").count() == 0


def test_separate_pairs_at_the_limit_are_found(spark):
    """Each pair shares eight of ten words, a similarity of exactly 0.8."""
    docs = [(2 * i + j, " ".join(f"w{i}_{k}" for k in [*range(8), 8 + j])) for i in range(1500) for j in (0, 1)]
    found = run(spark, docs, 1)
    assert [d for d in found if found[d] != (9, d - d % 2)] == []


def test_repeated_and_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c", 0), (2, "a b c", 0), (2, "a b c", 0), (5, "A b  c", 0)], SCHEMA)
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicate_groups(df, 2).collect())
    assert got == [("2", "2", True), ("2", "2", True), ("5", "2", False), ("None", "None", True)]
    assert run(spark, [], 5) == {}


def test_components_of_chains_and_rings(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 100)] + [(7000, 7000)]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_posterior_bound_is_the_smallest_likely_count():
    def chance(m, n, least=0.8, steps=20_000):
        x = (np.arange(steps) + 0.5) / steps
        density = x**m * (1 - x) ** (n - m)
        return density[x >= least].sum() / density.sum()

    for n in (18, 36, 126):
        m = fewest_matches(n, 0.8, 1e-4)
        assert chance(m - 1, n) < 1e-4 <= chance(m, n)
