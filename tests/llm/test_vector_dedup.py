import numpy as np

from yardstar.llm.vector_dedup import links_between, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node int"


def expected(rows, similarity=0.98):
    """All pairs compared: {vec_id: (n_links, component_id)}."""
    good = {}
    for i, v, label, _ in rows:
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            v = np.array(v, np.float32).astype(np.float64)
            good[i] = (label, len(v), v / np.linalg.norm(v))
    near = {i: [j for j in good if j != i and good[i][:2] == good[j][:2]
                and good[i][2] @ good[j][2] >= similarity] for i in good}
    out = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        out[i] = (len(near.get(i, [])), min(seen))
    return out


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    rows = []
    for family in range(25):
        base = random.normal(size=16)
        for _ in range(12):
            v = base + random.normal(size=16) * random.choice([0, 0.02, 0.15, 0.4]) * np.linalg.norm(base) / 4
            rows.append((len(rows), v.astype(np.float32).tolist(), int(random.integers(0, 2)), 0))
    rows += [(1000, None, 1, 0), (1001, [], 1, 0), (1002, [0.0] * 16, 1, 0), (1003, [None] + [1.0] * 15, 1, 0),
             (1004, [float("nan")] + [1.0] * 15, 1, 0), (1005, rows[0][1], None, 0), (1006, [float("inf")] * 16, 1, 0),
             (1007, [2 * x for x in rows[0][1]], rows[0][2], 0), (1008, rows[0][1][:8], rows[0][2], 0)]
    random.shuffle(rows := [tuple(r) for r in rows])
    for shard_rows in (4096, 60):
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(
            spark.createDataFrame(rows, SCHEMA), shard_rows=shard_rows).collect()}
        assert got == expected(rows)


def test_graph_search_recalls_links_in_large_groups():
    random = np.random.default_rng(5)
    bases = random.normal(size=(400, 32))
    sizes = np.r_[800, np.full(399, 6)]
    vectors = np.repeat(bases, sizes, axis=0)
    vectors += random.normal(size=vectors.shape) * 0.06
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    true = int((vectors @ vectors.T >= 0.98).sum())
    found = links_between(vectors, vectors, 0.98)
    assert len(np.unique(found, axis=0)) == len(found) and 0.99 * true <= len(found) <= true


def test_every_link_of_separate_families_is_found():
    """Families larger than any neighbour list, with next to nothing between them."""
    random = np.random.default_rng(7)
    vectors = np.repeat(random.normal(size=(80, 64)), 50, axis=0)
    vectors += random.normal(size=vectors.shape) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lone = random.normal(size=(2000, 64))
    lone = np.concatenate([lone / np.linalg.norm(lone, axis=1, keepdims=True), vectors[1234:1235]])
    for queries in (vectors, lone):
        want = np.argwhere(queries @ vectors.T >= 0.98)
        found = links_between(queries, vectors, 0.98)
        assert sorted(map(tuple, found)) == sorted(map(tuple, want))


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(4, [1.0, 0.0], 1, 0)] * 2 + [(None, [1.0, 0.0], 1, 0), (9, [1.0, 0.01], 1, 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in got) == [
        ("4", 2, "4", True), ("4", 2, "4", True), ("9", 2, "4", False), ("None", 0, "None", True)]
