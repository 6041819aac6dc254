import hashlib
import random
import re

from yardstar.llm.decontamination import benchmark_passages, covered_words, decontamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    """All windows compared: [(doc_id, n_words, n_hit, item ids)]."""
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(len(own), window)
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(item)
    out, sizes = [], {len(w) for w in windows}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        out.append((doc, len(own), len(hit), tuple(sorted(found))))
    return out


def run(spark, docs, items):
    found = benchmark_passages(
        spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, mark int"),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, mark int"))
    return [(r.doc_id, r.n_words, r.n, tuple(sorted(r["items"])))
            for r in found.withColumn("n", covered_words("spans")).collect()]


def test_passages_equal_brute_force(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "b", "Éa", "the", "9"])
    items = [(i, " ".join(word() for _ in range(rng.choice([4, 9, 10, 11, 25])))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "!?"), (53, items[3][1]), (3, items[3][1])]
    docs = [(i, ", ".join(word() for _ in range(rng.randint(0, 60)))) for i in range(40)]
    docs += [(100 + i, "x " * i + items[i][1].upper().replace("É", "É") + "! y") for i in range(12)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "z " * 400_000 + items[0][1])]
    assert sorted(run(spark, docs, items)) == sorted(expected(docs, items))


def test_repeated_and_missing_ids_and_empty_tables(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = [(1, passage), (1, "other words"), (None, "so " + passage)]
    assert sorted(run(spark, docs, [(4, passage)]), key=str) == [
        (1, 11, 11, (4,)), (1, 2, 0, ()), (None, 12, 11, (4,))]
    assert run(spark, docs[:1], []) == [(1, 11, 0, ())] and run(spark, [], [(4, passage)]) == []


def test_report_lists_items_in_string_order(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    items = [(9, passage), (10, passage + " twelve"), (11, "short item"), (12, None)]
    docs = [(1, "So " + passage.upper()), (2, "a Short, item!"), (3, "clean words"), (4, None)]
    for name, rows, key in (("documents", docs, "doc_id"), ("benchmark", items, "item_id")):
        spark.createDataFrame(rows, f"{key} long, text string").write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
           for r in decontamination_report(spark, str(tmp_path)).collect()}
    assert got == {doc: (n, hit, len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), hit > 0)
                   for doc, n, hit, found in expected(docs, items)}
    assert got[1][2] == 2
