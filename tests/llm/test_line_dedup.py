import hashlib
import re
from collections import defaultdict

from yardstar.llm.line_dedup import line_dedup_report, remove_repeated_lines

STRIP = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(docs, min_chars=40, min_documents=5):
    """Lines counted one by one: {doc_id: (n_lines, n_dropped, text)} for distinct doc_ids."""
    holders = defaultdict(set)
    keys = {d: [lower(x.strip(STRIP)) for x in (t or "").split("\n")] for d, t in docs}
    for d, own in keys.items():
        for k in own:
            if len(k) >= min_chars:
                holders[k].add(d)
    out = {}
    for d, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[d])
                if len(holders[k]) < min_documents or max(holders[k]) == d]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def run(spark, docs):
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, drops int")
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in remove_repeated_lines(df).collect()}


def test_drops_lines_of_five_documents_but_in_the_last(spark):
    line, short = "A line that very many documents hold, ÄÖ!", "x" * 39
    docs = [(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\n{short}") for i in range(6)]
    docs = [(d, t.replace("äö", "ÄÖ")) for d, t in docs]
    docs += [(10, None), (11, ""), (12, "\n\n"), (13, "four holders " * 4), (14, "four holders " * 4),
             (15, "four holders " * 4), (16, "four holders " * 4 + "\n" + "four holders " * 4),
             (17, "long " * 50_000)]
    assert run(spark, docs) == expected(docs)
    assert run(spark, docs)[0][1] == 1 and run(spark, docs)[5][1] == 0


def test_rows_without_or_with_equal_ids(spark):
    line = "this line stands in all of the documents here"
    df = spark.createDataFrame([(None, line)] * 2 + [(7, line)] * 3 + [(3, line)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_dropped) for r in remove_repeated_lines(df).collect())
    assert got == [("3", 1), ("7", 0), ("7", 0), ("7", 0), ("None", 1), ("None", 1)]


def test_empty_table(spark):
    assert run(spark, []) == {}


def test_report_digests_equal_brute_force(spark, tmp_path):
    line = "a line of at least forty characters, with é and ÄÖ"
    docs = [(i, f"own {i}\n\t{line}\r\nend") for i in range(7)] + [(20, None), (21, ""), (22, line + "\n" + line)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup_report(spark, str(tmp_path)).collect()}
    assert got == {d: (n, dropped, hashlib.sha256(text.encode()).hexdigest())
                   for d, (n, dropped, text) in expected(docs).items()}
    assert got[0][1] == 1 and got[22][1] == 0
