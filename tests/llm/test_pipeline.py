import os
import random

import corpus_pipeline
from yardstar import store
from yardstar.llm.common import shared_folder, written, written_alone


def test_stages_drop_what_they_should_and_keep_the_rest(spark):
    # Made-up texts with an invented insult, a copied document and a leaked passage.
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("abdeiklmorst", k=5)) for _ in range(n))
    docs = [[i, text(60), f"s{i % 3}", i] for i in range(400)]
    for i in range(0, 200, 4):
        docs[i][1] += " grobnik" * 3
    docs[201][1] = docs[202][1] + " more"
    passage = text(12)
    docs[205][1] += " " + passage
    docs += [[None, None, None, None], [900, "", None, 0]]
    folder = shared_folder(spark, "test-corpus")
    for name, rows, schema in [
            ("documents", docs, "doc_id long, text string, source string, copies int"),
            ("labels", [(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int"),
            ("benchmark", [(1, passage)], "item_id long, text string")]:
        spark.createDataFrame([tuple(r) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    kept, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = kept.columns
        kept = stage(spark, kept, folder)
        assert kept.columns == columns
        left.append({r.doc_id for r in kept.collect()})
    everything = {d[0] for d in docs}
    assert everything - left[0] == set(range(0, 200, 4))
    assert left[0] - left[1] == {202} and left[1] - left[2] == {205} and left[3] < left[2]
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == kept.count() and result.filter("n_tokens < 1").count() == 0


def test_tables_of_a_step_are_removed_once_its_result_is_written(spark):
    paths = []

    def step():
        passing, lasting = written(spark.range(3), "passing"), written(spark.range(4), "lasting", lasting=True)
        paths.extend(os.path.dirname(df.inputFiles()[0]) for df in (passing, lasting))
        return passing.union(lasting)

    outside = written(spark.range(2), "outside")
    assert written_alone(step, "result").count() == 7 and outside.count() == 2
    exists = [store._jvm_fs(spark, path)[0].exists(store._jvm_fs(spark, path)[1]) for path in paths]
    assert exists == [False, True]


def test_near_duplicates_leave_no_signatures_on_storage(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 30) for i in range(20)], "doc_id long, text string")
    base = os.path.dirname(shared_folder(spark, "test-near-duplicates"))
    tables = lambda: {os.path.basename(path).rsplit("-", 1)[0] for path in set(store.children(spark, base)) - before}
    before = set(store.children(spark, base))
    assert corpus_pipeline.remove_near_duplicates(spark, docs, "").count() == 20
    assert tables() == {"rows", "first-rows"}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    other, third = text.replace("w", "x"), text.replace("w", "y")
    docs = [(1, text), (1, text), (2, text + " more"), (2, other), (None, third), (None, third), (None, text),
            (3, ""), (3, None)]
    kept = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        map(str, [(1, text), (2, other), (None, third), (3, ""), (3, None)]))


def test_empty_documents_pass_through_all_stages(spark):
    folder = shared_folder(spark, "test-empty-corpus")
    for name, rows, schema in [
            ("documents", [], "doc_id long, text string, source string"),
            ("labels", [(1, 1), (2, 0)], "doc_id long, toxic int"),
            ("benchmark", [(1, "a passage")], "item_id long, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.collect() == [] and "n_tokens" in result.columns
