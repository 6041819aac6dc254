import itertools
import random

import pytest

from yardstar.llm.toxicity import fit_toxicity, held_out, maximal_segments, score_toxicity, training_texts


def slow_segments(scores):
    """Recursive definition: the best segment, then those on either side of it."""
    if not any(s > 0 for s in scores):
        return []
    spans = [(round(sum(scores[a:b]), 9), a - b, a, b)
             for a, b in itertools.combinations(range(len(scores) + 1), 2)]
    best = max(s for s, *_ in spans)
    _, _, a, b = max((s, n, -a, b) for s, n, a, b in spans if s == best)
    a = -a
    return (slow_segments(scores[:a]) + [(a, b, best)]
            + [(x + b, y + b, s) for x, y, s in slow_segments(scores[b:])])


def test_segments_equal_their_definition():
    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.choice([-0.7, -0.7, -0.7, 0.61, 1.13, 2.37]) for _ in range(rng.randint(0, 14))]
        hits = [i for i, s in enumerate(scores) if s > 0]
        found = maximal_segments(hits, [scores[i] for i in hits], 0.7)
        assert [(a, b, pytest.approx(s)) for a, b, s in slow_segments(scores)] == found


@pytest.fixture(scope="module")
def corpus():
    # Made-up texts: three invented insults mark the toxic ones.
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        words = ["".join(rng.choices(["ba", "do", "ki", "lu", "me"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
        if toxic := i % 6 == 0:
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(["Grobnik", "vexlout", "snarfoid!"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, toxic int")
    model = fit_toxicity(training_texts(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    scored = score_toxicity(docs.withColumnRenamed("toxic", "score"), model).join(docs, "doc_id").filter(held_out())
    rows = scored.collect()
    assert len(rows) > 200 and sum((r.score >= 0.5) == r.toxic for r in rows) >= 0.98 * len(rows)
    hit = next(r for r in rows if r.toxic and r.passages)
    words = hit.text.lower().split()
    assert any(w in " ".join(words[hit.passages[0].first:hit.passages[0].end]) for w in ("grobnik", "vexlout", "snarfoid"))


def test_odd_rows_and_missing_labels(spark, corpus):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "??"), (2, "vexlout " * 100_000)], "doc_id long, text string")
    empty = spark.createDataFrame([], "text string, toxic int")
    assert {r.score < 0.5 for r in score_toxicity(docs, fit_toxicity(empty)).collect()} == {True}
    some = spark.createDataFrame([(t, x) for _, t, x in corpus[:600]] + [(None, 1), ("a", None)], "text string, toxic int")
    scores = {(str(r.doc_id), r.score >= 0.5) for r in score_toxicity(docs, fit_toxicity(some)).collect()}
    assert scores == {("None", False), ("1", False), ("2", True)}
    assert score_toxicity(docs.limit(0), fit_toxicity(empty)).collect() == []
