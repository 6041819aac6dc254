import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from yardstar.llm.token_counts import (PrefixCounter, count_tokens, longest_prefix_within, prefix_counts,
                                       token_count_report)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a", "a  b ", "\n x", "▁a b", "</s> <s>x", "日本語 テスト 😀😀", "a\x00 b", "\t\t", "aaaa" * 20]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_every_prefix_has_the_library_count(library):
    rng, counter = random.Random(5), PrefixCounter(PATH)
    texts = ODD + ["".join(rng.choice(" \ntheouingr'.!19é日😀▁s") for _ in range(30)) for _ in range(100)]
    for text in texts:
        counts = prefix_counts(counter.steps(text))
        assert counts.tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]


def test_longest_prefix_within_a_budget(library):
    text = "the quick brown fox jumps over the lazy dog"
    cut = longest_prefix_within(PrefixCounter(PATH).steps(text), 5)
    assert len(library.encode(text[:cut])) <= 5 < min(
        len(library.encode(text[:i])) for i in range(cut + 1, len(text) + 1))


def test_counts_of_a_table(spark, library):
    texts = ODD + [None, "word, " * 20_000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, steps int")
    for r in count_tokens(df, PATH).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
    assert count_tokens(df.limit(0), PATH).collect() == []


def test_report_marks_texts_over_the_limit(spark, library, tmp_path):
    def words(tokens):
        return " ".join(["the"] * tokens)

    texts = [None, words(4096), words(4097)]
    assert [len(library.encode(t)) for t in texts[1:]] == [4096, 4097]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_tokens, r.over_limit) for r in token_count_report(spark, str(tmp_path)).collect()}
    assert got == {0: (0, False), 1: (4096, False), 2: (4097, True)}
