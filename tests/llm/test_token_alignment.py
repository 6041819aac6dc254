import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from yardstar.llm import token_alignment
from yardstar.llm.common import shared_folder
from yardstar.llm.token_alignment import byte_level_characters, token_alignment_report

FOLDER = os.environ["TOKENIZER_DIR"]


def encode(text):
    """Tokens of both tokenizers as (id, bytes), straight from the libraries."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    byte_of = byte_level_characters()

    def both(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids
        left = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in ids]
        right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                 for i in b.encode(text) for p in [b.id_to_piece(i)]]
        spelt = all(b"".join(x for _, x in side) == (" " + text).encode() for side in (left, right))
        return (left, right) if text and spelt else ([], [])
    return [both(t or "") for t in text]


def brute_force(texts):
    """All measures by comparing the byte ranges of every two tokens."""
    rows, held = [], Counter()
    for sides in encode(texts):
        ranges = []
        for side in sides:
            at = 0
            ranges.append([(i, at, at := at + len(data)) for i, data in side])
        a, b = ranges
        links = [(x, y) for x, xs, xe in a for y, ys, ye in b if xs < ye and ys < xe]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)]
                  for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(groups), links, ";".join(map("|".join, groups))))
        held.update(set(links))
    highest = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [(n_a, n_b, n_groups, len(links), sum(held[p] == highest[p[0]] for p in links),
             sum(held[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if links else "")
            for n_a, n_b, n_groups, links, text in rows]


@pytest.mark.parametrize("slice_pairs", [4_000_000, 300])
def test_measures_equal_a_comparison_of_all_tokens(spark, monkeypatch, slice_pairs):
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", slice_pairs)
    rng = random.Random(4)
    texts = [None, "", " ", "  ", "a", " a", "a  b", "tokenization isn't <|endoftext|> </s> <s>", "x▁y z", "▁",
             "naïve café 日本語 😀😀  b", "a\n\n  b\t c \n", "a\x1c b \x1cc", "Straße, 1234567 100.000,5!", "\x00"]
    texts += ["the same text over and over"] * 5
    words = "the of unbelievable token tokens izing 12 3.5 (a) é \n x".split(" ")
    texts += [rng.choice([" ", " ", "  "]).join(rng.choices(words, k=rng.randint(1, 20))) for _ in range(60)]
    texts += ["".join(rng.choices(" \ntheouingr'.!19é日😀 s", k=30)) for _ in range(60)]
    folder = shared_folder(spark, "test-alignment")
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment_report(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(brute_force(texts)):
        assert found[i] == expected, texts[i]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    paths = [os.path.join(FOLDER, n) for n in (token_alignment.A_FILE, token_alignment.B_FILE)]
    assert token_alignment.align_tokenizers(empty, *paths).collect() == []
