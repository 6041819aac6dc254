import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from yardstar.llm.token_files import (BLOCK_IDS, TextEncoder, TokenReader, TokenWriter,
                                      encode_and_verify, pack, unpack)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  a", "a  b ", "\n x", "a\n\n x \n y", "<|endoftext|> a", "b \n <|endoftext|>c",
       "日本語 😀😀", "a\xa0 b", "12 34's don't  'll", "x" * 3000, "\r\n \r\n a"]


@pytest.mark.parametrize("width", [1, 3, 8, 11, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001).astype(np.uint32)
    data = pack(ids, width)
    assert len(data) == -(-1001 * width // 8) and (unpack(data, 1001, width) == ids).all()


def test_random_access_across_blocks():
    class Buffer(io.BytesIO):
        def close(self):
            pass

    ids = np.random.default_rng(1).integers(0, 100_000, 3 * BLOCK_IDS + 17).astype(np.uint32)
    out = Buffer()
    writer = TokenWriter(out, 100_000)
    for part in np.array_split(ids, 50):
        writer.append(part)
    writer.close()
    reader = TokenReader(out)
    for start, n in [(0, 5), (BLOCK_IDS - 2, 4), (3 * BLOCK_IDS, 17), (9, 0), (0, len(ids))]:
        assert (reader.read(start, n) == ids[start:start + n]).all()


def test_pieces_encode_like_whole_texts():
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(" \n\tabtheou'.!19é日😀_<|>s") for _ in range(rng.randint(1, 40)))
                   for _ in range(1000)]
    encoder, library = TextEncoder(PATH), Tokenizer.from_file(PATH)
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_in_order_with_starts(spark):
    library = Tokenizer.from_file(PATH)
    docs = [(i * 7 % 31, t) for i, t in enumerate(ODD + [None, "word " * 20_000])]
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in encode_and_verify(
        spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, file int"), PATH).collect()}
    start = 0
    for d, t in sorted(docs, key=lambda x: x[0]):
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        assert got[d] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert encode_and_verify(spark.createDataFrame([], schema), PATH).collect() == []
    rows = encode_and_verify(spark.createDataFrame([(None, "a"), (1, "a"), (1, "b b")], schema), PATH).collect()
    assert sorted((r.start, r.n_tokens) for r in rows) == [(0, 2), (2, 2), (4, 3)]
