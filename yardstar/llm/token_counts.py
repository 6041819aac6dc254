"""Token counts of every prefix of a text, by dynamic programming.

The last token of a BPE-encoded prefix decides how it goes on: a token may follow
it only if the library leaves the two apart when it encodes them together. So the
last token of each prefix, and with it the prefix's token count, follows from
those of shorter prefixes. The counts are kept as one signed byte a character (the
change from the prefix before), from which any truncation or budget question is
answered without encoding again.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yardstar.llm.common import kept

MODEL_FILE = "piece_bpe_32k.model"
LIMIT = 4096
HEAD_CHARS = 6
CACHED_WORDS = 800_000
_SPACE = "▁"


class PrefixCounter:
    """Prefix token counts under a sentencepiece BPE model with byte fallback
    that keeps white space and has no piece reaching past the start of a word."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not model.trainer_spec.byte_fallback or model.trainer_spec.model_type != 2
                or any(p.type == 4 or _SPACE in p.piece.lstrip(_SPACE) for p in model.pieces)):
            raise ValueError("this model merges or rewrites text across words")
        rules.add_dummy_prefix = False
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        normal = [p.piece for p in model.pieces if p.type == 1]
        self.longest = max(map(len, normal))
        # Each piece, with whether it stays apart from the piece before it.
        self.pieces = {p: {None: True} for p, ids in zip(normal, self.processor.encode(normal))
                       if len(ids) == 1}
        self.heads: dict[str, tuple[list, list]] = {}
        self.words: dict[str, bytes | None] = {}

    def _extend(self, run: str, last: list, counts: list) -> None:
        """Add the last token and the token count of each longer prefix of ``run``."""
        pieces, longest = self.pieces, self.longest
        for end in range(len(last), len(run) + 1):
            for start in range(max(0, end - longest), end):
                apart = pieces.get(run[start:end])
                if apart is None:
                    continue
                left = last[start]
                splits = apart.get(left)
                if splits is None:
                    piece = run[start:end]
                    splits = self.processor.encode(left + piece, out_type=str) == [left, piece]
                    apart[left] = splits
                if splits:
                    last.append(run[start:end])
                    counts.append(counts[start] + 1)
                    break
            else:  # a character outside the vocabulary: one token a byte, merging with nothing
                last.append(None)
                counts.append(counts[end - 1] + len(run[end - 1].encode()))

    def _word(self, run: str) -> bytes:
        """Change of the token count with each character of one word."""
        head = run[:HEAD_CHARS]
        known = self.heads.get(head)
        if known is None:
            if len(self.heads) > CACHED_WORDS:
                self.heads.clear()
            known = [None], [0]
            self._extend(head, *known)
            self.heads[head] = known
        last, counts = known[0].copy(), known[1].copy()
        self._extend(run, last, counts)
        return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])

    def steps(self, text: str) -> bytes:
        """One signed byte a character: the prefix's token count less that of the
        prefix before."""
        if not text:
            return b""
        words = text.split(" ")
        try:
            found = b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            for word in set(words).difference(self.words):
                self.words[word] = None if not word or _SPACE in word else self._word(_SPACE + word)
            return self.steps(text)
        except TypeError:  # runs of spaces
            runs = re.findall(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+", _SPACE + text.replace(" ", _SPACE))
            found = b"".join(map(self._word, runs))
        # The space the model puts before the text is no character of it.
        lead = np.frombuffer(found[:2], np.int8)
        return np.int8(lead.sum()).tobytes() + found[2:]


def prefix_counts(steps: bytes) -> np.ndarray:
    """Tokens of the prefix of 0, 1, 2, ... characters."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def longest_prefix_within(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    return int(np.flatnonzero(prefix_counts(steps) <= budget)[-1])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Returns doc_id, n_bytes, n_tokens and ``steps`` (see PrefixCounter.steps),
    one row per input row in whole texts, without special tokens. Null counts as
    empty: 0 tokens. Further columns are ignored."""

    def count(batches):
        counter = kept(PrefixCounter, model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.as_py() or "" for t in part.column("text")]
                steps = [counter.steps(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array([int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps], pa.int64()),
                     pa.array(steps, pa.binary())], ["doc_id", "n_bytes", "n_tokens", "steps"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, steps binary")


def token_count_report(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(docs, path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
