"""Toxic passages by maximal-scoring segments.

Each word has a log-odds weight of standing in toxic text, under a Dirichlet prior
centred on words that start alike, whose own prior is the share of all toxic words.
A linear scan finds all maximal-scoring segments of a text. How high a segment
scores by chance follows an extreme-value law in the text's length; what exceeds
it is the evidence that a calibrated curve turns into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from yardstar.llm.common import RollingHash, byte_set, text_blocks, word_spans, written

TRAINING_ROWS = 30_000
STEM_BYTES = 6
PRIOR_WORDS = 10.0
MOST_COUNTED = 5
LEAST_WEIGHT = 1.0
FOLDS = 5
WORD_BYTES = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
                      + bytes(range(128, 256)))
HASH = RollingHash(seed=41, fold=True)


@dataclass
class ToxicityModel:
    """Weights of words and word starts (by sorted hash), the cost of a neutral
    word, and the curve: rate of chance segments, slope and offset."""

    words: np.ndarray
    word_weights: np.ndarray
    stems: np.ndarray
    stem_weights: np.ndarray
    neutral: float
    rate: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, segments: Sequence[tuple[int, int, float]], n_words: int) -> float:
        """How far the best segment exceeds the score expected by chance in a text of
        ``n_words``, plus the scores of the others beyond the same bound."""
        chance = float(np.log1p(self.rate * n_words))
        return sum(max(0.0, s - chance) for _, _, s in segments)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -50, 50)))


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, firsts = word_spans(data, offsets, WORD_BYTES)
    prefix = HASH.prefix(data)
    return (HASH.ranges(prefix, starts, ends),
            HASH.ranges(prefix, starts, np.minimum(ends, starts + STEM_BYTES)), firsts)


def maximal_segments(positions: Sequence[int], weights: Sequence[float], neutral: float
                     ) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, end, score) of a sequence that scores
    ``weights`` at ``positions`` and loses ``neutral`` elsewhere, in linear time."""
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, link
    total, last = 0.0, -1
    for at, weight in zip(positions, weights):
        total -= neutral * (at - last - 1)
        first, end, before, after, last = at, at + 1, total, total + weight, at
        total = after
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= after:
                break
            first, _, before, _, joined = found[link]
            del found[link:]
            link = joined
        found.append((first, end, before, after, link))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _segments(model: ToxicityModel, texts: pa.Array):
    """Number of words and maximal segments of each text."""
    for _, _, data, offsets in text_blocks(texts):
        words, stems, firsts = _words(data, offsets)
        weights = np.zeros(len(words))
        for hashes, terms, values in ((stems, model.stems, model.stem_weights),
                                      (words, model.words, model.word_weights)):
            if len(terms):
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[at] == hashes
                weights[known] = values[at[known]]
        hits = np.flatnonzero(weights > 0)
        bounds = np.searchsorted(hits, firsts)
        for i in range(len(firsts) - 1):
            own = hits[bounds[i]:bounds[i + 1]]
            yield int(firsts[i + 1] - firsts[i]), maximal_segments(
                (own - firsts[i]).tolist(), weights[own].tolist(), model.neutral) if len(own) else []


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows of text and toxic (0 or 1); other rows do not count. A word
    counts at most ``MOST_COUNTED`` times in a text. Without toxic words, or without
    rows, every text scores alike. Meant for a bounded number of rows: the weights
    and one number a row come to the driver."""
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")

    def count(batches):
        for batch in batches:
            toxic, row = batch.column("toxic").to_numpy(), 0
            for row, end, data, offsets in text_blocks(batch.column("text")):
                words, stems, firsts = _words(data, offsets)
                if not len(words):
                    continue
                owner = np.repeat(np.arange(row, end), np.diff(firsts))
                order = np.lexsort((words, owner))
                new = np.flatnonzero(np.r_[True, (np.diff(owner[order]) != 0) | (np.diff(words[order]) != 0)])
                counts = np.minimum(np.diff(np.r_[new, len(order)]), MOST_COUNTED)
                at = order[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[at].view(np.int64)), pa.array(stems[at].view(np.int64)),
                     pa.array(counts * toxic[owner[at]], pa.int64()), pa.array(counts, pa.int64())],
                    ["word", "stem", "toxic", "n"])

    words = written(labelled.mapInArrow(count, "word long, stem long, toxic long, n long")
                    .groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")), "word-counts")
    toxic, total = words.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    nothing = np.empty(0)
    if not 0 < toxic < total:
        return ToxicityModel(nothing.view(np.uint64), nothing, nothing.view(np.uint64), nothing, 0.01,
                             slope=0.0, offset=5.0 if toxic else -5.0)
    share = toxic / total

    def posterior(prior: Column) -> Column:
        return (F.col("toxic") + PRIOR_WORDS * prior) / (F.col("n") + PRIOR_WORDS)

    def weight(p: Column) -> Column:
        return F.log(p / (1 - p)) - float(np.log(share / (1 - share)))

    stems = (words.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
             .select(F.col("stem").alias("start"), posterior(F.lit(share)).alias("prior"))
             .withColumn("stem_weight", weight(F.col("prior"))))
    known = (words.join(stems, F.col("stem") == F.col("start"))
             .withColumn("weight", weight(posterior(F.col("prior"))))
             .filter((F.col("weight") >= LEAST_WEIGHT) | (F.col("stem_weight") >= LEAST_WEIGHT))
             .select("word", "weight", "toxic", "n").toPandas().assign(word=lambda x: x.word.to_numpy().view(np.uint64)))
    starts = stems.filter(F.col("stem_weight") >= LEAST_WEIGHT).toPandas()
    starts = starts.assign(start=starts.start.to_numpy().view(np.uint64)).sort_values("start")
    known = known.assign(weight=known.weight.where(known.weight >= LEAST_WEIGHT, 0.0)).sort_values("word")
    telling = known[known.weight > 0]
    neutral = (np.log1p(-(telling.n - telling.toxic).sum() / (total - toxic))
               - np.log1p(-min(0.99, telling.toxic.sum() / toxic)))
    model = ToxicityModel(known.word.to_numpy(), known.weight.to_numpy(), starts.start.to_numpy(),
                          starts.stem_weight.to_numpy(), max(float(neutral), 1e-3))

    def measure(batches):
        for batch in batches:
            found = list(_segments(model, batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for _, _, s in x] for _, x in found], pa.list_(pa.float64()))],
                ["toxic", "n_words", "scores"])

    rows = labelled.mapInArrow(measure, "toxic int, n_words long, scores array<double>").toPandas()
    clean = rows[rows.toxic == 0]
    # Chance segments scoring s come at a rate of rate * exp(-s) a word in clean text.
    model.rate = float(sum(np.exp(np.minimum(s, 4.0)).sum() for s in clean.scores)
                       / max(1, clean.n_words.sum()) / 4.0)
    evidence = np.array([model.evidence([(0, 0, s) for s in x], n) for n, x in zip(rows.n_words, rows.scores)])
    model.slope, model.offset = _logistic(evidence, rows.toxic.to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic curve, by Newton steps."""
    rows, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (y - p) - 1e-2 * beta
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Returns doc_id, score, and ``passages``: the segments that exceed what chance
    explains, as first word, word after the last, and evidence.

    One row per input row, over whole texts. Null and empty texts have no passages
    and get the score of a text without evidence. Further columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            found = list(_segments(model, batch.column("text")))
            scores = model.score(np.array([model.evidence(x, n) for n, x in found]))
            passages = [[{"first": a, "end": b, "evidence": s - chance} for a, b, s in x if s > chance]
                        for n, x in found for chance in [float(np.log1p(model.rate * n))]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(pa.struct(
                    [("first", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])))],
                ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, passages array<struct<first: int, end: int, evidence: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        model = shared.value
        for batch in batches:
            evidence = [model.evidence(x, n) for n, x in _segments(model, batch.column("text"))]
            yield batch.filter(pa.array(model.score(np.array(evidence)) < limit))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart from training."""
    digest = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return digest % FOLDS == 0


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents outside the held-out fold, chosen
    by hash. A document labelled more than once is toxic if any label says so."""
    chosen = (labels.filter(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").alias("is_toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(rows))
    # ``rows`` bounds the broadcast.
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
                   .select("text", F.col("is_toxic").alias("toxic")), "training-texts")


def toxicity_report(spark, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt outside the held-out fold."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_toxicity(training_texts(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
