"""From raw documents to token files for training.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps, with
their columns; the last one returns what it wrote. Rows are told apart by doc_id and
text, so missing or repeated doc_ids do not mix up their fates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from yardstar.llm.common import written, written_alone
from yardstar.llm.decontamination import benchmark_passages
from yardstar.llm.mixing import mix_sources
from yardstar.llm.near_dedup import near_duplicate_groups
from yardstar.llm.token_files import TOKENIZER_FILE, encode_and_verify
from yardstar.llm.toxicity import drop_toxic, fit_toxicity, training_texts


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a model learnt from ``labels`` finds toxic."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return drop_toxic(docs, fit_toxicity(training_texts(docs, labels)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest doc_id."""
    rows = written(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "rows")
    doc_id = F.col("document.doc_id")

    def first_rows() -> DataFrame:
        groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"))
        return (rows.select("row", doc_id.isNull().alias("missing"), doc_id.alias("id"))
                .join(groups.select(F.col("doc_id").alias("member"), "component_id"), F.col("row") == F.col("member"))
                .groupBy("component_id").agg(F.min(F.struct("missing", "id", "row")).alias("least"))
                .select(F.col("least.row").alias("first")))

    first = written_alone(first_rows, "first-rows")
    return rows.join(first, F.col("row") == F.col("first"), "left_semi").select("document.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of an item of ``benchmark``."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    row_key = F.xxhash64(docs["doc_id"], docs["text"])
    found = benchmark_passages(docs.select(row_key.alias("doc_id"), "text"), benchmark)
    leaked = written(found.filter(F.size("spans") > 0).select(F.col("doc_id").alias("leaked_key")).distinct(), "leaked")
    return docs.join(leaked, row_key == leaked["leaked_key"], "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source up to its target; a document taken twice is two rows."""
    mixed = mix_sources(docs).filter("copies > 0")
    return mixed.select("document", F.explode(F.array_repeat("copies", F.col("copies")))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the documents to token files and describe them as read back."""
    return encode_and_verify(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_passages", remove_benchmark_passages),
    ("source_mixture", mix_to_targets),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each restarts from its written input. What a stage
    returns stays on shared storage, other tables that it wrote are removed when it ends."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_alone(lambda: stage(spark, docs, source_dir), name)
    return docs
