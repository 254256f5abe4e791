"""Clean the ``documents`` table for training: each stage reads what the one before it wrote.

Stages take ``(spark, docs, sf_dir)`` and return a DataFrame. All but the last
return the columns they were given, with their values unchanged, whatever their
names. Null and empty texts pass every filter unless a model rejects them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ficharia.llm.benchmark_overlap import benchmark_overlap
from ficharia.llm.near_duplicates import near_duplicates
from ficharia.llm.quality import sample_by_quality
from ficharia.llm.toxicity import toxicity
from ficharia.llm.word_pieces import Vocabulary, encode_texts, vocabulary_path
from ficharia.session import materialize, read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Runs a stage with all columns but ``doc_id`` and ``text`` under names that no operator adds or replaces."""
    @wraps(stage)
    def on_renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
        left = stage(spark, docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), sf_dir)
        return left.select(*[F.col(n).alias(c) for c, n in names.items()])
    return on_renamed


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts scored toxic go."""
    judged = toxicity(docs, read_table(spark, sf_dir, "labels"), keep_columns=True)
    return judged.where("predicted = 0")


@keeps_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that the quality sample leaves out go."""
    return sample_by_quality(docs, read_table(spark, sf_dir, "labels")).where("kept")


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group stays, once even if its row is repeated; rows without doc_id stay."""
    others = near_duplicates(docs).where("NOT kept").select("doc_id", "text_key").distinct()
    left = docs.withColumn("text_key", F.xxhash64("text")).join(others.hint("merge"), ["doc_id", "text_key"], "left_anti")
    # The join has brought equal rows together, so numbering them moves no text again.
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("text_key"))
    return left.withColumn("copy", copy).where("copy = 1 OR doc_id IS NULL")


@keeps_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that hold a passage of a benchmark item go."""
    return benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text that is left."""
    return encode_texts(docs.select("doc_id", "text"), Vocabulary(vocabulary_path())).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark overlap", drop_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
