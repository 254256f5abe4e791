"""Token counts of texts, kept in a cache: a text is encoded only if no run has counted it with the same tokenizer."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.session import materialize, read_table, run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 512
#: Digests of texts to encode are sent to every task up to this many; more are matched by a shuffle.
SENT_DIGESTS = 100_000
#: One row in so many must have the same text for its count to be sent to every task.
OFTEN = 1000
#: Characters that the tokenizer gets at once. Longer texts are cut where it would part them anyway.
STRETCH = 1 << 20
_CUT = re.compile(r"(?<=[!-~])(?= )")


def tokenizer_version(source: str) -> str:
    """Names everything that token counts depend on: the tokenizer's file and the library's version."""
    return hashlib.sha256(f"{version('tokenizers')}\n{source}".encode()).hexdigest()[:32]


@functools.lru_cache(maxsize=2)
def load_tokenizer(source: str):
    """The tokenizer, once per worker process, and whether it always parts texts before a space that follows a word."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation(), tokenizer.no_padding()
    rules = json.loads(source)
    split = rules.get("pre_tokenizer") or {}
    parts = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not rules.get("normalizer")
             and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in rules["added_tokens"]))
    return tokenizer, parts


def stretches(text: str, parts: bool) -> Iterator[str]:
    """``text`` in stretches whose token counts add up to that of the whole."""
    at = 0
    while parts and len(text) - at > STRETCH and (cut := _CUT.search(text, at + STRETCH)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def token_counts(texts: list[str], source: str) -> list[int]:
    """Tokens of each text, without tokens that the library would add; special strings inside texts count as it takes them."""
    tokenizer, parts = load_tokenizer(source)
    counts, waiting, size = [0] * len(texts), [], 0

    def count() -> None:
        for (i, _), found in zip(waiting, tokenizer.encode_batch_fast([s for _, s in waiting], add_special_tokens=False)):
            counts[i] += len(found)

    for i, text in enumerate(texts):
        for stretch in stretches(text, parts):
            waiting.append((i, stretch))
            if (size := size + len(stretch)) >= STRETCH:
                count()
                waiting, size = [], 0
    count()
    return counts


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``digest``, ``n_tokens``: what earlier runs counted with this tokenizer, one row per digest.

    Runs that counted the same text at the same time have both stored it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{cache}/tokenizer={tokenizer}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    rows = spark.read.schema("digest binary, n_tokens long").parquet(str(path))
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, source: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``; other columns are left out).

    ``source`` is the content of a tokenizer file of the tokenizers library.
    ``cache`` is a folder in shared storage. Texts whose digest is stored there
    for this tokenizer aren't encoded. All others are encoded once, however
    many rows repeat them, and appended. Contents are normalised only so far as
    no count depends on it: a null text is an empty one, of no tokens. Rows
    without ``doc_id`` and repeated rows stay as they are.
    """
    spark, tokenizer = docs.sparkSession, tokenizer_version(source)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = materialize(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text_digests")
    new = materialize(rows.select("digest").distinct().join(stored_counts(spark, cache, tokenizer), "digest", "left_anti"), "new_digests")
    if new.count() <= SENT_DIGESTS:
        texts = texts.join(F.broadcast(new), "digest", "left_semi")
        misses = texts.select("digest", "text").dropDuplicates(["digest"])
    else:
        misses = texts.select("digest", "text").dropDuplicates(["digest"]).join(new, "digest", "left_semi")

    def encode(batches):
        from ficharia.llm.token_counts import token_counts as counted  # the worker's own module keeps the tokenizer between tasks

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        for batch in batches:
            yield pa.record_batch([batch.column("digest"), pa.array(counted(batch.column("text").to_pylist(), source), pa.int64())],
                                  ["digest", "n_tokens"])

    misses.mapInArrow(encode, "digest binary, n_tokens long").write.mode("append").parquet(f"{cache}/tokenizer={tokenizer}")
    counts = stored_counts(spark, cache, tokenizer)
    # Texts that make up more than a thousandth of all rows are fewer than a thousand; their counts go to every task.
    often = rows.groupBy("digest").count().where(F.col("count") * OFTEN > rows.count()).select("digest")
    often = materialize(counts.join(F.broadcast(often), "digest"), "frequent_texts")
    rest = rows.join(F.broadcast(often), "digest", "left_anti").join(counts, "digest")
    return rows.join(F.broadcast(often), "digest").unionByName(rest).select("doc_id", "n_bytes", "n_tokens")


def counted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every text of ``documents``, and whether it exceeds 512 tokens.

    Each run starts a cache of its own, so its time is that of counting everything; jobs that run again name a folder that stays.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        source = file.read()
    counts = count_tokens(read_table(spark, base, "documents"), source, run_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
