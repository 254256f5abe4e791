"""Text quality by importance resampling: hashed n-gram models of good and of raw text, sampled by Gumbel top-k."""

from __future__ import annotations

import re
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.session import materialize, read_table

#: Texts labelled good that the target model learns from at most, taken by hash of their id.
MAX_EXAMPLES = 20_000
#: Buckets of shapes come first, then those of words and word pairs.
SHAPE_BUCKETS = 1 << 16
WORD_BITS = 20
BUCKETS = SHAPE_BUCKETS + (1 << WORD_BITS)
#: Counts travel as vectors of this many buckets.
PART = 1 << 12
#: Occurrences added to observed and expected counts, so that buckets which few examples can show stay near 0. Words need
#: more: a text has hundreds of rare ones, and the chance differences of their counts would add up.
SHAPE_PRIOR = 1
WORD_PRIOR = 100
SHAPE_GRAM = 4
REPEAT_GRAM = 3
#: Without a given sample size, texts are wanted whose log ratio is at least this: odds of 20 to 1 against are too long.
LEAST_LOG_RATIO = -3.0


def _shape_table() -> bytes:
    """Letters to ``a`` or ``A``, digits to ``0``, white space and control characters to a space; the rest stays."""
    def shape(b: int) -> int:
        c = chr(b)
        if b >= 128 or c.islower():
            return ord("a")
        return ord("A") if c.isupper() else ord("0") if c.isdigit() else 32 if b <= 32 or b == 127 else b
    return bytes(map(shape, range(256)))


_SHAPES = _shape_table()
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(rb"[0-9a-z_\x80-\xff]+")


def hashed_words(text: bytes) -> np.ndarray:
    """Buckets of the text's lower-cased words and of each two in a row."""
    codes = np.fromiter(map(crc32, _WORD.findall(text.translate(_LOWER))), np.uint32)
    pairs = (codes[:-1] * np.uint32(0x85EBCA6B) ^ codes[1:]) + np.uint32(77)
    return (np.concatenate([codes, pairs]) * np.uint32(0x9E3779B1) >> np.uint32(32 - WORD_BITS)) + np.uint32(SHAPE_BUCKETS)


def hashed_grams(text: bytes | None) -> np.ndarray:
    """Buckets of the text's words and word pairs, of its character shapes in fours, and of whether words repeat the one
    before them, in threes."""
    def grams(codes: np.ndarray, size: int, seed: int) -> np.ndarray:
        mixed = np.full(max(len(codes) - size + 1, 0), seed, np.uint32)
        for i in range(size if len(mixed) else 0):
            mixed = mixed * np.uint32(0x9E3779B1) + codes[i:len(mixed) + i]
        return mixed >> np.uint32(16)

    text = text or b""
    shapes = np.frombuffer(b" " + text.translate(_SHAPES) + b" ", np.uint8).astype(np.uint32)
    words = text.split()
    repeats = np.fromiter(map(eq, words, words[1:]), np.uint32, max(len(words) - 1, 0))
    return np.concatenate([grams(shapes, SHAPE_GRAM, 0), grams(repeats + np.uint32(1), REPEAT_GRAM, 77),
                           hashed_words(text)])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; tasks add up first."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.append(hashed_grams(text))
                size += len(held[-1])
                if size > BUCKETS:
                    total += np.bincount(np.concatenate(held), minlength=BUCKETS)
                    held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=BUCKETS)
        parts = total.reshape(-1, PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["part", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in rows.column("counts"))
        return pa.table({"part": rows.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    counts = np.zeros(BUCKETS)
    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "part long, counts binary")
    for part, found in rows.groupBy("part").applyInArrow(add, "part long, counts binary").collect():  # BUCKETS / PART rows
        counts[part * PART:(part + 1) * PART] = np.frombuffer(found, np.int64)
    return counts


def kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest ``value``, by counting ever narrower ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    above = 0
    while high > low:
        width = (high - low) / 1000
        if width <= abs(high) * 1e-15 or width == 0:
            break
        bins = F.least(F.floor((F.col("value") - low) / width), F.lit(999)).cast("int")
        counts = dict(values.where((F.col("value") >= low) & (F.col("value") <= high)).groupBy(bins.alias("b")).count().collect())
        for b in sorted(counts, reverse=True):
            if above + counts[b] >= k:
                break
            above += counts[b]
        inside = values.where((F.col("value") >= low) & (F.col("value") <= high) & (bins == b))
        if counts[b] <= 1000:
            return sorted((r[0] for r in inside.select("value").collect()), reverse=True)[k - above - 1]
        low, high = inside.agg(F.min("value"), F.max("value")).first()
    return low


def sample_by_quality(docs: DataFrame, labels: DataFrame, size: int | None = None) -> DataFrame:
    """Adds to every row of ``docs`` its ``log_ratio``, ``gumbel_key`` and whether it is ``kept``.

    ``log_ratio`` is the log-likelihood of the text's n-grams under a model of
    texts labelled good (``labels``: ``doc_id``, ``quality`` 1) less that under a
    model of all texts. A Gumbel variable drawn from the row's content is added;
    the ``size`` largest keys are a sample without replacement in proportion to
    the ratio. Without ``size``, as many are drawn as have a ratio of at least
    LEAST_LOG_RATIO. Rows that tie with the last one drawn are kept too; null
    texts count as empty, with a ratio near 0. Without good examples every ratio
    is 0 and all rows are kept. Columns with these names are replaced.
    """
    docs = docs.drop("log_ratio", "gumbel_key", "kept")
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("q")).where("q = 1").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES).select("doc_id")
    target = gram_counts(docs.join(F.broadcast(good), "doc_id", "left_semi"))
    raw = gram_counts(docs)
    weights = np.zeros(BUCKETS)
    if target.sum():
        for part, prior in ((slice(SHAPE_BUCKETS), SHAPE_PRIOR), (slice(SHAPE_BUCKETS, None), WORD_PRIOR)):
            expected = raw[part] / max(raw[part].sum(), 1) * target[part].sum()
            weights[part] = np.log((target[part] + prior) / (expected + prior))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(weights[hashed_grams(t)].sum()) for t in texts.to_pylist()], pa.float64())

    from pyspark.sql.functions import arrow_udf

    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(17)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = materialize(docs.withColumn("log_ratio", arrow_udf(score, "double")(F.col("text").cast("binary")))
                         .withColumn("gumbel_key", F.col("log_ratio") - F.log(-F.log(uniform))), "quality")
    if size is None:
        size = scored.where(F.col("log_ratio") >= LEAST_LOG_RATIO).count()
    least = kth_largest(scored.select(F.col("gumbel_key").alias("value")), size) if size else float("inf")
    return scored.withColumn("kept", F.col("gumbel_key") >= least)


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """Every document of ``documents`` with its ratio and whether the sample keeps it."""
    return sample_by_quality(read_table(spark, base, "documents").select("doc_id", "text"),
                             read_table(spark, base, "labels")).drop("text")
