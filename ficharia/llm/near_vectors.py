"""Near-duplicate vectors: binary codes of a randomised rotation decide which pairs are worth an exact cosine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.llm.common import Forest, connected_components, linked_groups, whole_groups
from ficharia.session import materialize, read_table

MIN_COSINE = 0.95
#: A vector is embedded in this many times its dimensions before it is rotated; each rotated coordinate gives a bit.
EXPANSION = 4
#: Share of the pairs at exactly MIN_COSINE that no table may bring together; more alike pairs are missed far less.
MISSED = 0.002
#: Standard deviations by which an estimate must fall short of MIN_COSINE before a pair is dismissed unseen.
CONFIDENCE = 5.0
#: Vectors that one comparison takes at most from one block, and vectors wanted in a bucket on average.
BLOCK_ROWS = 1024
BUCKET_ROWS = 12


def rotation(dimensions: int) -> np.ndarray:
    """A random isometry into EXPANSION times the dimensions: an embedding followed by a random rotation."""
    normal = np.random.default_rng(11).standard_normal((EXPANSION * dimensions, dimensions))
    basis, upper = np.linalg.qr(normal)
    return basis * np.sign(np.diag(upper))


def table_shape(rows: int) -> tuple[int, int]:
    """Bits per bucket key and number of tables, so that buckets stay small and few pairs are missed."""
    bits = max(4, round(math.log2(max(rows, 1) / BUCKET_ROWS + 1)))
    together = (1 - math.acos(MIN_COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def bucket_keys(rotated: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """A key per row and table from the signs of ``bits`` randomly chosen rotated coordinates."""
    rng = np.random.default_rng(13)
    signs = rotated > 0
    keys = np.empty((len(rotated), tables), np.int64)
    for t in range(tables):
        chosen = rng.permutation(rotated.shape[1])[:bits]
        keys[:, t] = signs[:, chosen] @ (1 << np.arange(len(chosen)))
    return keys


def estimate_bounds(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of every pair (row: code, column: full vector) and its upper confidence bound.

    A code is the sign of each rotated coordinate. Its inner product with its
    own vector is the stored correction factor: dividing by it makes the
    estimate unbiased and gives its spread.
    """
    width = rotated.shape[1]
    codes = np.where(rotated > 0, 1.0, -1.0).astype(np.float32) / np.float32(math.sqrt(width))
    full = rotated.astype(np.float32)
    factor = np.einsum("ij,ij->i", codes, full)
    estimate = (codes @ full.T) / factor[:, None]
    spread = np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(width - 1)
    return estimate, estimate + CONFIDENCE * spread[:, None]


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors with a cosine of 0.95 or more (double precision) are linked;
    ``n_links`` counts the other rows linked directly, equal vectors included.
    ``component_id`` is the smallest vec_id that links reach and ``kept`` marks
    it. Vectors that are null, zero or hold null or non-finite components, and
    rows without vec_id, link with nothing; vectors of different length never
    link. Other columns are ignored; an empty table gives an empty result.

    Equal vectors are compared once. Tables of sign-bit buckets bring pairs
    together; a pair is counted in the first table that does. The expected
    share of missed pairs is MISSED at the threshold and falls above it.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.withColumn("v", F.when(sound, F.transform("v", lambda x: x + F.lit(0.0))))
    distinct = materialize(rows.where("v IS NOT NULL").groupBy("v").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "near-vectors")
    bits, tables = table_shape(distinct.count())

    def unit(arrays: pa.ChunkedArray | pa.Array) -> np.ndarray:
        flat = np.array(arrays.to_pylist(), np.float64)
        flat = flat / np.abs(flat).max(axis=1, keepdims=True)
        return flat / np.linalg.norm(flat, axis=1, keepdims=True)

    def deal(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("v").to_pylist()])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = bucket_keys(unit(part.column("v")) @ rotation(int(size)).T, bits, tables)
                at = np.repeat(np.arange(part.num_rows), tables)
                table = np.tile(np.arange(tables), part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(part.column("id"))[at]), pa.array(table.astype(np.int32)),
                     pa.array(keys.ravel()), pa.array(np.full(len(at), size, np.int32))], ["id", "t", "key", "size"])

    buckets = distinct.select("id", "v").mapInArrow(deal, "id long, t int, key long, size int")
    counted = buckets.groupBy("t", "key", "size").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    where = ["t", "key", "size", "first", "second"]
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (buckets.join(counted, ["t", "key", "size"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
             .join(distinct, "id").select(*where, "own", "id", "copies", "v").repartition(*where).sortWithinPartitions(*where))

    def compare(batches):
        seen = Forest()
        for table, starts in whole_groups(batches, where):
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            own, turn = table.column("own").to_numpy(), table.column("t").to_numpy()
            vectors = table.column("v")
            out: list[tuple[int, int, int]] = []
            for lo, hi in zip(starts, [*starts[1:], len(ids)]):
                if hi - lo < 2:
                    continue
                exact = unit(vectors.slice(lo, hi - lo))
                rotated = exact @ rotation(exact.shape[1]).T
                _, upper = estimate_bounds(rotated)
                wanted = np.triu(np.maximum(upper, upper.T) >= MIN_COSINE, 1)
                if own[lo:hi].min() != own[lo:hi].max():
                    wanted &= own[lo:hi, None] != own[None, lo:hi]
                a, b = np.nonzero(wanted)
                near = np.einsum("ij,ij->i", exact[a], exact[b]) >= MIN_COSINE
                a, b = a[near], b[near]
                if not len(a):
                    continue
                linked = np.zeros((hi - lo, hi - lo), bool)
                linked[a, b] = linked[b, a] = True
                keys = bucket_keys(rotated, bits, tables)[:, :turn[lo]]
                met = np.zeros(len(a), bool)
                for k in keys.T:
                    met |= k[a] == k[b]
                a, b = a[~met], b[~met]
                n, many = hi - lo, copies[lo:hi]
                links = np.bincount(a, many[b], n) + np.bincount(b, many[a], n)
                out += [(int(ids[lo + i]), int(ids[lo + i]), int(links[i])) for i in np.flatnonzero(links)]
                for group in linked_groups(linked):
                    members = ids[lo:hi][group]
                    out += [(int(x), int(members.min()), 0) for x in members if seen.join(int(x), int(members.min()))]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["a", "b", "n"])

    found = materialize(dealt.mapInArrow(compare, "a long, b long, n long"), "near-vectors")
    degree = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "id")
    named = materialize(distinct.join(degree, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "near-vectors")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, base, "embeddings"))
