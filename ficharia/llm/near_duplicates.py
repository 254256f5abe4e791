"""Near-duplicate texts by MinHash signatures joined through an inverted index of their coordinates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ficharia.llm.common import Forest, connected_components, linked_groups, whole_groups
from ficharia.session import materialize, read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
COORDINATES = 64
#: A pair with similarity 0.75 has 48 equal coordinates of 64 on average and fewer than 34 once in 10,000 pairs.
MIN_MATCHES = 34
#: Documents of a posting list, and bytes of shingle sets, that one comparison takes at most from one block.
BLOCK_ROWS = 1024
#: Texts of a candidate group that one comparison of whole sets takes at most from one block.
SET_BLOCK_ROWS = 256
BLOCK_BYTES = 8 << 20

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct word 5-grams; fewer words count as one shingle."""
    words = (text or b"").translate(_LOWER).split()
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, n)
    k = min(SHINGLE_WORDS, n)
    mixed = np.full(n - k + 1, k, np.uint64)
    for i in range(k):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n - k + 1 + i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def minhash(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each coordinate, the least 32-bit hash over all shingles."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        hashed = shingles[None, i:i + 4096] * factors[:, None] + offsets[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``set_key`` (digest of the set), ``signature`` and its low bytes ``code``."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 1 << 63, COORDINATES, np.uint64)

    def sketch(batches):
        for batch in batches:
            sizes, keys, signatures, codes = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), signatures.append(None), codes.append(None)
                    continue
                values = minhash(shingles, factors, offsets)
                keys.append(xxh3_128_digest(shingles.tobytes()))
                signatures.append(values.astype(np.int32))
                codes.append(values.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int32())), pa.array(codes, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_key", "signature", "code"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, set_key binary, signature array<int>, code binary")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets whose signatures agree in MIN_MATCHES coordinates or more.

    Every set is posted under its coordinate values. In order of rising
    frequency two such sets share a value among the first ones already, so
    only those are posted: values of a passage that many texts repeat are left
    out unless most of a text consists of them. Long posting lists are split
    into blocks that meet pairwise. A task reports a spanning forest of the
    matching pairs, not the pairs.
    """
    values = sets.select("doc_id", F.posexplode("signature").alias("place", "value")).select(
        "doc_id", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value").cast("long")).alias("posting"))
    shared = values.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (values.join(shared.hint("merge"), "posting").groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("n", "posting"))).alias("postings"))
              .where(F.size("postings") >= MIN_MATCHES))
    posted = (ranked.join(sets.select("doc_id", "code").hint("merge"), "doc_id")
              .select("doc_id", "code", F.explode(F.slice("postings", F.lit(1), F.size("postings") - MIN_MATCHES + 1)).alias("p"))
              .select("doc_id", "code", "p.posting", F.ceil(F.col("p.n") / BLOCK_ROWS).cast("int").alias("blocks")))

    def match(batches):
        seen = Forest()
        for table, starts in whole_groups(batches, ["posting", "first", "second"]):
            ids = table.column("doc_id").to_numpy()
            codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            found = []
            for lo, hi in zip(starts, [*starts[1:], len(ids)]):
                if hi - lo < 2:
                    continue
                own, part = ids[lo:hi], codes[lo:hi].T.copy()
                equal = np.zeros((hi - lo, hi - lo), np.uint8)
                for row in part:
                    equal += row[:, None] == row
                linked = equal >= MIN_MATCHES
                np.fill_diagonal(linked, False)
                for group in linked_groups(linked):
                    least = int(own[group].min())
                    found += [(int(x), least) for x in own[group] if seen.join(int(x), least)]
            yield link_batch(found)

    return in_blocks(posted, ["posting"]).mapInArrow(match, "a long, b long")


def in_blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal each key's rows into its number of ``blocks``; sort each pair of blocks together."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own"))))
    keys = [*keys, "first", "second"]
    return (rows.withColumn("own", own).withColumn("other", other)
            .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
            .drop("own", "other", "blocks").repartition(*keys).sortWithinPartitions(*keys))


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Label per set: sets joined by a chain of pairs with Jaccard similarity 0.75 or more have the same."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    owners = owner[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    ends = np.cumsum(sizes)
    label = np.arange(n)
    for i in range(n):
        own = shingle[ends[i] - sizes[i]:ends[i]]
        lengths = first[own + 1] - first[own]
        places = np.repeat(first[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        both = np.bincount(owners[places], minlength=n)
        linked = 100 * both >= MIN_SIMILARITY_PCT * (sizes + sizes[i] - both)
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
            if (label == label[0]).all():
                break
    return label


def confirmed_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare whole shingle sets within each group of candidates; report a spanning forest of the true links."""
    def sets(batches):
        for batch in batches:
            found = [shingle_set(t).tobytes() for t in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(found, pa.binary()))

    def compare(batches):
        seen = Forest()
        for table, starts in whole_groups(batches, ["component", "first", "second"]):
            ids = table.column("doc_id").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            found = []
            for lo, hi in zip(starts, [*starts[1:], len(ids)]):
                if hi - lo < 2:
                    continue
                label, own = similar_sets(sets[lo:hi]), ids[lo:hi]
                leader = own[label]
                found += [(int(x), int(y)) for x, y in zip(own, leader) if x != y and seen.join(int(x), int(y))]
            yield link_batch(found)

    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
             .join(groups, "doc_id").mapInArrow(sets, "doc_id long, component long, blocks int, shingles binary"))
    return in_blocks(texts, ["component"]).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` (xxhash64 of the text) for every row of ``docs``.

    Documents with Jaccard similarity of 0.75 or more over their distinct
    5-word shingles are linked; ``component_id`` is the smallest doc_id that
    links reach, ``kept`` marks it. Texts that are null or have no words link
    with nothing. Rows that repeat a doc_id are each judged by their own text. A
    row without doc_id is kept, has no component and links with nothing. Other columns of
    ``docs`` are ignored; an empty table gives an empty result. Tables that grow
    with the documents are joined by sorting, which needs no copy in the driver.
    """
    sketches = materialize(sketch_documents(docs), "near-duplicates")
    classes = materialize(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
                          .agg(F.min(F.struct("doc_id", "n_shingles", "signature", "code")).alias("s"))
                          .select("set_key", "s.*"), "near-duplicates")
    groups = connected_components(candidate_links(classes)).withColumnRenamed("node", "doc_id")
    sizes = groups.join(classes.select("doc_id", "n_shingles").hint("merge"), "doc_id").groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / SET_BLOCK_ROWS, F.sum("n_shingles") * 8 / BLOCK_BYTES)).cast("int").alias("blocks"))
    dealt = materialize(groups.join(sizes.hint("merge"), "component").select("doc_id", "component", "blocks"), "near-duplicates")
    found = connected_components(confirmed_links(docs, dealt)).withColumnRenamed("node", "doc_id")
    named = materialize(classes.select("set_key", "doc_id").join(found.hint("merge"), "doc_id", "left")
                        .select("set_key", F.coalesce("component", "doc_id").alias("component")), "near-duplicates")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.select("doc_id", "text_key", "n_shingles", "set_key").join(named.hint("merge"), "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), "text_key")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
            .select("doc_id", "n_shingles", "component_id", "kept", "text_key"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, base, "documents")).drop("text_key")
