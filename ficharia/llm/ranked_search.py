"""Ranked search of a set of items in all texts; texts that look alike to the items are scored once.

Texts are reduced to how often each word of the items occurs in them, and to a
length factor. Texts that agree in both are one class: they score the same for
every item, so only classes are scored. Their members are told apart again at
the end, by ascending id.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ficharia.session import materialize, read_table

BEST = 10
#: Bytes of items (their texts and 100 each) that are searched for in one pass over the texts.
ITEM_BLOCK = 4 << 20
#: Scores, of items and classes, that a task holds at once.
SCORES = 4 << 20
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    """Stretches of letters, digits and characters beyond ASCII, with A-Z lower-cased; null has none."""
    return _TERM.findall((text or "").translate(_LOWER))


def term_vectors(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms) and ``vector`` of each text with any term.

    The vector holds the numbers of the vocabulary's terms in the text and how
    often each occurs, as pairs of 64-bit integers by ascending number.
    """
    def read(batches):
        for batch in batches:
            sizes, vectors = [], []
            for text in batch.column("text").to_pylist():
                found = terms(text)
                counts = Counter(found)
                pairs = sorted((vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys())
                sizes.append(len(found))
                vectors.append(np.array(pairs, np.int64).tobytes())
            out = pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(vectors, pa.binary())], ["doc_id", "n", "vector"])
            yield out.filter(pa.compute.greater(out.column("n"), 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n long, vector binary")


def text_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """Number of texts that hold each of the vocabulary's ``size`` terms; the driver gets one row per term."""
    def count(batches):
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int64)[::2], minlength=size)
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(at), pa.array(held[at])], ["term", "texts"])

    out = np.zeros(size, np.int64)
    for row in vectors.select("vector").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts")).toLocalIterator():
        out[row[0]] = row[1]
    return out


def vector_classes(vectors: DataFrame, texts: int, all_terms: int, best: int) -> DataFrame:
    """``vector``, ``m`` and the ``best`` smallest ``doc_ids`` of each class of texts that no item tells apart.

    Classes are found by the hash of vector and length factor and confirmed by
    both values. Only the first members can be among an item's results, so each
    task passes on no more than that of a class, however many texts it has.
    """
    m = F.expr(f"25 + (75 * n * {texts}) div {all_terms}")
    keyed = vectors.where("length(vector) > 0").select("doc_id", "vector", m.alias("m"))
    keyed = keyed.withColumn("key", F.xxhash64("vector", "m"))
    same = ["key", "vector", "m"]
    first = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last()))
    return (keyed.withColumn("place", first).where(F.col("place") <= best)
                 .groupBy(*same).agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members"))
                 .select("vector", "m", F.col("members.doc_id").alias("doc_ids")))


def best_texts(classes: DataFrame, items: list[Counter], weights: np.ndarray, best: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id``, ``score``: the best members of a task's classes, for every task."""
    asked: dict[int, list[tuple[int, int]]] = {}
    for i, item in enumerate(items):
        for term, times in item.items():
            asked.setdefault(term, []).append((i, times))
    # For each term: the items that ask for it, and what a full occurrence is worth to them.
    wanted = {t: (np.array([i for i, _ in found]), np.array([k for _, k in found], np.int64) * int(weights[t])) for t, found in asked.items()}

    together = max(1, SCORES // len(items))

    def score(batches):
        kept: list[list[tuple]] = [[] for _ in items]
        for whole in batches:
            for start in range(0, whole.num_rows, together):
                batch = whole.slice(start, together)
                blobs, members = batch.column("vector").to_pylist(), batch.column("doc_ids").to_pylist()
                pairs = np.frombuffer(b"".join(blobs), np.int64).reshape(-1, 2)
                row = np.repeat(np.arange(len(blobs)), [len(b) // 16 for b in blobs])
                m = batch.column("m").to_numpy()[row]
                part = 1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 8 * m)
                order = np.argsort(pairs[:, 0], kind="stable")
                found, starts = np.unique(pairs[order, 0], return_index=True)
                scores = np.zeros((len(items), len(blobs)), np.int64)
                for term, at in zip(found.tolist(), np.split(order, starts[1:])):
                    who, worth = wanted[term]
                    scores[np.ix_(who, row[at])] += worth[:, None] * part[at]
                for i, own in enumerate(scores):
                    # The best classes by score; on a tie that of the smallest id, so all that tie with the last are looked at.
                    least = max(1, int(np.partition(own, -best)[-best])) if len(own) > best else 1
                    if len(kept[i]) == best:
                        least = max(least, -kept[i][-1][0])
                    hits = np.flatnonzero(own >= least).tolist()
                    if hits:
                        new = [(-int(own[c]), d is None, d, d) for c in hits for d in members[c]]
                        kept[i] = sorted(kept[i] + new, key=lambda x: (x[0], x[1], x[2] or 0))[:best]
        rows = [(i, d, -s) for i, found in enumerate(kept) for s, _, _, d in found]
        yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["item", "doc_id", "score"])

    return classes.mapInArrow(score, "item long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``best`` texts of ``docs`` for every item (``item_id``, ``text``).

    A text's score adds up, over the item's terms with repeats,
    ``w * ((10^9 * tf) div (1000 * tf + 8 * m))``: w falls with the number of
    texts that hold the term, m grows with the text's length. Equal scores rank
    by ascending doc_id, rows without one last. Items without terms, or whose
    terms no text holds, have no results. Identical rows of ``items`` count
    once; different texts under one item_id are searched for as one item, their
    terms together. Rows of ``docs`` that are repeated are texts of their own.

    Items are searched for in blocks of bounded size, each against all texts.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").distinct()
    size = asked.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = -(-size // ITEM_BLOCK)
    id_type = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        own: dict = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            own.setdefault(item_id, Counter()).update(terms(text))
        names = sorted({t for item in own.values() for t in item})
        if names:
            found = found.union(_search_block(docs, own, names, best, id_type))
    return found


def _search_block(docs: DataFrame, asked: dict, names: list[str], best: int, id_type: str) -> DataFrame:
    spark = docs.sparkSession
    number = {t: i for i, t in enumerate(names)}
    ids, items = list(asked), [Counter({number[t]: k for t, k in item.items()}) for item in asked.values()]
    vectors = materialize(term_vectors(docs, number), "term_vectors")
    texts, all_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    held = text_frequencies(vectors, len(names))
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    candidates = best_texts(vector_classes(vectors, texts, all_terms or 1, best), items, weights, best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    named = spark.createDataFrame([(i, item_id) for i, item_id in enumerate(ids)], f"item long, item_id {id_type}")
    return (candidates.withColumn("rank", rank).where(F.col("rank") <= best)
                      .join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score"))


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten best texts of ``documents`` for every item of ``benchmark``."""
    return ranked_search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


# What documents_for_items returns, as plain SQL (DuckDB) over views named documents and benchmark.
DOCUMENTS_FOR_ITEMS_SQL = r"""
WITH found AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
texts AS (SELECT doc_id, count(*) AS n FROM found GROUP BY doc_id),
totals AS (SELECT count(*) AS texts, sum(n)::BIGINT AS terms FROM texts),
held AS (SELECT doc_id, term, count(*) AS tf FROM found WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * max(texts) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM held, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * totals.texts) // totals.terms))))::BIGINT AS score
  FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN texts USING (doc_id), totals GROUP BY item_id, doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scores WHERE score > 0)
SELECT item_id, rank::INT AS rank, doc_id, score FROM ranked WHERE rank <= 10
"""
