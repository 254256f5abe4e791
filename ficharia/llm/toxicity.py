"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over a block-max inverted index."""

from __future__ import annotations

import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ficharia.llm.common import held_out
from ficharia.session import read_table

#: Labelled texts that are learnt from at most, taken by hash of their id.
MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
BLOCK = 64
#: Terms that more than one in so many vectors hold have dense rows, bounded by block; rarer ones have postings.
COMMON = 16
#: Texts that are compared with the examples at once, so that each block is read once for all that need it.
TEXTS = 64
#: A neighbour votes with its cosine, as a share of the nearest one's, to this power; the base rate votes with PRIOR_VOTES.
SHARPNESS = 4
PRIOR_VOTES = 0.25

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def unit_weights(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a vector's terms, scaled to length 1."""
    weights = (1 + np.log(counts)) * weights
    return (weights / max(np.sqrt(weights @ weights), 1e-300)).astype(np.float32)


def block_max_index(starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> dict[str, np.ndarray]:
    """Postings of sparse vectors (``starts`` has each one's first place and the end); common terms lie in dense blocks.

    For each common term, every block of BLOCK vectors has the largest weight in
    it, which bounds what any of its vectors can score. The postings of the other
    terms hold row and weight side by side, so that a list is read in one piece.
    """
    n = len(starts) - 1
    order = np.argsort(terms, kind="stable")
    lists = np.searchsorted(terms, np.arange(n_terms + 1), sorter=order)
    postings = np.empty((len(terms), 2), np.int32)
    postings[:, 0] = np.repeat(np.arange(n, dtype=np.int32), np.diff(starts))[order]
    postings[:, 1] = weights.astype(np.float32, copy=False)[order].view(np.int32)
    common = np.flatnonzero(np.diff(lists) * COMMON > n)
    place = np.full(n_terms, -1)
    place[common] = np.arange(len(common))
    dense = np.zeros((-(-n // BLOCK), len(common), BLOCK), np.float32)
    for i, term in enumerate(common):
        rows, held = postings[lists[term]:lists[term + 1]].T
        dense[rows // BLOCK, i, rows % BLOCK] = np.ascontiguousarray(held).view(np.float32)
    return {"lists": lists, "postings": postings.view(np.int64).ravel(), "place": place, "dense": dense,
            "most": dense.max(axis=2, initial=0).T}


def nearest(index: dict[str, np.ndarray], queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query (terms, weights), rows and cosines of the ``k`` nearest vectors that share a term; ties go to the smaller row."""
    lists, postings, dense = index["lists"], index["postings"], index["dense"]
    blocks = len(dense)
    often = np.zeros((len(queries), dense.shape[1]), np.float32)
    scores = np.zeros((len(queries), blocks * BLOCK), np.float32)
    for i, (terms, weights) in enumerate(queries):
        place = index["place"][terms]
        often[i, place[place >= 0]] = weights[place >= 0]
        starts, ends = lists[terms[place < 0]], lists[terms[place < 0] + 1]
        if len(starts):
            found = np.concatenate([postings[a:b] for a, b in zip(starts.tolist(), ends.tolist())]).view(np.int32).reshape(-1, 2)
            scores[i] = np.bincount(found[:, 0], found[:, 1].view(np.float32) * np.repeat(weights[place < 0], ends - starts), scores.shape[1])
    scores = scores.reshape(-1, blocks, BLOCK)
    highest = scores.max(axis=2)
    least = np.zeros(len(queries), np.float32)
    if blocks > k:  # the whole scores of k vectors, one from each of the most promising blocks
        for i, best in enumerate(np.argpartition(-highest, k, axis=1)[:, :k]):
            used = np.flatnonzero(often[i])
            least[i] = (highest[i, best] + dense[best[:, None], used, scores[i, best].argmax(axis=1)[:, None]] @ often[i, used]).min()
    reach = highest + often @ index["most"]
    within = (reach > 0) & (reach >= least[:, None] - 1e-5)
    for block in range(blocks):
        needed = np.flatnonzero(within[:, block])
        scores[needed, block] += often[needed] @ dense[block]
    scores[~within] = 0
    highest = scores.max(axis=2)
    least = -np.partition(-highest, k - 1, axis=1)[:, k - 1] if blocks > k else least
    out = []
    for mine, floor in zip(scores.reshape(len(queries), -1), least):
        rows = np.flatnonzero((mine > 0) & (mine >= floor))
        rows = rows[np.lexsort((rows, -mine[rows]))[:k]]
        out.append((rows, mine[rows].astype(float)))
    return out


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def terms_of(text: bytes | None, places: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending terms of a text's known words, and how often each occurs."""
    words = words_of(text)
    found = np.sort(np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words)))
    found = found[np.searchsorted(found, 0):]
    starts = np.flatnonzero(np.diff(found, prepend=-1))
    return found[starts], np.diff(starts, append=len(found)).astype(np.int32)


def label_weights(examples: DataFrame) -> tuple[bytes, np.ndarray]:
    """All words of the examples, the commonest first and one space apart, and how far each one's presence depends on the label.

    That is the root of the likelihood ratio statistic: near 1 for words spread
    by chance, however many or few texts hold them, and 0 for none.
    """
    def presence(batches):
        found: dict[bytes, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                for word in set(words_of(text)):
                    found.setdefault(word, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), *(
            pa.array([n[i] for n in found.values()], pa.int64()) for i in (0, 1))], ["word", "clean", "toxic"])

    examples = examples.dropDuplicates(["text"])  # else the words of a text with many copies would seem telling
    clean, toxic = examples.agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first()
    if not clean or not toxic:
        return b"", np.zeros(0)
    rows = examples.mapInArrow(presence, "word binary, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").cast("int").alias("clean"), F.sum("toxic").cast("int").alias("toxic")).toArrow()  # the words of MAX_EXAMPLES texts
    rows = rows.append_column("n", pc.add(rows.column("clean"), rows.column("toxic"))).sort_by([("n", "descending"), ("word", "ascending")])
    counts = np.array([rows.column("clean").to_numpy(), rows.column("toxic").to_numpy()], float)
    expected = counts.sum(axis=0) * np.array([[clean], [toxic]]) / (clean + toxic)
    ratio = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    words = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("word").combine_chunks())
    return pc.binary_join(words, b" ")[0].as_py(), np.sqrt(np.maximum(ratio, 0))


def toxicity(docs: DataFrame, labels: DataFrame, keep_columns: bool = False) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``evidence`` for every row of ``docs``.

    Learns from ``labels`` (``doc_id``, ``toxic``) of the texts that are not held
    out: all their words span the vectors, weighted by frequency in the text,
    rarity over all texts and dependence on the label. The NEIGHBOURS nearest
    distinct example vectors vote, each for all examples with that vector.
    ``score`` is the weighted share of toxic ones. A text without any word of the
    examples, empty and null ones too, gets the share among such examples.
    ``evidence`` lists the nearest example of each of the first three vectors. If
    an id is labelled twice, toxic wins; without labels every score is 0.
    ``keep_columns`` returns the columns of ``docs`` before the new ones, which
    replace any of the same name.
    """
    rows = docs.drop("held_out", "score", "predicted", "evidence").withColumn("held_out", held_out(5, 0))
    labelled = F.broadcast(labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
                           .agg(F.max("toxic").cast("int").alias("toxic")).where(~held_out(5, 0))
                           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    examples = rows.where("NOT held_out").join(labelled, "doc_id").select("doc_id", "toxic", F.col("text").cast("binary").alias("text"))
    terms, telling = label_weights(examples)
    spark = docs.sparkSession.sparkContext
    words = spark.broadcast({"packed": zlib.compress(terms, 1)})
    n_terms = len(telling)
    del terms

    def places() -> dict[bytes, int]:
        """Each word's term; unpacked once per worker."""
        held = words.value
        if "places" not in held:
            held["places"] = {w: i for i, w in enumerate(zlib.decompress(held["packed"]).split())}
        return held["places"]

    def frequencies(batches):
        known = places()
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total[terms_of(text, known)[0]] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    frequency = np.ones(n_terms)
    texts = docs.count()
    if n_terms:
        counted = rows.select(F.col("text").cast("binary").alias("text")).mapInArrow(frequencies, "term long, n long").groupBy(
            "term").agg(F.sum("n").alias("n")).toArrow()  # one row a term
        frequency[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
        del counted
    weight_of = (np.log((texts + 1) / frequency) * telling).astype(np.float32)

    def pack_terms(texts: pa.Array) -> pa.Array:
        """Each text's terms and their counts, packed; alike texts give the same bytes."""
        known = places()
        found = (terms_of(t, known) for t in texts.to_pylist())
        return pa.array([zlib.compress(t.tobytes() + n.tobytes(), 1) if len(t) else b"" for t, n in found], pa.binary())

    distinct = examples.select("doc_id", "toxic", arrow_udf(pack_terms, "binary")("text").alias("counts")).groupBy("counts").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")).collect()  # at most MAX_EXAMPLES rows
    total = sum(r["n"] for r in distinct)
    rate = sum(r["toxic"] for r in distinct) / total if total else 0.0
    silent = next(((r["toxic"] + PRIOR_VOTES * rate) / (r["n"] + PRIOR_VOTES) for r in distinct if not r["counts"]), rate)
    # Texts that share their commonest words lie in the same blocks, so bounds are tight.
    known = sorted((r for r in distinct if r["counts"]), key=lambda r: (zlib.decompressobj().decompress(r["counts"], 64), r["counts"]))
    votes = np.array([[r["n"], r["toxic"]] for r in known], float).reshape(-1, 2)
    ids = [r["doc_id"] for r in known]
    model = spark.broadcast({"weights": weight_of, "packed": [bytes(r["counts"]) for r in known]})
    del distinct, known

    def index() -> dict[str, np.ndarray]:
        """The examples' index; built once per worker, as it is many times larger than what is sent."""
        held = model.value
        if "index" not in held:
            # Grown in place: thousands of small arrays and their copies took several times the index.
            terms, weights, starts = bytearray(), bytearray(), [0]
            for packed in held["packed"]:
                mine, n = np.frombuffer(zlib.decompress(packed), np.int32).reshape(2, -1)
                terms += mine.tobytes()
                weights += unit_weights(n, held["weights"][mine]).tobytes()
                starts.append(len(terms) // 4)
            held["index"] = block_max_index(np.array(starts), np.frombuffer(terms, np.int32), np.frombuffer(weights, np.float32), n_terms)
            del held["packed"]
        return held["index"]

    def judge(near: np.ndarray, cosine: np.ndarray) -> dict:
        weight = (cosine / cosine.max(initial=1e-300)) ** SHARPNESS
        score = (weight @ votes[near, 1] + PRIOR_VOTES * rate) / (weight @ votes[near, 0] + PRIOR_VOTES)
        return {"score": float(score), "evidence": [
            {"doc_id": ids[i], "cosine": float(min(c, 1))} for i, c in zip(near[:3], cosine[:3])]}

    def judge_all(texts: pa.Array) -> pa.Array:
        known = places()
        out = []
        for start in range(0, len(texts), TEXTS):
            found = [terms_of(t, known) for t in texts.slice(start, TEXTS).to_pylist()]
            queries = {t.tobytes() + n.tobytes(): (t, unit_weights(n, model.value["weights"][t])) for t, n in found if len(t)}
            verdicts = {b"": {"score": silent, "evidence": []}}
            if queries:
                verdicts |= zip(queries, (judge(*near) for near in nearest(index(), list(queries.values()), NEIGHBOURS)))
            out += [verdicts[t.tobytes() + n.tobytes()] for t, n in found]
        return pa.array(out, pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([
            ("doc_id", pa.int64()), ("cosine", pa.float64())])))]))

    verdict = arrow_udf(judge_all, "score double, evidence array<struct<doc_id: bigint, cosine: double>>")
    judged = rows.withColumn("verdict", verdict(F.col("text").cast("binary")))
    kept = [c for c in rows.columns if keep_columns or c in ("doc_id", "held_out")]
    return judged.select(*kept, "verdict.*").withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table."""
    found = toxicity(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "labels"))
    return found.select("doc_id", "held_out", "score", "predicted", "evidence")
