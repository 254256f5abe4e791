"""Text likelihood from a probabilistic suffix tree over characters, beside smoothed word frequencies."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ficharia.llm.common import held_out
from ficharia.session import materialize, read_table

#: Characters of context at most, and bits of a symbol: the 62 commonest bytes, any other byte, and the end of a text.
DEPTH = 4
BITS = 6
OTHER = (1 << BITS) - 1
#: A context must hold this share of all training symbols, which bounds the tree whatever the corpus.
MIN_SHARE = 2.0 ** -17
#: Weight, in observations, of the shorter context's distribution in a longer one's.
PRIOR_WEIGHT = 4.0
#: Words with this share of all training tokens are few enough to send to every task; the others are joined.
FREQUENT_SHARE = 2.0 ** -20
END = 0

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LOWER).split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).astype(np.int64)


def in_chunks(batches, rows: int = 1000):
    for whole in batches:
        for start in range(0, whole.num_rows, rows):
            yield whole.slice(start, rows)


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their counts added up."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def symbol_stream(texts: list[bytes], symbols: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each between ends of text; the raw bytes; and where each text's symbols start."""
    pad = bytes(DEPTH)
    raw = b"".join(pad + t + b"\0" for t in texts)
    coded = b"".join(pad + t.translate(symbols) + b"\0" for t in texts)
    starts = np.cumsum([0, *(len(t) + DEPTH + 1 for t in texts[:-1])]) + DEPTH
    return np.frombuffer(coded, np.uint8), np.frombuffer(raw, np.uint8), starts


def contexts(stream: np.ndarray) -> np.ndarray:
    """The DEPTH symbols before each symbol as one number, the nearest in the lowest bits."""
    code = np.zeros(len(stream), np.uint32)
    for back in range(DEPTH, 0, -1):
        code[DEPTH:] |= stream[DEPTH - back:len(stream) - back].astype(np.uint32) << np.uint32(BITS * (back - 1))
    return code


def grow_tree(grams: DataFrame, total: int) -> list:
    """Contexts whose next symbols differ enough from what the next shorter context predicts.

    Kept if the log-likelihood gained on the training text pays for the
    context's parameters (half a log of the corpus size for each).
    """
    levels = grams.select(F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth"), "gram", "n").select(
        "depth", F.expr(f"(gram >> {BITS}) & (shiftleft(1L, {BITS} * depth) - 1)").alias("context"),
        F.expr(f"gram & {OTHER}").alias("symbol"), "n").groupBy("depth", "context", "symbol").agg(F.sum("n").alias("n"))
    sums = levels.groupBy("depth", "context").agg(F.sum("n").alias("seen")).where(F.col("seen") >= total * MIN_SHARE)
    levels = materialize(levels.join(sums, ["depth", "context"]), "suffix-model")
    parent = levels.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("shorter"), "symbol",
                           (F.col("n") / F.col("seen")).alias("expected"))
    gained = (levels.withColumn("shorter", F.expr(f"context & (shiftleft(1L, {BITS} * greatest(depth - 1, 0)) - 1)"))
              .join(parent, ["depth", "shorter", "symbol"], "left").groupBy("depth", "context").agg(
                  F.sum(F.col("n") * F.log(F.col("n") / F.col("seen") / F.col("expected"))).alias("gain"),
                  F.count("*").alias("parameters"),
                  F.collect_list(F.struct("symbol", "n")).alias("next")))
    return gained.where((F.col("depth") == 0) | (F.col("gain") > F.col("parameters") * math.log(max(total, 2)) / 2)).orderBy(
        "depth", "context").collect()  # bounded by MIN_SHARE


def smoothed(nodes: list) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Each kept context with its log10 distribution, mixed with that of its longest kept suffix."""
    states, chances = [(0, 0)], [np.full(1 << BITS, 1 / (1 << BITS))]
    place = {}
    for node in nodes:
        suffix = next((place[d, node["context"] & ((1 << BITS * d) - 1)] for d in range(node["depth"] - 1, -1, -1)
                       if (d, node["context"] & ((1 << BITS * d) - 1)) in place), 0)
        counts = np.zeros(1 << BITS)
        for x in node["next"]:
            counts[x["symbol"]] = x["n"]
        place[node["depth"], node["context"]] = len(states)
        states.append((node["depth"], node["context"]))
        chances.append((counts + PRIOR_WEIGHT * chances[suffix]) / (counts.sum() + PRIOR_WEIGHT))
    return states, np.log10(np.array(chances)).astype(np.float32)


def score_texts(docs: DataFrame) -> DataFrame:
    """Likelihoods of every row of ``docs`` (``doc_id``, ``text``, ``held_out``), learnt from rows not held out.

    ``score`` is the suffix tree's log10 probability of the lower-cased words,
    set one space apart, and of the end of the text. ``base_score`` is that of
    word frequencies with one added to each count. ``n_tokens`` counts words and
    the end, ``n_known`` those met in training and ``train_tokens`` all training
    tokens. A null text is empty: it has its end only. Repeated rows are scored
    alike (and learnt from as often as they occur); without training rows every
    symbol and word is equally likely.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "held_out")
    train = rows.where("NOT held_out").select("text")

    def count_words(batches):
        held, sizes = [], 0
        raw = np.zeros(256, np.int64)
        for batch in in_chunks(batches):
            texts = [split_words(t) for t in batch.column("text").to_pylist()]
            codes, counts = np.unique(word_codes([w for t in texts for w in t]), return_counts=True)
            held += [(codes, counts), (np.array([END]), np.array([len(texts)]))]
            raw += np.bincount(np.frombuffer(b" ".join(b" ".join(t) for t in texts), np.uint8), minlength=256)
            sizes += len(codes)
            if sizes > 2_000_000:
                yield count_batch("word", *summed(held))
                held, sizes = [], 0
        if held:
            yield count_batch("word", *summed(held))
        yield count_batch("byte", np.arange(256), raw)

    counts = materialize(train.mapInArrow(count_words, "kind string, code long, n long").where("n > 0")
                         .groupBy("kind", "code").agg(F.sum("n").alias("n")), "suffix-model")
    words = counts.where("kind = 'word'").select("code", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    byte_counts = np.zeros(256, np.int64)
    for _, code, n in counts.where("kind = 'byte'").collect():  # at most 256 rows
        byte_counts[code] = n
    common = np.sort(np.argsort(-byte_counts, kind="stable")[:OTHER - 1])
    table = np.full(256, OTHER, np.uint8)
    table[common] = np.arange(1, OTHER)
    symbols = table.tobytes()
    rare = np.where(table == OTHER, byte_counts + 1.0, 0)
    other_log = np.where(rare > 0, np.log10(np.maximum(rare, 1) / rare.sum()), 0)

    def count_grams(batches):
        held = []
        for batch in in_chunks(batches):
            stream, _, starts = symbol_stream([b" ".join(split_words(t)) for t in batch.column("text").to_pylist()], symbols)
            real = np.ones(len(stream), bool)
            for back in range(1, DEPTH + 1):
                real[starts - back] = False  # what stands before a text is not part of it
            grams = np.sort((contexts(stream) << np.uint32(BITS) | stream)[real])
            starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            held.append((grams[starts].astype(np.int64), np.diff(np.append(starts, len(grams)))))
            if len(held) > 8:
                held = [summed(held)]
        if held:
            keys, n = summed(held)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["gram", "n"])

    grams = materialize(train.mapInArrow(count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "suffix-model")
    seen = int(grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    states, logs = smoothed(grow_tree(grams, seen))
    frequent = words.where(F.col("n") >= max(2, total * FREQUENT_SHARE)).toPandas().sort_values("code")  # at most 1 / FREQUENT_SHARE rows
    known, known_n = frequent["code"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    size = math.log10(total + distinct + 1)
    model = docs.sparkSession.sparkContext.broadcast((states, logs, known, known_n))

    def score(batches):
        states, logs, known, known_n = model.value
        state = np.zeros(1 << BITS * DEPTH, np.int32)
        for i, (depth, context) in enumerate(states):
            state.reshape(-1, 1 << BITS * depth)[:, context] = i
        row = TaskContext.get().partitionId() << 33
        for batch in in_chunks(batches):
            texts = [split_words(t) for t in batch.column("text").to_pylist()]
            stream, raw, starts = symbol_stream([b" ".join(t) for t in texts], symbols)
            logp = logs[state[contexts(stream)], stream].astype(np.float64)
            odd = np.flatnonzero(stream == OTHER)
            logp[odd] += other_log[raw[odd]]
            ends = np.append(starts[1:] - DEPTH, len(stream))
            upto = np.append(0.0, np.cumsum(logp))
            scores = upto[ends] - upto[starts]
            codes = word_codes([w for t in texts for w in [*t, b""]])
            lengths = np.array([len(t) + 1 for t in texts])
            last = np.cumsum(lengths) - 1
            codes[last] = END
            place = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            met = known[place] == codes if len(known) else np.zeros(len(codes), bool)
            doc = np.repeat(np.arange(len(texts)), lengths)
            log_n = np.log10(np.where(met, known_n[place] if len(known) else 0, 0) + 1.0)
            unmet = np.split(codes[~met], np.cumsum(np.bincount(doc[~met], minlength=len(texts)))[:-1])
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(texts))), batch.column("doc_id"), batch.column("held_out"), pa.array(lengths),
                pa.array(np.bincount(doc, met, len(texts)).astype(np.int64)), pa.array(np.bincount(doc, log_n, len(texts))),
                pa.array(unmet, pa.list_(pa.int64())), pa.array(scores)],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "rare", "score"])
            row += len(texts)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = materialize(rows.mapInArrow(score, f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
                                                "logs double, rare array<long>, score double"), "suffix-model")
    joined = (scored.select("row", F.explode("rare").alias("code")).join(words, "code").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))
    return scored.join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * size).alias("base_score"), "score")


def count_batch(kind: str, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([kind] * len(codes)), pa.array(codes.astype(np.int64)),
                                       pa.array(counts.astype(np.int64))], ["kind", "code", "n"])


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Likelihood of every text of ``documents``, learnt from six sevenths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", held_out(7, 2)))
