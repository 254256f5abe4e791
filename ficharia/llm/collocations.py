"""Phrases whose words stand together more often than their parts' frequencies suggest, per language.

Texts are packed into chunks. In each chunk numpy hashes every phrase by a
rolling fingerprint, and only fingerprints, counts and places are shuffled.
Where a fingerprint is frequent over all chunks, the places lead back to the
text, which is read there: phrases that share a fingerprint are told apart by
their words, and infrequent phrases never become strings.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ficharia.session import materialize, read_table

MIN_COUNT = 10
MAX_WORDS = 3
BEST = 2000
#: Per cent of a phrase's occurrences that a longer candidate must cover to take its place.
COVERED = 50
#: Bytes of text that a task hashes at once.
CHUNK = 4 << 20
#: Bytes of text whose fingerprints are merged in one group.
MERGED = 8 << 20
#: Parts that a language's phrases are ranked in before the best of each are compared.
RANKED_IN = 64
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit integers
_INVERSE = pow(_BASE, -1, 1 << 64)


def normalise(text: bytes) -> bytes:
    """A-Z lower-cased, words separated by one space, a line feed after each piece and nothing else between words."""
    a = np.frombuffer(text + b"\n", np.uint8).copy()
    a[(a >= 65) & (a <= 90)] += 32
    kind = _KIND[a]
    kept = kind == 0
    starts = np.flatnonzero(kept & ~np.append(False, kept[:-1]))
    ends = np.flatnonzero(~kept & np.append(False, kept[:-1]))
    breaks = np.cumsum(kind == 2, dtype=np.int32)
    a[ends] = np.where(np.append(breaks[starts[1:]] > breaks[ends[:-1]] - (kind[ends[:-1]] == 2), True)[:len(ends)], 10, 32)
    kept[ends] = True
    return a[kept].tobytes()


def pack_chunks(docs: DataFrame) -> DataFrame:
    """``chunk``, ``lang``, ``n`` (words), ``size`` and normalised ``text``: all words of ``docs``, some megabytes to a row.

    Texts are packed with zstd, as they are stored once and shuffled once.
    """
    def pack(batches):
        waiting: dict[str, list[bytes]] = {}
        sizes: Counter[str] = Counter()

        def flush(langs: list[str]) -> Iterator[pa.RecordBatch]:
            for lang in langs:
                text = b"".join(waiting.pop(lang))
                sizes.pop(lang)
                words = text.count(b" ") + text.count(b"\n")
                if words:
                    yield pa.record_batch([[uuid.uuid4().hex], [lang], pa.array([words], pa.int64()), pa.array([len(text)], pa.int64()),
                                           pa.array([pa.compress(text, "zstd", asbytes=True)], pa.binary())], ["chunk", "lang", "n", "size", "text"])

        for batch in batches:
            for lang, whole in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                text, at = whole.as_py(), 0
                while at < len(text):  # long texts are cut where pieces end
                    cut = _BREAK.search(text, at + CHUNK)
                    end = cut.end() if cut else len(text)
                    waiting.setdefault(lang, []).append(normalise(text[at:end]))
                    sizes[lang] += end - at
                    at = end
                    if sizes[lang] >= CHUNK:
                        yield from flush([lang])
                    elif sizes.total() >= 8 * CHUNK:  # very many languages
                        yield from flush(list(waiting))
        yield from flush(list(waiting))

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    return texts.mapInArrow(pack, "chunk string, lang string, n long, size long, text binary")


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash modulo 2^64 of ``values[start:end]`` for each pair, from the prefix sums of one pass over ``values``.

    The same values give the same hash wherever they stand.
    """
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(values), _BASE, np.uint64)))
        back = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(values), _INVERSE, np.uint64)))
        prefix = np.append(np.uint64(0), np.cumsum(values.astype(np.uint64) * powers[:-1], dtype=np.uint64))
        found = (prefix[ends] - prefix[starts]) * back[starts]
        found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(29))


def chunk_phrases(text: bytes, lang: str, max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, count and place of each distinct phrase of a normalised chunk.

    A place is the first byte's position times ``max_words`` plus the number of
    further words. Phrases that only share a fingerprint are kept apart.
    """
    a = np.frombuffer(text, np.uint8)
    gap = (a == 32) | (a == 10)
    ends = np.flatnonzero(gap)
    starts = np.append(0, ends[:-1] + 1)
    letters = a[~gap]
    borders = np.append(0, np.cumsum(ends - starts))
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(letters)]).dictionary_encode()
    code = words.indices.to_numpy()
    spelled = np.frombuffer(b"".join(words.dictionary.to_pylist()), np.uint8)
    sizes = np.append(0, np.cumsum(pa.compute.binary_length(words.dictionary).to_numpy()))
    values = span_hashes(spelled, sizes[:-1], sizes[1:])[code] + np.uint64(hash_of(lang))
    piece = np.cumsum(a[ends] == 10)
    piece = np.append(0, piece[:-1])

    found = []
    for n in range(1, max_words + 1):
        at = np.flatnonzero(piece[:len(piece) - n + 1] == piece[n - 1:]) if len(piece) >= n else np.zeros(0, np.int64)
        marks = span_hashes(values, at, at + n)
        order = np.argsort(marks, kind="stable")
        marks, at = marks[order], at[order]
        first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[:len(marks)])
        # Every occurrence is compared, word by word, with the first one of its fingerprint.
        lead = np.repeat(at[first], np.diff(np.append(first, len(marks))))
        same = np.ones(len(at), bool)
        for k in range(n):
            same &= code[at + k] == code[lead + k]
        other = np.flatnonzero(~same)
        counts = np.add.reduceat(same, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
        kept = np.append(first, other)
        found.append((marks[kept], np.append(counts, np.ones(len(other), np.int64)), starts[at[kept]] * max_words + n - 1))
    marks, counts, places = (np.concatenate(x) for x in zip(*found))
    return marks, counts, places


def hash_of(text: str) -> int:
    """The hash of one short text, as ``span_hashes`` gives it."""
    letters = np.frombuffer(text.encode(), np.uint8)
    return int(span_hashes(letters, np.array([0]), np.array([len(letters)]))[0])


def planes(values: np.ndarray) -> bytes:
    """32-bit integers with all first bytes together, then all second bytes and so on, which compresses better."""
    return np.ascontiguousarray(values.astype("<u4")).view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def frequent_places(chunks: DataFrame, groups: int, min_count: int, max_words: int) -> DataFrame:
    """``chunk``, ``places``, ``counts``: where each chunk first holds a phrase whose fingerprint is frequent over all chunks.

    The upper half of a fingerprint decides on its group, the lower half tells
    it apart within the group. There are as many groups as the texts need, so
    few phrases share both at any size, and those are told apart by their text.
    """
    def post(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                chunk, lang, size, text = (batch.column(c)[i].as_py() for c in ("chunk", "lang", "size", "text"))
                marks, counts, places = chunk_phrases(pa.decompress(text, size, "zstd", asbytes=True), lang, max_words)
                group = (marks >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)  # ranges of equal size
                order = np.argsort(group << np.uint64(32) | marks & np.uint64(0xFFFFFFFF))
                cuts = np.searchsorted(group[order], np.arange(groups + 1, dtype=np.uint64))
                parts = np.flatnonzero(np.diff(cuts))
                packed = ([planes(a[order[cuts[g]:cuts[g + 1]]]) for g in parts] for a in (marks & np.uint64(0xFFFFFFFF), counts, places))
                yield pa.record_batch([pa.array(parts, pa.int64()), [chunk] * len(parts), *(pa.array(p, pa.binary()) for p in packed)],
                                      ["part", "chunk", "marks", "counts", "places"])

    def merge(table: pa.Table) -> pa.Table:
        def column(name: str) -> list[np.ndarray]:
            return [from_planes(blob.as_py()) for blob in table.column(name)]

        counts = column("counts")
        marks, sizes = np.concatenate(column("marks")), [len(c) for c in counts]
        order = np.argsort(marks, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(marks[order]) != 0))
        totals = np.add.reduceat(np.concatenate(counts)[order], first, dtype=np.int64)
        kept = np.zeros(len(marks), bool)
        kept[order] = np.repeat(totals >= min_count, np.diff(np.append(first, len(marks))))
        rows = [(chunk, planes(places[hits]), planes(own[hits])) for chunk, places, own, hits
                in zip(table.column("chunk").to_pylist(), column("places"), counts, np.split(kept, np.cumsum(sizes)[:-1])) if hits.any()]
        return pa.table([pa.array([r[0] for r in rows], pa.string()), *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2))],
                        ["chunk", "places", "counts"])

    posted = chunks.select("chunk", "lang", "size", "text").mapInArrow(post, "part long, chunk string, marks binary, counts binary, places binary")
    return posted.groupBy("part").applyInArrow(merge, "chunk string, places binary, counts binary")


def frequent_phrases(chunks: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``a`` (occurrences) of all phrases that occur ``min_count`` times or more."""
    total = chunks.agg(F.sum("size")).first()[0] or 0
    places = frequent_places(chunks, max(1, -(-total // MERGED)), min_count, max_words)

    def spell(texts: pa.Table, found: pa.Table) -> pa.Table:
        lang, size, text = (texts.column(c)[0].as_py() for c in ("lang", "size", "text"))
        text = pa.decompress(text, size, "zstd", asbytes=True)
        a = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero((a == 32) | (a == 10))
        place = np.concatenate([np.zeros(0, np.int64), *(from_planes(p.as_py()) for p in found.column("places"))])
        start, more = np.divmod(place, max_words)
        end = ends[np.searchsorted(ends, start) + more]
        phrases = [text[i:j] for i, j in zip(start.tolist(), end.tolist())]
        counts = np.concatenate([np.zeros(0, np.int64), *(from_planes(c.as_py()) for c in found.column("counts"))])
        return pa.table([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(more.astype(np.int32) + 1), pa.array(counts)],
                        ["lang", "phrase", "size", "a"])

    spelled = chunks.select("chunk", "lang", "size", "text").groupBy("chunk").cogroup(places.groupBy("chunk")).applyInArrow(
        spell, "lang string, phrase string, size int, a long")
    return spelled.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, best: int = BEST, covered: int = COVERED) -> DataFrame:
    """The ``best`` phrases of 2 to ``max_words`` words of each language of ``docs`` (``text``, ``lang``).

    ``phrase`` occurs ``a`` times, at least ``min_count``, among the language's
    ``n`` words. It is cut into the two parts, occurring ``l`` and ``r`` times,
    that explain it best; ``score`` is a million times a² / (l·r), rounded
    down. Phrases inside a longer one that covers ``covered`` per cent of their
    occurrences are left out. Rows without ``lang`` are of language ``und``,
    null and empty texts have no words, repeated rows count again.
    """
    chunks = materialize(pack_chunks(docs), "text_chunks")
    frequent = materialize(frequent_phrases(chunks, min_count, max_words), "frequent_phrases")
    candidates = frequent.where("size > 1")

    def part(side: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("a").alias(side))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("l_part"), F.expr("substring_index(phrase, ' ', k - size)").alias("r_part"))
    scored = (cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
                  .withColumn("score", F.expr("(1000000BD * a * a) div (cast(l AS decimal(19)) * r)"))
                  .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # Every shorter phrase of two words or more inside a candidate, with the occurrences of the most frequent candidate around it.
    inner = candidates.where("size > 2").select("lang", "a", F.expr(
        "CASE WHEN size > 2 THEN flatten(transform(sequence(2, size - 1), m -> "
        "transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' ')))) END").alias("inside"))
    around = inner.select("lang", F.explode("inside").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    left = scored.join(around, ["lang", "phrase"], "left").where(f"around IS NULL OR 100 * around < {covered} * a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part_rank = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = (left.withColumn("part", F.pmod(F.hash("phrase"), F.lit(RANKED_IN))).withColumn("rank", part_rank).where(F.col("rank") <= best)
                  .withColumn("rank", rank.cast("long")).where(F.col("rank") <= best))
    words = chunks.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language of ``documents``."""
    return collocations(read_table(spark, base, "documents"))


# What document_collocations returns, as plain SQL (DuckDB) over a view named documents.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents WHERE text IS NOT NULL),
worded AS (
  SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS words FROM pieces),
placed AS (
  SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM worded),
phrases AS MATERIALIZED (
  SELECT lang, array_to_string(words[i:i + size - 1], ' ') AS phrase, size, count(*) AS a
  FROM placed, (VALUES (1), (2), (3)) AS sizes(size) WHERE i + size - 1 <= len(words) GROUP BY ALL),
totals AS (
  SELECT lang, sum(a)::BIGINT AS n FROM phrases WHERE size = 1 GROUP BY lang),
candidates AS (
  SELECT lang, phrase, size, a, string_split(phrase, ' ') AS words FROM phrases WHERE size > 1 AND a >= 10),
parted AS (
  SELECT lang, phrase, a, k, array_to_string(words[1:k], ' ') AS l_part, array_to_string(words[k + 1:], ' ') AS r_part
  FROM candidates, (VALUES (1), (2)) AS places(k) WHERE k < size),
with_left AS MATERIALIZED (
  SELECT c.*, l.a AS l FROM parted c JOIN phrases l ON l.lang = c.lang AND l.phrase = c.l_part),
cuts AS (
  SELECT c.*, r.a AS r, (1000000::HUGEINT * c.a * c.a) // (c.l::HUGEINT * r.a) AS score
  FROM with_left c JOIN phrases r ON r.lang = c.lang AND r.phrase = c.r_part),
scored AS (
  SELECT *, row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) AS place FROM cuts),
around AS (
  SELECT lang, phrase, max(a) AS longer FROM (
    SELECT lang, a, unnest([array_to_string(words[1:2], ' '), array_to_string(words[2:3], ' ')]) AS phrase FROM candidates WHERE size = 3) GROUP BY ALL),
kept AS (
  SELECT s.* FROM scored s LEFT JOIN around USING (lang, phrase) WHERE place = 1 AND (longer IS NULL OR 100 * longer < 50 * a)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM kept)
SELECT lang, rank, phrase, a, l, r, n, score::BIGINT AS score FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""
