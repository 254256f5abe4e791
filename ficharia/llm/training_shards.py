"""Token sequences in training order: a keyed permutation deals them to fixed-stride binary shards."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.llm.word_pieces import Vocabulary, encode_texts, vocabulary_path
from ficharia.session import materialize, read_table, run_dir

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
ROUNDS = 4


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slot of each index below ``count``: a keyed Feistel network, walked along its cycles until it lands below ``count``."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)
    slots = index.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> np.uint64(half), slots[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        slots[walking] = left << np.uint64(half) | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


def pack_sequences(encoded: DataFrame, end_token: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each task's texts, joined with ``end_token``, into sequences of ``length`` tokens; the last is filled up with it."""
    def pack(batches):
        task, row = TaskContext.get().partitionId(), 0
        ids, sizes, tokens = [], [], []
        pending = 0

        def cut(final: bool):
            nonlocal ids, sizes, tokens, pending, row
            stream = np.concatenate(tokens) if tokens else np.zeros(0, np.uint16)
            whole = len(stream) // length + (final and len(stream) % length > 0)
            if not whole:
                return None
            ends = np.cumsum(sizes)
            out, members, lengths = [], [], []
            for i in range(whole):
                a, b = i * length, min((i + 1) * length, len(stream))
                first, last = np.searchsorted(ends, a, "right"), np.searchsorted(ends, b - 1, "right")
                members.append(ids[first:last + 1])
                lengths.append(b - a)
                out.append(np.append(stream[a:b], np.full(length - b + a, end_token, np.uint16)).tobytes())
            rows = pa.RecordBatch.from_arrays(
                [pa.array([task] * whole, pa.int32()), pa.array(np.arange(row, row + whole)), pa.array(members, pa.list_(pa.int64())),
                 pa.array(lengths, pa.int32()), pa.array(out, pa.binary())], ["task", "row", "doc_ids", "n_tokens", "tokens"])
            used = whole * length
            rest = int(np.searchsorted(ends, used, "right"))
            ids, sizes = ids[rest:], [*np.diff(np.append(used, ends[rest:])).tolist()]
            tokens, row = [stream[used:]], row + whole
            pending = len(tokens[0])
            return rows

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("token_ids").to_pylist()):
                own = np.append(np.frombuffer(text, "<u4"), end_token)
                if own.max() > 0xFFFF:
                    raise ValueError(f"token id {own.max()} does not fit into 16 bits")
                own = own.astype("<u2")
                ids.append(doc), sizes.append(len(own)), tokens.append(own)
                pending += len(own)
                if pending >= 1000 * length:
                    yield cut(False)
        if (rows := cut(True)) is not None:
            yield rows

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids").mapInArrow(
        pack, "task int, row long, doc_ids array<long>, n_tokens int, tokens binary")


def write_shards(sequences: DataFrame, folder: str, key: int = 1, length: int = SEQUENCE_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write every sequence at its slot in training order and return where each one stands.

    Slot ``s`` is record ``s % shard_sequences`` of ``shard-<s // shard_sequences>.bin``
    in ``folder``; a record is ``length`` little-endian unsigned 16-bit ids, so a
    reader resumes at any slot by one seek. ``sequences`` must be a stored table:
    its tasks' row counts give each sequence its index, which ``key`` permutes.
    A shard is written under a name of its own and then renamed, so a repeated
    task replaces it whole. An empty table writes no shard.
    """
    counts = dict(sequences.groupBy("task").count().collect())  # one row a task
    offsets, count = {}, 0
    for task in sorted(counts):
        offsets[task], count = count, count + counts[task]

    def place(batches):
        for batch in batches:
            start = np.array([offsets[t] for t in batch.column("task").to_pylist()], np.int64)
            slots = permuted(start + batch.column("row").to_numpy(), count, key)
            yield batch.drop_columns(["task", "row"]).append_column("slot", pa.array(slots)).append_column(
                "shard", pa.array(slots // shard_sequences))

    def write(batches):
        target = out = name = None
        for batch in batches:
            shards = batch.column("shard").to_pylist()
            for shard, tokens in zip(shards, batch.column("tokens").to_pylist()):
                if name != f"shard-{shard:08d}.bin":
                    if out is not None:
                        out.close()
                        target.move(f"{base}/.{name}-{mark}", f"{base}/{name}")
                    target, base = fs.FileSystem.from_uri(folder)
                    target.create_dir(base)
                    name, mark = f"shard-{shard:08d}.bin", uuid.uuid4().hex
                    out = target.open_output_stream(f"{base}/.{name}-{mark}")
                out.write(tokens)
            yield batch.drop_columns(["tokens"])
        if out is not None:
            out.close()
            target.move(f"{base}/.{name}-{mark}", f"{base}/{name}")

    placed = sequences.mapInArrow(place, "doc_ids array<long>, n_tokens int, tokens binary, slot long, shard long")
    ordered = placed.repartitionByRange(max(1, -(-count // shard_sequences)), "shard").sortWithinPartitions("slot")
    return ordered.mapInArrow(write, "doc_ids array<long>, n_tokens int, slot long, shard long")


def read_from(folder: str, slot: int, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES):
    """Yield the sequences from ``slot`` on, in training order."""
    source, base = fs.FileSystem.from_uri(folder)
    stride = 2 * length
    while source.get_file_info(path := f"{base}/shard-{slot // shard_sequences:08d}.bin").type == fs.FileType.File:
        with source.open_input_file(path) as file:
            file.seek(slot % shard_sequences * stride)
            while record := file.read(stride):
                yield np.frombuffer(record, "<u2")
                slot += 1
        if slot % shard_sequences:
            return


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all ``documents`` as shards to a fresh shared folder; one row a sequence, with its place and documents."""
    vocabulary = Vocabulary(vocabulary_path())
    encoded = encode_texts(read_table(spark, base, "documents").select("doc_id", "text"), vocabulary)
    sequences = materialize(pack_sequences(encoded, vocabulary.special["<|endoftext|>"]), "training-shards")
    folder = run_dir(spark, "shards")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    placed = materialize(write_shards(sequences, folder), "training-shards")
    return placed.select("slot", F.concat(F.lit(f"{folder}/shard-"), F.lpad(F.col("shard").cast("string"), 8, "0"), F.lit(".bin")).alias("file"),
                         (F.col("slot") % SHARD_SEQUENCES * SEQUENCE_TOKENS * 2).alias("offset"), "n_tokens", "doc_ids")
