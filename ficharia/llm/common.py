"""Shared helpers: whole key groups from sorted partitions, links inside a block, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ficharia.session import materialize

#: Copies of the small side of a join on node ids, so that a node with very many links is spread.
SALTS = 8


def held_out(modulus: int, remainder: int, column: str = "doc_id"):
    """True for the rows that no model may learn from: crc32 of the id as text leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % modulus == remainder, F.lit(False))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From the batches of a partition sorted by ``keys``, yield tables of whole groups and each group's start."""
    def starts(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, bool)
        change[0] = True
        for k in keys:
            v = table.column(k).to_numpy()
            change[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(change)

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        table = pa.Table.from_batches(kept)
        at = starts(table)
        if len(at) > 1:
            yield table.slice(0, int(at[-1])), at[:-1]
            kept = table.slice(int(at[-1])).to_batches()
    if kept:
        table = pa.Table.from_batches(kept)
        yield table, starts(table)


class Forest:
    """Union-find over the ids that one task sees; ``join`` tells whether a link adds something new."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def linked_groups(linked: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of each connected group of two or more in a symmetric boolean matrix."""
    left = linked.any(axis=1)
    while left.any():
        group = np.zeros(len(linked), bool)
        fresh = np.zeros(len(linked), bool)
        fresh[int(left.argmax())] = True
        while fresh.any():
            group |= fresh
            fresh = linked[fresh].any(axis=0) & ~group
        left &= ~group
        if group.sum() > 1:
            yield np.flatnonzero(group)


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every node of ``links`` (long ``a``, ``b``).

    Alternates two steps until nothing changes: larger neighbours move to a
    node's smallest neighbour, then smaller ones do. Every step is a grouped
    minimum and a join salted against nodes with very many links. Both sides
    grow with the links, so neither is ever sent through the driver.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    def with_least(df: DataFrame, key: str, value: str) -> tuple[DataFrame, DataFrame]:
        least = df.groupBy(key).agg(F.min(value).alias("least"))
        spread = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salted = df.withColumn("salt", F.pmod(F.hash(value), F.lit(SALTS)))
        return salted.join(spread.hint("merge"), [key, "salt"]), least

    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .distinct(), job)
    before = state(edges)
    while before[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        joined, _ = with_least(both, "u", "v")
        large = joined.where("v > u").select(F.col("v").alias("hi"), F.least("u", "least").alias("lo")).distinct()
        joined, least = with_least(large, "hi", "lo")
        edges = materialize(joined.where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                            .union(least).distinct(), job)
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct())
