"""Versions that store only changes, and what became of each change."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from ficharia.operators import registry as R
from ficharia.operators.requests import ENTRY_FIELDS, REGISTRY_FIELDS

CHANGE = "change_seq long, batch_no int, changed_at timestamp, op string, id long, " + ", ".join(f"{f} string" for f in ENTRY_FIELDS)


def change(seq: int, batch: int, op: str, i: int | None, n: int) -> tuple:
    """A change made up for the test: person ``n`` under id ``i``."""
    values = {"nome": f"N{n}", "sobrenome": "S", "cpf": f"{n:011d}", "email": f"n{n}@x.test"}
    return seq, batch, None, op, i, *(values.get(f, "") for f in ENTRY_FIELDS)


def test_a_clear_drops_the_table_and_what_came_before(spark):
    start = spark.createDataFrame([(1, 1, *[""] * 10), (2, 70, *[""] * 10)], "pos long, id long, " + ", ".join(f"{f} string" for f in REGISTRY_FIELDS))
    rows = [change(1, 0, "insert", None, 1), change(2, 0, "clear", None, 0), change(3, 0, "what", None, 0), change(4, 0, "clear", None, 0), change(5, 0, "insert", None, 1)]
    done = R.table_changes(start, R.distinct_changes(spark.createDataFrame(rows, CHANGE)))
    assert [(r["id"], r["nome"]) for r in done.apply_to(start).collect()] == [(1, "N1")]
    counted = collections.Counter(r["outcome"] for r in done.log.collect())
    assert counted == {"superseded": 3, "applied": 2} and done.log.filter(F.col("change_seq") == 4).first()["outcome"] == "applied"
