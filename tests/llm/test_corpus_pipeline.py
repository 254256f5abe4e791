"""Every stage of the corpus pipeline on small invented tables: what goes, what stays, and with which columns."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as P
from ficharia.session import run_dir

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 5)) for _ in range(300)]


def text(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


COPIED, PASSAGE = text(60), text(12)
#: Made up for the tests: every fifth text up to 200 has a word that marks toxic ones; then copies, a benchmark passage and odd rows.
ROWS = ([(i, text(40) + (" zonk zonk" if i % 5 == 0 else "")) for i in range(1, 200)]
        + [(300, COPIED), (301, COPIED + " end"), (302, COPIED), (302, COPIED), (400, f"{text(20)} {PASSAGE} {text(9)}"), (500, None), (501, ""), (None, text(30))])
#: Names that operators use for columns of their own.
CLASHING = ["score", "verdict", "doc", "text_key", "kept", "n_hit", "held_out", "a.b"]


@pytest.fixture(scope="module")
def tables(spark):
    base = run_dir(spark, "pipeline-test")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(1, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, *(f"{c} of {i}" for c in CLASHING)) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING))


GONE = {
    "toxicity": {i for i in range(1, 200) if i % 5 == 0},
    "near-duplicates": {301, 302},
    "benchmark overlap": {400},
}


@pytest.mark.parametrize("name,stage", P.STAGES[:-1])
def test_stage_drops_its_texts_and_keeps_all_columns(spark, docs, tables, name, stage):
    left = stage(spark, docs, tables)
    assert left.schema.simpleString() == docs.schema.simpleString()
    got = left.collect()
    given = {tuple(r) for r in docs.collect()}
    assert all(tuple(r) in given for r in got)
    if name in GONE:
        assert {i for i, _ in ROWS} - {r["doc_id"] for r in got} == GONE[name]
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_last_stage_encodes_every_text(spark, docs, tables):
    encoded = P.encode(spark, docs, tables).collect()
    assert sorted(str(r["doc_id"]) for r in encoded) == sorted(str(i) for i, _ in ROWS)
    assert all((r["n_tokens"] == 0) == (r["doc_id"] in (500, 501)) for r in encoded)
