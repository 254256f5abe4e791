"""Dense numbering against Python's sort, across several buckets and groups."""

from __future__ import annotations

import random

from ficharia.operators.numbering import dense_index


def test_global_and_per_group_ranks(spark):
    rng = random.Random(7)
    rows = [(g, p) for g in ("a", "b", "c") for p in rng.sample(range(-500, 500), 120)]
    df = spark.createDataFrame(rows, "g string, p long").repartition(5)
    got = {(r["g"], r["p"]): (r["row_index"], r["n"]) for r in
           dense_index(df, ["g", "p"], width=16, total="n").collect()}
    want = {k: i for i, k in enumerate(sorted(rows))}
    assert {k: v[0] for k, v in got.items()} == want
    assert {v[1] for v in got.values()} == {len(rows)}
    per = {(r["g"], r["p"]): (r["row_index"], r["n"]) for r in
           dense_index(df, ["g", "p"], width=16, total="n", per=["g"]).collect()}
    for g in ("a", "b", "c"):
        keys = sorted(k for k in per if k[0] == g)
        assert [per[k][0] for k in keys] == list(range(len(keys)))
        assert {per[k][1] for k in keys} == {120}


def test_extract_nth_clamps_and_handles_empty(spark, small):
    import os

    from ficharia.operators import registry as R
    from ficharia.operators import search as S
    reg = R.registry_schema_select(spark.read.parquet(os.path.join(small, "registry_rows.parquet")))
    n = reg.count()
    last = S.extract_nth(spark, reg, 10 ** 6).first()
    assert last["found"] and last["row_index"] == n - 1
    ninth = S.extract_nth(spark, reg, 9).first()
    assert ninth["row_index"] == 9
    empty = S.extract_nth(spark, reg.limit(0), 9).first()
    assert empty["found"] is False and empty["row_index"] is None and empty["nome"] == ""
