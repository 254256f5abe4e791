"""Bulk load, rejects and inserts against a one-request-at-a-time replay."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ficharia.operators import registry as R
from tests import serial_rules as ref

SETS = ["sf0.001", "odd"]


def requests_of(folder):
    rows = pq.read_table(os.path.join(folder, "signup_requests.parquet")).to_pylist()
    distinct = {}
    for r in rows:
        distinct.setdefault((r["source_file"], r["line_no"]), r)
    return list(distinct.values())


@pytest.mark.parametrize("name", SETS)
def test_bulk_load_matches_serial_replay(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    expected, expected_rejects = ref.bulk_load(requests_of(folder))
    registry, rejects = R.bulk_load(spark.read.parquet(os.path.join(folder, "signup_requests.parquet")))
    got = {r["id"]: r.asDict() for r in registry.collect()}
    assert len(got) == len(expected)
    n = len(expected)
    for e in expected:
        g = got[e["id"]]
        assert (g["source_file"], g["line_no"]) == (e["source_file"], e["line_no"])
        assert g["row_index"] == n - e["id"]
        for f in ("nome", "sobrenome", "nome_completo", "cpf", "email", "telefone", "nascimento",
                  "status", "endereco", "observacao"):
            assert g[f] == e[f], (f, g, e)
    got_rejects = {(r["source_file"], r["line_no"]): r["reason"] for r in rejects.collect()}
    assert got_rejects == expected_rejects


def test_bulk_load_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    registry, rejects = R.bulk_load(spark.read.parquet(os.path.join(folder, "signup_requests.parquet")))
    reg = registry.collect()
    assert len({r["cpf"] for r in reg}) == len(reg)
    assert sorted(r["id"] for r in reg) == list(range(1, len(reg) + 1))
    assert len(reg) + rejects.count() == len(requests_of(folder))
    placeholder = [r for r in rejects.collect() if r["reason"] == "duplicate_cpf"]
    assert all(len(ref.digits(r["cpf"])) == 11 for r in placeholder)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "signup_requests.parquet")
    a, _ = R.bulk_load(spark.read.parquet(path))
    b, _ = R.bulk_load(spark.read.parquet(path).repartition(7))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_insert_rows_puts_new_rows_on_top(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    reg = R.registry_schema_select(spark.read.parquet(os.path.join(folder, "registry_rows.parquet")))
    result, rejects = R.insert_rows(reg, spark.read.parquet(os.path.join(folder, "signup_requests.parquet")))
    rows = sorted(result.collect(), key=lambda r: r["row_index"])
    old = reg.count()
    new = [r for r in rows if r["source_file"] is not None]
    assert [r["row_index"] for r in rows] == list(range(len(rows)))
    assert len(rows) == old + len(new)
    assert all(r["source_file"] is not None for r in rows[:len(new)])
    base = max(0, max(r["id"] for r in reg.collect())) + 1
    assert sorted(r["id"] for r in new) == list(range(base, base + len(new)))
    stored_cpfs = {r["cpf"] for r in reg.collect()}
    assert not ({r["cpf"] for r in new} & stored_cpfs)
    assert len(new) + rejects.count() == len(requests_of(folder))


def test_reason_counts_sum_to_each_file(spark, data_dir):
    from ficharia.plans import registry_jobs as J
    folder = os.path.join(data_dir, "sf0.001")
    counts = J.reject_reason_counts(spark, folder).collect()
    per_file = {}
    for r in counts:
        per_file[r["source_file"]] = per_file.get(r["source_file"], 0) + r["requests"]
    want = {}
    for r in requests_of(folder):
        want[r["source_file"]] = want.get(r["source_file"], 0) + 1
    assert per_file == want
    expected, rejected = ref.bulk_load(requests_of(folder))
    assert sum(r["requests"] for r in counts if r["reason"] == "accepted") == len(expected)
