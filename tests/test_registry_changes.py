"""Change batches, edits and searches against single-machine replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ficharia.operators import registry as R
from ficharia.operators import search as S
from ficharia.session import run_dir
from tests import serial_rules as ref

SETS = ["sf0.001", "odd"]


def table_rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_changes(folder):
    seen = {}
    for c in table_rows(folder, "registry_changes"):
        seen.setdefault(c["change_seq"], c)
    return list(seen.values())


def test_edit_keeps_own_cpf_and_prepends_absent_ids(spark):
    # Made-up rows for the test.
    table = spark.createDataFrame(
        [(1, 7, "A", "B", "A B", "11111111111", "a@b.co", "", "", "ATIVO", "", ""),
         (2, 7, "C", "D", "C D", "22222222222", "c@d.co", "", "", "ATIVO", "", ""),
         (3, 9, "E", "F", "E F", "33333333333", "e@f.co", "", "", "ATIVO", "", "")],
        "pos long, id long, nome string, sobrenome string, nome_completo string, cpf string, "
        "email string, telefone string, nascimento string, status string, endereco string, "
        "observacao string")
    changes = spark.createDataFrame(
        [(10, 0, "edit", 7, "Ana", "Lima", "111.111.111-11", "ana@x.co", "", "", "pendente", "", ""),
         (11, 0, "edit", 9, "Bia", "Reis", "22222222222", "bia@x.co", "", "", "", "", ""),
         (12, 0, "edit", 42, "Caio", "Melo", "44444444444", "caio@x.co", "", "", "", "", ""),
         (13, 0, "insert", None, "Davi", "Nunes", "44444444444", "davi@x.co", "", "", "", "", ""),
         (14, 0, "insert", None, "Eva", "Paz", "55555555555", "eva@x.co", "", "", "", "", ""),
         (15, 0, "Remove", 9, "", "", "", "", "", "", "", "", "")],
        "change_seq long, batch_no int, op string, id long, nome string, sobrenome string, cpf string, "
        "email string, telefone string, nascimento string, status string, endereco string, "
        "observacao string").withColumn("changed_at", F.current_timestamp())
    new, rejects = R.apply_change_batch(table, R.distinct_changes(changes))
    rows = [(r["id"], r["nome"], r["cpf"], r["status"]) for r in sorted(new.collect(), key=lambda r: r["pos"])]
    assert rows == [(43, "Eva", "55555555555", "ATIVO"), (42, "Caio", "44444444444", "ATIVO"),
                    (7, "A", "11111111111", "ATIVO"), (7, "C", "22222222222", "ATIVO"),
                    (9, "E", "33333333333", "ATIVO")]
    assert {r["change_seq"]: r["reason"] for r in rejects.collect()} == {
        10: "cpf_length", 11: "duplicate_cpf", 13: "duplicate_cpf", 15: "op"}


def test_a_batch_is_worked_out_in_few_jobs(spark, small):
    table = R.registry_schema_select(spark.read.parquet(os.path.join(small, "registry_rows.parquet")))
    batch = spark.read.parquet(os.path.join(small, "registry_changes.parquet")).filter("batch_no = 1")
    spark.sparkContext.setJobGroup("few-jobs", "one batch")
    assert R.table_changes(table, R.distinct_changes(batch)).log.count() > 0
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few-jobs")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 20


@pytest.mark.parametrize("name", SETS)
def test_extract_by_cpf_matches_first_hit(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = table_rows(folder, "registry_rows")
    lookups = sorted({ref.js_trim(r["cpf"] or "") for r in table_rows(folder, "signup_requests")} - {""})
    lookups += ["brandao", "^", "Brandão Pereira"]
    reg = R.registry_schema_select(spark.read.parquet(os.path.join(folder, "registry_rows.parquet")))
    got = {r["lookup"]: r for r in S.extract_by_cpf(
        reg, spark.createDataFrame([(x,) for x in lookups], "lookup string")).collect()}
    order = {r["pos"]: i for i, r in enumerate(sorted(rows, key=lambda r: r["pos"]))}
    texts = ref.searchable(rows)
    for q in lookups:
        hit = ref.search_first(texts, q)
        assert got[q]["found"] is (hit is not None), q
        if hit is not None:
            assert got[q]["row_index"] == order[hit["pos"]], q


def test_search_text_matches_fold(spark, small):
    rows = table_rows(small, "registry_rows")
    reg = R.registry_schema_select(spark.read.parquet(os.path.join(small, "registry_rows.parquet")))
    for q in ["brandao", "BRANDÃO", "  da ", "", "@"]:
        want = sorted(r["pos"] for r in rows if ref.fold(q) in ref.fold(
            " ".join(r[c] for c in ("nome_completo", "nome", "sobrenome", "cpf", "email"))))
        assert sorted(r["pos"] for r in S.search_text(reg, q).collect()) == want, q
