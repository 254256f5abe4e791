"""JSON import rules on small made-up import files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ficharia.operators import imports as I

T0 = dt.datetime(2024, 1, 1)


def files(spark, *bodies):
    rows = [(f"f{i}.json", T0 + dt.timedelta(days=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, uploaded_at timestamp, body string")


# All names, numbers and addresses below are made up for the test.
GOOD = """[
 {"id": 5, "nome": " Ana ", "sobrenome": "Lima", "cpf": "123.456.789-01", "email": " ana@x.co "},
 null,
 7,
 {"id": "12", "nome": "Bia", "sobrenome": "Reis", "cpf": 12345678901, "email": "bia@x.co"},
 {"id": 0, "nome": "Caio", "sobrenome": "Melo", "cpf": "98765432100", "email": "caio@x.co",
  "status": "pendente", "telefone": 11987654321, "observacao": {"a": [1, 2]}},
 {"id": 1.5, "nome": "0", "sobrenome": false, "cpf": "11122233344", "email": "d@x.co"},
 {"id": "1e2", "nome": "Eva", "sobrenome": "Paz", "cpf": "55566677788", "email": "eva@x",
  "nome_completo": " Eva  Paz "},
 {"id": -3, "nome": "Fabi", "sobrenome": "Rosa", "cpf": "55566677788", "email": "f@x.co"},
 {"id": true, "nome": "Gil", "sobrenome": "Sá", "cpf": "55566677788", "email": "g@x.co"},
 []
]"""


def test_failed_files(spark):
    df = files(spark, GOOD, "﻿[1, 2]", '{"a": 1}', "[1, 2", '[{"a": 1, "a": 2}]', "[]")
    got = {r["file_name"]: r["error"] for r in I.failed_files(df).collect()}
    assert got == {"f2.json": "not_array", "f3.json": "parse", "f4.json": "parse"}


def test_kinds_and_positions(spark):
    df = files(spark, GOOD)
    got = sorted((r["ordinal"], r["kind"]) for r in I.elements(df).collect())
    assert got == [(0, "object"), (1, "null"), (2, "number"), (3, "object"), (4, "object"),
                   (5, "object"), (6, "object"), (7, "object"), (8, "object"), (9, "array")]


def test_coerce_and_ids(spark):
    got = {r["ordinal"]: r for r in I.coerce_fields(I.elements(files(spark, GOOD))).collect()}
    assert got[0]["id"] == 5 and got[0]["nome"] == "Ana" and got[0]["cpf"] == "12345678901"
    assert got[0]["email"] == "ana@x.co" and got[0]["nome_completo"] == "Ana Lima"
    assert got[0]["status"] == "ATIVO"
    assert got[3]["id"] == 12 and got[3]["cpf"] == "12345678901"
    assert got[4]["id"] == 5 and got[4]["status"] == "PENDENTE"
    assert got[4]["telefone"] == "11987654321" and got[4]["observacao"] == '{"a":[1,2]}'
    assert got[5]["id"] == 6 and got[5]["nome"] == "0" and got[5]["sobrenome"] == ""
    assert got[6]["id"] == 100 and got[6]["nome_completo"] == " Eva  Paz "
    assert got[7]["id"] == -3
    assert got[8]["id"] == 1


def test_import_rows_and_skips(spark):
    df = files(spark, GOOD)
    kept = {r["ordinal"]: r for r in I.import_rows(df).collect()}
    assert sorted(kept) == [0, 4, 7]
    assert [kept[o]["row_index"] for o in (0, 4, 7)] == [0, 1, 2]
    skipped = {r["ordinal"]: r["reason"] for r in I.skipped_elements(df).collect()}
    assert skipped == {1: "not_object", 2: "not_object", 3: "duplicate_cpf", 5: "name",
                       6: "email", 8: "duplicate_cpf", 9: "not_object"}


def test_latest_importable_file(spark):
    df = files(spark, GOOD, "[]", "[1,")
    assert I.latest_file(I.judged_elements(df)) == "f1.json"
    assert I.latest_file(I.judged_elements(df.where("body = '[1,'"))) is None


def test_number_text_follows_javascript(spark):
    # Made-up notes holding numbers in several JSON spellings.
    body = ('[{"observacao": 1e-4}, {"observacao": 1.2345e3}, {"observacao": 1.5e-7},'
            ' {"observacao": 1e21}, {"observacao": 2.50}, {"observacao": 12345678901}]')
    got = {r["ordinal"]: r["observacao"] for r in I.coerce_fields(I.elements(files(spark, body))).collect()}
    assert got == {0: "0.0001", 1: "1234.5", 2: "1.5e-7", 3: "1e+21", 4: "2.5", 5: "12345678901"}


def test_text_behind_the_array_fails_the_file(spark):
    # Made-up bodies for the test.
    from ficharia.operators import imports
    bodies = {"ok": "[1]", "space": " [1] \n", "text": "[1] garbage", "two": "[1][2]", "comma": "[1],[2]", "bracket": "[1]]", "empty": "",
              "object": "{}", "none": "[]"}
    files = spark.createDataFrame([(k, None, v) for k, v in bodies.items()], "file_name string, uploaded_at timestamp, body string")
    errors = {r["file_name"]: r["error"] for r in imports.failed_files(files).collect()}
    assert errors == {k: "parse" for k in ("text", "two", "comma", "bracket", "empty")} | {"object": "not_array"}


def test_numbers_as_javascript_writes_them(spark):
    # Made-up values: JSON number and its text in JavaScript.
    cases = [("0.0000001", "1e-7"), ("1.2345678901234567e-5", "0.000012345678901234568"), ("0.000001", "0.000001"),
             ("9007199254740993", "9007199254740992"), ("0.1234567890123456789", "0.12345678901234568"),
             ("1e21", "1e+21"), ("1e23", "1e+23"), ("5e-324", "5e-324"), ("-1.5e300", "-1.5e+300"), ("123456789012345680000", "123456789012345680000"),
             ("1.50", "1.5"), ("-12.25", "-12.25"), ("1e2", "100"), ("5.684341886080802e-14", "5.684341886080802e-14")]
    body = "[" + ",".join(f'{{"observacao": {number}}}' for number, _ in cases) + "]"
    got = {r["ordinal"]: r["observacao"] for r in I.coerce_fields(I.elements(files(spark, body))).collect()}
    assert [got[i] for i in range(len(cases))] == [text for _, text in cases]


def test_ids_at_the_limits_of_bigint(spark):
    # Made-up ids; None stands for the 1-based position.
    cases = [("9223372036854775807", 2**63 - 1), ("9223372036854775808", None), ("-9223372036854775808", -2**63),
             ('"9223372036854775807.0"', 2**63 - 1), ('"9223372036854775808"', None), ("9007199254740993.0", 9007199254740993),
             ('"1e30"', None), ("1e30", None), ('" +7. "', 7), ('".5"', None)]
    body = "[" + ",".join(f'{{"id": {given}}}' for given, _ in cases) + "]"
    got = {r["ordinal"]: r["id"] for r in I.coerce_fields(I.elements(files(spark, body))).collect()}
    assert [got[i] for i in range(len(cases))] == [i + 1 if want is None else want for i, (_, want) in enumerate(cases)]


def test_file_above_the_size_limit_of_one_variant(spark):
    # A made-up file of 135 MiB: 1350 people with long notes.
    people = F.expr("""repeat(concat('{"id": 7, "observacao": "', repeat('x', 104850 + int(id)), '"},'), 1350)""")
    large = spark.range(1).select(F.lit("f.json").alias("file_name"), F.lit(T0).alias("uploaded_at"),
                                  F.concat(F.lit("["), people, F.lit("7]")).alias("body"))
    got = I.parse_files(large).select("error", F.size("doc").alias("n")).first()
    assert (got["error"], got["n"]) == (None, 1351)
