"""Hand cases for the column functions, including odd values."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from ficharia.functions import text as T


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    (" INÊS ", "ines"), ("a^b", "ab"), ("Søren", "søren"), (None, ""),
    ("José", "jose"), ("　Brandão﻿", "brandao"), ("a  b", "a  b"),
    ("Ñuño", "nuno"), ("Straße", "straße"), ("đ", "đ"),
])
def test_fold_text(spark, value, expected):
    assert one(spark, T.fold_text, value) == expected


def test_fold_python_matches_column_fold(spark):
    samples = ["ÁÉÍÓÚ ãõ ç", "  Zé ", "x`y´z¨", "Ǆ", "ǅ"]
    for s in samples:
        assert one(spark, T.fold_text, s) == T.fold_python(s)


@pytest.mark.parametrize("value,expected", [
    ("012.345.678-90", "01234567890"), ("00000000000", "00000000000"), (None, ""),
    ("12a34", "1234"), ("١٢٣", ""),
])
def test_digits_only(spark, value, expected):
    assert one(spark, T.digits_only, value) == expected


@pytest.mark.parametrize("value,ok", [
    ("a@b.c", True), ("a@b..c", True), ("é@x.co", True), (" A@B.CO ", True),
    ("a@b", False), ("a@@b.c", False), ("a@b x.c", False), (None, False),
    ("a b@c.d", False), ("@b.c", False), ("a@.c", False), ("a@b.", False), ("a@x.c.", True),
])
def test_check_email(spark, value, ok):
    assert one(spark, T.check_email, value) is ok


@pytest.mark.parametrize("value,expected", [
    ("1990-02-28", "1990-02-28"), ("1990-02-30", ""), ("31/12/1999", ""), ("0000-01-01", ""),
    ("1990-1-05", ""), ("", ""), (" 1990-02-28", ""), ("2000-02-29", "2000-02-29"),
    ("1900-02-29", ""), ("１９９０-02-28", ""),
])
def test_clean_birth_date(spark, value, expected):
    assert one(spark, T.clean_birth_date, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("pendente", "PENDENTE"), (" Ativo", " ATIVO"), ("", "ATIVO"), (None, "ATIVO"), (" ", " "),
    ("ß", "SS"),
])
def test_normalize_status(spark, value, expected):
    assert one(spark, T.normalize_status, value) == expected


def test_full_name(spark):
    df = spark.createDataFrame([(" Inês ", ""), ("", ""), ("a", " b  c "), (None, "x")], "a string, b string")
    got = [r[0] for r in df.select(T.full_name("a", "b")).collect()]
    assert got == ["Inês", "", "a b  c", "x"]


def test_html_escape(spark):
    assert one(spark, T.html_escape, "<&'>\"") == "&lt;&amp;&#039;&gt;&quot;"


@pytest.mark.parametrize("value,ok", [
    ("ana.b+x@mail.example.com", True), ("a@b", True), ("a@-b.com", False),
    ("a b@c.com", False), (" a@b.com\t", True), ("á@b.com", False), ("a@b..com", False),
])
def test_form_email(spark, value, ok):
    assert one(spark, T.form_email_ok, value) is ok


def test_status_severity(spark):
    df = spark.createDataFrame([("ATIVO",), ("PENDENTE",), ("BLOQUEADO",), (" ATIVO",), ("",)], "s string")
    assert [r[0] for r in df.select(T.status_severity("s")).collect()] == ["ok", "warn", "bad", None, None]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fold_matches_unicode_decomposition_on_tables(spark, data_dir, name):
    import os

    from tests import serial_rules as ref
    folder = os.path.join(data_dir, name)
    names = spark.read.parquet(os.path.join(folder, "signup_requests.parquet")).select(
        F.explode(F.array("nome", "sobrenome")).alias("v"))
    reg = spark.read.parquet(os.path.join(folder, "registry_rows.parquet")).select(
        F.explode(F.array("nome_completo", "email", "endereco")).alias("v"))
    rows = names.unionByName(reg).distinct().select("v", T.fold_text("v").alias("f")).collect()
    assert [r["v"] for r in rows if r["f"] != ref.fold(r["v"])] == []
