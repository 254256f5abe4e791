"""Round trips for DOCX, MIME, exports and snapshots."""

from __future__ import annotations

import glob
import io
import json
import os
import zipfile
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F
from ficharia.operators import registry as R
from ficharia.session import run_dir
from ficharia.sinks import exports

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def registry(spark, small):
    return R.registry_schema_select(spark.read.parquet(os.path.join(small, "registry_rows.parquet")))


def docx_paragraphs(data: bytes):
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        root = ElementTree.fromstring(z.read("word/document.xml"))
    out = []
    for p in root.iter(W + "p"):
        style = p.find(f"{W}pPr/{W}pStyle")
        text = "".join(t.text or "" for t in p.iter(W + "t"))
        out.append((style.get(W + "val") if style is not None else None, text))
    return out


def test_json_export_reads_back(spark, small):
    reg = registry(spark, small)
    path, records = exports.export_json(reg, run_dir(spark, "test_export"), chunk_rows=100)
    parts = sorted(glob.glob(path.replace("file:", "") + "/part=*/*.txt"))
    assert parts
    rows = [obj for p in parts for obj in json.load(open(p, encoding="utf-8"))]
    want = sorted(reg.collect(), key=lambda r: r["pos"])
    assert len(rows) == len(want)
    for obj, r in zip(rows, want):
        assert list(obj) == ["id", *R.REGISTRY_FIELDS]
        assert obj == {"id": r["id"], **{c: r[c] for c in R.REGISTRY_FIELDS}}
    first = min(records.collect(), key=lambda r: r["row_index"])
    assert json.loads(first["record"]) == rows[0]


def test_export_parts_keep_to_their_size(spark, small):
    # The registry's rows, some with long notes made up for the test.
    reg = registry(spark, small).withColumn("observacao", F.expr("repeat('é', IF(pos % 7 = 0, 900, 5))"))
    path, _ = exports.export_json(reg, run_dir(spark, "test_export"), chunk_rows=60, part_bytes=8000)
    parts = sorted(glob.glob(path.replace("file:", "") + "/part=*/*.txt"))
    assert max(map(os.path.getsize, parts)) <= 8000
    ids = [obj["id"] for p in parts for obj in json.load(open(p, encoding="utf-8"))]
    assert ids == [r["id"] for r in sorted(reg.select("pos", "id").collect())]


def test_csv_line_quoting(spark):
    df = spark.createDataFrame([(1, 5, 'a;b', 'say "hi"', "", "x\ny", "e", "t", "n", "S", "r,1", "ok")],
                               "pos long, id long, nome string, sobrenome string, nome_completo string, "
                               "cpf string, email string, telefone string, nascimento string, "
                               "status string, endereco string, observacao string")
    line = exports.csv_lines(df).first()["line"]
    assert line == '5;"a;b";"say ""hi""";;"x\ny";e;t;n;S;"r,1";ok'


def test_csv_export_parses_back(spark, small):
    import csv
    reg = registry(spark, small)
    path, lines = exports.export_csv(reg, run_dir(spark, "test_export_csv"), chunk_rows=64)
    parts = sorted(glob.glob(path.replace("file:", "") + "/part=*/*.txt"))
    records = []
    for p in parts:
        with open(p, encoding="utf-8", newline="") as fh:
            rows = list(csv.reader(fh, delimiter=";"))
        assert rows[0] == ["id", *R.REGISTRY_FIELDS]
        records += rows[1:]
    want = sorted(reg.collect(), key=lambda r: r["pos"])
    assert [[str(r["id"]), *[r[c] for c in R.REGISTRY_FIELDS]] for r in want] == records
