"""Stream jobs equal direct application, also across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from ficharia.session import run_dir
from ficharia.streaming import intake as SI
from tests.test_intake import KEYWORDS, REQUIRED, message, part

T0 = dt.datetime(2024, 1, 1)
FIELDS = ["nome", "sobrenome", "cpf", "email", "telefone", "nascimento", "status", "endereco", "observacao"]


def change(seq, batch, op, cid, nome="", cpf="", email=""):
    # Made-up people for the test.
    return {"change_seq": seq, "batch_no": batch, "changed_at": T0, "op": op, "id": cid,
            "nome": nome, "sobrenome": "Teste" if nome else "", "cpf": cpf, "email": email,
            "telefone": "", "nascimento": "", "status": "", "endereco": "", "observacao": ""}


BATCHES = [
    [change(1, 0, "insert", None, "Ana", "11111111111", "ana@x.co"),
     change(2, 0, "insert", None, "Bia", "22222222222", "bia@x.co"),
     change(2, 0, "insert", None, "Bia", "22222222222", "bia@x.co")],
    [change(3, 1, "edit", 1, "Ana Maria", "11111111111", "ana@x.co"),
     change(4, 1, "delete", 2),
     change(5, 1, "insert", None, "Caio", "11111111111", "caio@x.co")],
    [change(6, 2, "clear", None),
     change(7, 2, "insert", None, "Davi", "33333333333", "davi@x.co"),
     change(8, 2, "upsert", 9)],
]


def write_batch(folder, i, rows):
    path = os.path.join(folder, f"batch_no={i}")
    os.makedirs(path, exist_ok=True)
    schema = pa.schema([("change_seq", pa.int64()), ("batch_no", pa.int32()),
                        ("changed_at", pa.timestamp("us", tz="UTC")), ("op", pa.string()),
                        ("id", pa.int64())] + [(f, pa.string()) for f in FIELDS])
    file = os.path.join(path, "part-0.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), file)
    os.utime(file, (1_000_000 + i, 1_000_000 + i))


def test_intake_stream_handles_each_request_once(spark):
    root = run_dir(spark, "test_intake_stream").replace("file:", "")
    feed = os.path.join(root, "feed")
    full = [part('Content-Disposition: attachment; filename="RG.jpg"', b"a"),
            part('Content-Disposition: attachment; filename="comprovante.pdf"', b"b"),
            part('Content-Disposition: attachment; filename="ficha.pdf"', b"c")]
    days = [[("d1/1.eml", T0, message("m1@x", full)), ("d1/2.eml", T0, message("m2@x", []))],
            [("d2/1.eml", T0 + dt.timedelta(days=1), message("m1@x", full)),
             ("d2/3.eml", T0 + dt.timedelta(days=1), message("m3@x", full[:1]))]]
    for i, rows in enumerate(days):
        path = os.path.join(feed, f"day={i}")
        os.makedirs(path, exist_ok=True)
        table = pa.Table.from_pylist([{"path": p, "received_at": t, "content": c} for p, t, c in rows],
                                     schema=pa.schema([("path", pa.string()),
                                                       ("received_at", pa.timestamp("us", tz="UTC")),
                                                       ("content", pa.binary())]))
        pq.write_table(table, os.path.join(path, "part-0.parquet"))
        os.utime(os.path.join(path, "part-0.parquet"), (1_000_000 + i, 1_000_000 + i))
    schema = spark.read.parquet(feed).drop("day").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed + "/*")
    templates = {k: {"subject": k, "body": "Faltam: {missing}", "sender": "desk@example.test"}
                 for k in ("no_attachments", "missing_documents")}
    SI.run_intake_stream(spark, stream, root, KEYWORDS, REQUIRED, templates)
    got = {r["request_id"]: (r["folder"], r["reply_kind"], r["outcome"])
           for r in SI.triage_results(spark, root).collect()}
    assert got == {"m1@x": ("ok", None, "forwarded"), "m2@x": (None, "no_attachments", "pending"),
                   "m3@x": ("pending", "missing_documents", "pending")}
    outbox = spark.read.parquet(os.path.join(root, "outbox")).select("request_id").collect()
    assert sorted(r[0] for r in outbox) == ["m2@x", "m3@x"]
    assert spark.read.parquet(os.path.join(root, "results")).filter(F.col("request_id") == "m1@x").count() == 1
