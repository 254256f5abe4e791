"""Intake triage on a small made-up mailbox."""

from __future__ import annotations

import base64
import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from ficharia.operators import intake as IN

KEYWORDS = [(1, "ficha", "form"), (2, "rg", "photo_id"), (3, "cnh", "photo_id"),
            (4, "identidade", "photo_id"), (5, "passaporte", "photo_id"),
            (6, "comprovante", "proof_of_residence"), (7, "residencia", "proof_of_residence")]
REQUIRED = {"form": "Ficha", "photo_id": "Documento com foto", "proof_of_residence": "Comprovante"}
T0 = dt.datetime(2024, 3, 1, 12, 0)


def part(name_header: str, payload: bytes, ctype: str = "application/pdf") -> str:
    return (f"--B1\r\nContent-Type: {ctype}\r\n{name_header}\r\n"
            "Content-Transfer-Encoding: base64\r\n\r\n"
            + base64.b64encode(payload).decode() + "\r\n")


def message(mid: str | None, parts: list[str], closed: bool = True,
            sender: str = "=?utf-8?b?SW7DqnMgTGltYQ==?= <Ines.Lima@Example.test>") -> bytes:
    # Made-up addresses, names and documents for the test.
    head = f"From: {sender}\r\nTo: desk@example.test\r\nSubject: =?utf-8?q?Envio_de_documentos_=C3=A0_central?=\r\n"
    if mid:
        head += f"Message-ID: <{mid}>\r\n"
    if not parts:
        return (head + "Content-Type: text/plain; charset=utf-8\r\n\r\nOlá, segue.\r\n").encode()
    body = (head + "MIME-Version: 1.0\r\nContent-Type: multipart/mixed; boundary=\"B1\"\r\n\r\n"
            "--B1\r\nContent-Type: text/plain; charset=utf-8\r\n\r\nOlá, segue.\r\n" + "".join(parts))
    return (body + ("--B1--\r\n" if closed else "")).encode()


def mailbox(spark):
    full = [part('Content-Disposition: attachment; filename="RG_frente.jpg"', b"a" * 10, "image/jpeg"),
            part("Content-Disposition: attachment; filename*=utf-8''Comprovante_Resid%C3%AAncia.pdf", b"bb"),
            part('Content-Disposition: attachment; filename="=?utf-8?q?Ficha_assinada.pdf?="', b"ccc")]
    rows = [
        ("a/1.eml", T0, message("m1@x", full)),
        ("a/2.eml", T0 + dt.timedelta(hours=5), message("m1@x", full)),
        ("a/3.eml", T0, message("m2@x", [])),
        ("a/4.eml", T0, message("m3@x", [part('Content-Disposition: attachment; filename="fichario_antigo.xlsx"', b"x"),
                                         part("X-Scan: 1", b"yy", 'image/png; name="RG+CPF.png"')])),
        ("a/5.eml", T0, message("m4@x", full[:1], closed=False)),
        ("a/6.eml", T0, message(None, [])),
        ("a/7.eml", T0, b"From: a@b.test\r\nSubject: sem fim"),
    ]
    mail = spark.createDataFrame(rows, "path string, received_at timestamp, content binary")
    return IN.parse_mail(mail)


def test_malformed(spark):
    got = {r["path"]: r["reason"] for r in IN.malformed_messages(mailbox(spark)).collect()}
    assert got == {"a/5.eml": "unterminated_multipart", "a/6.eml": "no_message_id",
                   "a/7.eml": "no_header_end"}


def test_messages_and_attachments(spark):
    parsed = mailbox(spark)
    req = {r["request_id"]: r for r in IN.read_messages(parsed).collect()}
    assert sorted(req) == ["m1@x", "m2@x", "m3@x"]
    assert req["m1@x"]["path"] == "a/1.eml" and req["m1@x"]["sender"] == "ines.lima@example.test"
    assert req["m1@x"]["subject"] == "Envio de documentos à central"
    assert req["m1@x"]["body"].startswith("Olá") and req["m2@x"]["attachment_count"] == 0
    atts = sorted((r["request_id"], r["attachment_no"], r["filename"], r["media_type"], r["size"])
                  for r in IN.kept_attachments(parsed, IN.read_messages(parsed)).collect())
    assert atts == [("m1@x", 0, "RG_frente.jpg", "image/jpeg", 10),
                    ("m1@x", 1, "Comprovante_Residência.pdf", "application/pdf", 2),
                    ("m1@x", 2, "Ficha assinada.pdf", "application/pdf", 3),
                    ("m3@x", 0, "fichario_antigo.xlsx", "application/pdf", 1),
                    ("m3@x", 1, "RG+CPF.png", "image/png", 2)]


def test_classification_completeness_and_outcomes(spark):
    parsed = mailbox(spark)
    req = IN.read_messages(parsed)
    docs = IN.classify_documents(IN.kept_attachments(parsed, req), KEYWORDS)
    types = {(r["request_id"], r["attachment_no"]): r["doc_type"] for r in docs.collect()}
    assert types == {("m1@x", 0): "photo_id", ("m1@x", 1): "proof_of_residence", ("m1@x", 2): "form",
                     ("m3@x", 0): "other", ("m3@x", 1): "photo_id"}
    checked = IN.check_completeness(req, docs, list(REQUIRED))
    state = {r["request_id"]: (r["doc_types"], r["complete"]) for r in checked.collect()}
    assert state["m1@x"] == (["form", "photo_id", "proof_of_residence"], True)
    assert state["m2@x"] == ([], False) and state["m3@x"] == (["photo_id"], False)
    missing = sorted((r["request_id"], r["doc_type"]) for r in IN.missing_documents(checked, REQUIRED).collect())
    assert missing == [("m3@x", "form"), ("m3@x", "proof_of_residence")]
    receipts = spark.createDataFrame([(" <m1@x> ", T0), ("m1@x", T0 - dt.timedelta(days=1)), ("m3@x", T0),
                                      ("zz", T0)], "request_ref string, confirmed_at timestamp")
    out = {r["request_id"]: (r["outcome"], r["confirmed_at"]) for r in IN.request_outcomes(checked, receipts).collect()}
    assert out == {"m1@x": ("concluded", T0 - dt.timedelta(days=1)), "m2@x": ("pending", None),
                   "m3@x": ("pending", None)}
    view = {r["request_id"]: (r["folder"], r["reply_kind"], r["missing"]) for r in IN.triage_view(checked).collect()}
    assert view["m1@x"] == ("ok", None, []) and view["m2@x"][0:2] == (None, "no_attachments")
    assert view["m2@x"][2] == ["form", "photo_id", "proof_of_residence"]
    forwarded = IN.forward_valid(checked, docs).collect()
    assert [r["files"] for r in forwarded] == [["Comprovante_Residência.pdf", "Ficha assinada.pdf", "RG_frente.jpg"]]


def test_odd_messages_are_recorded_and_stop_nothing():
    # Made-up messages for the test.
    from ficharia.operators.intake import parse_message
    head = b"From: a@x.test\r\nMessage-ID: <m@x>\r\nMIME-Version: 1.0\r\n"
    cut = parse_message(head + b'Content-Type: multipart/mixed; boundary="b"\r\n\r\npreamble')
    assert cut["malformed"] == "unterminated_multipart"
    unknown = parse_message(head + b'Content-Type: text/plain; charset="x-none"\r\n\r\nol\xc3\xa1')
    assert (unknown["malformed"], unknown["body"]) == (None, "olá")
    inner = b'Subject: fw\r\nContent-Type: multipart/mixed; boundary="cut"\r\n\r\nno end\r\n'
    attached = parse_message(head + b'Content-Type: multipart/mixed; boundary="b"\r\n\r\n--b\r\nContent-Type: text/plain\r\n\r\nhi\r\n'
                             b'--b\r\nContent-Type: message/rfc822\r\nContent-Disposition: attachment; filename="old.eml"\r\n\r\n'
                             + inner + b"--b--\r\n")
    assert attached["malformed"] is None
    assert [a["filename"] for a in attached["attachments"]] == ["old.eml"]


def test_plain_headers_read_as_the_standard_policy_reads_them():
    # Made-up messages for the test.
    from email.policy import default
    policy = IN.mail_policy()
    heads = ['text/plain; name=a.txt', 'image/png; name="a b.png"', 'image/png; name="=?utf-8?q?=C3=A1?="', 'x; name="1"; name="2"', "text"]
    senders = ["a@x.test", "Ana Lima <A.b@x.test>", "=?utf-8?q?In=C3=AAs?= <i@x.test>", '"L, A" <a@x.test>, b@x.test', "<a..b@x.test>", "nobody"]
    for head in heads:
        for sender in senders:
            raw = f"From: {sender}\r\nMessage-ID: <m@x>\r\nContent-Type: {head}\r\n\r\nhi\r\n".encode()
            assert IN.parse_message(raw, policy) == IN.parse_message(raw, default)


def test_stored_mail_is_spread_over_tasks_and_held_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(IN, "TASK_MESSAGES", 10)
    raw = message("m1@x", [part('Content-Disposition: attachment; filename="a.pdf"', b"abc")])
    mail = spark.range(400).selectExpr("cast(id AS string) AS path", "timestamp'2024-01-01' AS received_at").withColumn("content", F.lit(raw))
    parsed = IN.parse_mail(mail.coalesce(1))
    assert parsed.rdd.getNumPartitions() == 40
    assert parsed.where("attachment_count = 1 AND contents[0] = X'616263'").count() == 400
    assert "content" not in parsed.select("attachments").schema.simpleString()
    batch = pa.RecordBatch.from_pylist([{"path": "a", "received_at": T0, "content": raw}] * 300)
    assert max(b.num_rows for b in IN._parse_batches([batch])) <= IN.HELD_MESSAGES
