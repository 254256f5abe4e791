"""Document intake: read request e-mails, classify attachments, route and answer.

Each stored e-mail is parsed once, in an Arrow-batched ``mapInArrow`` step
with the standard ``email`` parser (the only Python step). Everything after
it - choosing the kept copy of a redelivered message, classifying file names,
checking completeness, routing, replies, outcomes - is DataFrame work.
Attachment bytes stay out of the grouped steps and are joined back by
``(request_id, attachment_no)`` only where files are written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ficharia.functions import text as TX
from ficharia.operators.registry import first_per_key

ATTACHMENT = T.StructType([
    T.StructField("attachment_no", T.IntegerType()),
    T.StructField("filename", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("size", T.LongType()),
])
PARSED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("malformed", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attachment_count", T.IntegerType()),
    T.StructField("attachments", T.ArrayType(ATTACHMENT)),
    # The bytes of each attachment, apart so that only steps that write files read them.
    T.StructField("contents", T.ArrayType(T.BinaryType())),
])
#: Stored e-mails that one task parses, about, and those whose parsed copies it holds at a time.
TASK_MESSAGES = 5000
HELD_MESSAGES = 128

_HEADER_END = re.compile(rb"\r?\n\r?\n")
# Header values that are their own decoded text, and senders whose address stands alone or in brackets after plain words.
_PLAIN_PARAMETERS = re.compile(r"[A-Za-z]+(?:/[A-Za-z0-9.+-]+)?(?:; [A-Za-z]+=(?:\"[A-Za-z0-9_.+-]+\"|[A-Za-z0-9_.+-]+))*")
_PLAIN_SENDER = re.compile(r"(?:[A-Za-z0-9=?+/_-]+ )*<[A-Za-z0-9_+-]+(?:\.[A-Za-z0-9_+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*>")
_PLAIN_ID = re.compile(r"<[A-Za-z0-9_+-]+(?:\.[A-Za-z0-9_+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*>")
_PLAIN = {"content-type": _PLAIN_PARAMETERS, "content-disposition": _PLAIN_PARAMETERS, "content-transfer-encoding": re.compile("[A-Za-z0-9-]+"),
          "from": _PLAIN_SENDER, "message-id": _PLAIN_ID}


def mail_policy():
    """The standard e-mail policy, except that a header is parsed once, not on each access, and plain values not at all."""
    from functools import lru_cache
    from email.headerregistry import HeaderRegistry
    from email.policy import EmailPolicy

    parsed = lru_cache(maxsize=1024)(HeaderRegistry())

    def header(name: str, value: str) -> str:
        plain = _PLAIN.get(name.lower())
        return value if plain and plain.fullmatch(value) else parsed(name, value)

    return EmailPolicy(header_factory=header)


def _decode_words(value: str | None) -> str | None:
    """Decode RFC 2047 encoded-words left in a header parameter."""
    if value is None or "=?" not in value:
        return value
    from email.header import decode_header, make_header
    try:
        return str(make_header(decode_header(value)))
    except Exception:
        return value


def _parts(msg) -> Iterator:
    """The message and its MIME parts; an attached e-mail is one part, not looked into."""
    yield msg
    if msg.get_content_maintype() == "multipart" and msg.is_multipart():
        for part in msg.get_payload():
            yield from _parts(part)


def parse_message(raw: bytes, policy=None) -> dict:
    """Split one stored e-mail into request fields and attachments; ``policy`` is a shared ``mail_policy()``.

    ``malformed`` names the first structural fault: ``no_header_end``,
    ``no_message_id`` or ``unterminated_multipart``.
    """
    from email.parser import BytesParser
    from email.utils import parseaddr

    out = {"malformed": None, "request_id": None, "sender": None, "subject": None,
           "body": None, "attachments": []}
    if not _HEADER_END.search(raw) and not raw.startswith((b"\r\n", b"\n")):
        out["malformed"] = "no_header_end"
        return out
    msg = BytesParser(policy=policy or mail_policy()).parsebytes(raw)
    mid = msg.get("Message-ID")
    mid = str(mid).strip() if mid is not None else ""
    if mid.startswith("<") and mid.endswith(">"):
        mid = mid[1:-1].strip()
    if not mid:
        out["malformed"] = "no_message_id"
        return out
    parts = list(_parts(msg))
    for part in parts:
        if part.get_content_maintype() == "multipart":
            boundary = part.get_boundary()
            closing = re.compile(rb"(?m)^--" + re.escape(boundary.encode("utf-8", "replace"))
                                 + rb"--[ \t]*\r?$") if boundary else None
            if closing is None or not closing.search(raw):
                out["malformed"] = "unterminated_multipart"
                return out
    out["request_id"] = mid
    try:
        sender = msg["From"]
        addrs = getattr(sender, "addresses", ()) if sender is not None else ()
        addr = addrs[0].addr_spec if addrs else parseaddr(str(sender or ""))[1]
    except Exception:
        addr = parseaddr(str(msg.get("From", "")))[1]
    out["sender"] = (addr or "").lower()
    out["subject"] = str(msg.get("Subject", "") or "")
    n = 0
    for part in parts:
        if part.get_content_maintype() == "multipart":
            continue
        name = part.get_param("filename", header="content-disposition")
        if name is None:
            name = part.get_param("name", header="content-type")
        if name is not None:
            from email.utils import collapse_rfc2231_value
            filename = _decode_words(collapse_rfc2231_value(name))
            payload = (part.get_payload(0).as_bytes() if part.is_multipart()
                       else part.get_payload(decode=True) or b"")
            out["attachments"].append({
                "attachment_no": n, "filename": filename,
                "media_type": part.get_content_type().lower(),
                "size": len(payload), "content": payload})
            n += 1
        elif out["body"] is None and part.get_content_type() == "text/plain":
            try:
                out["body"] = part.get_content()
            except Exception:
                payload = part.get_payload(decode=True) or b""
                try:
                    out["body"] = payload.decode(part.get_content_charset() or "utf-8", "replace")
                except LookupError:  # a charset that Python does not know
                    out["body"] = payload.decode("utf-8", "replace")
    if out["body"] is None:
        out["body"] = ""
    return out


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema
    schema, policy = to_arrow_schema(PARSED), mail_policy()
    for received in batches:
        for start in range(0, received.num_rows, HELD_MESSAGES):
            batch = received.slice(start, HELD_MESSAGES)
            parsed = [parse_message(content.as_py() or b"", policy) for content in batch.column("content")]
            for p in parsed:
                p["attachment_count"] = len(p["attachments"])
                p["contents"] = [a.pop("content") for a in p["attachments"]]
            cols = {name: batch.column(name) if name in ("path", "received_at") else [p[name] for p in parsed] for name in schema.names}
            yield pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                                              for c, f in zip(cols.values(), schema)], schema=schema)


def parse_mail(mail: DataFrame) -> DataFrame:
    """Parse every stored e-mail ``(path, received_at, content)`` once.

    Parsing is CPU-bound Python and stored mail is compressed well, so a split
    of a file may hold very many messages: they are spread by path over all
    cores, and over more tasks the more there are.
    """
    tasks = max(mail.sparkSession.sparkContext.defaultParallelism, -(-mail.count() // TASK_MESSAGES))
    return mail.select("path", F.col("received_at").cast("timestamp"), "content").repartition(tasks, "path") \
               .mapInArrow(_parse_batches, PARSED)


def malformed_messages(parsed: DataFrame) -> DataFrame:
    """Parsed e-mails that are not complete messages, with the reason."""
    return parsed.filter(F.col("malformed").isNotNull()).select(
        "path", "received_at", F.col("malformed").alias("reason"))


def read_messages(parsed: DataFrame) -> DataFrame:
    """One request per distinct Message-ID: the earliest copy (ties: smallest path)."""
    ok = parsed.filter(F.col("malformed").isNull()).select(
        "request_id", "received_at", "path", "sender", "subject", "body",
        "attachment_count")
    return first_per_key(ok, "request_id", ["received_at", "path"],
                         ["sender", "subject", "body", "attachment_count"])


def kept_attachments(parsed: DataFrame, requests: DataFrame, with_content: bool = False) -> DataFrame:
    """Attachments of each request's kept copy, one row each."""
    kept = parsed.join(requests.select("request_id", "path"), ["request_id", "path"], "left_semi")
    if not with_content:
        return kept.select("request_id", F.explode("attachments").alias("a")).select("request_id", "a.*")
    return kept.select("request_id", F.explode(F.arrays_zip("attachments", "contents")).alias("f")).select(
        "request_id", "f.attachments.*", F.col("f.contents").alias("content"))


def file_name_words(filename: Column) -> Column:
    """Words of a folded file name, split at every character outside a-z."""
    return F.filter(F.split(TX.fold_text(filename), "[^a-z]+"), lambda w: w != "")


def classify(filename: Column, keywords: list[tuple[int, str, str]]) -> Column:
    """Document type of the lowest-priority keyword among the name's words, else 'other'."""
    words = file_name_words(filename)
    expr = None
    for _, keyword, doc_type in sorted(keywords):
        cond = F.array_contains(words, keyword)
        expr = F.when(cond, F.lit(doc_type)) if expr is None else expr.when(cond, F.lit(doc_type))
    return F.lit("other") if expr is None else expr.otherwise(F.lit("other"))


def classify_documents(attachments: DataFrame, keywords: list[tuple[int, str, str]]) -> DataFrame:
    """Attachments with the document type of their file name."""
    return attachments.withColumn("doc_type", classify(F.col("filename"), keywords))


def check_completeness(requests: DataFrame, docs: DataFrame, required: list[str]) -> DataFrame:
    """Per request: attachment count, distinct document types found, and completeness.

    The grouped set holds at most one entry per document type, so it stays
    small however many files a request has.
    """
    types = (docs.filter(F.col("doc_type") != "other").groupBy("request_id")
                 .agg(F.array_sort(F.collect_set("doc_type")).alias("doc_types")))
    out = requests.join(types, "request_id", "left").withColumn(
        "doc_types", F.coalesce("doc_types", F.array().cast("array<string>")))
    req = F.array(*[F.lit(r) for r in sorted(required)]) if required else F.array().cast("array<string>")
    return out.withColumn("missing", F.array_sort(F.array_except(req, F.col("doc_types")))) \
              .withColumn("complete", F.size("missing") == 0)


def missing_documents(checked: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """One row per required type a request with attachments lacks."""
    desc = F.create_map(*[x for k, v in sorted(descriptions.items()) for x in (F.lit(k), F.lit(v))])
    return (checked.filter(F.col("attachment_count") > 0)
                   .select("request_id", F.explode("missing").alias("doc_type"))
                   .withColumn("description", F.try_element_at(desc, F.col("doc_type"))))


def route_documents(docs: DataFrame, checked: DataFrame) -> DataFrame:
    """Every attachment of a request with attachments, with its folder: ok or pending."""
    state = checked.select("request_id", F.when(F.col("complete"), F.lit("ok"))
                           .otherwise(F.lit("pending")).alias("folder"))
    return docs.join(state, "request_id")


def customer_replies(checked: DataFrame, descriptions: dict[str, str],
                     templates: dict[str, dict]) -> DataFrame:
    """Replies to incomplete requests: ask for documents, or list what is missing."""
    desc = F.create_map(*[x for k, v in sorted(descriptions.items()) for x in (F.lit(k), F.lit(v))])
    missing_text = F.array_join(F.transform("missing", lambda t: F.try_element_at(desc, t)), "; ")
    kind = F.when(F.col("attachment_count") == 0, F.lit("no_attachments")) \
            .otherwise(F.lit("missing_documents"))
    pending = checked.filter(~F.col("complete")).withColumn("reply_kind", kind)

    def pick(field: str) -> Column:
        return (F.when(F.col("reply_kind") == "no_attachments",
                       F.lit(templates["no_attachments"][field]))
                 .otherwise(F.lit(templates["missing_documents"][field])))
    return pending.select(
        "request_id", F.col("sender").alias("recipient"), "reply_kind",
        pick("subject").alias("subject"),
        F.replace(pick("body"), F.lit("{missing}"), missing_text).alias("body"),
        pick("sender").alias("reply_sender"))


def forward_valid(checked: DataFrame, docs: DataFrame) -> DataFrame:
    """Complete requests with a manifest of all their file names."""
    complete = checked.filter(F.col("complete")).select("request_id", "sender", "received_at")
    files = docs.join(complete.select("request_id"), "request_id", "left_semi") \
                .groupBy("request_id").agg(F.array_sort(F.collect_list("filename")).alias("files"))
    return complete.join(files, "request_id", "left").select(
        "request_id", "sender", "received_at",
        F.coalesce("files", F.array().cast("array<string>")).alias("files"),
        F.size(F.coalesce("files", F.array())).cast("int").alias("file_count"))


def receipt_ref(ref: Column) -> Column:
    """A receipt's reference without surrounding white space and one pair of <>."""
    r = TX.js_trim(ref)
    bracketed = r.startswith("<") & r.endswith(">") & (F.length(r) >= 2)
    return F.when(bracketed, r.substr(F.lit(2), F.length(r) - 2)).otherwise(r)


def request_outcomes(checked: DataFrame, receipts: DataFrame) -> DataFrame:
    """pending, forwarded, or concluded with the earliest matching confirmation."""
    conf = (receipts.select(receipt_ref(F.col("request_ref")).alias("request_id"), "confirmed_at")
                    .groupBy("request_id").agg(F.min("confirmed_at").alias("confirmed_at")))
    out = checked.join(conf, "request_id", "left")
    outcome = (F.when(~F.col("complete"), F.lit("pending"))
                .when(F.col("confirmed_at").isNotNull(), F.lit("concluded"))
                .otherwise(F.lit("forwarded")))
    return out.select("request_id", outcome.alias("outcome"),
                      F.when(outcome == "concluded", F.col("confirmed_at")).alias("confirmed_at"))


def receipt_mismatches(checked: DataFrame, receipts: DataFrame) -> DataFrame:
    """Confirmations for requests that never came or were never forwarded, one row per reference.

    The desks are few; their names are gathered as a set per reference.
    """
    per_ref = receipts.groupBy(receipt_ref(F.col("request_ref")).alias("request_ref")).agg(
        F.min("confirmed_at").alias("first_confirmed_at"), F.max("confirmed_at").alias("last_confirmed_at"),
        F.array_sort(F.collect_set(F.lower("confirmed_by"))).alias("desks"))
    known = checked.select(F.col("request_id").alias("request_ref"), "complete")
    return per_ref.join(known, "request_ref", "left").filter(~F.coalesce("complete", F.lit(False))).select(
        "request_ref", F.when(F.col("complete").isNull(), "unknown_request").otherwise("not_complete").alias("problem"),
        "first_confirmed_at", "last_confirmed_at", "desks")


def onboarding_progress(customers: DataFrame, checked: DataFrame, outcomes: DataFrame, required: list[str]) -> DataFrame:
    """Per customer (``id``, ``cpf``, ``email``): the requests from their address, the furthest outcome and what is missing.

    Requests are summed up per sender first, so an address that sends a large
    share of the mail is one row when customers are joined to it.
    """
    stages = F.array(*[F.lit(x) for x in ("pending", "forwarded", "concluded")])
    latest = F.max(F.struct("received_at", "request_id", "missing"))["missing"]
    per_sender = checked.join(outcomes.select("request_id", "outcome"), "request_id").groupBy("sender").agg(
        F.count(F.lit(1)).alias("requests"), F.max(F.array_position(stages, F.col("outcome"))).alias("_stage"), latest.alias("_missing"))
    every = F.array(*[F.lit(r) for r in sorted(required)]).cast("array<string>")
    keyed = customers.select("id", "cpf", "email", F.lower("email").alias("sender"))
    return keyed.join(per_sender, "sender", "left").select(
        "id", "cpf", "email", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.try_element_at(stages, F.col("_stage").cast("int")), F.lit("no_request")).alias("stage"),
        F.when(F.col("_stage") > 1, F.array().cast("array<string>")).otherwise(F.coalesce("_missing", every)).alias("missing"))


def triage_view(checked: DataFrame) -> DataFrame:
    """The per-request triage summary without receipts (outcome pending or forwarded)."""
    return checked.select(
        "request_id", "sender", "received_at", "attachment_count", "doc_types", "missing",
        F.when(F.col("attachment_count") == 0, F.lit(None).cast("string"))
         .when(F.col("complete"), F.lit("ok")).otherwise(F.lit("pending")).alias("folder"),
        F.when(F.col("complete"), F.lit(None).cast("string"))
         .when(F.col("attachment_count") == 0, F.lit("no_attachments"))
         .otherwise(F.lit("missing_documents")).alias("reply_kind"),
        F.when(F.col("complete"), F.lit("forwarded")).otherwise(F.lit("pending")).alias("outcome"))
