"""Document-intake jobs over the stored mailbox table.

Every job parses the mailbox once, stores the parsed messages in the
run folder and derives every output from that stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.functions import text as TX
from ficharia.operators import intake as IN
from ficharia.operators import mailmerge as M
from ficharia.plans.registry_jobs import _registry, load_into_empty_registry
from ficharia.session import read_table, run_dir
from ficharia.sinks.handover import hand_over

REPLY_KINDS = ["no_attachments", "missing_documents"]


def keywords(spark: SparkSession, base: str) -> list[tuple[int, str, str]]:
    """The small, fixed keyword table as (priority, keyword, doc_type)."""
    rows = read_table(spark, base, "doc_keywords").collect()
    return [(int(r["priority"]), r["keyword"], r["doc_type"]) for r in rows]


def required(spark: SparkSession, base: str) -> dict[str, str]:
    """The small, fixed required-documents table as doc_type -> description."""
    return {r["doc_type"]: r["description"] for r in read_table(spark, base, "required_docs").collect()}


def reply_templates(spark: SparkSession, base: str) -> dict[str, dict]:
    """The reply wordings of the small, fixed letter_templates table by kind."""
    rows = read_table(spark, base, "letter_templates").filter(
        F.col("template_key").isin(REPLY_KINDS)).collect()
    return {r["template_key"]: r.asDict() for r in rows}


class Mailbox:
    """The parsed mailbox of one run and the frames derived from it."""

    def __init__(self, spark: SparkSession, base: str, out: str | None = None):
        self.spark, self.base = spark, base
        # The e-mail parse is the one Python step; store its result once so
        # every derived frame reads it instead of parsing again.
        out = out or run_dir(spark, "mailbox")
        IN.parse_mail(read_table(spark, base, "mail_drops")).write.mode("overwrite").parquet(f"{out}/parsed")
        self.parsed = spark.read.parquet(f"{out}/parsed")
        self.requests = IN.read_messages(self.parsed)
        self.required = required(spark, base)
        self.attachments = IN.kept_attachments(self.parsed, self.requests)
        self.docs = IN.classify_documents(self.attachments, keywords(spark, base))
        self.checked = IN.check_completeness(self.requests, self.docs, list(self.required))


def messages(spark: SparkSession, base: str) -> DataFrame:
    """One request per distinct Message-ID, from its earliest stored copy; malformed messages go to the quarantine."""
    out = run_dir(spark, "read_messages")
    box = Mailbox(spark, base, out)
    IN.malformed_messages(box.parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return box.requests.select("request_id", "path", "received_at", "sender", "subject", "body",
                               "attachment_count")


def malformed(spark: SparkSession, base: str) -> DataFrame:
    """Stored e-mails that are not complete messages, quarantined with the reason."""
    out = run_dir(spark, "malformed_messages")
    bad = IN.malformed_messages(IN.parse_mail(read_table(spark, base, "mail_drops")))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def attachments(spark: SparkSession, base: str) -> DataFrame:
    """Every attachment of every request with decoded name, media type and size."""
    return Mailbox(spark, base).attachments


def without_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Requests that arrived with nothing attached."""
    box = Mailbox(spark, base)
    return box.requests.filter(F.col("attachment_count") == 0).select(
        "request_id", "sender", "received_at")


def land(box: Mailbox, out: str) -> DataFrame:
    """Write every kept attachment's bytes once per (request_id, attachment_no)."""
    files = IN.kept_attachments(box.parsed, box.requests, with_content=True).select(
        "request_id", "attachment_no", "filename", "content", F.sha2("content", 256).alias("sha256"))
    files.write.mode("overwrite").parquet(f"{out}/downloads")
    return box.spark.read.parquet(f"{out}/downloads")


def landed_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Every attachment's decoded bytes and digest, written to the downloads area."""
    out = run_dir(spark, "land_attachments")
    return land(Mailbox(spark, base, out), out)


def classified(spark: SparkSession, base: str) -> DataFrame:
    """Each attachment's document type from the words of its folded file name."""
    return Mailbox(spark, base).docs.select("request_id", "attachment_no", "filename", "doc_type")


def completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per request: attachment count, document types found, and completeness."""
    return Mailbox(spark, base).checked.select("request_id", "attachment_count", "doc_types", "complete")


def missing(spark: SparkSession, base: str) -> DataFrame:
    """Per request with attachments, the required document types it lacks."""
    box = Mailbox(spark, base)
    return IN.missing_documents(box.checked, box.required)


def route(box: Mailbox, out: str) -> DataFrame:
    """File each request's attachments under ok/ or pending/ (bytes joined back here)."""
    routed = IN.route_documents(box.docs, box.checked)
    content = IN.kept_attachments(box.parsed, box.requests, with_content=True).select(
        "request_id", "attachment_no", "content")
    routed.join(content, ["request_id", "attachment_no"]).write.mode("overwrite") \
          .partitionBy("folder").parquet(f"{out}/routed")
    return routed.select("request_id", "attachment_no", "filename", "doc_type", "folder")


def routed(spark: SparkSession, base: str) -> DataFrame:
    """Each attachment filed under ok or pending by its request's completeness."""
    out = run_dir(spark, "route_documents")
    return route(Mailbox(spark, base, out), out)


def replies(spark: SparkSession, base: str) -> DataFrame:
    """Drafted replies to incomplete requests: ask for documents or list what is missing."""
    box = Mailbox(spark, base)
    return IN.customer_replies(box.checked, box.required, reply_templates(spark, base)).drop("reply_sender")


def forwards(spark: SparkSession, base: str) -> DataFrame:
    """Complete requests with a manifest of their files, handed to the next desk."""
    out = run_dir(spark, "forward_valid")
    box = Mailbox(spark, base, out)
    manifest = IN.forward_valid(box.checked, box.docs)
    manifest.write.mode("overwrite").parquet(f"{out}/forwarded_manifest")
    hand_over(complete_files(box), out)
    return spark.read.parquet(f"{out}/forwarded_manifest")


def complete_files(box: Mailbox) -> DataFrame:
    """Every attachment, with its bytes, of the requests that are complete."""
    content = IN.kept_attachments(box.parsed, box.requests, with_content=True).select("request_id", "attachment_no", "content")
    return box.docs.join(box.checked.filter("complete").select("request_id"), "request_id").join(content, ["request_id", "attachment_no"])


def forwarded_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The files of every complete request, handed to the next desk's folder and read back from there.

    ``root`` is the folder that runs share; a run adds only files that are not there yet.
    """
    return hand_over(complete_files(Mailbox(spark, base)), root or run_dir(spark, "forwarded_files"))


def outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each request's final state: pending, forwarded or concluded by a confirmation."""
    box = Mailbox(spark, base)
    return IN.request_outcomes(box.checked, read_table(spark, base, "forward_receipts"))


def receipt_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """The next desk's confirmations that cannot be right, with the desks that sent them."""
    return IN.receipt_mismatches(Mailbox(spark, base).checked, read_table(spark, base, "forward_receipts"))


def onboarding_progress(spark: SparkSession, base: str) -> DataFrame:
    """How far the document request of every newly registered customer has come, and what is still missing."""
    box = Mailbox(spark, base)
    customers, _ = load_into_empty_registry(spark, base)
    outcome = IN.request_outcomes(box.checked, read_table(spark, base, "forward_receipts"))
    return IN.onboarding_progress(customers, box.checked, outcome, list(box.required))


def reply_messages(box: Mailbox, templates: dict[str, dict]) -> DataFrame:
    """Drafted replies as outbox messages, with unusable recipients reported."""
    drafted = IN.customer_replies(box.checked, box.required, templates)
    msgs = drafted.withColumnRenamed("reply_sender", "sender")
    return M.compose_messages(msgs, with_attachment=False).select(
        "request_id", "sender", "recipient", "subject", "body", "mime", "error")


def reply_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Write the reply outbox and its dead letters; return the outbox."""
    out = run_dir(spark, "reply_outbox")
    box = Mailbox(spark, base, out)
    msgs = reply_messages(box, reply_templates(spark, base))
    msgs.write.mode("overwrite").parquet(f"{out}/outbox")
    stored = spark.read.parquet(f"{out}/outbox")
    stored.filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{out}/dead_letter")
    return stored


def intake_triage(spark: SparkSession, base: str) -> DataFrame:
    """Read, land, classify, check, route, reply to, forward and close every request."""
    out = run_dir(spark, "intake_triage")
    box = Mailbox(spark, base, out)
    IN.malformed_messages(box.parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    land(box, out)
    route(box, out)
    reply_messages(box, reply_templates(spark, base)).write.mode("overwrite").parquet(f"{out}/outbox")
    IN.forward_valid(box.checked, box.docs).write.mode("overwrite").parquet(f"{out}/forwarded_manifest")
    closed = IN.request_outcomes(box.checked, read_table(spark, base, "forward_receipts"))
    closed.write.mode("overwrite").parquet(f"{out}/outcomes")
    view = IN.triage_view(box.checked).drop("outcome").join(
        spark.read.parquet(f"{out}/outcomes").select("request_id", "outcome"), "request_id")
    view.write.mode("overwrite").parquet(f"{out}/triage")
    return spark.read.parquet(f"{out}/triage")


def type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Classified attachments per UTC month and document type."""
    box = Mailbox(spark, base)
    docs = box.docs.join(box.requests.select("request_id", "received_at"), "request_id")
    month = F.date_format(TX.utc_wall_clock("received_at"), "yyyy-MM")
    return docs.groupBy(month.alias("month"), "doc_type") \
               .agg(F.count(F.lit(1)).alias("attachments"))


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: requests received, complete, incomplete, without attachments, malformed."""
    box = Mailbox(spark, base)
    day = F.to_date(TX.utc_wall_clock("received_at"))
    req = box.checked.select(
        day.alias("day"), F.lit(1).alias("requests"),
        F.col("complete").cast("int").alias("complete"),
        ((F.col("attachment_count") > 0) & ~F.col("complete")).cast("int").alias("incomplete"),
        (F.col("attachment_count") == 0).cast("int").alias("no_attachments"),
        F.lit(0).alias("malformed"))
    every = box.parsed.select(
        day.alias("day"), F.lit(0).alias("requests"), F.lit(0).alias("complete"),
        F.lit(0).alias("incomplete"), F.lit(0).alias("no_attachments"),
        F.col("malformed").isNotNull().cast("int").alias("malformed"))
    return req.unionByName(every).groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c)
          for c in ["requests", "complete", "incomplete", "no_attachments", "malformed"]])


def customer_status(spark: SparkSession, base: str) -> DataFrame:
    """Registry customers with the intake requests sent from their address."""
    box = Mailbox(spark, base)
    per_sender = box.checked.groupBy("sender").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("complete").cast("int")).cast("bigint").alias("complete_requests"),
        F.max("received_at").alias("last_received_at"))
    reg = _registry(spark, base)
    keyed = reg.select("pos", "id", "email", F.lower(TX.js_trim("email")).alias("sender"))
    out = keyed.join(per_sender, "sender", "left")
    return out.select("pos", "id", "email",
                      F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                      F.coalesce("complete_requests", F.lit(0)).cast("bigint").alias("complete_requests"),
                      "last_received_at")


def sender_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per sender address: pending (incomplete) requests and the oldest one still pending.

    Grouped by sender with bounded aggregates, so one address sending a large
    share of the mail (a shared scanner) is combined map-side.
    """
    box = Mailbox(spark, base)
    pending = box.checked.filter(~F.col("complete"))
    return pending.groupBy("sender").agg(
        F.count(F.lit(1)).alias("pending_requests"),
        F.sum((F.col("attachment_count") == 0).cast("int")).cast("bigint").alias("without_attachments"),
        F.min("received_at").alias("oldest_pending_at"),
        F.max("received_at").alias("latest_pending_at"))
