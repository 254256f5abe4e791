"""Intake jobs over the small tables agree with each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from ficharia.plans import intake_jobs as J


def test_backlog_and_summary_add_up(spark, small):
    checked = J.completeness(spark, small)
    pending = checked.filter(~F.col("complete")).count()
    backlog = J.sender_backlog(spark, small).agg(F.sum("pending_requests")).first()[0] or 0
    assert backlog == pending
    days = J.daily_summary(spark, small).collect()
    assert sum(r["requests"] for r in days) == checked.count()
    assert all(r["requests"] == r["complete"] + r["incomplete"] + r["no_attachments"] for r in days)
    assert sum(r["malformed"] for r in days) == J.malformed(spark, small).count()


def test_triage_laws(spark, small):
    triage = J.intake_triage(spark, small).collect()
    assert len({r["request_id"] for r in triage}) == len(triage)
    for r in triage:
        if r["outcome"] in ("forwarded", "concluded"):
            assert r["missing"] == [] and r["folder"] == "ok" and r["reply_kind"] is None
        elif r["attachment_count"] == 0:
            assert r["folder"] is None and r["reply_kind"] == "no_attachments"
        else:
            assert r["folder"] == "pending" and r["reply_kind"] == "missing_documents"
